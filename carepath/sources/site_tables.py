"""Builds the worklist's merged tables from the separate ones of a site's database.

A site keeps a patient's columns in several tables, and every code table and master table on
its own.  The worklist jobs read them merged: ``patient``, ``zc_codes`` and the four
``_details`` tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.schemas import MERGED_CODE_SETS, MERGED_TABLES, declared_schema

# Further tables with one row per patient at most.
PATIENT_EXTENSIONS = ("patient_3", "patient_4")


def merged_table_of(table: str) -> str:
    """The merged table that a site's ``table`` goes into; its own name if it stays as it is."""
    if table in PATIENT_EXTENSIONS:
        return "patient"
    if table in MERGED_CODE_SETS:
        return "master_details"
    if table in MERGED_TABLES:
        return MERGED_TABLES[table][0]
    return "zc_codes" if table.startswith("zc_") else table


def merge_site_tables(site: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The merged tables, with their declared columns, of the separate tables in ``site``.

    Patients without a row in an extension table stay, with NULLs.  A row of any other
    table says which one it comes from in ``code_set`` or ``source``; keys may have their
    own names or those of the merged table.  Columns that no table has are NULL.
    """
    merged: dict[str, DataFrame] = {}
    for table, rows in site.items():
        target = merged_table_of(table)
        if target == "patient":
            continue
        stored = {own: name for own, name in MERGED_TABLES.get(table, (None, {}))[1].items() if own in rows.columns and name not in rows.columns}
        label = {"zc_codes": "code_set"}.get(target, "source")
        rows = rows.withColumnsRenamed(stored)
        if target != table:
            rows = rows.withColumn(label, F.lit(table))
        merged[target] = merged[target].unionByName(rows, allowMissingColumns=True) if target in merged else rows
    if "patient" in site:
        merged["patient"] = site["patient"]
        for extension in PATIENT_EXTENSIONS:
            if extension in site:
                merged["patient"] = merged["patient"].join(site[extension], "pat_id", "left")
    out = {}
    for target, rows in merged.items():
        fields = declared_schema(target).fields
        out[target] = rows.select(*[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])
    return out


def import_site_tables(site: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Writes the merged tables to ``folder``, where the worklist jobs find them, and lists
    each separate table with the table it went into and its number of rows."""
    for target, rows in merge_site_tables(site).items():
        rows.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{target}.parquet")
    report = None
    for table, rows in site.items():
        row = rows.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("source_table"), F.lit(merged_table_of(table)).alias("merged_table"), "rows")
        report = row if report is None else report.unionByName(row)
    return report
