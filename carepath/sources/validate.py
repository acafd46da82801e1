"""Checks every source file against its declared schema.

A table may consist of many files, and any of them may differ.  The footers of all
files are read in parallel through Spark's file system; files with the same layout are
then judged together.  The report names per table the declared columns that some file
lacks, those that some file holds with another type, and columns that are not declared.
Column names match ignoring case.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.schemas import CORE_TABLES, MERGED_TABLES, OPTIONAL_TABLES, declared_schema
from carepath.sources.tables import existing_tables, table_path

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows", T.LongType(), True),
        T.StructField("missing", T.ArrayType(T.StringType(), False), False),
        T.StructField("mismatched", T.ArrayType(T.StringType(), False), False),
        T.StructField("extra", T.ArrayType(T.StringType(), False), False),
        T.StructField("ok", T.BooleanType(), False),
    ]
)


def compare_schema(declared: T.StructType, found: T.StructType) -> tuple[list, list, list]:
    """Returns the sorted (missing, mismatched, extra) column names."""
    found_by_name = {f.name.lower(): f for f in found.fields}
    declared_names = {f.name.lower() for f in declared.fields}
    missing, mismatched = [], []
    for field in declared.fields:
        other = found_by_name.get(field.name.lower())
        if other is None:
            missing.append(field.name)
        elif other.dataType != field.dataType:
            mismatched.append(field.name)
    extra = [f.name for f in found.fields if f.name.lower() not in declared_names]
    return sorted(missing), sorted(mismatched), sorted(extra)


def _array(values: list[str]) -> F.Column:
    if not values:
        return F.array().cast(T.ArrayType(T.StringType(), False))
    return F.array(*[F.lit(v) for v in values])


# Files whose footers are held at once.
FOOTERS_AT_ONCE = 1000


def _parquet_files(spark: SparkSession, path: str) -> Iterator[list]:
    """The data files of a table in lists of bounded length; none if it is absent."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(target):
        return
    found, batch = files.listFiles(target, True), jvm.java.util.ArrayList()
    while found.hasNext():
        file = found.next()
        if file.getPath().getName()[0] not in "_." and file.getLen():
            batch.add(file)
        if len(batch) == FOOTERS_AT_ONCE:
            yield batch
            batch = jvm.java.util.ArrayList()
    if len(batch):
        yield batch


def file_schemas(spark: SparkSession, path: str) -> list[T.StructType]:
    """The different schemas among a table's files, an empty list for an absent table."""
    jvm, hadoop = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    example = {}
    for files in _parquet_files(spark, path):
        for footer in jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(hadoop, files, True):
            layout = footer.getParquetMetadata().getFileMetaData().getSchema().toString()
            example.setdefault(layout, footer.getFile().toString())
    return [spark.read.parquet(file).schema for file in example.values()]


def present_tables(spark: SparkSession, folder: str) -> list[str]:
    """The core tables plus the descriptive tables, separate or merged, present in ``folder``."""
    merged = {file for file, _ in MERGED_TABLES.values()}
    return list(CORE_TABLES) + sorted(existing_tables(spark, folder, {*OPTIONAL_TABLES, *merged}))


def validate_sources(
    spark: SparkSession, folder: str, tables: Iterable[str] | None = None
) -> DataFrame:
    """One row per table: row count, schema differences and an ``ok`` flag.  An absent
    table lacks all its columns.  Without ``tables``, all that ``folder`` should and does hold."""
    parts = []
    for name in tables or present_tables(spark, folder):
        path, declared = table_path(folder, name), declared_schema(name)
        found = file_schemas(spark, path)
        differences = [compare_schema(declared, schema) for schema in found] or [compare_schema(declared, T.StructType())]
        missing, mismatched, extra = (sorted({c for part in kind for c in part}) for kind in zip(*differences, strict=True))
        if found:
            rows = spark.read.schema(T.StructType()).parquet(path).agg(F.count(F.lit(1)).alias("rows"))
        else:
            rows = spark.range(1).select(F.lit(None).cast("bigint").alias("rows"))
        parts.append(rows.select(
            F.lit(name).alias("table_name"),
            "rows",
            _array(missing).alias("missing"),
            _array(mismatched).alias("mismatched"),
            _array(extra).alias("extra"),
            F.lit(not missing and not mismatched).alias("ok"),
        ))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def require_valid_sources(spark: SparkSession, folder: str) -> None:
    """Raises before any worklist job runs when some file of a table does not match."""
    bad = (
        validate_sources(spark, folder)
        .filter(~F.col("ok"))
        .select("table_name", "missing", "mismatched")
        .collect()
    )
    if bad:
        detail = "; ".join(
            f"{r.table_name}: missing {list(r.missing)}, mismatched {list(r.mismatched)}"
            for r in bad
        )
        raise ValueError(f"source tables do not match their declared schemas: {detail}")
