"""Enrichment from optional descriptive tables.

When a site does not supply a descriptive table, its columns are added as
typed NULLs instead of joining an empty table: the result is the same, and
the plan stays smaller.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.operators.joins import left_enrich
from carepath.sources.tables import Sources


def null_columns(df: DataFrame, columns: dict[str, str], dim: DataFrame) -> DataFrame:
    """Adds each output column as a NULL of its dimension column's type."""
    types = {f.name: f.dataType for f in dim.schema.fields}
    return df.withColumns({out: F.lit(None).cast(types[src]) for out, src in columns.items()})


def optional_enrich(
    src: Sources,
    df: DataFrame,
    table: str,
    left_key: str,
    dim_key: str,
    columns: dict[str, str],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``left_enrich`` from ``table`` (after ``prepare``), or typed NULL
    columns when the table was not supplied."""
    dim = src.table(table)
    if prepare is not None:
        dim = prepare(dim)
    if not src.has(table):
        return null_columns(df, columns, dim)
    return left_enrich(df, dim, left_key, dim_key, columns)
