"""Delivering the extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The extract is delivered by account number, then patient id, NULLs first.
EXTRACT_ORDER = ("account_number", "patient_id")


def sort_extract(df: DataFrame, order: Sequence[str] = EXTRACT_ORDER) -> DataFrame:
    """Global sort in delivery order (a range shuffle, then per-partition sorts)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order])


def write_extract(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    order: Sequence[str] | None = EXTRACT_ORDER,
) -> None:
    """Writes ``df`` to ``path`` in delivery order, replacing earlier output.

    Overwrite mode makes a rerun after an interrupted write produce the same
    folder; Spark's commit protocol only publishes files of finished tasks.
    Part files are numbered in sort order, so reading them in name order
    returns the rows in delivery order.
    """
    if order:
        df = sort_extract(df, order)
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
