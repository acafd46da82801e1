"""Join operators of the worklist.

Join strategy is left to Spark: small inputs such as code tables fall under
``spark.sql.autoBroadcastJoinThreshold`` and are broadcast after Spark has
checked their size, larger ones are shuffled, and adaptive execution
splits skewed partitions (a patient or procedure holding a large share of
all rows, or the NULL keys of an outer join) at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decode(df: DataFrame, codes, code_col: str, name_col: str) -> DataFrame:
    """Adds ``name_col``, the name of ``code_col``; a NULL or unknown code
    gives NULL and keeps the row.

    ``codes`` is either a ``(code, name)`` DataFrame of one code table, or a
    ``(book, code_set)`` pair where ``book`` holds all code tables keyed by
    ``struct(code_set, code)`` with the name in ``__code_name`` (see
    ``Sources.codes``); all decodes against the same book share one
    broadcast.  A join on a name moves ``code_col`` to the front.
    """
    if isinstance(codes, tuple):
        book, code_set = codes
        key = F.struct(F.lit(code_set).alias("code_set"), F.col(code_col).alias("code"))
        joined = df.join(book, book["__code_key"] == key, "left").drop("__code_key")
        return joined.withColumnRenamed("__code_name", name_col)
    lookup = codes.select("code", "name").toDF(code_col, name_col)
    return df.join(lookup, code_col, "left")


def join_first_line(
    left: DataFrame,
    child: DataFrame,
    on: str,
    columns: Sequence[str],
    where=None,
) -> DataFrame:
    """Left-joins the child rows selected by ``where`` (default ``line = 1``).

    The child is filtered *before* the join, so a parent without a matching
    child still appears once with NULL child columns; several matching
    child rows repeat the parent.
    """
    where = F.col("line") == 1 if where is None else where
    picked = child.filter(where).select(on, *columns)
    return left.join(picked, on, "left")


def semi_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    distinct_keys: bool = False,
) -> DataFrame:
    """Rows of ``left`` whose key appears in ``right``; each left row at most once.

    A NULL key never matches.  A left semi join already ignores repeats on
    the right.  ``distinct_keys`` pre-aggregates the right side's keys,
    which pays off when a large table carries few distinct keys (for
    example the procedure ids of all orders): the map-side aggregate turns
    a hot key into one row per task before anything is shuffled, and the
    remaining key set is often small enough for Spark to broadcast.
    """
    keys = right.select(F.col(right_key).alias("__semi_key"))
    if distinct_keys:
        keys = keys.distinct()
    return left.join(keys, left[left_key] == keys["__semi_key"], "left_semi")


def left_enrich(
    left: DataFrame,
    dim: DataFrame,
    left_key: str,
    dim_key: str,
    columns: dict[str, str],
) -> DataFrame:
    """Adds ``columns`` (output name -> dimension column) from ``dim``.

    The dimension is projected and renamed before the join, so one table can
    serve several roles (the same department table for the referred-to,
    ordering and encounter departments) without name clashes.  Unmatched
    rows keep NULLs.  The join is on the column name ``left_key``.
    """
    picked = dim.select(
        F.col(dim_key).alias(left_key), *[F.col(src).alias(out) for out, src in columns.items()]
    )
    return left.join(picked, left_key, "left")


def drop_fully_scheduled(
    left: DataFrame, appointments: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Drops rows whose key has appointments and every one of them is dated.

    This is the row set of ``keep_unscheduled`` without the appointment
    columns: a key survives when it has no appointment or at least one
    undated appointment.  The per-key test is an aggregation, combined on
    the map side, followed by an anti join.
    """
    scheduled = (
        appointments.groupBy(F.col(key).alias("__sched_key"))
        .agg(F.max(F.col(date_col).isNull()).alias("__any_undated"))
        .filter(~F.col("__any_undated"))
    )
    return left.join(scheduled, left[key] == scheduled["__sched_key"], "left_anti")


def keep_unscheduled(
    left: DataFrame,
    appointments: DataFrame,
    key: str,
    date_col: str,
    marker: str = "__appt",
) -> DataFrame:
    """Left-joins appointments on ``key`` and keeps rows whose appointment
    date is NULL.

    That keeps a row once per undated appointment of its key (even beside
    dated ones), once with NULL appointment columns when the key has no
    appointment at all, and drops it when every appointment is dated.  It
    is not an anti join.

    Only undated appointments take part in the fan-out join; dated ones
    contribute just the distinct set of keys that have any appointment,
    which Spark pre-aggregates on the map side.  Both joins are on ``key``
    and share one partitioning of ``left``.
    """
    undated = appointments.filter(F.col(date_col).isNull()).withColumn(marker, F.lit(True))
    has_any = appointments.select(F.col(key).alias("__any_key")).distinct()
    joined = left.join(undated, key, "left")
    joined = joined.join(has_any, joined[key] == has_any["__any_key"], "left")
    return joined.filter(F.col(marker).isNotNull() | F.col("__any_key").isNull()).drop(
        marker, "__any_key"
    )


def attach_span(
    left: DataFrame,
    spans: DataFrame,
    keys: Sequence[tuple[str, str]],
    at: str,
    start: str,
    end: str,
) -> DataFrame:
    """Left-joins the span whose keys match and which contains ``at``.

    ``keys`` pairs left and span key columns.  A span contains ``at`` when
    ``start <= at`` and (``end >= at`` or ``end`` is NULL); a NULL start
    never matches.  ``at`` is compared as midnight when it is a date.  The
    equi-keys let Spark plan a hash or sort-merge join with the range test
    as a residual condition.
    """
    cond = None
    for lk, rk in keys:
        c = left[lk] == spans[rk]
        cond = c if cond is None else cond & c
    at_col = left[at]
    cond = cond & (spans[start] <= at_col) & (spans[end].isNull() | (spans[end] >= at_col))
    return left.join(spans, cond, "left")
