"""Per-group selection and numbering that stay parallel for hot groups.

A plain ``row_number() OVER (PARTITION BY key ...)`` sends every row of a
key to one task.  When one patient, procedure or coverage holds a large
share of all rows, that task holds it all.  These operators avoid that:

* ``latest_per_key`` and ``first_per_group`` are aggregations of a struct
  (``max``/``min`` of the ordering columns followed by the carried
  columns).  Spark combines them on the map side, so a hot key reaches the
  final aggregate as one partial row per map task.
* ``running_within`` computes a running sum or maximum per group without
  gathering the group: a range shuffle spreads a hot group over several
  partitions, each partition aggregates its slice, and a small table with
  one row per group and slice carries the totals of earlier slices.
* ``number_within`` collapses copies to one row with a multiplicity, takes
  the running sum of multiplicities and expands the copies again, in
  chunks spread over tasks.
* ``covered_points`` answers "does some interval of my group contain this
  point?" with one running maximum over interval starts and points, instead
  of pairing every point with every interval.

Ordering is ascending with NULLs first on every column, with the columns
not named in the ordering as tie breakers, so ties are resolved the same
way on every run and ``first_per_group`` always picks the row that
``number_within`` numbers 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.sources.staging import write_stage

_BEST = "__best"
COPIES_AT_ONCE = 10_000


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], largest: bool) -> DataFrame:
    keys, order = list(keys), list(order)
    carried = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + carried])
    agg = F.max(packed) if largest else F.min(packed)
    best = df.groupBy(*keys).agg(agg.alias(_BEST))
    return best.select(*keys, *[F.col(f"{_BEST}.{c}").alias(c) for c in order + carried]).select(
        *df.columns
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Exactly one row per key: the one with the greatest ``order`` values.

    NULL ranks below every value, so a key whose rows all have NULL dates
    still yields a row.  Ties go to the greatest remaining columns.
    """
    return _pick(df, keys, order, largest=True)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Exactly one row per group: the one numbered 1 by ``number_within``
    (smallest ``order`` values, NULL first)."""
    return _pick(df, keys, order, largest=False)


def running_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    how: str = "sum",
    out: str = "running",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``out``: the running ``sum`` or ``max`` of ``value`` over the rows
    of the same ``keys`` group up to and including this one, in ``order``
    (ascending, NULLs first).  NULL values are ignored, as in SQL.

    A range shuffle over (keys, order) cuts a large group into slices of
    several partitions; each slice aggregates its own rows, and a small
    table with one row per group and slice carries the total of the
    earlier slices.  ``order`` should be a total order; rows tied on it may
    see each other's values in either order.
    """
    keys, order = list(keys), list(order)
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    ordering = [F.col(c).asc_nulls_first() for c in order]
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    # Range bounds are sampled anew by every shuffle, so the slices are written
    # once with their number as a value, and both reads below agree on them.
    sliced = write_stage(
        df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], *ordering)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__g", F.struct(F.lit(0).alias("__all"), *[F.col(k) for k in keys]))
    )
    running = Window.partitionBy("__g", "__pid").orderBy(*ordering).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = sliced.withColumn("__local", agg(value).over(running))
    per_slice = sliced.groupBy("__g", "__pid").agg(agg(value).alias("__slice"))
    before = Window.partitionBy("__g").orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select("__g", "__pid", agg("__slice").over(before).alias("__carry"))
    joined = local.join(carry, ["__g", "__pid"])
    if how == "sum":
        # NULL only when neither this slice nor an earlier one had a value.
        total = F.when(
            F.col("__carry").isNotNull() | F.col("__local").isNotNull(),
            F.coalesce(F.col("__carry"), F.lit(0)) + F.coalesce(F.col("__local"), F.lit(0)),
        )
    else:
        total = F.greatest(F.col("__carry"), F.col("__local"))
    return joined.select(*df.columns, total.alias(out))


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rn: str = "rn",
    partitions: int | None = None,
    rn_type: str = "int",
) -> DataFrame:
    """Adds ``rn`` = 1, 2, 3, ... within each group of ``keys`` by ``order``.

    Every input row keeps its own number, copies included; rows tied on
    ``order`` receive consecutive numbers.  NULL keys form a group of their
    own, as in ``PARTITION BY``.  With no ``keys`` the whole input is one
    group and ``rn`` is each row's position in the global order, still
    computed by many tasks.
    """
    keys, order = list(keys), list(order)
    columns = df.columns
    carried = [c for c in columns if c not in keys and c not in order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    # Copies become one row with a multiplicity, pre-aggregated map-side, so
    # the remaining rows are totally ordered by all their columns.
    distinct = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__m"))
    counted = running_within(distinct, keys, order + carried, "__m", "sum", "__cum", n)
    firsts = counted.withColumn("__first", F.col("__cum") - F.col("__m") + 1)

    # Give the copies back their own numbers, some thousand at a time, so a
    # row with many copies never makes one long array.
    starts = firsts.withColumn(
        "__from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__m") - 1, F.lit(COPIES_AT_ONCE).cast("bigint")))
    )
    stop = F.least(F.col("__m"), F.col("__from") + COPIES_AT_ONCE) - 1
    return starts.withColumn("__pos", F.explode(F.sequence(F.col("__from"), stop))).select(
        *columns, (F.col("__first") + F.col("__pos")).cast(rn_type).alias(rn)
    )


def dense_rank_within(df: DataFrame, keys: Sequence[str], order: str, out: str = "rank") -> DataFrame:
    """Adds ``out``: the rank of ``order`` among the group's different values (ascending,
    NULL first); equal values share a rank and ranks have no gaps.

    Only the different values are numbered, by ``number_within``, so neither a hot group
    nor a much repeated value ends up in one task.
    """
    keys = list(keys)
    values = df.select(*keys, order).distinct()
    ranks = number_within(values, keys, [order], rn=out)
    names = {c: f"__rank_{c}" for c in [*keys, order]}
    ranks = ranks.withColumnsRenamed(names)
    same = [df[c].eqNullSafe(ranks[name]) for c, name in names.items()]
    condition = same[0]
    for c in same[1:]:
        condition = condition & c
    return df.join(ranks, condition).drop(*names.values())


def covered_points(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str,
    end: str,
) -> DataFrame:
    """The ``points`` rows whose ``at`` lies in some interval of the same
    ``keys`` group: ``start <= at`` and (``end >= at`` or ``end`` is NULL).

    Intervals with a NULL start never cover.  Instead of pairing every point
    with every interval of its group, points and interval starts are swept
    in one sorted pass: a point is covered when the furthest end reached by
    the intervals starting at or before it is at or after the point.
    """
    keys = list(keys)
    open_end = F.lit("9999-12-31 23:59:59.999999").cast("timestamp_ntz")
    spans = intervals.filter(F.col(start).isNotNull()).select(
        *keys,
        F.col(start).cast("timestamp_ntz").alias("__pos"),
        F.lit(0).alias("__kind"),
        F.coalesce(F.col(end).cast("timestamp_ntz"), open_end).alias("__reach"),
    )
    probes = points.select(
        *keys,
        F.col(at).cast("timestamp_ntz").alias("__pos"),
        F.lit(1).alias("__kind"),
        F.lit(None).cast("timestamp_ntz").alias("__reach"),
    ).distinct()
    swept = running_within(
        spans.unionByName(probes), keys, ["__pos", "__kind", "__reach"], "__reach", "max", "__far"
    )
    hit = swept.filter((F.col("__kind") == 1) & (F.col("__far") >= F.col("__pos")))
    return hit.select(*keys, F.col("__pos").alias(at))
