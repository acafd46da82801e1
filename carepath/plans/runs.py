"""The worklist on several run dates at once, from tables that hold one state.

What an earlier run saw is rebuilt from the rows' own dates: referrals entered, orders
placed and appointments made on a later day are left out; rows without such a date
stay.  All else counts as unchanged since.

Only the lookback, the order's expiry and the appointment rule depend on the run date.
So all dates share one pass: the other rules and the joins are applied once, and each
pair is then tested for every date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.config import WorklistConfig
from carepath.functions.dates import calendar_day, day_start, days_from, on_or_after_day
from carepath.plans.worklist import referral_order_rows
from carepath.sources.tables import Sources

# The column that tells when a row of each table came into being.
MADE_ON = {"referral": "entry_date", "order_proc": "order_inst", "f_sched_appt": "appt_made_dttm"}


def seen_by(column: Column | str, day: dt.date) -> Column:
    """True for rows that a run on ``day`` could see: made by the end of that day, or undated."""
    made = F.col(column) if isinstance(column, str) else column
    return made.isNull() | (made < day_start(day + dt.timedelta(days=1)))


def sources_on(src: Sources, day: dt.date) -> Sources:
    """The sources as a run on ``day`` saw them."""
    return src.with_tables({t: src.table(t).filter(seen_by(c, day)) for t, c in MADE_ON.items()})


def month_ends(last: dt.date, months: int) -> list[dt.date]:
    """The last days of the ``months`` months up to ``last``, whose own month counts if it is over."""
    day = last + dt.timedelta(days=1)
    ends = []
    while len(ends) < months:
        day = day.replace(day=1) - dt.timedelta(days=1)
        ends.append(day)
    return ends[::-1]


def pairs_on_days(src: Sources, cfg: WorklistConfig, days: Sequence[dt.date]) -> DataFrame:
    """Every referral-order pair that may be on the worklist on some of ``days``.

    Per pair: ``referral_id``, ``order_id``, ``patient_id``, ``order_date``, and for each
    day, by its position ``i``, the tests ``recent_i``, ``unexpired_i``, ``unscheduled_i``
    and ``listed_i``, which is true when a run on that day had the pair on its worklist.
    """
    rows = referral_order_rows(
        src, cfg.replace(as_of=min(days)), extra=("entry_date",),
        order_extra=("ordering_date", "order_inst", "standing_exp_date"), account=False,
    ).drop("account_number", "order_age").distinct()
    appointments = src.table("f_sched_appt")
    undated = F.col("contact_date").isNull()
    scheduled = appointments.groupBy(F.col("referral_id").alias("__rid")).agg(*[
        # NULL without an appointment that the run saw
        F.max(F.when(seen_by("appt_made_dttm", day), undated)).alias(f"__undated_{i}") for i, day in enumerate(days)
    ])
    rows = rows.join(scheduled, rows["referral_id"] == scheduled["__rid"], "left")
    tests = {}
    for i, day in enumerate(days):
        start = cfg.replace(as_of=day).referral_window_start
        tests[f"recent_{i}"] = on_or_after_day("entry_date", start)
        tests[f"unexpired_{i}"] = F.col("standing_exp_date").isNull() | on_or_after_day("standing_exp_date", day)
        tests[f"unscheduled_{i}"] = F.coalesce(F.col(f"__undated_{i}"), F.lit(True))
        tests[f"listed_{i}"] = (tests[f"recent_{i}"] & tests[f"unexpired_{i}"] & tests[f"unscheduled_{i}"]
                                & seen_by("entry_date", day) & seen_by("order_inst", day))
    return rows.select("referral_id", "order_id", "patient_id", calendar_day("ordering_date").alias("order_date"),
                       *[test.alias(name) for name, test in tests.items()])


def worklist_changes(src: Sources, cfg: WorklistConfig, since: dt.date) -> DataFrame:
    """Pairs on only one of the worklists of ``since`` and ``cfg.as_of``.

    ``change`` is ``added`` or ``removed``.  A removed pair failed at least one rule of
    the later run: ``aged_out`` (lookback), ``expired`` (order) or ``scheduled``.
    """
    if since > cfg.as_of:
        raise ValueError("the earlier run must not lie after the later one")
    rows = pairs_on_days(src, cfg, [since, cfg.as_of]).filter("listed_0 <> listed_1")
    gone = F.col("listed_0")
    return rows.select(
        "referral_id", "order_id", "patient_id",
        F.when(gone, "removed").otherwise("added").alias("change"),
        (gone & ~F.col("recent_1")).alias("aged_out"),
        (gone & ~F.col("unexpired_1")).alias("expired"),
        (gone & ~F.col("unscheduled_1")).alias("scheduled"),
    )


def backlog_trend(src: Sources, cfg: WorklistConfig, days: Sequence[dt.date]) -> DataFrame:
    """The worklist's size on each of ``days`` (ascending) per referred-to department,
    with the pairs that came and went since the day before it."""
    rows = pairs_on_days(src, cfg, days)
    department = src.table("referral").select("referral_id", F.col("refd_to_dept_id").alias("department_id"))
    states = F.explode(F.array(*[
        F.struct(
            F.lit(day).alias("run_date"), F.col(f"listed_{i}").alias("now"),
            (F.col(f"listed_{i - 1}") if i else F.lit(None).cast("boolean")).alias("before"),
            days_from("order_date", day).alias("age"),
        ) for i, day in enumerate(days)
    ])).alias("s")
    rows = rows.join(department, "referral_id").select("referral_id", "order_id", "patient_id", "department_id", states)
    rows = rows.select("*", "s.*").filter("now or before")
    now = lambda column: F.when(F.col("now"), F.col(column))
    first = F.col("run_date") == F.lit(days[0])
    counts = rows.groupBy("run_date", "department_id").agg(
        F.count_if("now").alias("pairs"),
        F.count_distinct(now("referral_id")).alias("referrals"),
        F.count_distinct(now("patient_id")).alias("patients"),
        F.count_if(F.expr("now and not before")).alias("added"),
        F.count_if(F.expr("before and not now")).alias("removed"),
        F.median(now("age")).alias("median_order_age"),
    )
    names = src.table("clarity_dep").select("department_id", "department_name")
    return counts.join(names, "department_id", "left").select(
        "run_date", "department_id", "department_name", "pairs", "referrals", "patients",
        *[F.when(~first, F.col(c)).alias(c) for c in ("added", "removed")], "median_order_age")
