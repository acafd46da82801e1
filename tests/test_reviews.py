"""Laws of the worklist reviews, and the run date."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carepath.config import WorklistConfig
from carepath.jobs import reviews
from carepath.jobs.inputs import job_inputs
from carepath.operators.ranking import dense_rank_within
from carepath.plans import rules, runs
from carepath.plans.worklist import unscheduled_referral_pairs
from tests.helpers import rows_of

KEY = ("referral_id", "order_id")


def _keys(df):
    found = Counter(tuple(r) for r in df.select(*KEY).collect())
    assert set(found.values()) <= {1}
    return set(found)


@pytest.mark.parametrize("subset", ["sf0.001", "odd"])
def test_changes_turn_the_earlier_worklist_into_the_later_one(spark, data_root, subset):
    src, cfg = job_inputs(spark, f"{data_root}/{subset}")
    for since in (dt.date(2025, 5, 31), dt.date(2024, 12, 31), cfg.as_of):
        pairs = {day: _keys(unscheduled_referral_pairs(runs.sources_on(src, day), cfg.replace(as_of=day))) for day in (since, cfg.as_of)}
        changes = runs.worklist_changes(src, cfg, since)
        removed, added = (_keys(changes.filter(F.col("change") == c)) for c in ("removed", "added"))
        assert removed <= pairs[since] and not added & pairs[since]
        assert (pairs[since] - removed) | added == pairs[cfg.as_of]
        reasons = F.col("aged_out") | F.col("expired") | F.col("scheduled")
        assert changes.filter((F.col("change") == "removed") != reasons).count() == 0
    with pytest.raises(ValueError):
        runs.worklist_changes(src, cfg, cfg.as_of + dt.timedelta(days=1))


@pytest.mark.parametrize("changes", [{}, {"excluded_order_types": (), "excluded_proc_categories": (), "excluded_sched_statuses": ()}])
def test_pairs_that_fail_no_rule_are_the_worklist(spark, data_root, changes):
    src, cfg = job_inputs(spark, f"{data_root}/odd", **changes)
    tested = rules.rule_failures(src, cfg)
    assert _keys(tested.filter(F.size("failures") == 0)) == _keys(unscheduled_referral_pairs(src, cfg))


def test_allowing_a_value_returns_the_pairs_that_only_it_keeps_out(spark, data_root):
    src, cfg = job_inputs(spark, f"{data_root}/odd")
    before = len(_keys(unscheduled_referral_pairs(src, cfg)))
    audit = rules.filter_audit(src, cfg).filter("rule = 'order_type' and value is not null").orderBy(F.desc("only_failed_pairs")).first()
    allowed = tuple(t for t in cfg.excluded_order_types if str(t) != audit.value)
    assert len(_keys(unscheduled_referral_pairs(src, cfg.replace(excluded_order_types=allowed)))) == before + audit.only_failed_pairs


def test_rebooking_list_has_no_worklist_pair(spark, data_root):
    src, cfg = job_inputs(spark, f"{data_root}/odd")
    assert not _keys(rules.missed_appointments(src, cfg)) & _keys(unscheduled_referral_pairs(src, cfg))


def test_trend_adds_up_month_by_month(spark, data_root):
    rows = reviews.worklist_backlog_trend(spark, f"{data_root}/odd").collect()
    pairs = {(r.run_date, r.department_id): r.pairs for r in rows}
    days = sorted({r.run_date for r in rows})
    assert days[-1] == dt.date(2025, 6, 30) and all((d + dt.timedelta(days=1)).day == 1 for d in days)
    for r in rows:
        if r.run_date > days[0]:
            before = pairs.get((days[days.index(r.run_date) - 1], r.department_id), 0)
            assert r.pairs == before + r.added - r.removed
    assert runs.month_ends(dt.date(2025, 3, 15), 2) == [dt.date(2025, 1, 31), dt.date(2025, 2, 28)]


def test_dense_ranks_share_ties_in_a_hot_group(spark):
    rows = [("hot", i % 7 or None) for i in range(2000)] + [("small", 5), ("small", 5), (None, 1)]
    ranked = dense_rank_within(spark.createDataFrame(rows, "k string, v int"), ["k"], "v")
    want = Counter(("hot", v, 1 + (v or 0)) for _, v in rows[:2000]) + Counter({("small", 5, 1): 2, (None, 1, 1): 1})
    assert rows_of(ranked) == want


def test_coverage_history_of_one_patient_with_most_pairs(spark, data_root):
    # made-up spans for the patient with the most referrals, to see what rank 1 hides
    src, cfg = job_inputs(spark, f"{data_root}/odd")
    from carepath.plans.coverage import coverage_history

    before = coverage_history(src, cfg)
    hot = before.groupBy("patient_id", "coverage_id").count().orderBy(F.desc("count"), "coverage_id").first()
    day = dt.datetime(2025, 6, 1)
    spans = [(hot.coverage_id, 1, hot.patient_id, dt.datetime(2020, 1, 1), day + dt.timedelta(days=i), "Y") for i in range(300)]
    only = src.table("coverage_mem_list").filter((F.col("coverage_id") != hot.coverage_id) | (F.col("pat_id") != hot.patient_id))
    grown = src.with_tables({"coverage_mem_list": only.union(spark.createDataFrame(spans, only.schema))})
    mine = coverage_history(grown, cfg).filter((F.col("patient_id") == hot.patient_id) & (F.col("coverage_id") == hot.coverage_id)).collect()
    pairs = {(r.referral_id, r.order_id) for r in mine}
    assert len(mine) == 300 * len(pairs) and {r.span_rank for r in mine} == set(range(1, 301))
    for r in mine:
        at = dt.datetime.combine(r.order_date, dt.time())
        assert r.covers_order_date == (at <= r.insurance_expiration_date)
        assert r.hidden == (r.covers_order_date and at > day)


def test_run_date_is_today_unless_named(monkeypatch):
    assert WorklistConfig(referral_lookback_days=200).as_of == dt.date(2025, 6, 30)
    monkeypatch.delenv("CAREPATH_AS_OF")
    assert WorklistConfig(referral_lookback_days=200).as_of == dt.date.today()
