"""Laws of the worklist jobs and the shape of their plans."""

import collections

from pyspark.sql import functions as F

from carepath.config import WorklistConfig
from carepath.jobs import worklist
from carepath.plans.extract import EXTRACT_COLUMNS
from carepath.plans.worklist import PAIR_COLUMNS, unscheduled_referral_pairs
from carepath.sources.tables import Sources
from tests.helpers import rows_of


def _folder(root, subset="sf0.001"):
    return f"{root}/{subset}"


def test_pairs_are_the_distinct_projection_of_the_worklist(spark, data_root):
    for subset in ("sf0.001", "odd"):
        folder = _folder(data_root, subset)
        w = worklist.unscheduled_referral_worklist(spark, folder)
        pairs = worklist.unscheduled_referral_pairs(spark, folder)
        assert rows_of(w.select(*PAIR_COLUMNS).distinct()) == rows_of(pairs)
        assert w.filter(F.col("appointment_date").isNotNull()).count() == 0


def test_referred_only_narrowing_changes_nothing(spark, data_root):
    folder = _folder(data_root)
    assert rows_of(worklist.unscheduled_referrals_referred_orders_only(spark, folder)) == rows_of(
        worklist.unscheduled_referral_pairs(spark, folder)
    )


def test_type_name_exclusion_is_a_subset_and_empty_list_is_identity(spark, data_root):
    folder = _folder(data_root)
    all_pairs = rows_of(worklist.unscheduled_referral_pairs(spark, folder))
    narrowed = rows_of(worklist.unscheduled_referrals_type_name_excluded(spark, folder))
    assert not (narrowed - all_pairs)
    src = Sources.from_folder(spark, folder)
    same = unscheduled_referral_pairs(src, WorklistConfig(excluded_order_type_names=()))
    assert rows_of(same) == all_pairs


def test_raising_the_lookback_never_removes_a_pair(spark, data_root):
    src = Sources.from_folder(spark, _folder(data_root))
    short = rows_of(unscheduled_referral_pairs(src, WorklistConfig(referral_lookback_days=200)))
    longer = rows_of(unscheduled_referral_pairs(src, WorklistConfig(referral_lookback_days=500)))
    assert not (short - longer)


def test_extract_has_the_105_columns_and_matches_the_worklist(spark, data_root):
    folder = _folder(data_root)
    extract = worklist.unscheduled_referrals(spark, folder)
    assert extract.columns == [name for name, _ in EXTRACT_COLUMNS]
    assert len(extract.columns) == 105
    types = dict(extract.dtypes)
    assert types["order_age"] == "int" and types["referral_entry_date"] == "date"
    assert types["appointment_date"] == "timestamp_ntz" and types["account_number"] == "bigint"
    assert extract.filter(F.col("appointment_date").isNotNull()).count() == 0
    w = worklist.unscheduled_referral_worklist(spark, folder)
    shared = ["patient_id", "account_number", "referral_id", "order_id", "order_age",
              "scheduling_status", "appointment_id", "cpt_code", "max_procedure_contact_date"]
    assert rows_of(extract.select(*shared).distinct()) == rows_of(w.select(*shared).distinct())


def test_sorted_keys_are_a_permutation_in_delivery_order(spark, data_root):
    folder = _folder(data_root, "odd")
    rows = worklist.sorted_worklist_keys(spark, folder).collect()
    rows.sort(key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.account_number is not None, r.account_number or 0,
             r.patient_id is not None, (r.patient_id or "").encode()) for r in rows]
    assert keys == sorted(keys)
    pairs = rows_of(worklist.unscheduled_referral_pairs(spark, folder))
    assert collections.Counter(tuple(r)[1:] for r in rows) == pairs


def test_profile_agrees_with_the_worklist(spark, data_root):
    folder = _folder(data_root)
    w = worklist.unscheduled_referral_worklist(spark, folder)
    p = worklist.worklist_profile(spark, folder).collect()
    assert len(p) == 1
    p = p[0]
    assert p.rows == w.count()
    assert p.pairs == w.select("referral_id", "order_id").distinct().count()
    assert p.insured_rows == w.filter(F.col("insurance_coverage_id").isNotNull()).count()
    assert p.negative_age_rows == w.filter(F.col("order_age") < 0).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_cartesian_nested_loop_or_python(spark, data_root):
    folder = _folder(data_root)
    for job in (worklist.unscheduled_referrals, worklist.unscheduled_referral_worklist,
                worklist.unscheduled_referral_pairs, worklist.worklist_profile,
                worklist.sorted_worklist_keys):
        plan = _plan(job(spark, folder))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (job.__name__, bad)


def test_filters_reach_the_parquet_scan(spark, data_root):
    from carepath.jobs import datasets

    plan = _plan(datasets.referral_info(spark, _folder(data_root)))
    assert "PushedFilters: [IsNotNull(entry_date), GreaterThanOrEqual(entry_date,2024-06-30T00:00)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "referral_cvg" in line]
    assert scan and "ReadSchema: struct<referral_id:bigint,line:int,cvg_id:bigint>" in scan[0]


def test_narrowed_and_unnarrowed_stages_give_the_same_worklist(spark, data_root):
    from carepath.plans.worklist import build_stages, unscheduled_referral_worklist

    for subset in ("sf0.001", "odd"):
        src = Sources.from_folder(spark, _folder(data_root, subset))
        cfg = WorklistConfig()
        narrowed = unscheduled_referral_worklist(src, cfg, build_stages(src, cfg, narrow=True))
        whole = unscheduled_referral_worklist(src, cfg, build_stages(src, cfg, narrow=False))
        assert rows_of(narrowed) == rows_of(whole)


def test_in_scope_orders_is_the_intersection_of_the_single_filters(spark, data_root):
    from carepath.jobs import filters
    from carepath.plans.orders import filtered_orders

    folder = _folder(data_root, "odd")
    ids = lambda df: {r.order_proc_id for r in df.select("order_proc_id").collect()}
    together = ids(filters.in_scope_orders(spark, folder))
    single = (ids(filters.orders_type_allowed(spark, folder)) & ids(filters.orders_class_allowed(spark, folder))
              & ids(filters.orders_category_allowed(spark, folder)) & ids(filters.unexpired_orders(spark, folder)))
    assert together == single
    src = Sources.from_folder(spark, folder)
    no_lists = WorklistConfig(excluded_order_types=(), excluded_order_classes=(), excluded_proc_categories=())
    assert ids(filtered_orders(src, no_lists)) == ids(filters.unexpired_orders(spark, folder))


def test_encounters_are_read_once_and_diagnoses_meet_the_worklist_rows(spark, data_root):
    for job in (worklist.unscheduled_referral_worklist, worklist.unscheduled_referrals):
        plan = _plan(job(spark, _folder(data_root)))
        assert plan.count("/pat_enc.parquet]") == 1, job.__name__
        assert plan.count("/pat_enc_dx.parquet]") == 1, job.__name__
