"""Versioned publishing, activity tables stored by key, and checks of every source file."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carepath.jobs import stored
from carepath.jobs.inputs import job_inputs
from carepath.jobs.worklist import unscheduled_referral_worklist
from carepath.plans.runs import sources_on
from carepath.plans.worklist import unscheduled_referral_pairs
from carepath.plans.worklist import unscheduled_referral_worklist as worklist_rows
from carepath.schemas import CORE_TABLES
from carepath.sources.activity import JOIN_KEYS, load_activity_tables, with_activity_tables
from carepath.sources.validate import require_valid_sources, validate_sources
from carepath.sources.versions import VersionedTable
from tests.helpers import assert_same_rows, duck_for, rows_of


def test_readers_see_whole_versions_only(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/published")
    with pytest.raises(LookupError):
        table.read()
    table.publish(spark.range(5), "a")
    seen = []

    def peek(x):
        if x == 3:
            raise RuntimeError("the write stops half way")
        return x

    broken = spark.range(6).select(F.udf(peek, "long")("id").alias("id"))
    with pytest.raises(Exception, match="half way"):
        table.publish(broken, "b")
    assert table.read().count() == 5 and table.versions() == ["a"] and table.current == "a"
    opened = table.read()
    table.publish(spark.range(7), "b")
    table.publish(spark.range(9), "a")
    seen = [opened.count(), table.read().count(), table.read("b").count()]
    assert seen == [5, 9, 7] and table.current == "a" and VersionedTable(spark, f"{scratch}/published").versions() == ["a", "b"]


def test_replaced_versions_of_the_same_writer_are_deleted(spark, scratch):
    import os

    table = VersionedTable(spark, f"{scratch}/published")
    for n in range(5):
        table.publish(spark.range(n), "pairs", keep_replaced=1)
        assert table.read().count() == n
    assert sum(name.startswith("data-") for name in os.listdir(f"{scratch}/published")) == 2


def test_each_published_extract_holds_the_pairs_of_its_date(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    report = stored.worklist_publication(spark, folder, f"{scratch}/extracts").collect()
    assert [(r.run_date, r.is_current) for r in report] == [(dt.date(2025, 5, 31), False), (dt.date(2025, 6, 30), True)]
    src, cfg = job_inputs(spark, folder)
    table = VersionedTable(spark, f"{scratch}/extracts")
    for row in report:
        want = unscheduled_referral_pairs(sources_on(src, row.run_date), cfg.replace(as_of=row.run_date)).select("referral_id", "order_id")
        version = table.read(row.run_date.isoformat())
        assert len(version.columns) == 105 and rows_of(version.select("referral_id", "order_id").distinct()) == rows_of(want)
        assert row.pairs == want.count()


def test_stored_activity_tables_join_without_a_shuffle(spark, data_root):
    folder = f"{data_root}/odd"
    src, cfg = job_inputs(spark, folder)
    load_activity_tables(src, "activity_test", buckets=4)
    load_activity_tables(src, "activity_test", buckets=4)
    kept = with_activity_tables(src, "activity_test")
    for table in JOIN_KEYS:
        assert kept.table(table).schema == src.table(table).schema and rows_of(kept.table(table)) == rows_of(src.table(table))
    assert rows_of(worklist_rows(kept, cfg)) == rows_of(unscheduled_referral_worklist(spark, folder))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for tables in (("order_proc", "pat_enc", "pat_enc_dx"), ("referral", "referral_order_id", "f_sched_appt")):
            first, *others = (kept.table(t).select(JOIN_KEYS[t]) for t in tables)
            for other in others:
                first = first.join(other, JOIN_KEYS[tables[0]])
            plan = first._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("subset", ["sf0.001", "odd"])
def test_key_spread_matches_sql(spark, data_root, subset):
    folder = f"{data_root}/{subset}"
    assert_same_rows(stored.activity_table_load(spark, folder, "spread_test"), duck_for(folder), stored.ACTIVITY_TABLE_LOAD_SQL)


def test_one_differing_file_among_many_is_found(spark, data_root, scratch):
    folder = f"{scratch}/sources"
    for name in CORE_TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    require_valid_sources(spark, folder)
    coverages = spark.read.parquet(f"{folder}/referral_cvg.parquet")
    coverages.drop("cvg_id").withColumn("note", F.lit("x")).coalesce(1).write.mode("append").parquet(f"{folder}/referral_cvg.parquet")
    found = {r.table_name: r for r in validate_sources(spark, folder).collect()}
    bad = found["referral_cvg"]
    assert (bad.missing, bad.mismatched, bad.extra, bad.ok) == (["cvg_id"], [], ["note"], False)
    assert bad.rows == 2 * spark.read.parquet(f"{data_root}/sf0.001/referral_cvg.parquet").count()
    assert all(r.ok for r in found.values() if r is not bad)
    with pytest.raises(ValueError, match="referral_cvg"):
        require_valid_sources(spark, folder)


def test_separate_site_tables_are_merged(spark):
    from carepath.sources.site_tables import merge_site_tables

    # made-up rows of a site's separate tables, some keys under the site's own names
    site = {
        "patient": spark.createDataFrame([("Z1", "Ann"), ("Z2", "Bo")], "pat_id string, pat_first_name string"),
        "patient_4": spark.createDataFrame([("Z2", 1)], "pat_id string, pat_living_stat_c int"),
        "zc_sex": spark.createDataFrame([(1, "Female")], "code int, name string"),
        "zc_state": spark.createDataFrame([(1, "Ohio")], "code int, name string"),
        "clarity_dep": spark.createDataFrame([(7, "Cardiology")], "department_id bigint, department_name string"),
        "zc_pat_race": spark.createDataFrame([(3, "Other")], "id bigint, name string"),
    }
    merged = merge_site_tables(site)
    assert rows_of(merged["patient"].select("pat_id", "pat_living_stat_c", "send_sms_yn")) == {("Z1", None, None): 1, ("Z2", 1, None): 1}
    assert rows_of(merged["zc_codes"]) == {("zc_sex", 1, "Female"): 1, ("zc_state", 1, "Ohio"): 1}
    assert rows_of(merged["master_details"].select("source", "id", "department_name", "name")) == {
        ("clarity_dep", 7, "Cardiology", None): 1, ("zc_pat_race", 3, None, "Other"): 1}
