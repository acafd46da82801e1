"""Reading, validating, staging and writing tables."""

import collections

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carepath.jobs.worklist import run_worklist, source_schema_validation
from carepath.schemas import CORE_TABLES
from carepath.sources.staging import StagedResults
from carepath.sources.tables import Sources
from carepath.sources.validate import require_valid_sources, validate_sources


def test_given_tables_all_validate(spark, data_root):
    rows = {r.table_name: r for r in source_schema_validation(spark, f"{data_root}/sf0.001").collect()}
    assert set(rows) == {*CORE_TABLES, "master_details", "person_details", "coverage_details", "order_details"}
    assert all(r.ok and not r.missing and not r.mismatched for r in rows.values())
    assert rows["zc_codes"].rows > 0


def test_validation_reports_missing_mismatched_and_extra(spark, scratch):
    # A made-up referral file: one column dropped, one with another type, one extra.
    table = pa.table({
        "REFERRAL_ID": pa.array([1, 2], pa.int64()),
        "entry_date": pa.array(["2025-01-01", "2025-01-02"]),
        "pat_id": pa.array(["Z1", "Z2"]),
        "note": pa.array(["x", "y"]),
    })
    pq.write_table(table, f"{scratch}/referral.parquet")
    row = validate_sources(spark, scratch, ["referral"]).collect()[0]
    assert row.rows == 2 and not row.ok
    assert row.mismatched == ["entry_date"]
    assert "close_date" in row.missing and "referral_id" not in row.missing
    assert row.extra == ["note"]
    with pytest.raises(ValueError):
        require_valid_sources(spark, scratch)


def test_optional_tables_read_as_empty(spark, data_root):
    given = Sources.from_folder(spark, f"{data_root}/sf0.001")
    src = Sources.from_tables(spark, {"referral": given.table("referral")})
    assert src.table("clarity_edg").count() == 0
    assert not src.has("clarity_edg") and src.has("referral")


def test_merged_tables_read_as_their_own(spark, data_root):
    folder = f"{data_root}/sf0.001"
    src = Sources.from_folder(spark, folder)
    merged = spark.read.parquet(f"{folder}/master_details.parquet").where("source = 'clarity_dep'")
    got = src.table("clarity_dep").select("department_id", "department_name").collect()
    assert got and set(got) == set(merged.select("id", "department_name").collect())


def test_staged_results_release(spark):
    df = spark.range(10)
    with StagedResults(spark, "persist") as staged:
        kept = staged.stage("numbers", df)
        assert kept.count() == 10 and kept.storageLevel.useMemory
    assert not kept.storageLevel.useMemory
    with StagedResults(spark, "checkpoint") as staged:
        assert staged.stage("numbers", df).count() == 10
    # The test session names a checkpoint folder, so "auto" checkpoints.
    assert StagedResults(spark).mode == "checkpoint"


def test_full_run_writes_sorted_extract_and_reruns_identically(spark, data_root, scratch):
    out = f"{scratch}/extract"
    run_worklist(spark, f"{data_root}/sf0.001", out)
    first = spark.read.parquet(out)
    assert len(first.columns) == 105
    rows = first.collect()
    keys = [(r.account_number is not None, r.account_number or 0,
             r.patient_id is not None, (r.patient_id or "").encode()) for r in rows]
    assert keys == sorted(keys)
    before = collections.Counter(tuple(r) for r in rows)
    run_worklist(spark, f"{data_root}/sf0.001", out)
    again = spark.read.parquet(out).collect()
    assert collections.Counter(tuple(r) for r in again) == before
    assert not [rdd for rdd in spark.sparkContext._jsc.getPersistentRDDs().values()]


def test_full_run_can_write_the_lean_worklist(spark, data_root, scratch):
    from carepath.config import WorklistConfig
    from carepath.jobs.worklist import unscheduled_referral_worklist

    out = f"{scratch}/worklist"
    run_worklist(spark, f"{data_root}/odd", out, WorklistConfig.from_session(spark), columns="worklist", stage_mode="persist")
    written = spark.read.parquet(out)
    lazy = unscheduled_referral_worklist(spark, f"{data_root}/odd")
    assert written.columns == lazy.columns
    assert collections.Counter(map(tuple, written.collect())) == collections.Counter(map(tuple, lazy.collect()))


def test_catalog_views_give_the_same_worklist_as_files(spark, data_root):
    from carepath.config import WorklistConfig
    from carepath.plans.worklist import unscheduled_referral_pairs

    folder = f"{data_root}/sf0.001"
    files = Sources.from_folder(spark, folder)
    for name in CORE_TABLES:
        spark.read.parquet(f"{folder}/{name}.parquet").createOrReplaceTempView(name)
    views = Sources.from_catalog(spark)
    assert not views.has("clarity_edg") and views.has("referral")
    cfg = WorklistConfig()
    got = collections.Counter(map(tuple, unscheduled_referral_pairs(views, cfg).collect()))
    want = collections.Counter(map(tuple, unscheduled_referral_pairs(files, cfg).collect()))
    assert got == want and got
    for name in CORE_TABLES:
        spark.catalog.dropTempView(name)


def test_jdbc_tables_give_the_same_worklist_as_files(spark, data_root, scratch):
    # Derby runs embedded in the Spark JVM: no server, no port.
    from carepath.config import WorklistConfig
    from carepath.plans.worklist import unscheduled_referral_pairs

    folder = f"{data_root}/sf0.001"
    url = f"jdbc:derby:{scratch}/reporting;create=true"
    driver = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for name in CORE_TABLES:
        spark.read.parquet(f"{folder}/{name}.parquet").write.jdbc(url, name, mode="overwrite", properties=driver)
    # Spark stores text in Derby as CLOB, which Derby cannot compare in a
    # pushed-down filter, so this database filters in Spark instead.
    src = Sources.from_jdbc(
        spark, url, {**driver, "pushDownPredicate": "false"},
        partition_columns={"order_proc": "order_proc_id", "referral": "referral_id"},
        num_partitions=4,
    )
    assert src.table("order_proc").rdd.getNumPartitions() == 4
    assert not src.has("clarity_edg")
    cfg = WorklistConfig()
    got = collections.Counter(map(tuple, unscheduled_referral_pairs(src, cfg).collect()))
    want = collections.Counter(map(tuple, unscheduled_referral_pairs(Sources.from_folder(spark, folder), cfg).collect()))
    assert got == want and got


def test_present_optional_tables_are_validated_too(spark, data_root, scratch):
    from carepath.sources.validate import present_tables

    folder = f"{scratch}/sources"
    for name in CORE_TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    assert present_tables(spark, folder) == list(CORE_TABLES)
    # A made-up diagnosis master whose dx_id has the wrong type.
    spark.createDataFrame([("7", "I10", None, "Dx")], "dx_id string, current_icd10_list string, "
                          "current_icd9_list string, dx_name string").write.parquet(f"{folder}/clarity_edg.parquet")
    assert present_tables(spark, folder)[-1] == "clarity_edg"
    with pytest.raises(ValueError, match="clarity_edg"):
        require_valid_sources(spark, folder)


def test_extract_can_be_delivered_as_csv(spark, data_root, scratch):
    from carepath.sources.sinks import write_extract

    df = spark.createDataFrame(
        [("Z2", 5), (None, None), ("Z1", None), ("Z0", 5), ("Z9", 1)], "patient_id string, account_number long"
    )
    write_extract(df, f"{scratch}/csv", fmt="csv")
    back = spark.read.option("header", True).csv(f"{scratch}/csv").collect()
    assert [(r.account_number, r.patient_id) for r in back] == [
        (None, None), (None, "Z1"), ("1", "Z9"), ("5", "Z0"), ("5", "Z2"),
    ]
