"""The command line runs the same jobs as the library."""

import collections
import json

from carepath.__main__ import main
from carepath.config import AS_OF_CONF_KEY, WorklistConfig
from carepath.jobs.worklist import unscheduled_referral_worklist
from carepath.plans import worklist as plans
from carepath.schemas import CORE_TABLES
from carepath.sources.tables import Sources
from tests.helpers import rows_of


def test_validate_and_run(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    try:
        assert main(["validate", "--sources", folder, "--as-of", "2025-06-30"]) == 0
        out = f"{scratch}/worklist"
        args = ["run", "--sources", folder, "--output", out, "--as-of", "2025-06-30", "--columns", "worklist"]
        assert main(args) == 0
        written = collections.Counter(map(tuple, spark.read.parquet(out).collect()))
        assert written == collections.Counter(map(tuple, unscheduled_referral_worklist(spark, folder).collect()))
        # A different run date changes the result through the session setting.
        assert main(args[:-4] + ["--as-of", "2027-01-01"] + args[-2:]) == 0
        assert spark.read.parquet(out).count() == 0
    finally:
        spark.conf.unset(AS_OF_CONF_KEY)


def test_settings_file_changes_an_exclusion_list(spark, data_root, scratch):
    folder, out, settings = f"{data_root}/sf0.001", f"{scratch}/worklist", f"{scratch}/settings.json"
    with open(settings, "w") as f:
        json.dump({"excluded_order_types": [], "excluded_sched_statuses": ["Open"]}, f)
    try:
        assert main(["run", "--sources", folder, "--output", out, "--as-of", "2025-06-30",
                     "--columns", "worklist", "--settings", settings]) == 0
        cfg = WorklistConfig(excluded_order_types=(), excluded_sched_statuses=("Open",))
        src = Sources.from_folder(spark, folder)
        want = collections.Counter(map(tuple, plans.unscheduled_referral_worklist(src, cfg).collect()))
        assert want and collections.Counter(map(tuple, spark.read.parquet(out).collect())) == want
        assert want != collections.Counter(map(tuple, unscheduled_referral_worklist(spark, folder).collect()))
    finally:
        spark.conf.unset(AS_OF_CONF_KEY)


def test_report_writes_a_named_job(spark, data_root, scratch):
    from carepath.jobs import named_jobs
    from carepath.jobs.worklist import worklist_age_bands

    assert len(named_jobs()) >= 48
    folder = f"{data_root}/sf0.001"
    out = f"{scratch}/bands"
    try:
        assert main(["report", "worklist_age_bands", "--sources", folder, "--output", out, "--as-of", "2025-06-30"]) == 0
        written = collections.Counter(map(tuple, spark.read.parquet(out).collect()))
        assert written == collections.Counter(map(tuple, worklist_age_bands(spark, folder).collect()))
    finally:
        spark.conf.unset(AS_OF_CONF_KEY)


def test_report_takes_settings_and_catalog_tables(spark, data_root, scratch):
    folder, out, settings = f"{data_root}/sf0.001", f"{scratch}/pairs", f"{scratch}/settings.json"
    with open(settings, "w") as f:
        json.dump({"excluded_order_types": []}, f)
    src = Sources.from_folder(spark, folder)
    spark.sql("create database if not exists report_sources")
    for table in CORE_TABLES:
        src.table(table).write.mode("overwrite").saveAsTable(f"report_sources.{table}")
    try:
        assert main(["report", "unscheduled_referral_pairs", "--sources", "catalog:report_sources", "--output", out,
                     "--as-of", "2025-06-30", "--settings", settings]) == 0
        want = rows_of(plans.unscheduled_referral_pairs(src, WorklistConfig(excluded_order_types=())))
        assert rows_of(spark.read.parquet(out)) == want
        assert want != rows_of(plans.unscheduled_referral_pairs(src, WorklistConfig.from_session(spark)))
    finally:
        spark.conf.unset(AS_OF_CONF_KEY)
