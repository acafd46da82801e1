"""Jobs that store tables for others: activity tables by their keys, and the extract by version."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.config import WorklistConfig
from carepath.jobs.inputs import job_inputs
from carepath.plans.extract import unscheduled_referrals
from carepath.plans.runs import sources_on
from carepath.sources.activity import JOIN_KEYS, key_spread, load_activity_tables
from carepath.sources.staging import checkpoint_root
from carepath.sources.tables import Sources
from carepath.sources.versions import VersionedTable


def activity_table_load(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Stores the activity tables by their join keys, so that daily jobs need not rearrange
    them, and reports how evenly the keys are spread.  ``database`` defaults to a new one;
    name the same one each day to replace its tables."""
    database = database or f"worklist_activity_{uuid.uuid4().hex}"
    load_activity_tables(Sources.at(spark, folder), database)
    return key_spread(spark, database)


ACTIVITY_TABLE_LOAD_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{key}' AS join_key, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys, count(k) AS distinct_keys,
       coalesce(max(n) FILTER (WHERE k IS NOT NULL), 0) AS largest_key_rows
FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY 1) {table}_keys""" for table, key in JOIN_KEYS.items())


def publish_extract(src: Sources, cfg: WorklistConfig, table: VersionedTable) -> None:
    """Publishes the full extract of ``cfg.as_of``, on the state a run of that day saw, as
    the version of that date."""
    table.publish(unscheduled_referrals(sources_on(src, cfg.as_of), cfg), cfg.as_of.isoformat())


def published_versions(table: VersionedTable) -> DataFrame:
    """One row per version: its run date, what it holds, and whether readers get it by default."""
    report, current = None, table.current
    for version in table.versions():
        row = table.read(version).agg(
            F.count_distinct("referral_id", "order_id").alias("pairs"), F.count_distinct("referral_id").alias("referrals"),
            F.count_distinct("patient_id").alias("patients"),
        ).select(F.lit(dt.date.fromisoformat(version)).alias("run_date"), "*", F.lit(version == current).alias("is_current"))
        report = row if report is None else report.unionByName(row)
    return report


def worklist_publication(
    spark: SparkSession, folder: str, target: str | None = None, days: Sequence[dt.date] | None = None
) -> DataFrame:
    """Publishes the extract of each of ``days`` to ``target``, so that receivers always read
    one complete worklist and can go back to an earlier one, and lists the versions.

    ``days`` defaults to the end of the month before the run date and the run date;
    ``target`` to a new folder under the session's reliable one.
    """
    src, cfg = job_inputs(spark, folder)
    table = VersionedTable(spark, target or f"{checkpoint_root(spark).rstrip('/')}/worklist-{uuid.uuid4().hex}")
    for day in days or (cfg.as_of.replace(day=1) - dt.timedelta(days=1), cfg.as_of):
        publish_extract(src, cfg.replace(as_of=day), table)
    return published_versions(table)
