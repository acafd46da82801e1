"""A SparkSession configured for the worklist jobs.

Adaptive execution re-plans joins from the sizes it observes, coalesces
small shuffle partitions and splits skewed ones, which covers the hot
patients and procedures of real extracts.  Streaming state is kept in
RocksDB.  Timestamps are zone-less, and
the session time zone is pinned so that no conversion depends on the
machine the job runs on.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Streaming state (one row per referral with appointments) grows with the
    # data; RocksDB keeps it on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # The 105-column extract is wider than the default codegen limit.
    "spark.sql.codegen.maxFields": "200",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, app_name: str = "carepath", conf: dict | None = None
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
