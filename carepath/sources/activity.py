"""The large activity tables, stored once by the keys they are joined on.

Joins of two stored tables on their common key then need no shuffle of either, so daily
jobs do not rearrange a year of orders and encounters each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.sources.tables import Sources

# The key that each activity table is stored by.
JOIN_KEYS = {
    "referral": "referral_id", "referral_order_id": "referral_id", "referral_cvg": "referral_id", "f_sched_appt": "referral_id",
    "order_proc": "pat_enc_csn_id", "pat_enc": "pat_enc_csn_id", "pat_enc_dx": "pat_enc_csn_id", "coverage_mem_list": "coverage_id",
}


def load_activity_tables(src: Sources, database: str, buckets: int | None = None) -> None:
    """Stores each activity table of ``src`` in ``database``, in buckets by its join key,
    replacing an earlier copy.

    Rows, column names and types stay the same.  ``buckets`` defaults to the session's
    shuffle partitions; aim at some hundred megabytes of the largest table in each.
    Rows meet their bucket in a rebalancing shuffle, which adaptive execution splits
    where a key (or NULL) holds very many rows, so no task writes such a key alone.

    Replacing a copy needs a catalog that outlives the session, such as a Hive metastore;
    without one, Spark refuses to write over files of a table it does not know.
    """
    spark = src.spark
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table, key in JOIN_KEYS.items():
        rows = src.table(table).hint("rebalance", buckets, key)
        rows.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).format("parquet").saveAsTable(f"`{database}`.`{table}`")


def with_activity_tables(src: Sources, database: str) -> Sources:
    """``src`` with its activity tables read from the stored copies in ``database``."""
    return src.with_tables({table: src.spark.table(f"`{database}`.`{table}`") for table in JOIN_KEYS})


def key_spread(spark: SparkSession, database: str) -> DataFrame:
    """How evenly each stored table's rows are spread over its join key."""
    report = None
    for table, key in JOIN_KEYS.items():
        counts = spark.table(f"`{database}`.`{table}`").groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        known = F.when(F.col("key").isNotNull(), F.col("n"))
        row = counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
            F.count(known).alias("distinct_keys"), F.coalesce(F.max(known), F.lit(0)).alias("largest_key_rows"),
        ).select(F.lit(table).alias("table_name"), F.lit(key).alias("join_key"), "*")
        report = row if report is None else report.unionByName(row)
    return report
