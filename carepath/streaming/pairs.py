"""Worklist pairs maintained by Structured Streaming.

Appointments are an append-only stream of Parquet files (in any order,
copies included); the referral and order tables are static.  A pair
leaves the worklist once its referral has appointments and every one of
them is dated, and comes back when an undated appointment arrives.  So
the only state is, per referral, "has it any undated appointment?":

* a streaming aggregation keeps ``max(contact_date IS NULL)`` per
  referral in Spark's state store; the checkpoint folder records source
  offsets and state, so a restarted query resumes where it stopped
  without losing or double counting files;
* after every micro-batch, ``foreachBatch`` receives the referrals with new
  appointments.  Pairs are published in parts by referral; only parts in which a
  referral leaves or returns are written again, as a new version, so the cost follows
  the changes and readers never see half of one.  A replayed batch publishes the same result;
* a restart first publishes the pairs that follow from the saved state, so a
  new run date or changed referrals show even when no appointment arrives.  The very
  first start does so only when no appointment file waits, so that it never shows
  referrals whose appointments are still to be read.
"""

from __future__ import annotations

import dataclasses

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepath.config import WorklistConfig
from carepath.plans.worklist import referral_order_rows
from carepath.schemas import schema_of
from carepath.sources.tables import Sources
from carepath.sources.versions import VersionedTable


def appointment_stream(
    spark: SparkSession, path: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema_of("f_sched_appt"))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def referral_schedule_state(appointments: DataFrame) -> DataFrame:
    """Per referral: does it have at least one undated appointment?"""
    return appointments.groupBy("referral_id").agg(
        F.max(F.col("contact_date").isNull()).alias("any_undated")
    )


def fully_scheduled(state: DataFrame) -> DataFrame:
    """Referrals whose appointments are all dated."""
    return state.filter(~F.col("any_undated")).select("referral_id")


def current_pairs(base_pairs: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Pairs whose referral is not fully scheduled: it has no appointment or
    an undated one."""
    keys = scheduled.select(F.col("referral_id").alias("__rid"))
    return base_pairs.join(keys, base_pairs["referral_id"] == keys["__rid"], "left_anti")


class PublishedPairs:
    """The current pair set as a version in ``parts`` parts, by referral."""

    VERSION = "pairs"

    def __init__(self, table: VersionedTable, base_pairs: DataFrame, parts: int):
        self.table, self.base_pairs = table, base_pairs
        self.part = F.pmod(F.xxhash64("referral_id"), F.lit(parts)).cast("int").alias("part")

    def _publish(self, pairs: DataFrame, only: set[int] | None = None) -> None:
        # Readers that opened one of the last few pair sets can finish.
        self.table.publish(pairs.select(*self.base_pairs.columns, self.part), self.VERSION, keep_replaced=3, part="part", only=only)

    def _parts_of(self, referrals: DataFrame) -> set[int]:
        return {row.part for row in referrals.select(self.part).distinct().collect()}

    def replace(self, state: DataFrame) -> None:
        """Publishes all pairs, given the state of every referral with appointments."""
        self._publish(current_pairs(self.base_pairs, fully_scheduled(state)))

    def update(self, state: DataFrame) -> None:
        """Publishes the parts that change, given the new state of some referrals."""
        known = state.join(self.base_pairs, "referral_id", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
        shown = self.table.read(self.VERSION, self._parts_of(known))
        on_list = shown.select("referral_id", F.lit(True).alias("shown")).distinct()
        moved = known.join(on_list, "referral_id", "left").where(
            F.col("any_undated") != F.coalesce("shown", F.lit(False))
        ).select("referral_id", "any_undated").persist(StorageLevel.MEMORY_AND_DISK)
        if changed := self._parts_of(moved):
            staying = self.table.read(self.VERSION, changed).join(moved, "referral_id", "left_anti")
            returning = self.base_pairs.join(moved.where("any_undated"), "referral_id", "left_semi")
            self._publish(staying.unionByName(returning), changed)
        moved.unpersist()
        known.unpersist()


def _any_file(spark: SparkSession, pattern: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path))


def saved_schedule_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What ``referral_schedule_state`` had reached when the stream last stopped;
    no rows before its first batch."""
    if not _any_file(spark, f"{checkpoint.rstrip('/')}/commits/[0-9]*"):
        return spark.createDataFrame([], "referral_id bigint, any_undated boolean")
    saved = spark.read.format("statestore").load(checkpoint)
    return saved.select("key.*", "value.*").toDF("referral_id", "any_undated")


@dataclasses.dataclass
class PairStream:
    query: StreamingQuery
    table: VersionedTable
    base_pairs: DataFrame

    def wait(self) -> None:
        """Blocks until the query ends (an available-now run ends by itself)."""
        try:
            self.query.awaitTermination()
        finally:
            self.base_pairs.unpersist()

    def stop(self) -> None:
        self.query.stop()
        self.base_pairs.unpersist()


def start_pair_stream(
    spark: SparkSession,
    folder: str,
    appointments_path: str,
    table: str,
    checkpoint: str,
    cfg: WorklistConfig | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    parts: int = 64,
) -> PairStream:
    """Starts the stream; the folder ``table`` receives the current pair set after each batch.
    Readers use ``VersionedTable(spark, table).read()``.  ``parts`` is the number of parts
    that a batch can rewrite on their own; each restart may choose another."""
    cfg = cfg or WorklistConfig.from_session(spark)
    src = Sources.from_folder(spark, folder)
    base = referral_order_rows(src, cfg).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    # The state store keeps one flag per referral; each batch hands on only
    # the referrals with new appointments.
    state = referral_schedule_state(appointment_stream(spark, appointments_path, file_glob, max_files_per_trigger))
    published = PublishedPairs(VersionedTable(spark, table), base, parts)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        # The first batch's referrals are all that have appointments so far.
        (published.update if epoch_id else published.replace)(batch)

    restarted = _any_file(spark, f"{checkpoint.rstrip('/')}/commits/[0-9]*")
    if restarted or not _any_file(spark, f"{appointments_path.rstrip('/')}/{file_glob or '[!._]*'}"):
        published.replace(saved_schedule_state(spark, checkpoint))
    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return PairStream(writer.start(), published.table, base)
