"""The streaming pair set: out-of-order files, leaving and returning pairs,
and restart from the checkpoint."""

import datetime as dt
import random
from unittest import mock

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carepath.config import WorklistConfig
from carepath.jobs.stream import unscheduled_referral_pairs_stream
from carepath.plans.worklist import unscheduled_referral_pairs
from carepath.sources.tables import Sources
from carepath.sources.versions import VersionedTable
from carepath.streaming.pairs import PublishedPairs, start_pair_stream
from tests.helpers import rows_of


def _batch_pairs(spark, folder, appts):
    src = Sources.from_tables(spark, {**{n: Sources.from_folder(spark, folder).table(n) for n in (
        "referral", "referral_order_id", "patient", "zc_codes", "referral_cvg", "order_proc",
        "clarity_eap", "pat_enc")}, "f_sched_appt": appts})
    return rows_of(unscheduled_referral_pairs(src, WorklistConfig()))


def test_stream_matches_batch_and_survives_restart(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    table = pq.read_table(f"{folder}/f_sched_appt.parquet")
    # Split the appointments into shuffled files, one with a repeated slice.
    order = list(range(table.num_rows))
    random.Random(3).shuffle(order)
    parts = [order[i::4] for i in range(4)]
    parts.append(parts[0][:10])
    incoming = f"{scratch}/incoming"
    import os

    os.makedirs(incoming)
    pairs_table, checkpoint = f"{scratch}/pairs", f"{scratch}/checkpoint"
    for i, idx in enumerate(parts[:2]):
        pq.write_table(table.take(idx), f"{incoming}/part-{i}.parquet")
    stream = start_pair_stream(spark, folder, incoming, pairs_table, checkpoint, max_files_per_trigger=1)
    stream.wait()
    seen = spark.read.parquet(incoming)
    assert rows_of(VersionedTable(spark, pairs_table).read()) == _batch_pairs(spark, folder, seen)

    for i, idx in enumerate(parts[2:], start=2):
        pq.write_table(table.take(idx), f"{incoming}/part-{i}.parquet")
    stream = start_pair_stream(spark, folder, incoming, pairs_table, checkpoint, max_files_per_trigger=2)
    stream.wait()
    full = spark.read.parquet(f"{folder}/f_sched_appt.parquet")
    assert rows_of(VersionedTable(spark, pairs_table).read()) == _batch_pairs(spark, folder, full)


def test_job_reads_appointments_kept_in_a_folder_of_files(spark, data_root, scratch):
    import os

    folder = f"{data_root}/sf0.001"
    for name in os.listdir(folder):
        if name != "f_sched_appt.parquet":
            os.symlink(f"{folder}/{name}", f"{scratch}/{name}")
    appts = spark.read.parquet(f"{folder}/f_sched_appt.parquet")
    appts.repartition(3).write.parquet(f"{scratch}/f_sched_appt.parquet")
    assert rows_of(unscheduled_referral_pairs_stream(spark, scratch)) == _batch_pairs(spark, folder, appts)


def test_pair_leaves_and_returns(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    pairs = unscheduled_referral_pairs(Sources.from_folder(spark, folder), WorklistConfig())
    target = pairs.select("referral_id").first().referral_id
    schema = "pat_enc_csn_id long, referral_id long, pat_id string, contact_date timestamp_ntz, " \
             "appt_status_c int, department_id long, prov_id string, appt_made_dttm timestamp_ntz, appt_length int"
    incoming = f"{scratch}/incoming"
    # Made-up appointments for one referral: first a dated one, then an undated one.
    dated = spark.createDataFrame([(900001, target, "Z0", dt.datetime(2025, 7, 1), 1, None, None, None, 30)], schema)
    undated = spark.createDataFrame([(900002, target, "Z0", None, 1, None, None, None, 30)], schema)
    base_appts = spark.read.parquet(f"{folder}/f_sched_appt.parquet").filter(F.col("referral_id") != target)
    base_appts.write.parquet(f"{incoming}/a")
    dated.write.parquet(f"{incoming}/b")
    pairs_table, checkpoint = f"{scratch}/pairs", f"{scratch}/checkpoint"
    start_pair_stream(spark, folder, f"{incoming}/*", pairs_table, checkpoint).wait()
    current = VersionedTable(spark, pairs_table).read()
    assert current.filter(F.col("referral_id") == target).count() == 0
    undated.write.parquet(f"{incoming}/c")
    start_pair_stream(spark, folder, f"{incoming}/*", pairs_table, checkpoint).wait()
    current = VersionedTable(spark, pairs_table).read()
    assert current.filter(F.col("referral_id") == target).count() > 0


def test_start_publishes_without_new_appointments(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    appts = spark.read.parquet(f"{folder}/f_sched_appt.parquet")
    incoming, pairs_table, checkpoint = f"{scratch}/incoming", f"{scratch}/pairs", f"{scratch}/checkpoint"
    appts.limit(0).write.parquet(incoming)
    start_pair_stream(spark, folder, incoming, pairs_table, checkpoint).wait()
    assert rows_of(VersionedTable(spark, pairs_table).read()) == _batch_pairs(spark, folder, appts.limit(0))

    appts.write.mode("append").parquet(incoming)
    start_pair_stream(spark, folder, incoming, pairs_table, checkpoint).wait()
    later = WorklistConfig(as_of=dt.date(2025, 9, 30))
    start_pair_stream(spark, folder, incoming, pairs_table, checkpoint, later).wait()
    want = rows_of(unscheduled_referral_pairs(Sources.from_folder(spark, folder), later))
    assert want and rows_of(VersionedTable(spark, pairs_table).read()) == want


def test_first_start_shows_no_pairs_of_appointments_still_to_be_read(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    shown = []
    publish = VersionedTable.publish

    def watched(self, rows, *args, **kwargs):
        publish(self, rows, *args, **kwargs)
        shown.append(rows_of(self.read()))

    with mock.patch.object(VersionedTable, "publish", watched):
        start_pair_stream(spark, folder, folder, f"{scratch}/pairs", f"{scratch}/checkpoint", file_glob="f_sched_appt.parquet").wait()
    assert shown and all(rows == _batch_pairs(spark, folder, spark.read.parquet(f"{folder}/f_sched_appt.parquet")) for rows in shown)


def test_a_batch_rewrites_only_the_parts_it_changes(spark, data_root, scratch):
    import json

    folder, incoming, table = f"{data_root}/sf0.001", f"{scratch}/incoming", f"{scratch}/pairs"
    appts = spark.read.parquet(f"{folder}/f_sched_appt.parquet")
    appts.write.parquet(incoming)

    def files():
        with open(f"{table}/versions.json") as f:
            return json.load(f)["versions"]["pairs"]["parts"]

    steps = []
    update = PublishedPairs.update

    def watched(self, state):
        before = files()
        update(self, state)
        steps.append((before, files()))

    start_pair_stream(spark, folder, incoming, table, f"{scratch}/checkpoint").wait()
    shown = VersionedTable(spark, table).read()
    target = shown.join(appts, "referral_id", "left_anti").first().referral_id
    # A made-up dated appointment takes one referral off the list; its copy then changes nothing.
    row = appts.where("contact_date is not null").limit(1).withColumn("referral_id", F.lit(target).cast("bigint"))
    with mock.patch.object(PublishedPairs, "update", watched):
        for _ in range(2):
            row.write.mode("append").parquet(incoming)
            start_pair_stream(spark, folder, incoming, table, f"{scratch}/checkpoint").wait()
    (before, after), (again, still) = steps
    assert len(before) > 10 and sum(before[p] != after.get(p) for p in before) == 1
    assert again == still
    assert rows_of(VersionedTable(spark, table).read()) == _batch_pairs(spark, folder, spark.read.parquet(incoming))
