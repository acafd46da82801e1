"""The streaming form of the worklist pairs as a job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carepath.config import WorklistConfig
from carepath.sources.staging import checkpoint_root
from carepath.sources.tables import table_path
from carepath.streaming.pairs import start_pair_stream


def unscheduled_referral_pairs_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Processes the appointment files of ``folder`` as a stream (available
    now) and returns the published pair set, which equals the batch pairs.

    The checkpoint and the published table live in a new run folder under
    the session's reliable checkpoint folder.
    """
    run = f"{checkpoint_root(spark).rstrip('/')}/pair-stream-{uuid.uuid4().hex}"
    # A table is one file or a folder of files; a file stream reads folders only.
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, "f_sched_appt"))
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    one_file = files.getFileStatus(table).isFile()
    stream = start_pair_stream(
        spark,
        folder,
        appointments_path=folder if one_file else table_path(folder, "f_sched_appt"),
        table=f"{run}/pairs",
        checkpoint=f"{run}/checkpoint",
        cfg=WorklistConfig.from_session(spark),
        file_glob=table.getName() if one_file else None,
    )
    stream.wait()
    return stream.table.read()

