"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

import ctypes
import gc
import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a local session without one gets its own."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def written(frame: DataFrame) -> DataFrame:
    """The frame, written as Parquet to the shared folder and read again.

    This cuts the lineage, and later plans know the table's size. The files go
    when the session's JVM ends.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/stage-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(frame.schema).parquet(path)


def small_batches(frame: DataFrame) -> DataFrame:
    """The frame itself; from now on its texts reach Python a few megabytes at a time.

    Some texts are very long, so Spark's usual batches could fill a worker's memory.
    A limit that the session has set itself stays.
    """
    conf = frame.sparkSession.conf
    if "spark.sql.execution.arrow.maxBytesPerBatch" not in conf.getAll:
        conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return frame


def release_memory() -> None:
    """Give back what this worker process has freed; Spark reuses workers, and earlier stages may have needed much."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)
