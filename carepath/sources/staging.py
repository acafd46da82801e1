"""Staged intermediate results.

The worklist builds six datasets that later steps read several times.
``StagedResults`` materialises each once and releases them all when the
run ends:

* ``persist`` keeps them in executor memory, spilling to disk.  If an
  executor is lost Spark recomputes the missing blocks from lineage.
* ``checkpoint`` writes them as Parquet to the cluster's reliable folder
  (``spark.checkpoint.dir``), which cuts lineage so a lost executor costs
  only a re-read.  Those files are deleted on release and on replacement.
* ``auto`` checkpoints when the session names a checkpoint folder and
  persists otherwise.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable folder named by ``spark.checkpoint.dir``.

    A local session without one gets a fresh temporary folder; a cluster
    session without one is an error, since a machine-local folder would
    not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared, reliable folder")
    folder = tempfile.mkdtemp(prefix="carepath-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _write(df: DataFrame) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/carepath-stage-{uuid.uuid4().hex}"
    files, target = _file_system(spark, path)
    files.deleteOnExit(target)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def write_stage(df: DataFrame) -> DataFrame:
    """``df`` written to the reliable folder and read again; the files go when
    the session's JVM ends."""
    return _write(df)[0]


class StagedResults:
    """Named staged datasets of one run; use as a context manager."""

    MODES = ("auto", "persist", "checkpoint", "none")

    def __init__(self, spark: SparkSession, mode: str = "auto"):
        if mode not in self.MODES:
            raise ValueError(f"mode must be one of {self.MODES}")
        if mode == "auto":
            named = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            mode = "checkpoint" if named else "persist"
        self.spark = spark
        self.mode = mode
        self._staged: dict[str, DataFrame] = {}
        self._paths: dict[str, str] = {}

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        old, old_path = self._staged.pop(name, None), self._paths.pop(name, None)
        if self.mode == "persist":
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
        elif self.mode == "checkpoint":
            df, self._paths[name] = _write(df)
        if old is not None:
            self._drop(old, old_path)
        self._staged[name] = df
        return df

    def __getitem__(self, name: str) -> DataFrame:
        return self._staged[name]

    def names(self) -> list[str]:
        return list(self._staged)

    def release(self) -> None:
        for name, df in self._staged.items():
            self._drop(df, self._paths.get(name))
        self._staged.clear()
        self._paths.clear()

    def _drop(self, df: DataFrame, path: str | None) -> None:
        if self.mode == "persist":
            df.unpersist()
        if path:
            files, target = _file_system(self.spark, path)
            files.delete(target, True)

    def __enter__(self) -> "StagedResults":
        return self

    def __exit__(self, *exc) -> None:
        self.release()
