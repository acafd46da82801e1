"""What every named job starts from: the source tables of a folder and the
run parameters of the session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from carepath.config import WorklistConfig
from carepath.sources.tables import Sources


def job_inputs(spark: SparkSession, folder: str, **changes) -> tuple[Sources, WorklistConfig]:
    """Sources read from ``folder`` and the session's parameters with ``changes``."""
    return Sources.at(spark, folder), WorklistConfig.from_session(spark, **changes)
