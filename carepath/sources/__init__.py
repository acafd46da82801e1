"""Reading, validating, staging and writing the worklist's tables."""

from carepath.sources.tables import Sources, read_table
from carepath.sources.validate import validate_sources
from carepath.sources.staging import StagedResults, checkpoint_root
from carepath.sources.sinks import write_extract

__all__ = [
    "Sources",
    "StagedResults",
    "checkpoint_root",
    "read_table",
    "validate_sources",
    "write_extract",
]
