"""Calendar-day helpers for zone-less (``timestamp_ntz``) columns.

Comparisons against a day are written as comparisons against that day's
midnight, ``ts >= TIMESTAMP_NTZ 'day 00:00:00'``, which is the same test as
``CAST(ts AS DATE) >= day`` but keeps the column bare so Catalyst can push
the bound into the Parquet reader as a row-group filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start(day: dt.date) -> Column:
    """Midnight of ``day`` as a ``timestamp_ntz`` literal (no session time zone)."""
    return F.lit(day).cast("timestamp_ntz")


def calendar_day(c: Column | str) -> Column:
    """Drops the time of day: ``CAST(c AS DATE)``."""
    return _col(c).cast("date")


def on_or_after_day(c: Column | str, day: dt.date) -> Column:
    """True when the calendar day of ``c`` is ``day`` or later; NULL stays NULL."""
    return _col(c) >= day_start(day)


def days_from(start_day: Column | str, end: dt.date) -> Column:
    """Whole calendar days from ``start_day`` to ``end`` (midnights crossed).

    Negative when ``start_day`` lies after ``end``; NULL for a NULL start.
    """
    return F.datediff(F.lit(end), _col(start_day).cast("date"))
