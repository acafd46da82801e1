"""Row filters of the worklist.

All of them are plain ``filter`` calls on bare columns so that Catalyst
pushes them into the Parquet scan.  SQL three-valued logic applies: a
NULL value fails ``<>`` and ``NOT IN`` and so drops the row, except where a
filter is skipped because its list is empty.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.dates import day_start, on_or_after_day
from carepath.functions.text import text_equals, text_in


def within_lookback(df: DataFrame, col: str, as_of: dt.date, days: int) -> DataFrame:
    """Rows whose calendar day of ``col`` is on or after ``as_of - days``.

    There is no upper bound: rows dated after ``as_of`` pass.  NULL fails.
    """
    return df.filter(on_or_after_day(col, as_of - dt.timedelta(days=days)))


def not_equal(df: DataFrame, col: str, value) -> DataFrame:
    """``col <> value``; a NULL ``col`` drops the row."""
    return df.filter(F.col(col) != F.lit(value))


def exclude_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """``col NOT IN (values)`` compared exactly; skipped for an empty list."""
    values = list(values)
    if not values:
        return df
    return df.filter(~F.col(col).isin(values))


def exclude_names(df: DataFrame, col: str, names: Iterable[str]) -> DataFrame:
    """Drops rows whose ``col`` is one of ``names`` ignoring case and trailing
    blanks.  A NULL ``col`` drops the row; an empty list skips the filter."""
    names = list(names)
    if not names:
        return df
    return df.filter(~text_in(col, names))


def keep_flag(df: DataFrame, col: str, value: str = "Y") -> DataFrame:
    """Rows whose flag equals ``value`` ignoring case and trailing blanks."""
    return df.filter(text_equals(col, value))


def not_expired(df: DataFrame, col: str, as_of: dt.date) -> DataFrame:
    """Rows with no expiry, or expiring at or after midnight of ``as_of``."""
    c = F.col(col)
    return df.filter(c.isNull() | (c >= day_start(as_of)))


def open_or_recent(df: DataFrame, col: str, as_of: dt.date, days: int) -> DataFrame:
    """Spans that are open-ended (NULL end) or ended within the lookback."""
    c = F.col(col)
    return df.filter(c.isNull() | on_or_after_day(c, as_of - dt.timedelta(days=days)))


def keep_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())
