"""Text comparison for decoded names and flags.

Names in the code tables come with mixed case and trailing blanks
('CALLED 1X ', 'Open ').  Exclusion lists and flag tests therefore compare
``lower(rtrim(value))``: case and trailing spaces are ignored, while inner
and leading blanks still count ('Called  2x' and ' Y' do not match).
Join keys, DISTINCT and sorting stay binary.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _normalize(value: str) -> str:
    return value.rstrip(" ").lower()


def normalized_text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(c))


def text_in(c: Column | str, values: Iterable[str]) -> Column:
    """``c`` equals one of ``values`` ignoring case and trailing blanks."""
    wanted = sorted({_normalize(v) for v in values})
    return normalized_text(c).isin(wanted)


def text_equals(c: Column | str, value: str) -> Column:
    return normalized_text(c) == F.lit(_normalize(value))
