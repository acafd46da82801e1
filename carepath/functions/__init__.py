"""Column expressions shared by the operators: calendar-day arithmetic on
zone-less timestamps and the case- and trailing-blank-insensitive text
comparison used for decoded names and Y/N flags."""

from carepath.functions.dates import calendar_day, day_start, days_from, on_or_after_day
from carepath.functions.text import normalized_text, text_equals, text_in

__all__ = [
    "calendar_day",
    "day_start",
    "days_from",
    "on_or_after_day",
    "normalized_text",
    "text_equals",
    "text_in",
]
