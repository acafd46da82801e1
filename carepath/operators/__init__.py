"""Reusable DataFrame operators of the worklist, free of table names."""

from carepath.operators.filters import (
    exclude_names,
    exclude_values,
    keep_flag,
    keep_null,
    not_equal,
    not_expired,
    open_or_recent,
    within_lookback,
)
from carepath.operators.joins import (
    attach_span,
    decode,
    drop_fully_scheduled,
    join_first_line,
    left_enrich,
    keep_unscheduled,
    semi_join,
)
from carepath.operators.ranking import (
    covered_points,
    first_per_group,
    latest_per_key,
    number_within,
    running_within,
)

__all__ = [
    "attach_span",
    "covered_points",
    "decode",
    "drop_fully_scheduled",
    "exclude_names",
    "exclude_values",
    "first_per_group",
    "join_first_line",
    "keep_flag",
    "keep_null",
    "keep_unscheduled",
    "left_enrich",
    "latest_per_key",
    "not_equal",
    "not_expired",
    "number_within",
    "open_or_recent",
    "running_within",
    "semi_join",
    "within_lookback",
]
