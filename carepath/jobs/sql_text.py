"""Literal fragments shared by the result SQL of the jobs.

They are rendered from the default ``WorklistConfig``, so the SQL states
the same parameters the jobs run with by default.
"""

from __future__ import annotations

from carepath.config import (
    EXCLUDED_ORDER_CLASSES,
    EXCLUDED_ORDER_TYPES,
    EXCLUDED_PROC_CATEGORIES,
    EXCLUDED_SCHED_STATUSES,
    OPTIONAL_EXCLUDED_ORDER_TYPE_NAMES,
    WorklistConfig,
)

_DEFAULT = WorklistConfig()


def _texts(values, lower: bool = False) -> str:
    items = [v.rstrip(" ").lower() if lower else v for v in values]
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in items) + ")"


AS_OF_DAY = _DEFAULT.as_of
AS_OF = f"DATE '{_DEFAULT.as_of.isoformat()}'"
AS_OF_TS = f"TIMESTAMP '{_DEFAULT.as_of.isoformat()} 00:00:00'"
REFERRAL_START_TS = f"TIMESTAMP '{_DEFAULT.referral_window_start.isoformat()} 00:00:00'"
COVERAGE_START_TS = f"TIMESTAMP '{_DEFAULT.coverage_window_start.isoformat()} 00:00:00'"
SCHED_EXCLUDED = _texts(EXCLUDED_SCHED_STATUSES, lower=True)
ORDER_TYPES_EXCLUDED = "(" + ", ".join(str(v) for v in EXCLUDED_ORDER_TYPES) + ")"
ORDER_CLASSES_EXCLUDED = _texts(EXCLUDED_ORDER_CLASSES)
PROC_CATEGORIES_EXCLUDED = _texts(EXCLUDED_PROC_CATEGORIES)
TYPE_NAMES_EXCLUDED = _texts(OPTIONAL_EXCLUDED_ORDER_TYPE_NAMES, lower=True)
