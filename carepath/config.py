"""Run parameters of the referral worklist.

Every filter of the worklist is driven by a field here, so a site can
change its exclusion lists without touching the plans.  An empty
exclusion list means "skip this filter"; that also lets NULL codes
through, because no comparison is made at all.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import os

# Scheduling-status names that take a referral off the worklist.  Names are
# compared ignoring case and trailing blanks.
EXCLUDED_SCHED_STATUSES: tuple[str, ...] = (
    "All Visits Complete",
    "All Visits Scheduled",
    "Called 1x",
    "Called 2x",
    "Called 3x",
    "Clinical Review Pending",
    "Clinical Review Missing",
    "Do Not Schedule",
    "External - Info relayed",
    "External - Scheduled",
    "Information Needed",
    "Not currently credentialed with payor - contracting in process",
    "Patient Refusal",
    "Pending Final Scheduling",
    "1st Txt Msg",
    "2nd Txt Msg",
)

# Order type codes that are never worked from the referral worklist.
EXCLUDED_ORDER_TYPES: tuple[int, ...] = (
    3, 6, 7, 10, 16, 17, 18, 26, 35, 43, 46, 59, 63, 105, 999, 1001, 1002, 1007,
)

# Order class codes (held as text) that are out of scope; compared exactly.
EXCLUDED_ORDER_CLASSES: tuple[str, ...] = (
    "1", "2", "3", "4", "6", "9", "10", "11", "12", "13", "23", "43",
)

# Procedure category ids (held as text) that are out of scope; compared exactly.
EXCLUDED_PROC_CATEGORIES: tuple[str, ...] = (
    "93", "88", "34", "94", "95", "27", "84", "97", "41", "58", "78", "83", "150",
)

# Order type names a site may choose to exclude.  The option is off by
# default (an empty list); this is the list sites commonly switch on.
OPTIONAL_EXCLUDED_ORDER_TYPE_NAMES: tuple[str, ...] = (
    "Audiology",
    "Card Rehab",
    "Cardiac Cath",
    "Cardiac Services",
)

# Names of the session setting and of the environment variable that fix the run
# date, for reruns of an earlier day and for tests.
AS_OF_CONF_KEY = "carepath.asOf"
AS_OF_VARIABLE = "CAREPATH_AS_OF"
# Session setting with other fields of WorklistConfig, as a JSON object.
SETTINGS_CONF_KEY = "carepath.settings"


def default_run_date() -> dt.date:
    """Today, unless the environment variable ``CAREPATH_AS_OF`` names another day."""
    named = os.environ.get(AS_OF_VARIABLE, "").strip()
    return dt.date.fromisoformat(named) if named else dt.date.today()


@dataclasses.dataclass(frozen=True)
class WorklistConfig:
    """Parameters of one worklist run.

    ``as_of`` is resolved once per run: every date test and the order age
    use the same day, so a run that straddles midnight stays consistent.
    """

    as_of: dt.date = dataclasses.field(default_factory=default_run_date)
    referral_lookback_days: int = 365
    coverage_lookback_days: int = 365
    deceased_code: int = 2
    excluded_sched_statuses: tuple[str, ...] = EXCLUDED_SCHED_STATUSES
    excluded_order_types: tuple[int, ...] = EXCLUDED_ORDER_TYPES
    excluded_order_classes: tuple[str, ...] = EXCLUDED_ORDER_CLASSES
    excluded_proc_categories: tuple[str, ...] = EXCLUDED_PROC_CATEGORIES
    excluded_order_type_names: tuple[str, ...] = ()
    restrict_orders_to_referrals: bool = False
    # Location report group that names a site's campus, and its code table;
    # sites differ in which group they use.
    campus_group: str = "rpt_grp_seven"
    campus_code_set: str = "zc_loc_rpt_grp_7"

    def __post_init__(self) -> None:
        if isinstance(self.as_of, dt.datetime):
            object.__setattr__(self, "as_of", self.as_of.date())
        if isinstance(self.as_of, str):
            object.__setattr__(self, "as_of", dt.date.fromisoformat(self.as_of))
        for name in (
            "excluded_sched_statuses",
            "excluded_order_types",
            "excluded_order_classes",
            "excluded_proc_categories",
            "excluded_order_type_names",
        ):
            value = getattr(self, name)
            if not isinstance(value, tuple):
                object.__setattr__(self, name, tuple(value))
        if self.referral_lookback_days < 0 or self.coverage_lookback_days < 0:
            raise ValueError("lookback days must not be negative")

    @property
    def referral_window_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.referral_lookback_days)

    @property
    def coverage_window_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.coverage_lookback_days)

    def replace(self, **changes) -> "WorklistConfig":
        return dataclasses.replace(self, **changes)

    @classmethod
    def from_session(cls, spark, **changes) -> "WorklistConfig":
        """The session's parameters: the run date in ``carepath.asOf`` and the fields in
        ``carepath.settings``, where set, then ``changes``."""
        as_of = spark.conf.get(AS_OF_CONF_KEY, None)
        found = {"as_of": dt.date.fromisoformat(as_of.strip())} if as_of else {}
        return cls(**{**found, **json.loads(spark.conf.get(SETTINGS_CONF_KEY, None) or "{}"), **changes})
