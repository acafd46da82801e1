"""The worklist's datasets, composed from ``carepath.operators``.

Each builder takes a ``Sources`` and a ``WorklistConfig`` (plus the staged
datasets it narrows by) and returns a lazy DataFrame.  ``detail=True``
adds the descriptive columns that only the full extract needs; the lean
form carries just what the worklist's row logic uses.
"""

from carepath.plans.orders import encounter_dx, order_info, procedure_cpt
from carepath.plans.referrals import coverage_info, referral_info, schedule_info
from carepath.plans.worklist import (
    WorklistStages,
    build_stages,
    unscheduled_referral_pairs,
    unscheduled_referral_worklist,
)

__all__ = [
    "WorklistStages",
    "build_stages",
    "coverage_info",
    "encounter_dx",
    "order_info",
    "procedure_cpt",
    "referral_info",
    "schedule_info",
    "unscheduled_referral_pairs",
    "unscheduled_referral_worklist",
]
