"""The membership spans behind the worklist's insurance columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.config import WorklistConfig
from carepath.functions.dates import calendar_day
from carepath.operators.joins import drop_fully_scheduled
from carepath.operators.ranking import dense_rank_within
from carepath.plans.referrals import recent_spans
from carepath.plans.worklist import referral_order_rows
from carepath.sources.tables import Sources

# Output name and the name in the detailed spans.
PLAN_COLUMNS = {
    "insurance_code": "pat_benefit_plan_name", "insurance_payor_name": "pat_payor_name",
    "insurance_policy_holder": "subscr_name", "insurance_member_id": "subscr_num", "insurance_group_number": "group_num",
    "insurance_address1": "bp_addr_line1", "insurance_address2": "bp_addr_line2", "insurance_city": "bp_city",
    "insurance_state": "bp_state", "insurance_zip": "bp_zip", "insurance_phone": "bp_phone", "insurance_fax": "bp_fax",
}


def coverage_history(src: Sources, cfg: WorklistConfig) -> DataFrame:
    """Each worklist pair with every recent span of its referral's coverages and patient.

    ``span_rank`` numbers the end dates of the patient's coverage, open-ended first;
    the worklist attaches rank 1 only.  ``hidden`` marks spans that contain the order
    date while no rank-1 span does, so the worklist shows no insurance.

    Ranks and the reach of rank 1 are found per patient and coverage before spans meet
    pairs, so a patient with many pairs and spans never has them compared in one task.
    """
    rows = referral_order_rows(src, cfg, order_extra=("ordering_date",), account=False)
    rows = drop_fully_scheduled(rows, src.table("f_sched_appt"), "referral_id", "contact_date")
    first = src.table("referral_cvg").filter("line = 1 and cvg_id is not null").select("referral_id", "cvg_id")
    pairs = rows.join(first, "referral_id").select(
        "patient_id", "referral_id", "order_id", calendar_day("ordering_date").alias("order_date"), "cvg_id").distinct()
    spans = recent_spans(src, cfg, pairs, detail=True).drop("line").distinct()
    keys = ["pat_id", "coverage_id"]
    ranked = dense_rank_within(spans, keys, "mem_eff_to_date", "span_rank")
    reach = ranked.filter("span_rank = 1").groupBy(*keys).agg(
        F.min("mem_eff_from_date").alias("__first_from"), F.max("mem_eff_to_date").alias("__first_to"))
    filing = src.table("pat_cvg_file_order").select(*keys, "filing_order")
    ranked = ranked.join(reach, keys).join(filing, keys, "left").withColumnsRenamed({"pat_id": "patient_id", "coverage_id": "cvg_id"})
    day = F.col("order_date").cast("timestamp_ntz")
    inside = lambda start, end: F.coalesce((F.col(start) <= day) & (F.col(end).isNull() | (F.col(end) >= day)), F.lit(False))
    covers = inside("mem_eff_from_date", "mem_eff_to_date")
    return pairs.join(ranked, ["patient_id", "cvg_id"]).select(
        "patient_id", "referral_id", "order_id", "order_date", F.col("cvg_id").alias("coverage_id"),
        F.col("mem_eff_from_date").alias("insurance_effective_date"), F.col("mem_eff_to_date").alias("insurance_expiration_date"),
        "span_rank", covers.alias("covers_order_date"), (covers & ~inside("__first_from", "__first_to")).alias("hidden"), "filing_order",
        *[F.col(c).alias(out) for out, c in PLAN_COLUMNS.items()])
