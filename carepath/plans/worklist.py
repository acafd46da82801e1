"""The worklist: recent referral-order rows with no dated appointment.

``build_stages`` creates the six staged datasets; ``assemble`` joins them:

    referral_info  --inner on order id-->  order_info
      --left on referral id, keep undated-->  schedule_info
      --left on encounter-->  encounter_dx
      --left on procedure-->  procedure_cpt
      --left on (coverage, patient), rank 1, span contains order date-->  coverage_info

The grain is referral x order x primary diagnosis x undated appointment;
``DISTINCT`` removes only identical rows.  Rank 1 is chosen before the
date test, so a rank-1 span that misses the order date leaves insurance
NULL even when another span would match.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.config import WorklistConfig
from carepath.functions.dates import calendar_day, days_from
from carepath.operators.joins import attach_span, drop_fully_scheduled, keep_unscheduled, semi_join
from carepath.plans.orders import (
    encounter_dx,
    filtered_orders,
    latest_cpt,
    order_info,
    primary_diagnoses,
    procedure_cpt,
    with_diagnosis_names,
    with_encounter,
)
from carepath.plans.referrals import (
    all_appointments,
    coverage_info,
    rank1_spans,
    recent_referrals,
    referral_info,
    referral_keys,
    schedule_info,
    with_referral_details,
)
from carepath.sources.tables import Sources


@dataclasses.dataclass
class WorklistStages:
    referrals: DataFrame
    orders: DataFrame
    appointments: DataFrame
    diagnoses: DataFrame
    cpt: DataFrame
    coverage: DataFrame
    # True when ``coverage`` numbers every span; False when it holds only rank 1.
    coverage_fully_ranked: bool = True
    # Where to look up the diagnoses' names and the details of referrals and patients once
    # the rows are joined; None when the datasets have them or none are needed.
    names_from: Sources | None = None


def build_stages(
    src: Sources,
    cfg: WorklistConfig,
    detail: bool = False,
    stage=None,
    rank_all_spans: bool = True,
    narrow: bool = True,
) -> WorklistStages:
    """Builds the six datasets, passing each through ``stage(name, df)``
    (for example ``StagedResults.stage``) before later datasets read it.

    ``rank_all_spans=False`` keeps only each group's rank-1 span, found by
    an aggregation; that is all the worklist attaches.

    ``narrow=False`` skips narrowing appointments, diagnoses, CPT versions
    and spans to the referrals and orders of the first two datasets.  Each
    narrowing keeps or drops whole groups of the key the worklist later
    joins on (referral, encounter, procedure, coverage), so the worklist is
    the same; an unstaged plan then computes referral_info and order_info
    once instead of once per dataset they narrow.
    """
    keep = stage or (lambda name, df: df)
    # Unstaged, only ids go through the joins; the details of referrals and patients follow.
    late = detail and not narrow and stage is None
    referrals = keep("referral_info", referral_keys(src, cfg) if late else referral_info(src, cfg, detail))
    # Orders that no recent, unscheduled referral links to never reach the worklist.
    links = referrals
    if stage is None:
        links = semi_join(src.table("referral_order_id"), recent_referrals(src, cfg), "referral_id", "referral_id")
        if late:
            links = drop_fully_scheduled(links, src.table("f_sched_appt"), "referral_id", "contact_date")
    # The lean worklist outputs neither order status nor patient class.
    orders = keep("order_info", order_info(src, cfg, detail, statuses=detail or narrow, links=links, found_csn=not narrow))
    if not narrow:
        appointments = all_appointments(src)
        # The orders know whether their encounter exists, so it is not read again here.
        diagnoses = primary_diagnoses(src)
        cpt = latest_cpt(src.table("clarity_eap_ot"))
        spans_of = None
    else:
        if detail and stage is None:
            # Unstaged, the detailed datasets would be recomputed inside every
            # dataset they narrow; the lean forms carry the same keys.
            narrow_referrals, order_keys = referral_info(src, cfg), order_info(src, cfg)
        else:
            narrow_referrals, order_keys = referrals, orders
        appointments = schedule_info(src, narrow_referrals)
        diagnoses = encounter_dx(src, order_keys, detail)
        cpt = procedure_cpt(src, order_keys)
        spans_of = narrow_referrals
    appointments = keep("schedule_info", appointments)
    diagnoses = keep("encounter_dx", diagnoses)
    cpt = keep("procedure_cpt", cpt)
    if rank_all_spans:
        coverage = coverage_info(src, cfg, spans_of, detail)
    else:
        coverage = rank1_spans(src, cfg, spans_of, detail)
    coverage = keep("coverage_info", coverage)
    return WorklistStages(referrals, orders, appointments, diagnoses, cpt, coverage, rank_all_spans, src if detail and not narrow else None)


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*[prefix + c for c in df.columns])


def assemble(stages: WorklistStages, cfg: WorklistConfig) -> DataFrame:
    """Joins the six datasets; every column carries its stage's prefix
    (``r_``, ``o_``, ``a_``, ``d_``, ``c_``, ``v_``).  No DISTINCT yet."""
    r = _prefixed(stages.referrals, "r_")
    o = _prefixed(stages.orders, "o_")
    # Scheduled referrals go first, while the rows are short and lie by referral.
    a = _prefixed(stages.appointments, "a_").withColumnRenamed("a_referral_id", "r_referral_id")
    rows = keep_unscheduled(r, a, "r_referral_id", "a_contact_date")
    rows = rows.withColumn("a_referral_id", F.col("r_referral_id"))
    rows = rows.join(o, rows["r_order_id"] == o["o_order_proc_id"], "inner")
    d = _prefixed(stages.diagnoses, "d_")
    encounter = "o_found_csn" if "o_found_csn" in rows.columns else "o_order_csn"
    rows = rows.join(d, rows[encounter] == d["d_pat_enc_csn_id"], "left")
    if stages.names_from is not None:
        rows = with_diagnosis_names(stages.names_from, rows, "d_")
    c = _prefixed(stages.cpt, "c_")
    rows = rows.join(c, rows["o_proc_id"] == c["c_proc_id"], "left")
    spans = stages.coverage
    if stages.coverage_fully_ranked:
        spans = spans.filter(F.col("rn") == 1)
    v = _prefixed(spans, "v_")
    rows = rows.withColumn("__at", F.col("o_order_date").cast("timestamp_ntz"))
    rows = attach_span(
        rows,
        v,
        keys=[("r_cvg_id", "v_coverage_id"), ("r_pat_id", "v_pat_id")],
        at="__at",
        start="v_mem_eff_from_date",
        end="v_mem_eff_to_date",
    )
    if "r_entry_date" not in rows.columns:
        rows = with_referral_details(stages.names_from, cfg, rows, "r_")
    return rows.withColumn("__order_age", days_from("o_order_date", cfg.as_of)).drop("__at")


WORKLIST_COLUMNS = (
    ("patient_id", "r_pat_id"),
    ("account_number", "o_hsp_account_id"),
    ("referral_id", "r_referral_id"),
    ("order_id", "o_order_proc_id"),
    ("order_date", "o_order_date"),
    ("order_age", "__order_age"),
    ("referral_entry_date", "r_entry_date"),
    ("scheduling_status", "r_sched_status"),
    ("order_type", "o_order_type"),
    ("appointment_id", "a_pat_enc_csn_id"),
    ("appointment_date", "a_contact_date"),
    ("appointment_status", "a_appt_status"),
    ("dx_id", "d_dx_id"),
    ("cpt_code", "c_cpt_code"),
    ("max_procedure_contact_date", "c_contact_date"),
    ("insurance_coverage_id", "v_coverage_id"),
    ("insurance_effective_date", "v_mem_eff_from_date"),
    ("insurance_expiration_date", "v_mem_eff_to_date"),
)


def worklist_columns() -> list[F.Column]:
    """The worklist's output columns over ``assemble``'s prefixed rows."""
    cols = []
    for out, src in WORKLIST_COLUMNS:
        if out == "referral_entry_date":
            cols.append(calendar_day(src).alias(out))
        elif out == "order_age":
            cols.append(F.col(src).cast("int").alias(out))
        else:
            cols.append(F.col(src).alias(out))
    return cols


def unscheduled_referral_worklist(
    src: Sources, cfg: WorklistConfig, stages: WorklistStages | None = None
) -> DataFrame:
    """Distinct worklist rows with appointment, diagnosis, CPT and rank-1 coverage."""
    stages = stages or build_stages(src, cfg, rank_all_spans=False, narrow=False)
    return assemble(stages, cfg).select(*worklist_columns()).distinct()


PAIR_COLUMNS = ("patient_id", "account_number", "referral_id", "order_id", "order_age")


def referral_order_rows(
    src: Sources, cfg: WorklistConfig, extra: tuple[str, ...] = (), order_extra: tuple[str, ...] = (),
    account: bool = True,
) -> DataFrame:
    """Recent referrals joined to their in-scope orders, with the pair columns
    and any ``extra`` referral_info and ``order_extra`` order_proc columns.

    Referrals meet their orders first, so only those orders look up encounters.
    ``account=False`` leaves ``account_number`` NULL and looks up none.
    """
    r = referral_info(src, cfg, coverage=False).select("referral_id", "order_id", "pat_id", *extra)
    o = filtered_orders(src, cfg, type_name=False).select(
        "order_proc_id", "pat_enc_csn_id", calendar_day("ordering_date").alias("order_date"), *order_extra
    )
    rows = r.join(o, r["order_id"] == o["order_proc_id"], "inner")
    if account:
        rows = with_encounter(src, rows, patient_class=False)
    else:
        rows = rows.withColumn("hsp_account_id", F.lit(None).cast("bigint"))
    return rows.select(
        F.col("pat_id").alias("patient_id"),
        F.col("hsp_account_id").alias("account_number"),
        "referral_id",
        "order_id",
        days_from("order_date", cfg.as_of).cast("int").alias("order_age"),
        *extra,
        *order_extra,
    )


def unscheduled_referral_pairs(src: Sources, cfg: WorklistConfig) -> DataFrame:
    """Distinct referral-order pairs of the worklist.

    Diagnosis, CPT and coverage only widen rows, so the pairs need just the
    referral-order join and the appointment test.  The test is an
    aggregation per referral (does it have an undated appointment?) and an
    anti join, so no appointment rows are fanned out.
    """
    rows = referral_order_rows(src, cfg)
    rows = drop_fully_scheduled(rows, src.table("f_sched_appt"), "referral_id", "contact_date")
    return rows.distinct()


# Order-age bands of the backlog report: (label, lowest age, highest age).
AGE_BANDS: tuple[tuple[str, int | None, int | None], ...] = (
    ("future", None, -1),
    ("0-30", 0, 30),
    ("31-90", 31, 90),
    ("91-180", 91, 180),
    ("181-365", 181, 365),
    ("over 365", 366, None),
)


def age_band(age: F.Column) -> F.Column:
    band = None
    for label, low, high in AGE_BANDS:
        test = F.lit(True)
        if low is not None:
            test = test & (age >= low)
        if high is not None:
            test = test & (age <= high)
        band = F.when(test, label) if band is None else band.when(test, label)
    return band


def worklist_age_bands(src: Sources, cfg: WorklistConfig) -> DataFrame:
    """Unscheduled pairs per scheduling status and order-age band, with the
    number of distinct referrals and the oldest order age of each cell."""
    rows = referral_order_rows(src, cfg, extra=("sched_status",))
    rows = drop_fully_scheduled(rows, src.table("f_sched_appt"), "referral_id", "contact_date")
    pairs = rows.select("referral_id", "order_id", "sched_status", "order_age").distinct()
    return (
        pairs.withColumn("age_band", age_band(F.col("order_age")))
        .groupBy(F.col("sched_status").alias("scheduling_status"), "age_band")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_distinct("referral_id").alias("referrals"),
            F.max("order_age").alias("oldest_order_age"),
        )
    )
