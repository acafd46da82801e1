"""Worklist jobs: the extract, its lean forms, checks and the full run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.config import OPTIONAL_EXCLUDED_ORDER_TYPE_NAMES, WorklistConfig
from carepath.jobs.datasets import (
    COVERAGE_INFO_SQL,
    ENCOUNTER_DX_SQL,
    ORDER_INFO_SQL,
    PROCEDURE_CPT_SQL,
    REFERRAL_INFO_SQL,
    SCHEDULE_INFO_SQL,
)
from carepath.jobs.inputs import job_inputs
from carepath.jobs.sql_text import AS_OF, TYPE_NAMES_EXCLUDED
from carepath.operators.ranking import covered_points, number_within
from carepath.plans import extract as extract_plans
from carepath.plans import worklist as worklist_plans
from carepath.plans.referrals import recent_spans
from carepath.plans.worklist import PAIR_COLUMNS, WORKLIST_COLUMNS, assemble, build_stages
from carepath.sources.sinks import EXTRACT_ORDER, write_extract
from carepath.sources.staging import StagedResults
from carepath.sources.tables import Sources
from carepath.sources.validate import require_valid_sources, validate_sources


def unscheduled_referrals(spark: SparkSession, folder: str) -> DataFrame:
    """The 105-column worklist extract (distinct rows, unsorted)."""
    src, cfg = job_inputs(spark, folder)
    return extract_plans.unscheduled_referrals(src, cfg)


def unscheduled_referral_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """The worklist rows with appointment, primary diagnosis, newest CPT and
    rank-1 coverage columns."""
    src, cfg = job_inputs(spark, folder)
    return worklist_plans.unscheduled_referral_worklist(src, cfg)


_WORKLIST_ROWS_SQL = f"""
WITH ri AS ({REFERRAL_INFO_SQL}),
oi AS ({ORDER_INFO_SQL}),
a AS ({SCHEDULE_INFO_SQL}),
d AS ({ENCOUNTER_DX_SQL}),
c AS ({PROCEDURE_CPT_SQL}),
v AS ({COVERAGE_INFO_SQL})
SELECT ri.pat_id AS patient_id, oi.hsp_account_id AS account_number, ri.referral_id,
       oi.order_proc_id AS order_id, oi.order_date,
       CAST(date_diff('day', oi.order_date, {AS_OF}) AS INTEGER) AS order_age,
       CAST(ri.entry_date AS DATE) AS referral_entry_date, ri.sched_status AS scheduling_status,
       oi.order_type, a.pat_enc_csn_id AS appointment_id, a.contact_date AS appointment_date,
       a.appt_status AS appointment_status, d.dx_id, c.cpt_code,
       c.contact_date AS max_procedure_contact_date, v.coverage_id AS insurance_coverage_id,
       v.mem_eff_from_date AS insurance_effective_date,
       v.mem_eff_to_date AS insurance_expiration_date,
       ri.cvg_id AS referral_cvg_id
FROM ri
JOIN oi ON ri.order_id = oi.order_proc_id
LEFT JOIN a ON a.referral_id = ri.referral_id
LEFT JOIN d ON d.pat_enc_csn_id = oi.order_csn
LEFT JOIN c ON c.proc_id = oi.proc_id
LEFT JOIN v ON v.coverage_id = ri.cvg_id AND v.pat_id = ri.pat_id AND v.rn = 1
 AND v.mem_eff_from_date <= CAST(oi.order_date AS TIMESTAMP)
 AND (v.mem_eff_to_date IS NULL OR v.mem_eff_to_date >= CAST(oi.order_date AS TIMESTAMP))
WHERE a.contact_date IS NULL
"""

_WORKLIST_NAMES = ", ".join(name for name, _ in WORKLIST_COLUMNS)

UNSCHEDULED_REFERRAL_WORKLIST_SQL = f"""
SELECT DISTINCT {_WORKLIST_NAMES} FROM ({_WORKLIST_ROWS_SQL}) w
"""


def unscheduled_referral_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct referral-order pairs of the worklist with patient, account and order age."""
    src, cfg = job_inputs(spark, folder)
    return worklist_plans.unscheduled_referral_pairs(src, cfg)


UNSCHEDULED_REFERRAL_PAIRS_SQL = f"""
WITH ri AS ({REFERRAL_INFO_SQL}), oi AS ({ORDER_INFO_SQL})
SELECT DISTINCT ri.pat_id AS patient_id, oi.hsp_account_id AS account_number, ri.referral_id,
       ri.order_id, CAST(date_diff('day', oi.order_date, {AS_OF}) AS INTEGER) AS order_age
FROM ri JOIN oi ON ri.order_id = oi.order_proc_id
LEFT JOIN f_sched_appt a ON a.referral_id = ri.referral_id
WHERE a.contact_date IS NULL
"""


def unscheduled_referrals_type_name_excluded(
    spark: SparkSession, folder: str, names: tuple[str, ...] = OPTIONAL_EXCLUDED_ORDER_TYPE_NAMES
) -> DataFrame:
    """Worklist pairs without orders of the named types; an empty list excludes none."""
    src = Sources.at(spark, folder)
    base = WorklistConfig.from_session(spark)
    return worklist_plans.unscheduled_referral_pairs(src, base.replace(excluded_order_type_names=names))


UNSCHEDULED_REFERRALS_TYPE_NAME_EXCLUDED_SQL = f"""
SELECT p.* FROM ({UNSCHEDULED_REFERRAL_PAIRS_SQL}) p
JOIN order_proc o ON o.order_proc_id = p.order_id
LEFT JOIN zc_codes z ON z.code_set = 'zc_order_type' AND z.code = o.order_type_c
WHERE lower(rtrim(z.name)) NOT IN {TYPE_NAMES_EXCLUDED}
"""


def unscheduled_referrals_referred_orders_only(spark: SparkSession, folder: str) -> DataFrame:
    """Worklist pairs with orders first narrowed to referred orders; the
    result equals the unnarrowed pairs."""
    src, cfg = job_inputs(spark, folder, restrict_orders_to_referrals=True)
    return worklist_plans.unscheduled_referral_pairs(src, cfg)


UNSCHEDULED_REFERRALS_REFERRED_ORDERS_ONLY_SQL = UNSCHEDULED_REFERRAL_PAIRS_SQL


def sorted_worklist_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Worklist pairs with their 1-based position in delivery order
    (account number, then patient id, NULLs first).

    Positions come from a range-partitioned numbering, so no single task
    sees every row.
    """
    src, cfg = job_inputs(spark, folder)
    pairs = worklist_plans.unscheduled_referral_pairs(src, cfg)
    ranked = number_within(pairs, [], list(EXTRACT_ORDER), rn="pos", rn_type="bigint")
    # Ordered by position, so writing the result keeps delivery order.
    return ranked.select("pos", *PAIR_COLUMNS).orderBy("pos")


def worklist_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the worklist: rows, distinct pairs, rows with an
    undated appointment, insured rows, rows whose rank-1 span hides a
    matching lower-ranked span, and rows with a negative order age."""
    src, cfg = job_inputs(spark, folder)
    stages = build_stages(src, cfg, rank_all_spans=False, narrow=False)
    return _profile(assemble(stages, cfg), recent_spans(src, cfg, None))


def _profile(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """The profile over ``assemble``'s rows: each distinct worklist row is
    flagged when its coverage is empty although a lower-ranked span of the
    referral's coverage and patient contains the order date.

    A row has no coverage exactly when its rank-1 span misses the order
    date, so for those rows "a lower-ranked span contains the date" is the
    same as "some span of the group contains it", and ``spans`` need not be
    numbered.
    """
    names = [name for name, _ in WORKLIST_COLUMNS]
    keyed = rows.select(*worklist_plans.worklist_columns(), F.col("r_cvg_id").alias("__cvg"))
    # Each distinct (coverage, patient, order day) of the uninsured rows is
    # tested against the group's spans in one sorted sweep.
    lower = spans.select(
        F.col("coverage_id").alias("__cvg"), F.col("pat_id").alias("__pat"),
        "mem_eff_from_date", "mem_eff_to_date",
    )
    probes = keyed.filter(F.col("insurance_coverage_id").isNull()).select(
        "__cvg", F.col("patient_id").alias("__pat"), F.col("order_date").alias("__day")
    )
    hits = covered_points(
        probes, lower, ["__cvg", "__pat"], "__day", "mem_eff_from_date", "mem_eff_to_date"
    ).withColumn("__hit", F.lit(True))
    day = keyed["order_date"].cast("timestamp_ntz")
    flagged = keyed.join(
        hits,
        (keyed["__cvg"] == hits["__cvg"]) & (keyed["patient_id"] == hits["__pat"])
        & (day == hits["__day"]) & keyed["insurance_coverage_id"].isNull(),
        "left",
    ).select(*[keyed[n] for n in names], F.coalesce(hits["__hit"], F.lit(False)).alias("__hit"))
    distinct_rows = flagged.groupBy(*names).agg(F.max("__hit").alias("__hit"))
    return distinct_rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("referral_id", "order_id").alias("pairs"),
        F.count("appointment_id").alias("undated_appointment_rows"),
        F.count("insurance_coverage_id").alias("insured_rows"),
        F.count(F.when(F.col("__hit"), True)).alias("rank1_hides_match"),
        F.count(F.when(F.col("order_age") < 0, True)).alias("negative_age_rows"),
    )


WORKLIST_PROFILE_SQL = f"""
WITH w AS ({_WORKLIST_ROWS_SQL}),
v AS ({COVERAGE_INFO_SQL}),
flagged AS (
  SELECT {_WORKLIST_NAMES},
         (insurance_coverage_id IS NULL AND EXISTS (
            SELECT 1 FROM v WHERE v.rn > 1 AND v.coverage_id = w.referral_cvg_id
              AND v.pat_id = w.patient_id
              AND v.mem_eff_from_date <= CAST(w.order_date AS TIMESTAMP)
              AND (v.mem_eff_to_date IS NULL OR v.mem_eff_to_date >= CAST(w.order_date AS TIMESTAMP))
         )) AS hit
  FROM w
),
d AS (SELECT {_WORKLIST_NAMES}, bool_or(hit) AS hit FROM flagged GROUP BY ALL)
SELECT count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT referral_id, order_id FROM d)) AS pairs,
       count(appointment_id) AS undated_appointment_rows,
       count(insurance_coverage_id) AS insured_rows,
       count(*) FILTER (WHERE hit) AS rank1_hides_match,
       count(*) FILTER (WHERE order_age < 0) AS negative_age_rows
FROM d
"""


def worklist_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """The backlog report: unscheduled pairs per scheduling status and order-age band."""
    src, cfg = job_inputs(spark, folder)
    return worklist_plans.worklist_age_bands(src, cfg)


WORKLIST_AGE_BANDS_SQL = f"""
WITH ri AS ({REFERRAL_INFO_SQL}), oi AS ({ORDER_INFO_SQL}),
pairs AS (
  SELECT DISTINCT ri.referral_id, ri.order_id, ri.sched_status,
         CAST(date_diff('day', oi.order_date, {AS_OF}) AS INTEGER) AS order_age
  FROM ri JOIN oi ON ri.order_id = oi.order_proc_id
  LEFT JOIN f_sched_appt a ON a.referral_id = ri.referral_id
  WHERE a.contact_date IS NULL
)
SELECT sched_status AS scheduling_status,
       CASE WHEN order_age < 0 THEN 'future' WHEN order_age <= 30 THEN '0-30'
            WHEN order_age <= 90 THEN '31-90' WHEN order_age <= 180 THEN '91-180'
            WHEN order_age <= 365 THEN '181-365' WHEN order_age > 365 THEN 'over 365' END AS age_band,
       count(*) AS pairs, count(DISTINCT referral_id) AS referrals, max(order_age) AS oldest_order_age
FROM pairs GROUP BY 1, 2
"""


def source_schema_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every source file checked against its declared schema."""
    return validate_sources(spark, folder)


def run_worklist(
    spark: SparkSession,
    sources: str | Sources,
    output: str,
    cfg: WorklistConfig | None = None,
    stage_mode: str = "auto",
    fmt: str = "parquet",
    columns: str = "extract",
) -> None:
    """The full job: validate the sources, build and stage the six datasets
    once, write the sorted result to ``output`` (replacing any earlier
    output) and release the staged datasets.

    ``sources`` is a folder, or a ``Sources`` over a catalog or database; those
    cast each table to its declared schema, so only folders are validated.

    ``columns="extract"`` writes the 105-column extract; ``"worklist"``
    writes the lean worklist columns.  Without ``cfg`` the run date is the
    session's ``carepath.asOf``, or else today.
    """
    if columns not in ("extract", "worklist"):
        raise ValueError("columns must be 'extract' or 'worklist'")
    cfg = cfg or WorklistConfig.from_session(spark)
    src = sources if isinstance(sources, Sources) else Sources.at(spark, sources)
    if src.folder is not None:
        require_valid_sources(spark, src.folder)
    detail = columns == "extract"
    with StagedResults(spark, stage_mode) as staged:
        stages = build_stages(src, cfg, detail=detail, stage=staged.stage, rank_all_spans=False)
        if detail:
            result = extract_plans.unscheduled_referrals(src, cfg, stages)
        else:
            result = worklist_plans.unscheduled_referral_worklist(src, cfg, stages)
        write_extract(result, output, fmt=fmt)
