"""The worklist's six datasets as standalone jobs, plus the key sets and
rank-1 spans derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath.jobs.inputs import job_inputs
from carepath.jobs.lookups import _latest_cpt_sql
from carepath.jobs.sql_text import (
    AS_OF_TS,
    COVERAGE_START_TS,
    ORDER_CLASSES_EXCLUDED,
    ORDER_TYPES_EXCLUDED,
    PROC_CATEGORIES_EXCLUDED,
    REFERRAL_START_TS,
    SCHED_EXCLUDED,
)
from carepath.plans import orders as order_plans
from carepath.plans import referrals as referral_plans


def referral_info(spark: SparkSession, folder: str) -> DataFrame:
    """Recent referral-order links of living patients with an allowed
    scheduling status, with patient and first-listed coverage details."""
    src, cfg = job_inputs(spark, folder)
    return referral_plans.referral_info(src, cfg)


REFERRAL_INFO_SQL = f"""
SELECT r.referral_id, b.order_id, r.pat_id, r.entry_date, r.close_date, p.pat_mrn_id,
       p.pat_first_name, p.pat_last_name, CAST(p.birth_date AS DATE) AS birth_date,
       p.pat_living_stat_c, p.send_sms_yn, z.name AS sched_status, c.cvg_id
FROM referral r
JOIN referral_order_id b ON b.referral_id = r.referral_id
LEFT JOIN patient p ON p.pat_id = r.pat_id
LEFT JOIN zc_codes z ON z.code_set = 'zc_sched_status' AND z.code = r.sched_status_c
LEFT JOIN referral_cvg c ON c.referral_id = r.referral_id AND c.line = 1
WHERE r.entry_date >= {REFERRAL_START_TS}
  AND p.pat_living_stat_c <> 2
  AND lower(rtrim(z.name)) NOT IN {SCHED_EXCLUDED}
"""


def order_info(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope, unexpired orders with procedure, encounter and decoded fields."""
    src, cfg = job_inputs(spark, folder)
    return order_plans.order_info(src, cfg)


ORDER_INFO_SQL = f"""
SELECT o.order_proc_id, o.pat_id, o.pat_enc_csn_id AS order_csn,
       CAST(o.ordering_date AS DATE) AS order_date, o.order_inst, o.description, o.proc_id,
       e.proc_code, e.proc_name, o.standing_exp_date, zt.name AS order_type,
       zs.name AS order_status, pe.hsp_account_id, pe.contact_date AS encounter_contact_date,
       zp.name AS patient_class
FROM order_proc o
LEFT JOIN clarity_eap e ON e.proc_id = o.proc_id
LEFT JOIN pat_enc pe ON pe.pat_enc_csn_id = o.pat_enc_csn_id
LEFT JOIN zc_codes zt ON zt.code_set = 'zc_order_type' AND zt.code = o.order_type_c
LEFT JOIN zc_codes zs ON zs.code_set = 'zc_order_status' AND zs.code = o.order_status_c
LEFT JOIN zc_codes zp ON zp.code_set = 'zc_pat_class' AND zp.code = pe.adt_pat_class_c
WHERE o.order_type_c NOT IN {ORDER_TYPES_EXCLUDED}
  AND o.order_class_c NOT IN {ORDER_CLASSES_EXCLUDED}
  AND e.proc_cat_id NOT IN {PROC_CATEGORIES_EXCLUDED}
  AND (o.standing_exp_date IS NULL OR o.standing_exp_date >= {AS_OF_TS})
"""


def order_info_referred_only(spark: SparkSession, folder: str) -> DataFrame:
    """order_info narrowed to orders linked to at least one referral."""
    src, cfg = job_inputs(spark, folder, restrict_orders_to_referrals=True)
    return order_plans.order_info(src, cfg)


ORDER_INFO_REFERRED_ONLY_SQL = f"""
SELECT * FROM ({ORDER_INFO_SQL}) oi
WHERE oi.order_proc_id IN (SELECT order_id FROM referral_order_id)
"""


def schedule_info(spark: SparkSession, folder: str) -> DataFrame:
    """Every appointment of a referral in referral_info, with its decoded status."""
    src, cfg = job_inputs(spark, folder)
    return referral_plans.schedule_info(src, referral_plans.referral_info(src, cfg))


SCHEDULE_INFO_SQL = f"""
SELECT a.*, z.name AS appt_status
FROM f_sched_appt a
LEFT JOIN zc_codes z ON z.code_set = 'zc_appt_status' AND z.code = a.appt_status_c
WHERE a.referral_id IN (SELECT referral_id FROM ({REFERRAL_INFO_SQL}) ri)
"""


def encounter_dx(spark: SparkSession, folder: str) -> DataFrame:
    """Primary diagnoses of the encounters that carry order_info's orders."""
    src, cfg = job_inputs(spark, folder)
    return order_plans.encounter_dx(src, order_plans.order_info(src, cfg))


ENCOUNTER_DX_SQL = f"""
SELECT d.pat_enc_csn_id, e.referral_id, d.dx_id
FROM pat_enc_dx d JOIN pat_enc e ON e.pat_enc_csn_id = d.pat_enc_csn_id
WHERE lower(rtrim(d.primary_dx_yn)) = 'y'
  AND d.pat_enc_csn_id IN (SELECT order_csn FROM ({ORDER_INFO_SQL}) oi)
"""


def procedure_cpt(spark: SparkSession, folder: str) -> DataFrame:
    """Newest CPT version of each procedure that order_info orders."""
    src, cfg = job_inputs(spark, folder)
    return order_plans.procedure_cpt(src, order_plans.order_info(src, cfg))


PROCEDURE_CPT_SQL = _latest_cpt_sql(
    f"(SELECT * FROM clarity_eap_ot WHERE proc_id IN (SELECT proc_id FROM ({ORDER_INFO_SQL}) oi))"
)


def coverage_info(spark: SparkSession, folder: str) -> DataFrame:
    """Open or recently ended spans of referral_info's first-listed coverages,
    numbered per patient and coverage."""
    src, cfg = job_inputs(spark, folder)
    return referral_plans.coverage_info(src, cfg, referral_plans.referral_info(src, cfg))


RECENT_SPANS_SQL = f"""
SELECT coverage_id, pat_id, line, mem_eff_from_date, mem_eff_to_date FROM coverage_mem_list
WHERE coverage_id IN (SELECT cvg_id FROM ({REFERRAL_INFO_SQL}) ri)
  AND (mem_eff_to_date IS NULL OR mem_eff_to_date >= {COVERAGE_START_TS})
"""

COVERAGE_INFO_SQL = f"""
SELECT coverage_id, pat_id, line, mem_eff_from_date, mem_eff_to_date,
       CAST(row_number() OVER (
         PARTITION BY pat_id, coverage_id
         ORDER BY mem_eff_to_date ASC NULLS FIRST, line ASC NULLS FIRST,
                  mem_eff_from_date ASC NULLS FIRST) AS INTEGER) AS rn
FROM ({RECENT_SPANS_SQL}) s
"""


def coverage_rank1_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The rank-1 span of each (patient, coverage) in coverage_info."""
    src, cfg = job_inputs(spark, folder)
    spans = referral_plans.rank1_spans(src, cfg, referral_plans.referral_info(src, cfg))
    return spans.select("coverage_id", "pat_id", "mem_eff_from_date", "mem_eff_to_date")


COVERAGE_RANK1_SPANS_SQL = f"""
SELECT coverage_id, pat_id, mem_eff_from_date, mem_eff_to_date
FROM ({COVERAGE_INFO_SQL}) v WHERE rn = 1
"""


def worklist_referral_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct referral ids of referral_info with the number of rows carrying each."""
    src, cfg = job_inputs(spark, folder)
    return referral_plans.worklist_referral_keys(referral_plans.referral_info(src, cfg))


WORKLIST_REFERRAL_KEYS_SQL = f"""
SELECT referral_id, count(*) AS rows FROM ({REFERRAL_INFO_SQL}) ri GROUP BY referral_id
"""
