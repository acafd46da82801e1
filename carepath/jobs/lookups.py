"""Join, decode and ranking jobs: each exercises one building block of the
worklist over whole source tables (pairing through the bridge, decoding
code columns, first-line children, fan-out, ranking, day arithmetic)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.dates import calendar_day, days_from
from carepath.jobs.inputs import job_inputs
from carepath.jobs.sql_text import AS_OF
from carepath.operators.joins import attach_span, decode, join_first_line, keep_unscheduled, semi_join
from carepath.operators.ranking import first_per_group, number_within
from carepath.plans.orders import latest_cpt, primary_diagnoses, with_encounter
from carepath.plans.referrals import SPAN_ORDER


def referral_order_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Referrals paired with their linked orders; one row per bridge row."""
    src, _ = job_inputs(spark, folder)
    ref = src.table("referral").select("referral_id", "pat_id", "entry_date")
    bridge = src.table("referral_order_id").select("referral_id", "order_id", "line")
    return ref.join(bridge, "referral_id", "inner").select(
        "referral_id", "order_id", "line", "pat_id", "entry_date"
    )


REFERRAL_ORDER_PAIRS_SQL = """
SELECT b.referral_id, b.order_id, b.line, r.pat_id, r.entry_date
FROM referral r JOIN referral_order_id b ON b.referral_id = r.referral_id
"""


def referrals_with_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Every referral with its patient's identifiers and status (NULL without a patient)."""
    src, _ = job_inputs(spark, folder)
    pat = src.table("patient").select(
        "pat_id", "pat_mrn_id", "pat_first_name", "pat_last_name",
        calendar_day("birth_date").alias("birth_date"), "pat_living_stat_c",
    )
    return src.table("referral").select("referral_id", "pat_id").join(pat, "pat_id", "left").select(
        "referral_id", "pat_id", "pat_mrn_id", "pat_first_name", "pat_last_name", "birth_date",
        "pat_living_stat_c",
    )


REFERRALS_WITH_PATIENT_SQL = """
SELECT r.referral_id, r.pat_id, p.pat_mrn_id, p.pat_first_name, p.pat_last_name,
       CAST(p.birth_date AS DATE) AS birth_date, p.pat_living_stat_c
FROM referral r LEFT JOIN patient p ON p.pat_id = r.pat_id
"""

REFERRAL_CODES = (
    ("rfl_status_c", "zc_rfl_status", "rfl_status"),
    ("sched_status_c", "zc_sched_status", "sched_status"),
    ("rfl_class_c", "zc_rfl_class", "rfl_class"),
    ("rfl_type_c", "zc_rfl_type", "rfl_type"),
    ("ref_status_c", "zc_ref_status", "ref_status"),
    ("rsn_for_rfl_c", "zc_rsn_for_rfl", "reason"),
)


def _decode_all(src, df: DataFrame, codes) -> DataFrame:
    for code_col, code_set, out in codes:
        df = decode(df, src.codes(code_set), code_col, out)
    return df


def _decode_sql(table: str, key: str, codes) -> str:
    cols = ", ".join(f"z{i}.name AS {out}" for i, (_, _, out) in enumerate(codes))
    joins = "\n".join(
        f"LEFT JOIN zc_codes z{i} ON z{i}.code_set = '{code_set}' AND z{i}.code = t.{code_col}"
        for i, (code_col, code_set, _) in enumerate(codes)
    )
    return f"SELECT t.{key}, {cols}\nFROM {table} t\n{joins}"


def referral_code_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every referral with its six code columns decoded (NULL when unknown)."""
    src, _ = job_inputs(spark, folder)
    ref = _decode_all(src, src.table("referral"), REFERRAL_CODES)
    return ref.select("referral_id", *[out for _, _, out in REFERRAL_CODES])


REFERRAL_CODE_NAMES_SQL = _decode_sql("referral", "referral_id", REFERRAL_CODES)

ORDER_CODES = (
    ("order_status_c", "zc_order_status", "order_status"),
    ("order_result_status_c", "zc_order_result_status", "order_result_status"),
    ("order_type_c", "zc_order_type", "order_type"),
    ("fin_class_c", "zc_fin_class", "financial_class"),
)


def order_code_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its status, result status, type and financial class decoded."""
    src, _ = job_inputs(spark, folder)
    orders = _decode_all(src, src.table("order_proc"), ORDER_CODES)
    return orders.select("order_proc_id", *[out for _, _, out in ORDER_CODES])


ORDER_CODE_NAMES_SQL = _decode_sql("order_proc", "order_proc_id", ORDER_CODES)


def referral_first_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Every referral with the coverage on its first line, if any."""
    src, _ = job_inputs(spark, folder)
    ref = src.table("referral").select("referral_id")
    return join_first_line(ref, src.table("referral_cvg"), "referral_id", ["cvg_id"])


REFERRAL_FIRST_COVERAGE_SQL = """
SELECT r.referral_id, c.cvg_id
FROM referral r LEFT JOIN referral_cvg c ON c.referral_id = r.referral_id AND c.line = 1
"""


def order_primary_dx(spark: SparkSession, folder: str) -> DataFrame:
    """Every order fanned out to its encounter's primary diagnoses (no deduplication)."""
    src, _ = job_inputs(spark, folder)
    dx = primary_diagnoses(src).join(src.table("pat_enc").select("pat_enc_csn_id"), "pat_enc_csn_id").select(
        F.col("pat_enc_csn_id").alias("__dx_csn"), F.col("line").alias("dx_line"), "dx_id"
    )
    orders = src.table("order_proc").select("order_proc_id", "pat_enc_csn_id")
    rows = orders.join(dx, orders["pat_enc_csn_id"] == dx["__dx_csn"], "left")
    return rows.select("order_proc_id", "pat_enc_csn_id", "dx_line", "dx_id")


ORDER_PRIMARY_DX_SQL = """
WITH p AS (
  SELECT d.pat_enc_csn_id, d.line, d.dx_id
  FROM pat_enc_dx d JOIN pat_enc e ON e.pat_enc_csn_id = d.pat_enc_csn_id
  WHERE lower(rtrim(d.primary_dx_yn)) = 'y'
)
SELECT o.order_proc_id, o.pat_enc_csn_id, p.line AS dx_line, p.dx_id
FROM order_proc o LEFT JOIN p ON p.pat_enc_csn_id = o.pat_enc_csn_id
"""


def dx_code_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Code of each primary diagnosis: the ICD-10 list, else the ICD-9 list
    (an empty string is kept), with the diagnosis name, from the diagnosis
    master.  Without a diagnosis master table both are NULL."""
    src, _ = job_inputs(spark, folder)
    dx = primary_diagnoses(src).join(src.table("pat_enc").select("pat_enc_csn_id"), "pat_enc_csn_id").select("pat_enc_csn_id", "line", "dx_id")
    edg = src.table("clarity_edg").select(
        F.col("dx_id").alias("__edg_dx"),
        F.coalesce("current_icd10_list", "current_icd9_list").alias("dx_code"),
        "dx_name",
    )
    return dx.join(edg, dx["dx_id"] == edg["__edg_dx"], "left").drop("__edg_dx")


def referrals_without_dated_appointment(spark: SparkSession, folder: str) -> DataFrame:
    """Referrals left after joining their appointments and keeping rows with
    no appointment date (not an anti join)."""
    src, _ = job_inputs(spark, folder)
    ref = src.table("referral").select("referral_id")
    appts = src.table("f_sched_appt").select(
        "referral_id", F.col("pat_enc_csn_id").alias("appointment_id"), "appt_status_c", "contact_date"
    )
    return keep_unscheduled(ref, appts, "referral_id", "contact_date").select(
        "referral_id", "appointment_id", "appt_status_c"
    )


REFERRALS_WITHOUT_DATED_APPOINTMENT_SQL = """
SELECT r.referral_id, a.pat_enc_csn_id AS appointment_id, a.appt_status_c
FROM referral r LEFT JOIN f_sched_appt a ON a.referral_id = r.referral_id
WHERE a.contact_date IS NULL
"""


def referred_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders some referral links to, each once."""
    src, _ = job_inputs(spark, folder)
    orders = semi_join(src.table("order_proc"), src.table("referral_order_id"), "order_proc_id", "order_id")
    return orders.select("order_proc_id", "pat_id", "proc_id")


REFERRED_ORDERS_SQL = """
SELECT order_proc_id, pat_id, proc_id FROM order_proc
WHERE order_proc_id IN (SELECT order_id FROM referral_order_id)
"""


def distinct_encounter_dx(spark: SparkSession, folder: str) -> DataFrame:
    """Encounter diagnosis rows with exact copies removed (NULLs compare equal)."""
    src, _ = job_inputs(spark, folder)
    return src.table("pat_enc_dx").distinct()


DISTINCT_ENCOUNTER_DX_SQL = "SELECT DISTINCT * FROM pat_enc_dx"


def latest_cpt_per_procedure(spark: SparkSession, folder: str) -> DataFrame:
    """Newest CPT version of every procedure in the code history."""
    src, _ = job_inputs(spark, folder)
    return latest_cpt(src.table("clarity_eap_ot"))


def _latest_cpt_sql(source: str) -> str:
    return f"""
SELECT proc_id, contact_date, cpt_code, description, name_history FROM (
  SELECT *, row_number() OVER (
    PARTITION BY proc_id
    ORDER BY contact_date DESC NULLS LAST, cpt_code DESC NULLS LAST,
             description DESC NULLS LAST, name_history DESC NULLS LAST) AS rn
  FROM {source}
) WHERE rn = 1
"""


LATEST_CPT_PER_PROCEDURE_SQL = _latest_cpt_sql("clarity_eap_ot")

SPAN_COLUMNS = ("coverage_id", "pat_id", "line", "mem_eff_from_date", "mem_eff_to_date")


def coverage_span_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every membership span numbered within (patient, coverage): open-ended
    first, then earliest end; no date filter."""
    src, _ = job_inputs(spark, folder)
    spans = src.table("coverage_mem_list").select(*SPAN_COLUMNS)
    return number_within(spans, ["pat_id", "coverage_id"], list(SPAN_ORDER))


def _span_rank_sql(source: str) -> str:
    return f"""
SELECT coverage_id, pat_id, line, mem_eff_from_date, mem_eff_to_date,
       CAST(row_number() OVER (
         PARTITION BY pat_id, coverage_id
         ORDER BY mem_eff_to_date ASC NULLS FIRST, line ASC NULLS FIRST,
                  mem_eff_from_date ASC NULLS FIRST) AS INTEGER) AS rn
FROM {source}
"""


COVERAGE_SPAN_RANK_SQL = _span_rank_sql("coverage_mem_list")


def order_rank1_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Referred orders with the rank-1 span of the referral's first coverage
    for the referral's patient, when that span contains the order date."""
    src, _ = job_inputs(spark, folder)
    pairs = src.table("referral").select("referral_id", "pat_id").join(
        src.table("referral_order_id").select("referral_id", "order_id"), "referral_id", "inner"
    )
    orders = src.table("order_proc").select(
        F.col("order_proc_id").alias("order_id"),
        calendar_day("ordering_date").cast("timestamp_ntz").alias("__at"),
    )
    rows = pairs.join(orders, "order_id", "inner")
    rows = join_first_line(rows, src.table("referral_cvg"), "referral_id", ["cvg_id"])
    spans = src.table("coverage_mem_list").select(*SPAN_COLUMNS)
    rank1 = first_per_group(spans, ["pat_id", "coverage_id"], list(SPAN_ORDER)).select(
        F.col("coverage_id").alias("__v_cvg"), F.col("pat_id").alias("__v_pat"),
        "mem_eff_from_date", "mem_eff_to_date",
    )
    rows = attach_span(rows, rank1, [("cvg_id", "__v_cvg"), ("pat_id", "__v_pat")],
                       "__at", "mem_eff_from_date", "mem_eff_to_date")
    return rows.select("referral_id", "order_id", "cvg_id", "mem_eff_from_date", "mem_eff_to_date")


ORDER_RANK1_COVERAGE_SQL = f"""
WITH ranked AS ({_span_rank_sql("coverage_mem_list")}),
rows AS (
  SELECT b.referral_id, b.order_id, r.pat_id, c.cvg_id,
         CAST(CAST(o.ordering_date AS DATE) AS TIMESTAMP) AS at_day
  FROM referral r
  JOIN referral_order_id b ON b.referral_id = r.referral_id
  JOIN order_proc o ON o.order_proc_id = b.order_id
  LEFT JOIN referral_cvg c ON c.referral_id = r.referral_id AND c.line = 1
)
SELECT rows.referral_id, rows.order_id, rows.cvg_id, v.mem_eff_from_date, v.mem_eff_to_date
FROM rows LEFT JOIN ranked v
  ON v.coverage_id = rows.cvg_id AND v.pat_id = rows.pat_id AND v.rn = 1
 AND v.mem_eff_from_date <= rows.at_day
 AND (v.mem_eff_to_date IS NULL OR v.mem_eff_to_date >= rows.at_day)
"""


def order_age_days(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar order and entry days of every order and its age in days at the run date."""
    src, cfg = job_inputs(spark, folder)
    return src.table("order_proc").select(
        "order_proc_id",
        calendar_day("ordering_date").alias("order_date"),
        calendar_day("order_inst").alias("order_entry_date"),
        days_from("ordering_date", cfg.as_of).cast("int").alias("order_age"),
    )


ORDER_AGE_DAYS_SQL = f"""
SELECT order_proc_id, CAST(ordering_date AS DATE) AS order_date,
       CAST(order_inst AS DATE) AS order_entry_date,
       CAST(date_diff('day', CAST(ordering_date AS DATE), {AS_OF}) AS INTEGER) AS order_age
FROM order_proc
"""

PATIENT_CODES = (
    ("sex_c", "zc_sex", "patient_gender"),
    ("state_c", "zc_state", "patient_state"),
    ("language_c", "zc_language", "patient_language"),
)


def patient_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Patients renamed to the extract's demographic columns, codes decoded.
    The opt-out and deceased columns are the raw flags, not inverted."""
    src, _ = job_inputs(spark, folder)
    pat = _decode_all(src, src.table("patient"), PATIENT_CODES)
    return pat.select(
        F.col("pat_id").alias("patient_id"),
        F.col("pat_mrn_id").alias("patient_mrn"),
        F.col("pat_first_name").alias("patient_first_name"),
        F.col("pat_last_name").alias("patient_last_name"),
        F.col("zip").alias("patient_zip"),
        F.col("ssn").alias("patient_ssn"),
        F.col("email_address").alias("patient_email"),
        calendar_day("birth_date").alias("patient_birth_date"),
        "patient_gender",
        "patient_state",
        "patient_language",
        F.col("pat_living_stat_c").alias("patient_deceased_flag"),
        F.col("send_sms_yn").alias("patient_opt_out_sms"),
        F.col("notif_pat_email_yn").alias("patient_opt_out_email"),
    )


PATIENT_DEMOGRAPHICS_SQL = """
SELECT p.pat_id AS patient_id, p.pat_mrn_id AS patient_mrn, p.pat_first_name AS patient_first_name,
       p.pat_last_name AS patient_last_name, p.zip AS patient_zip, p.ssn AS patient_ssn,
       p.email_address AS patient_email, CAST(p.birth_date AS DATE) AS patient_birth_date,
       s.name AS patient_gender, st.name AS patient_state, l.name AS patient_language,
       p.pat_living_stat_c AS patient_deceased_flag, p.send_sms_yn AS patient_opt_out_sms,
       p.notif_pat_email_yn AS patient_opt_out_email
FROM patient p
LEFT JOIN zc_codes s ON s.code_set = 'zc_sex' AND s.code = p.sex_c
LEFT JOIN zc_codes st ON st.code_set = 'zc_state' AND st.code = p.state_c
LEFT JOIN zc_codes l ON l.code_set = 'zc_language' AND l.code = p.language_c
"""


def appointment_status_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every appointment with its status decoded, copies included."""
    src, _ = job_inputs(spark, folder)
    appts = decode(src.table("f_sched_appt"), src.codes("zc_appt_status"), "appt_status_c", "appt_status")
    return appts.select("pat_enc_csn_id", "referral_id", "contact_date", "appt_status_c", "appt_status")


APPOINTMENT_STATUS_NAMES_SQL = """
SELECT a.pat_enc_csn_id, a.referral_id, a.contact_date, a.appt_status_c, z.name AS appt_status
FROM f_sched_appt a
LEFT JOIN zc_codes z ON z.code_set = 'zc_appt_status' AND z.code = a.appt_status_c
"""


def encounter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with their encounter's account, date, patient class and referral."""
    src, _ = job_inputs(spark, folder)
    orders = with_encounter(src, src.table("order_proc").select("order_proc_id", "pat_id", "pat_enc_csn_id"))
    return orders.select(
        "order_proc_id", "pat_id", "enc_pat_id", "hsp_account_id", "encounter_contact_date",
        "patient_class", "enc_referral_id",
    )


ENCOUNTER_ORDERS_SQL = """
SELECT o.order_proc_id, o.pat_id, e.pat_id AS enc_pat_id, e.hsp_account_id,
       e.contact_date AS encounter_contact_date, z.name AS patient_class,
       e.referral_id AS enc_referral_id
FROM order_proc o
LEFT JOIN pat_enc e ON e.pat_enc_csn_id = o.pat_enc_csn_id
LEFT JOIN zc_codes z ON z.code_set = 'zc_pat_class' AND z.code = e.adt_pat_class_c
"""
