"""Reports on the referral backlog for schedulers and authorization staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.dates import calendar_day
from carepath.jobs.inputs import job_inputs
from carepath.jobs.worklist import UNSCHEDULED_REFERRAL_PAIRS_SQL
from carepath.operators.joins import decode, drop_fully_scheduled
from carepath.plans import worklist as worklist_plans


def worklist_payor_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Unscheduled referrals per primary payor, so that staff can work the backlog payor by payor.

    A referral's payors are those of its first-listed coverages; it counts under each of
    them, and under NULL if it has none.
    """
    src, cfg = job_inputs(spark, folder)
    pairs = worklist_plans.unscheduled_referral_pairs(src, cfg)
    payors = (
        src.table("referral_cvg").where("line = 1").select("referral_id", F.col("cvg_id").alias("coverage_id"))
        .join(src.table("coverage").select("coverage_id", "payor_id"), "coverage_id")
        .join(src.table("clarity_epm"), "payor_id")
        .select("referral_id", "payor_id", F.col("payor_name").alias("primary_payor")).distinct()
    )
    return pairs.join(payors, "referral_id", "left").groupBy("payor_id", "primary_payor").agg(
        F.count_distinct("referral_id", "order_id").alias("pairs"),
        F.count_distinct("referral_id").alias("referrals"),
        F.count_distinct("patient_id").alias("patients"),
        F.max("order_age").alias("longest_order_age"),
    )


WORKLIST_PAYOR_BACKLOG_SQL = f"""
WITH p AS ({UNSCHEDULED_REFERRAL_PAIRS_SQL}),
y AS (
  SELECT DISTINCT c.referral_id, m.id AS payor_id, m.payor_name
  FROM referral_cvg c
  JOIN coverage_details d ON d.source = 'coverage' AND d.coverage_id = c.cvg_id
  JOIN master_details m ON m.source = 'clarity_epm' AND m.id = d.payor_id
  WHERE c.line = 1
)
SELECT y.payor_id, y.payor_name AS primary_payor, count(DISTINCT (p.referral_id, p.order_id)) AS pairs,
       count(DISTINCT p.referral_id) AS referrals, count(DISTINCT p.patient_id) AS patients,
       max(p.order_age) AS longest_order_age
FROM p LEFT JOIN y ON y.referral_id = p.referral_id GROUP BY 1, 2
"""


def patient_outreach_list(spark: SparkSession, folder: str) -> DataFrame:
    """One row per patient with unscheduled referrals: how to reach them, how much is
    waiting and what expires next.  Contact flags are passed on and remove nobody."""
    src, cfg = job_inputs(spark, folder)
    rows = worklist_plans.referral_order_rows(src, cfg, extra=("entry_date",), order_extra=("standing_exp_date",))
    rows = drop_fully_scheduled(rows, src.table("f_sched_appt"), "referral_id", "contact_date")
    waiting = rows.groupBy("patient_id").agg(
        F.count_distinct("referral_id").alias("referrals"),
        F.count_distinct("order_id").alias("orders"),
        F.min(calendar_day("entry_date")).alias("first_referral_entry_date"),
        F.max("order_age").alias("longest_order_age"),
        F.min("standing_exp_date").alias("next_order_expiration"),
    )
    mobile = src.table("other_communctn").where("other_communic_c = 1 and contact_priority = 1").select(
        F.col("pat_id").alias("patient_id"), F.col("other_communic_num").alias("patient_mobile_phone"))
    patients = decode(src.table("patient"), src.codes("zc_language"), "language_c", "patient_language").select(
        F.col("pat_id").alias("patient_id"), F.col("pat_mrn_id").alias("patient_mrn"),
        F.col("pat_first_name").alias("patient_first_name"), F.col("pat_last_name").alias("patient_last_name"),
        "patient_language", F.col("home_phone").alias("patient_home_phone"), F.col("work_phone").alias("patient_work_phone"),
        F.col("email_address").alias("patient_email"), F.col("send_sms_yn").alias("patient_opt_out_sms"),
        F.col("notif_pat_email_yn").alias("patient_opt_out_email"))
    return waiting.join(patients, "patient_id").join(mobile, "patient_id", "left").select(
        "patient_id", "patient_mrn", "patient_first_name", "patient_last_name", "patient_language",
        "patient_mobile_phone", "patient_home_phone", "patient_work_phone", "patient_email",
        "patient_opt_out_sms", "patient_opt_out_email", "referrals", "orders",
        "first_referral_entry_date", "longest_order_age", "next_order_expiration")


PATIENT_OUTREACH_LIST_SQL = f"""
WITH w AS (
  SELECT p.patient_id, count(DISTINCT p.referral_id) AS referrals, count(DISTINCT p.order_id) AS orders,
         min(CAST(r.entry_date AS DATE)) AS first_referral_entry_date, max(p.order_age) AS longest_order_age,
         min(o.standing_exp_date) AS next_order_expiration
  FROM ({UNSCHEDULED_REFERRAL_PAIRS_SQL}) p
  JOIN referral r ON r.referral_id = p.referral_id
  JOIN order_proc o ON o.order_proc_id = p.order_id
  GROUP BY 1
)
SELECT t.pat_id AS patient_id, t.pat_mrn_id AS patient_mrn, t.pat_first_name AS patient_first_name,
       t.pat_last_name AS patient_last_name, z.name AS patient_language,
       m.other_communic_num AS patient_mobile_phone, t.home_phone AS patient_home_phone,
       t.work_phone AS patient_work_phone, t.email_address AS patient_email,
       t.send_sms_yn AS patient_opt_out_sms, t.notif_pat_email_yn AS patient_opt_out_email,
       w.referrals, w.orders, w.first_referral_entry_date, w.longest_order_age, w.next_order_expiration
FROM w JOIN patient t ON t.pat_id = w.patient_id
LEFT JOIN zc_codes z ON z.code_set = 'zc_language' AND z.code = t.language_c
LEFT JOIN person_details m ON m.source = 'other_communctn' AND m.person_id = t.pat_id
 AND m.other_communic_c = 1 AND m.line = 1
"""


def referral_scheduling_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Referrals received per referred-to department and month, how many got an
    appointment date, and the median days from entry to the earliest one."""
    src, _ = job_inputs(spark, folder)
    dated = src.table("f_sched_appt").where("contact_date is not null").groupBy("referral_id").agg(
        F.min("contact_date").alias("first_date"))
    entered = src.table("referral").where("entry_date is not null").select(
        "referral_id", F.col("refd_to_dept_id").alias("department_id"), calendar_day("entry_date").alias("entered"))
    waits = entered.join(dated, "referral_id", "left").withColumn("wait", F.datediff(calendar_day("first_date"), "entered"))
    months = waits.groupBy("department_id", F.trunc("entered", "month").alias("entry_month")).agg(
        F.count(F.lit(1)).alias("referrals"), F.count("wait").alias("scheduled"), F.median("wait").alias("median_wait_days"))
    names = src.table("clarity_dep").select("department_id", "department_name")
    return months.join(names, "department_id", "left").select(
        "department_id", "entry_month", "department_name", "referrals", "scheduled", "median_wait_days")


REFERRAL_SCHEDULING_TURNAROUND_SQL = """
WITH a AS (SELECT referral_id, min(contact_date) AS first_date FROM f_sched_appt GROUP BY 1),
w AS (
  SELECT r.refd_to_dept_id AS department_id, CAST(date_trunc('month', r.entry_date) AS DATE) AS entry_month,
         date_diff('day', CAST(r.entry_date AS DATE), CAST(a.first_date AS DATE)) AS wait
  FROM referral r LEFT JOIN a ON a.referral_id = r.referral_id WHERE r.entry_date IS NOT NULL
)
SELECT w.department_id, w.entry_month, m.department_name, count(*) AS referrals, count(w.wait) AS scheduled,
       median(w.wait) AS median_wait_days
FROM w LEFT JOIN master_details m ON m.source = 'clarity_dep' AND m.id = w.department_id
GROUP BY 1, 2, 3
"""
