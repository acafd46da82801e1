"""Reviews of the worklist: how it changes, what its rules keep out and what its insurance columns hide."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carepath.jobs.datasets import COVERAGE_INFO_SQL, REFERRAL_INFO_SQL
from carepath.jobs.inputs import job_inputs
from carepath.jobs.sql_text import (
    AS_OF,
    AS_OF_DAY,
    AS_OF_TS,
    ORDER_CLASSES_EXCLUDED,
    ORDER_TYPES_EXCLUDED,
    PROC_CATEGORIES_EXCLUDED,
    REFERRAL_START_TS,
    SCHED_EXCLUDED,
)
from carepath.jobs.worklist import UNSCHEDULED_REFERRAL_PAIRS_SQL
from carepath.plans import coverage, rules, runs


def worklist_changes(spark: SparkSession, folder: str, since: dt.date | None = None) -> DataFrame:
    """Pairs that joined or left the worklist since an earlier run, and why they left,
    so that receivers can update instead of reload.  ``since`` defaults to the last
    day of the month before the run date."""
    src, cfg = job_inputs(spark, folder)
    return runs.worklist_changes(src, cfg, since or cfg.as_of.replace(day=1) - dt.timedelta(days=1))


def _pairs_on_sql(day: dt.date) -> str:
    """The worklist's pairs on ``day``, from the rows made by then."""
    made = lambda column: f"({column} IS NULL OR CAST({column} AS DATE) <= DATE '{day}')"
    return f"""
SELECT DISTINCT r.referral_id, o.order_proc_id AS order_id, r.pat_id AS patient_id,
       r.refd_to_dept_id AS department_id, CAST(o.ordering_date AS DATE) AS order_date
FROM referral r
JOIN referral_order_id b ON b.referral_id = r.referral_id
JOIN order_proc o ON o.order_proc_id = b.order_id
JOIN patient p ON p.pat_id = r.pat_id
JOIN clarity_eap e ON e.proc_id = o.proc_id
JOIN zc_codes z ON z.code_set = 'zc_sched_status' AND z.code = r.sched_status_c
LEFT JOIN (SELECT * FROM f_sched_appt WHERE {made('appt_made_dttm')}) a ON a.referral_id = r.referral_id
WHERE {made('r.entry_date')} AND {made('o.order_inst')} AND a.contact_date IS NULL
  AND CAST(r.entry_date AS DATE) >= DATE '{day}' - 365 AND p.pat_living_stat_c <> 2
  AND lower(rtrim(z.name)) NOT IN {SCHED_EXCLUDED} AND o.order_type_c NOT IN {ORDER_TYPES_EXCLUDED}
  AND o.order_class_c NOT IN {ORDER_CLASSES_EXCLUDED} AND e.proc_cat_id NOT IN {PROC_CATEGORIES_EXCLUDED}
  AND (o.standing_exp_date IS NULL OR o.standing_exp_date >= TIMESTAMP '{day} 00:00:00')"""


WORKLIST_CHANGES_SQL = f"""
WITH e AS ({_pairs_on_sql(AS_OF_DAY.replace(day=1) - dt.timedelta(days=1))}), l AS ({_pairs_on_sql(AS_OF_DAY)}),
c AS (
  SELECT referral_id, order_id, patient_id, 'removed' AS change FROM e
  WHERE (referral_id, order_id) NOT IN (SELECT (referral_id, order_id) FROM l)
  UNION ALL
  SELECT referral_id, order_id, patient_id, 'added' FROM l
  WHERE (referral_id, order_id) NOT IN (SELECT (referral_id, order_id) FROM e)
),
a AS (
  SELECT referral_id, bool_and(contact_date IS NOT NULL) AS dated FROM f_sched_appt
  WHERE appt_made_dttm IS NULL OR CAST(appt_made_dttm AS DATE) <= {AS_OF} GROUP BY 1
)
SELECT c.*, change = 'removed' AND r.entry_date < {REFERRAL_START_TS} AS aged_out,
       change = 'removed' AND coalesce(o.standing_exp_date < {AS_OF_TS}, false) AS expired,
       change = 'removed' AND coalesce(a.dated, false) AS scheduled
FROM c JOIN referral r ON r.referral_id = c.referral_id JOIN order_proc o ON o.order_proc_id = c.order_id
LEFT JOIN a ON a.referral_id = c.referral_id
"""


def worklist_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many referral-order pairs each worklist rule and excluded value keeps out, so
    that a site can adjust its exclusion lists."""
    return rules.filter_audit(*job_inputs(spark, folder))


_RULES_SQL = f"""
SELECT b.referral_id, b.order_id, r.pat_id, r.sched_status_c, o.order_type_c, o.order_class_c, e.proc_cat_id, z.name AS status,
       coalesce(r.entry_date < {REFERRAL_START_TS}, true) AS f_lookback,
       coalesce(p.pat_living_stat_c = 2, true) AS f_deceased,
       coalesce(lower(rtrim(z.name)) IN {SCHED_EXCLUDED}, true) AS f_scheduling_status,
       coalesce(o.order_type_c IN {ORDER_TYPES_EXCLUDED}, true) AS f_order_type,
       coalesce(o.order_class_c IN {ORDER_CLASSES_EXCLUDED}, true) AS f_order_class,
       coalesce(e.proc_cat_id IN {PROC_CATEGORIES_EXCLUDED}, true) AS f_procedure_category,
       coalesce(o.standing_exp_date < {AS_OF_TS}, false) AS f_expired,
       EXISTS (SELECT 1 FROM f_sched_appt a WHERE a.referral_id = b.referral_id)
         AND NOT EXISTS (SELECT 1 FROM f_sched_appt a WHERE a.referral_id = b.referral_id AND a.contact_date IS NULL) AS f_appointment
FROM (SELECT DISTINCT referral_id, order_id FROM referral_order_id) b
JOIN referral r ON r.referral_id = b.referral_id
JOIN order_proc o ON o.order_proc_id = b.order_id
LEFT JOIN patient p ON p.pat_id = r.pat_id
LEFT JOIN clarity_eap e ON e.proc_id = o.proc_id
LEFT JOIN zc_codes z ON z.code_set = 'zc_sched_status' AND z.code = r.sched_status_c
"""
_RULE_VALUES = {
    "scheduling_status": "status", "order_type": "CAST(order_type_c AS VARCHAR)", "order_class": "order_class_c",
    "procedure_category": "proc_cat_id",
}
_FAILED_SQL = " + ".join(f"CAST(f_{rule} AS INTEGER)" for rule in rules.RULES)

WORKLIST_FILTER_AUDIT_SQL = f"WITH t AS (SELECT *, {_FAILED_SQL} AS n FROM ({_RULES_SQL}) x)" + " UNION ALL ".join(
    f"""
SELECT '{rule}' AS rule, {_RULE_VALUES.get(rule, "CAST(NULL AS VARCHAR)")} AS value, count(*) AS failed_pairs,
       count(*) FILTER (WHERE n = 1) AS only_failed_pairs FROM t WHERE f_{rule} GROUP BY ALL""" for rule in rules.RULES)


def missed_appointment_referrals(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs missing from the worklist only because of appointments that were canceled or
    missed and never replaced, so that schedulers can rebook them."""
    return rules.missed_appointments(*job_inputs(spark, folder))


MISSED_APPOINTMENT_REFERRALS_SQL = f"""
WITH t AS (SELECT *, {_FAILED_SQL} AS n FROM ({_RULES_SQL}) x),
a AS (
  SELECT a.*, z.name, coalesce(lower(rtrim(z.name)) IN ('canceled', 'no show', 'left without seen'), false) AS missed
  FROM f_sched_appt a LEFT JOIN zc_codes z ON z.code_set = 'zc_appt_status' AND z.code = a.appt_status_c
),
s AS (
  SELECT referral_id, count(DISTINCT pat_enc_csn_id) AS missed_appointments,
         max(contact_date) AS last_appointment_date,
         first(name ORDER BY contact_date DESC, pat_enc_csn_id DESC) AS last_appointment_status
  FROM a GROUP BY 1 HAVING bool_and(missed)
)
SELECT t.referral_id, t.order_id, t.pat_id AS patient_id, e.hsp_account_id AS account_number,
       CAST(date_diff('day', CAST(o.ordering_date AS DATE), {AS_OF}) AS INTEGER) AS order_age, s.missed_appointments,
       s.last_appointment_date, s.last_appointment_status,
       CAST(date_diff('day', CAST(s.last_appointment_date AS DATE), {AS_OF}) AS INTEGER) AS days_since_appointment
FROM t JOIN s ON s.referral_id = t.referral_id JOIN order_proc o ON o.order_proc_id = t.order_id
LEFT JOIN pat_enc e ON e.pat_enc_csn_id = o.pat_enc_csn_id
WHERE t.n = 1 AND t.f_appointment
"""


def referral_coverage_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every recent membership span of the worklist's coverages, with plan details, to
    show what a rank-1 miss hides."""
    return coverage.coverage_history(*job_inputs(spark, folder))


REFERRAL_COVERAGE_HISTORY_SQL = f"""
WITH p AS (
  SELECT DISTINCT w.patient_id, w.referral_id, w.order_id, CAST(o.ordering_date AS DATE) AS order_date, ri.cvg_id
  FROM ({UNSCHEDULED_REFERRAL_PAIRS_SQL}) w JOIN ({REFERRAL_INFO_SQL}) ri ON ri.referral_id = w.referral_id
  JOIN order_proc o ON o.order_proc_id = w.order_id
),
v AS (
  SELECT DISTINCT coverage_id, pat_id, mem_eff_from_date AS f, mem_eff_to_date AS t,
         CAST(dense_rank() OVER (PARTITION BY pat_id, coverage_id ORDER BY mem_eff_to_date NULLS FIRST) AS INTEGER) AS span_rank
  FROM ({COVERAGE_INFO_SQL}) c
),
h AS (
  SELECT p.*, v.f, v.t, v.span_rank,
         coalesce(v.f <= p.order_date AND (v.t IS NULL OR v.t >= p.order_date), false) AS covers
  FROM p JOIN v ON v.coverage_id = p.cvg_id AND v.pat_id = p.patient_id
)
SELECT h.patient_id, h.referral_id, h.order_id, h.order_date, h.cvg_id AS coverage_id, h.f AS insurance_effective_date,
       h.t AS insurance_expiration_date, h.span_rank, h.covers AS covers_order_date,
       h.covers AND NOT bool_or(h.covers AND h.span_rank = 1) OVER (PARTITION BY h.referral_id, h.order_id, h.cvg_id) AS hidden,
       g.filing_order, y.benefit_plan_name AS insurance_code, y.payor_name AS insurance_payor_name,
       c.subscr_name AS insurance_policy_holder, c.subscr_num AS insurance_member_id, c.group_num AS insurance_group_number,
       e.bp_addr_line1 AS insurance_address1, e.bp_addr_line2 AS insurance_address2, e.bp_city AS insurance_city,
       z.name AS insurance_state, e.bp_zip AS insurance_zip, e.bp_phone AS insurance_phone, e.bp_fax AS insurance_fax
FROM h
LEFT JOIN coverage_details g ON g.source = 'pat_cvg_file_order' AND g.coverage_id = h.cvg_id AND g.pat_id = h.patient_id
LEFT JOIN coverage_details y ON y.source = 'v_coverage_payor_plan' AND y.coverage_id = h.cvg_id
LEFT JOIN coverage_details c ON c.source = 'coverage' AND c.coverage_id = h.cvg_id
LEFT JOIN master_details e ON e.source = 'clarity_epp' AND e.id = y.benefit_plan_id AND e.payor_id = y.payor_id
LEFT JOIN zc_codes z ON z.code_set = 'zc_state' AND z.code = e.bp_state_c
"""


def worklist_backlog_trend(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """How each department's worklist grew or shrank, month end by month end, up to the run date."""
    src, cfg = job_inputs(spark, folder)
    return runs.backlog_trend(src, cfg, runs.month_ends(cfg.as_of, months))


_DAYS = runs.month_ends(AS_OF_DAY, 12)
WORKLIST_BACKLOG_TREND_SQL = f"""
WITH d AS (SELECT unnest([{", ".join(f"DATE '{d}'" for d in _DAYS)}]) AS run_date, unnest(range(12)) AS i),
w AS ({" UNION ALL ".join(f"SELECT {i} AS i, * FROM ({_pairs_on_sql(d)}) x{i}" for i, d in enumerate(_DAYS))}),
b AS (
  SELECT coalesce(n.i, p.i + 1) AS i, coalesce(n.department_id, p.department_id) AS department_id,
         n.referral_id, n.patient_id, n.order_date, n.i IS NOT NULL AS now, p.i IS NOT NULL AS before
  FROM w n FULL JOIN w p ON p.i + 1 = n.i AND p.referral_id = n.referral_id AND p.order_id = n.order_id
)
SELECT d.run_date, b.department_id, m.department_name, count(*) FILTER (WHERE now) AS pairs,
       count(DISTINCT b.referral_id) AS referrals, count(DISTINCT b.patient_id) AS patients,
       CASE WHEN d.i > 0 THEN count(*) FILTER (WHERE now AND NOT before) END AS added,
       CASE WHEN d.i > 0 THEN count(*) FILTER (WHERE before AND NOT now) END AS removed,
       median(date_diff('day', b.order_date, d.run_date)) AS median_order_age
FROM b JOIN d ON d.i = b.i
LEFT JOIN master_details m ON m.source = 'clarity_dep' AND m.id = b.department_id
GROUP BY d.i, d.run_date, b.department_id, m.department_name
"""
