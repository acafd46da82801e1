"""Single-filter jobs: each applies one of the worklist's row tests to its
source table, so a site can inspect what a parameter keeps or drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath.config import OPTIONAL_EXCLUDED_ORDER_TYPE_NAMES
from carepath.jobs.sql_text import (
    AS_OF_TS,
    COVERAGE_START_TS,
    ORDER_CLASSES_EXCLUDED,
    ORDER_TYPES_EXCLUDED,
    PROC_CATEGORIES_EXCLUDED,
    REFERRAL_START_TS,
    SCHED_EXCLUDED,
    TYPE_NAMES_EXCLUDED,
)
from carepath.operators.filters import (
    exclude_names,
    exclude_values,
    keep_flag,
    keep_null,
    not_equal,
    not_expired,
    open_or_recent,
    within_lookback,
)
from carepath.operators.joins import decode
from carepath.plans.orders import filtered_orders
from carepath.jobs.inputs import job_inputs


def referrals_in_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Referrals entered on or after the run date minus the lookback (no upper bound)."""
    src, cfg = job_inputs(spark, folder)
    return within_lookback(src.table("referral"), "entry_date", cfg.as_of, cfg.referral_lookback_days)


REFERRALS_IN_LOOKBACK_SQL = f"SELECT * FROM referral WHERE entry_date >= {REFERRAL_START_TS}"


def living_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patients not recorded as deceased; an unknown living status drops the patient."""
    src, cfg = job_inputs(spark, folder)
    pat = not_equal(src.table("patient"), "pat_living_stat_c", cfg.deceased_code)
    return pat.select("pat_id", "pat_mrn_id", "pat_last_name", "pat_living_stat_c", "send_sms_yn")


LIVING_PATIENTS_SQL = """
SELECT pat_id, pat_mrn_id, pat_last_name, pat_living_stat_c, send_sms_yn
FROM patient WHERE pat_living_stat_c <> 2
"""


def referrals_sched_status_allowed(spark: SparkSession, folder: str) -> DataFrame:
    """Referrals whose decoded scheduling status is not excluded (case and
    trailing blanks ignored); NULL or unknown codes drop the referral."""
    src, cfg = job_inputs(spark, folder)
    ref = decode(src.table("referral"), src.codes("zc_sched_status"), "sched_status_c", "sched_status")
    ref = exclude_names(ref, "sched_status", cfg.excluded_sched_statuses)
    return ref.select("referral_id", "sched_status_c", "sched_status")


REFERRALS_SCHED_STATUS_ALLOWED_SQL = f"""
SELECT r.referral_id, r.sched_status_c, z.name AS sched_status
FROM referral r
LEFT JOIN zc_codes z ON z.code_set = 'zc_sched_status' AND z.code = r.sched_status_c
WHERE lower(rtrim(z.name)) NOT IN {SCHED_EXCLUDED}
"""


def orders_type_allowed(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose type code is not excluded; a NULL type drops the order."""
    src, cfg = job_inputs(spark, folder)
    orders = exclude_values(src.table("order_proc"), "order_type_c", cfg.excluded_order_types)
    return orders.select("order_proc_id", "order_type_c")


ORDERS_TYPE_ALLOWED_SQL = f"""
SELECT order_proc_id, order_type_c FROM order_proc WHERE order_type_c NOT IN {ORDER_TYPES_EXCLUDED}
"""


def orders_class_allowed(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose class code text is not excluded; compared as exact text."""
    src, cfg = job_inputs(spark, folder)
    orders = exclude_values(
        src.table("order_proc"), "order_class_c", [str(c) for c in cfg.excluded_order_classes]
    )
    return orders.select("order_proc_id", "order_class_c")


ORDERS_CLASS_ALLOWED_SQL = f"""
SELECT order_proc_id, order_class_c FROM order_proc WHERE order_class_c NOT IN {ORDER_CLASSES_EXCLUDED}
"""


def orders_category_allowed(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose procedure's category is not excluded; an order without a
    procedure row or category drops."""
    src, cfg = job_inputs(spark, folder)
    procs = exclude_values(
        src.table("clarity_eap").select("proc_id", "proc_cat_id"),
        "proc_cat_id",
        [str(c) for c in cfg.excluded_proc_categories],
    )
    orders = src.table("order_proc").select("order_proc_id", "proc_id")
    return orders.join(procs, "proc_id", "inner").select("order_proc_id", "proc_id", "proc_cat_id")


ORDERS_CATEGORY_ALLOWED_SQL = f"""
SELECT o.order_proc_id, o.proc_id, e.proc_cat_id
FROM order_proc o JOIN clarity_eap e ON e.proc_id = o.proc_id
WHERE e.proc_cat_id NOT IN {PROC_CATEGORIES_EXCLUDED}
"""


def unexpired_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with no expiry or expiring at or after midnight of the run date."""
    src, cfg = job_inputs(spark, folder)
    orders = not_expired(src.table("order_proc"), "standing_exp_date", cfg.as_of)
    return orders.select("order_proc_id", "standing_exp_date")


UNEXPIRED_ORDERS_SQL = f"""
SELECT order_proc_id, standing_exp_date FROM order_proc
WHERE standing_exp_date IS NULL OR standing_exp_date >= {AS_OF_TS}
"""


def coverage_open_or_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Membership spans that are open-ended or ended within the coverage lookback."""
    src, cfg = job_inputs(spark, folder)
    return open_or_recent(
        src.table("coverage_mem_list"), "mem_eff_to_date", cfg.as_of, cfg.coverage_lookback_days
    )


COVERAGE_OPEN_OR_RECENT_SQL = f"""
SELECT * FROM coverage_mem_list
WHERE mem_eff_to_date IS NULL OR mem_eff_to_date >= {COVERAGE_START_TS}
"""


def undated_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Appointments with no date yet, whatever their status."""
    src, _ = job_inputs(spark, folder)
    return keep_null(src.table("f_sched_appt"), "contact_date").select(
        "pat_enc_csn_id", "referral_id", "appt_status_c"
    )


UNDATED_APPOINTMENTS_SQL = """
SELECT pat_enc_csn_id, referral_id, appt_status_c FROM f_sched_appt WHERE contact_date IS NULL
"""


def orders_type_name_allowed(
    spark: SparkSession, folder: str, names: tuple[str, ...] = OPTIONAL_EXCLUDED_ORDER_TYPE_NAMES
) -> DataFrame:
    """Orders whose decoded type name is not on the optional name list,
    by default the commonly excluded names; an empty list keeps every order."""
    src, cfg = job_inputs(spark, folder)
    orders = decode(src.table("order_proc"), src.codes("zc_order_type"), "order_type_c", "order_type")
    return exclude_names(orders, "order_type", names).select("order_proc_id", "order_type")


ORDERS_TYPE_NAME_ALLOWED_SQL = f"""
SELECT o.order_proc_id, z.name AS order_type
FROM order_proc o
LEFT JOIN zc_codes z ON z.code_set = 'zc_order_type' AND z.code = o.order_type_c
WHERE lower(rtrim(z.name)) NOT IN {TYPE_NAMES_EXCLUDED}
"""


def primary_dx_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Encounter diagnosis rows flagged primary ('Y' ignoring case and trailing blanks)."""
    src, _ = job_inputs(spark, folder)
    return keep_flag(src.table("pat_enc_dx"), "primary_dx_yn", "Y").select(
        "pat_enc_csn_id", "line", "dx_id", "primary_dx_yn"
    )


PRIMARY_DX_ROWS_SQL = """
SELECT pat_enc_csn_id, line, dx_id, primary_dx_yn FROM pat_enc_dx
WHERE lower(rtrim(primary_dx_yn)) = 'y'
"""


def in_scope_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders passing the type, class, category and expiry tests together."""
    src, cfg = job_inputs(spark, folder)
    return filtered_orders(src, cfg).select("order_proc_id")


IN_SCOPE_ORDERS_SQL = f"""
SELECT o.order_proc_id
FROM order_proc o LEFT JOIN clarity_eap e ON e.proc_id = o.proc_id
WHERE o.order_type_c NOT IN {ORDER_TYPES_EXCLUDED}
  AND o.order_class_c NOT IN {ORDER_CLASSES_EXCLUDED}
  AND e.proc_cat_id NOT IN {PROC_CATEGORIES_EXCLUDED}
  AND (o.standing_exp_date IS NULL OR o.standing_exp_date >= {AS_OF_TS})
"""
