"""Every worklist rule tested on every referral-order pair, instead of filters that drop rows.

A site sees from it what each rule and each excluded value costs, and jobs can ask for
the pairs that fail only certain rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.config import WorklistConfig
from carepath.functions.dates import days_from, on_or_after_day
from carepath.functions.text import text_in
from carepath.operators.joins import decode
from carepath.plans.orders import with_encounter
from carepath.sources.tables import Sources

RULES = ("lookback", "deceased", "scheduling_status", "order_type", "order_class", "procedure_category", "expired", "appointment")


def _failed(rule: str, passes: Column, value: Column | None = None) -> Column:
    """The rule and the tested value where ``passes`` is not true, else NULL."""
    value = F.lit(None) if value is None else value
    return F.when(~F.coalesce(passes, F.lit(False)), F.struct(F.lit(rule).alias("rule"), value.cast("string").alias("value")))


def _failures(*tests: Column) -> Column:
    return F.array_compact(F.array(*tests)) if tests else F.expr("cast(array() as array<struct<rule:string,value:string>>)")


def rule_failures(src: Sources, cfg: WorklistConfig) -> DataFrame:
    """``referral_id``, ``order_id``, ``patient_id`` and ``failures`` of each linked pair whose referral and order exist.

    ``failures`` lists each failed rule with the tested value: the status name, type,
    class or category as stored, NULL if absent and for rules without a value.  A rule
    with an empty exclusion list never fails.  Pairs without failures are exactly the
    worklist's pairs.  Rules about a referral or an order are tested before the two
    are joined, once for each.
    """
    undated = src.table("f_sched_appt").groupBy("referral_id").agg(F.max(F.col("contact_date").isNull()).alias("__undated"))
    living = src.table("patient").select("pat_id", "pat_living_stat_c")
    referrals = decode(src.table("referral"), src.codes("zc_sched_status"), "sched_status_c", "sched_status")
    referrals = referrals.join(living, "pat_id", "left").join(undated, "referral_id", "left")
    tests = [
        _failed("lookback", on_or_after_day("entry_date", cfg.referral_window_start)),
        _failed("deceased", F.col("pat_living_stat_c") != cfg.deceased_code),
        _failed("appointment", F.coalesce("__undated", F.lit(True))),
    ]
    if cfg.excluded_sched_statuses:
        tests.append(_failed("scheduling_status", ~text_in("sched_status", cfg.excluded_sched_statuses), F.col("sched_status")))
    referrals = referrals.select("referral_id", F.col("pat_id").alias("patient_id"), _failures(*tests).alias("__referral"))

    orders = src.table("order_proc")
    tests = [_failed("expired", F.col("standing_exp_date").isNull() | on_or_after_day("standing_exp_date", cfg.as_of))]
    lists = [("order_type", "order_type_c", cfg.excluded_order_types), ("order_class", "order_class_c", cfg.excluded_order_classes)]
    if cfg.excluded_proc_categories:
        orders = orders.join(src.table("clarity_eap").select("proc_id", "proc_cat_id"), "proc_id", "left")
        lists.append(("procedure_category", "proc_cat_id", cfg.excluded_proc_categories))
    tests += [_failed(rule, ~F.col(c).isin(list(values)), F.col(c)) for rule, c, values in lists if values]
    orders = orders.select(F.col("order_proc_id").alias("order_id"), _failures(*tests).alias("__order"))

    links = src.table("referral_order_id").select("referral_id", "order_id").distinct()
    return links.join(referrals, "referral_id").join(orders, "order_id").select(
        "referral_id", "order_id", "patient_id", F.concat("__referral", "__order").alias("failures"))


def filter_audit(src: Sources, cfg: WorklistConfig) -> DataFrame:
    """How many pairs fail each rule with each value, and how many of them nothing else keeps out."""
    failed = rule_failures(src, cfg).select(F.size("failures").alias("n"), F.explode("failures").alias("f"))
    return failed.groupBy("f.rule", "f.value").agg(
        F.count(F.lit(1)).alias("failed_pairs"), F.count_if(F.col("n") == 1).alias("only_failed_pairs"))


MISSED_STATUSES = ("Canceled", "No Show", "Left without seen")


def missed_appointments(src: Sources, cfg: WorklistConfig) -> DataFrame:
    """Pairs that only appointments keep off the worklist, all of them canceled or missed.

    An appointment with an unknown status counts as standing.  Returns each pair with
    its account and order age, the number of such appointments, and the latest one's
    date, status and age in days.
    """
    appointments = decode(src.table("f_sched_appt"), src.codes("zc_appt_status"), "appt_status_c", "appt_status")
    latest = F.max(F.struct("contact_date", "pat_enc_csn_id", "appt_status"))
    standing = ~F.coalesce(text_in("appt_status", MISSED_STATUSES), F.lit(False))
    missed = appointments.groupBy("referral_id").agg(
        F.count_distinct("pat_enc_csn_id").alias("missed_appointments"), latest.alias("last"), F.max(standing).alias("standing"),
    ).filter("not standing")
    pairs = rule_failures(src, cfg).filter(F.expr("size(failures) = 1 and failures[0].rule = 'appointment'"))
    orders = src.table("order_proc").select(F.col("order_proc_id").alias("order_id"), "pat_enc_csn_id", "ordering_date")
    rows = with_encounter(src, pairs.join(missed, "referral_id").join(orders, "order_id"), patient_class=False)
    return rows.select(
        "referral_id", "order_id", "patient_id", F.col("hsp_account_id").alias("account_number"),
        days_from("ordering_date", cfg.as_of).cast("int").alias("order_age"), "missed_appointments",
        F.col("last.contact_date").alias("last_appointment_date"), F.col("last.appt_status").alias("last_appointment_status"),
        days_from("last.contact_date", cfg.as_of).cast("int").alias("days_since_appointment"))
