"""Referral-side datasets: recent referrals, their appointments and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.config import WorklistConfig
from carepath.functions.dates import calendar_day
from carepath.operators.filters import (
    exclude_names,
    not_equal,
    open_or_recent,
    within_lookback,
)
from carepath.operators.joins import decode, join_first_line, semi_join
from carepath.plans.enrich import null_columns, optional_enrich
from carepath.operators.ranking import first_per_group, number_within
from carepath.sources.tables import Sources

REFERRAL_INFO_COLUMNS = (
    "referral_id", "order_id", "pat_id", "entry_date", "close_date", "pat_mrn_id",
    "pat_first_name", "pat_last_name", "birth_date", "pat_living_stat_c", "send_sms_yn",
    "sched_status", "cvg_id",
)


def living_patients(src: Sources, cfg: WorklistConfig) -> DataFrame:
    """Patients whose living status is not the deceased code; NULL status drops."""
    return not_equal(src.table("patient"), "pat_living_stat_c", cfg.deceased_code)


def recent_referrals(src: Sources, cfg: WorklistConfig) -> DataFrame:
    """Referrals inside the lookback whose scheduling status is not excluded."""
    ref = within_lookback(src.table("referral"), "entry_date", cfg.as_of, cfg.referral_lookback_days)
    ref = decode(ref, src.codes("zc_sched_status"), "sched_status_c", "sched_status")
    return exclude_names(ref, "sched_status", cfg.excluded_sched_statuses)


def _patient_details(src: Sources, patients: DataFrame) -> DataFrame:
    """Decoded demographics, first race line, preferred mobile phone and the
    specialty of the patient's primary department."""
    p = patients
    for code_col, code_set, out in (
        ("pat_name_suffix_c", "zc_suffix", "suffix"),
        ("state_c", "zc_state", "patient_state"),
        ("sex_c", "zc_sex", "patient_sex"),
        ("ethnic_group_c", "zc_ethnic_group", "patient_ethnicity"),
        ("marital_status_c", "zc_marital_status", "patient_marital_status"),
        ("language_c", "zc_language", "patient_language"),
    ):
        p = decode(p, src.codes(code_set), code_col, out)
    # First-listed race, filtered before the join like any first line.
    p = optional_enrich(
        src, p, "patient_race", "pat_id", "pat_id", {"patient_race": "patient_race"},
        prepare=lambda race: decode(
            race.filter(F.col("line") == 1), src.codes("zc_pat_race"), "patient_race_c", "patient_race"
        ),
    )
    # Preferred mobile phone: communication type 1 with priority 1.
    p = optional_enrich(
        src, p, "other_communctn", "pat_id", "pat_id", {"patient_cell_phone": "other_communic_num"},
        prepare=lambda phone: phone.filter(
            (F.col("other_communic_c") == 1) & (F.col("contact_priority") == 1)
        ),
    )
    return optional_enrich(
        src, p, "clarity_dep", "cur_prim_loc_id", "department_id", {"pat_specialty": "specialty"}
    )


def _referral_details(src: Sources, ref: DataFrame) -> DataFrame:
    """Decoded referral codes and the referred-to provider, department and place."""
    r = ref
    for code_col, code_set, out in (
        ("rfl_status_c", "zc_rfl_status", "referral_status"),
        ("rfl_class_c", "zc_rfl_class", "rfl_class"),
        ("rfl_type_c", "zc_rfl_type", "rfl_type"),
        ("ref_status_c", "zc_ref_status", "ref_status_detail"),
        ("rsn_for_rfl_c", "zc_rsn_for_rfl", "rsn_for_rfl"),
    ):
        r = decode(r, src.codes(code_set), code_col, out)
    r = optional_enrich(src, r, "clarity_ser", "referral_prov_id", "prov_id", {"ref_to_prov": "prov_name", "__ref_prov": "prov_id"})
    r = optional_enrich(src, r, "clarity_ser_2", "__ref_prov", "prov_id", {"ref_to_prov_npi": "npi"})
    r = optional_enrich(
        src, r, "clarity_dep", "refd_to_dept_id", "department_id", {"ref_to_dept": "department_name"}
    )
    r = optional_enrich(
        src, r, "clarity_loc", "refd_to_loc_pos_id", "loc_id", {"ref_to_loc_name": "loc_name", "__ref_pos_id": "loc_id"}
    )
    r = optional_enrich(
        src,
        r,
        "clarity_pos",
        "__ref_pos_id",
        "pos_id",
        {
            "ref_to_addr_1": "address_line_1",
            "ref_to_loc_city": "city",
            "ref_to_loc_state": "pos_state",
            "ref_to_loc_zip": "zip",
            "ref_to_loc_area_code": "area_code",
            "ref_to_loc_phone": "phone",
        },
        prepare=lambda pos: decode(pos, src.codes("zc_state"), "state_c", "pos_state"),
    )
    return r


PATIENT_DETAIL_COLUMNS = (
    "pat_middle_name", "suffix", "add_line_1", "add_line_2", "city", "patient_state", "zip",
    "ssn", "patient_cell_phone", "home_phone", "work_phone", "email_address", "patient_sex",
    "patient_ethnicity", "patient_marital_status", "patient_race", "patient_language",
    "notif_pat_email_yn", "pat_specialty",
)
REFERRAL_DETAIL_COLUMNS = (
    "referral_status", "rfl_class", "rfl_type", "ref_status_detail", "rsn_for_rfl",
    "ref_to_prov", "ref_to_prov_npi", "ref_to_dept", "ref_to_loc_name", "ref_to_addr_1",
    "ref_to_loc_city", "ref_to_loc_state", "ref_to_loc_zip", "ref_to_loc_area_code",
    "ref_to_loc_phone",
)


def referral_info(src: Sources, cfg: WorklistConfig, detail: bool = False, coverage: bool = True) -> DataFrame:
    """Recent referral-order links of living patients, with first-listed coverage.

    One row per bridge row and line-1 coverage row: repeated links or
    several line-1 coverages repeat the referral.  The living-status test
    rejects a missing patient, so the patient join is an inner join.
    Referral- and patient-level decoding happens before the bridge fans
    rows out.  ``coverage=False`` leaves ``cvg_id`` NULL and joins no coverage.
    """
    ref = recent_referrals(src, cfg)
    pat = living_patients(src, cfg)
    if detail:
        # Only patients with a recent referral look up their details.
        rows = _patient_details(src, _referral_details(src, ref.join(pat, "pat_id", "inner")))
    else:
        rows = ref.join(pat.select("pat_id", "pat_mrn_id", "pat_first_name", "pat_last_name", "birth_date",
                                   "pat_living_stat_c", "send_sms_yn"), "pat_id", "inner")
    bridge = src.table("referral_order_id").select("referral_id", "order_id")
    rows = rows.join(bridge, "referral_id", "inner")
    if coverage:
        rows = join_first_line(rows, src.table("referral_cvg"), "referral_id", ["cvg_id"])
    else:
        rows = rows.withColumn("cvg_id", F.lit(None).cast("bigint"))
    columns = [F.col(c) for c in REFERRAL_INFO_COLUMNS if c != "birth_date"]
    columns.insert(8, calendar_day("birth_date").alias("birth_date"))
    if detail:
        columns += [F.col(c) for c in PATIENT_DETAIL_COLUMNS + REFERRAL_DETAIL_COLUMNS
                    if c not in REFERRAL_INFO_COLUMNS]
    return rows.select(*columns)


# Columns of referral_info that come from the patient and from the referral.
PATIENT_COLUMNS = (
    "pat_mrn_id", "pat_first_name", "pat_last_name", "birth_date", "pat_living_stat_c", "send_sms_yn",
) + PATIENT_DETAIL_COLUMNS
REFERRAL_COLUMNS = ("entry_date", "close_date", "sched_status") + REFERRAL_DETAIL_COLUMNS


def referral_keys(src: Sources, cfg: WorklistConfig) -> DataFrame:
    """The ids in ``referral_info``, each combination once, for rows that get the
    other columns from ``with_referral_details``."""
    return referral_info(src, cfg).select("referral_id", "order_id", "pat_id", "cvg_id").distinct()


def with_referral_details(src: Sources, cfg: WorklistConfig, rows: DataFrame, prefix: str = "") -> DataFrame:
    """Adds the patient's and the referral's columns of the detailed ``referral_info`` to
    rows that have its ids; all names carry ``prefix``."""
    ref = recent_referrals(src, cfg)
    patients = _patient_details(src, semi_join(living_patients(src, cfg), ref, "pat_id", "pat_id"))
    patients = patients.withColumn("birth_date", calendar_day("birth_date")).select("pat_id", *PATIENT_COLUMNS)
    referrals = _referral_details(src, ref).select("referral_id", "pat_id", *REFERRAL_COLUMNS)
    # Referrals come last: their ids spread the rows evenly, and the extract's DISTINCT can use that.
    for details, keys in ((patients, ["pat_id"]), (referrals, ["referral_id", "pat_id"])):
        rows = rows.join(details.toDF(*[prefix + c for c in details.columns]), [prefix + k for k in keys])
    return rows


def worklist_referral_keys(referrals: DataFrame) -> DataFrame:
    """Distinct referral ids of ``referral_info`` with their row counts."""
    return referrals.groupBy("referral_id").agg(F.count(F.lit(1)).alias("rows"))


def _with_appt_status(src: Sources, appts: DataFrame) -> DataFrame:
    decoded = decode(appts, src.codes("zc_appt_status"), "appt_status_c", "appt_status")
    return decoded.select(*appts.columns, "appt_status")


def all_appointments(src: Sources) -> DataFrame:
    """Every appointment with all its columns and the decoded status."""
    return _with_appt_status(src, src.table("f_sched_appt"))


def schedule_info(src: Sources, referrals: DataFrame) -> DataFrame:
    """Every appointment of a referral in ``referrals``, each source row once,
    with all its columns and the decoded status."""
    appts = semi_join(src.table("f_sched_appt"), referrals, "referral_id", "referral_id")
    return _with_appt_status(src, appts)


COVERAGE_INFO_COLUMNS = (
    "coverage_id", "pat_id", "line", "mem_eff_from_date", "mem_eff_to_date",
)
COVERAGE_DETAIL_COLUMNS = (
    "pat_benefit_plan_name", "pat_payor_name", "payor_id", "subscr_name", "subscr_num",
    "group_num", "bp_addr_line1", "bp_addr_line2", "bp_city", "bp_state", "bp_zip",
    "bp_phone", "bp_fax",
)


def recent_spans(
    src: Sources, cfg: WorklistConfig, referrals: DataFrame | None, detail: bool = False
) -> DataFrame:
    """Open or recently ended spans of the referrals' first-listed coverages
    (of every coverage when ``referrals`` is None).

    The member is not checked against the referral's patient here; the
    worklist matches the patient when it attaches the span.
    """
    spans = src.table("coverage_mem_list")
    if referrals is not None:
        spans = semi_join(spans, referrals, "coverage_id", "cvg_id")
    spans = open_or_recent(spans, "mem_eff_to_date", cfg.as_of, cfg.coverage_lookback_days)
    spans = spans.select(*COVERAGE_INFO_COLUMNS)
    if detail:
        spans = optional_enrich(
            src, spans, "v_coverage_payor_plan", "coverage_id", "coverage_id",
            {"payor_id": "payor_id", "benefit_plan_id": "benefit_plan_id",
             "pat_benefit_plan_name": "benefit_plan_name", "pat_payor_name": "payor_name"},
        )
        spans = optional_enrich(
            src, spans, "coverage", "coverage_id", "coverage_id",
            {"subscr_name": "subscr_name", "subscr_num": "subscr_num", "group_num": "group_num"},
        )
        epp_columns = {c: c for c in ("bp_addr_line1", "bp_addr_line2", "bp_city", "bp_state",
                                      "bp_zip", "bp_phone", "bp_fax")}
        epp = decode(src.table("clarity_epp"), src.codes("zc_state"), "bp_state_c", "bp_state")
        if src.has("clarity_epp"):
            epp = epp.select(
                F.col("payor_id").alias("__epp_payor"), F.col("benefit_plan_id").alias("__epp_plan"),
                *epp_columns,
            )
            spans = spans.join(
                epp,
                (spans["payor_id"] == epp["__epp_payor"]) & (spans["benefit_plan_id"] == epp["__epp_plan"]),
                "left",
            )
        else:
            spans = null_columns(spans, epp_columns, epp)
        spans = spans.select(*COVERAGE_INFO_COLUMNS, *COVERAGE_DETAIL_COLUMNS)
    return spans


# Rank 1 is the open-ended span, else the one ending earliest.  The filing
# order of a coverage is the same for every span of a (patient, coverage)
# group, so it never separates spans and is not part of the ordering.
SPAN_ORDER = ("mem_eff_to_date",)


def coverage_info(
    src: Sources, cfg: WorklistConfig, referrals: DataFrame | None, detail: bool = False
) -> DataFrame:
    """Recent spans numbered per (patient, coverage); all numbers are kept."""
    spans = recent_spans(src, cfg, referrals, detail)
    return number_within(spans, ["pat_id", "coverage_id"], list(SPAN_ORDER), rn="rn")


def rank1_spans(
    src: Sources, cfg: WorklistConfig, referrals: DataFrame | None, detail: bool = False
) -> DataFrame:
    """The span ``coverage_info`` numbers 1 in each (patient, coverage) group,
    found by an aggregation instead of numbering every span."""
    spans = recent_spans(src, cfg, referrals, detail)
    return first_per_group(spans, ["pat_id", "coverage_id"], list(SPAN_ORDER)).withColumn(
        "rn", F.lit(1)
    )
