"""Order-side datasets: in-scope orders, their diagnoses and CPT codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.config import WorklistConfig
from carepath.functions.dates import calendar_day
from carepath.operators.filters import exclude_names, exclude_values, keep_flag, not_expired
from carepath.operators.joins import decode, semi_join
from carepath.plans.enrich import optional_enrich
from carepath.operators.ranking import latest_per_key
from carepath.sources.tables import Sources

ORDER_INFO_COLUMNS = (
    "order_proc_id", "pat_id", "order_csn", "order_date", "order_inst", "description",
    "proc_id", "proc_code", "proc_name", "standing_exp_date", "order_type", "order_status",
    "hsp_account_id", "encounter_contact_date", "patient_class",
)
ORDER_DETAIL_COLUMNS = (
    "order_result_status", "order_display_name", "auth_provider", "order_prov_npi",
    "order_prov_specialty", "department_name", "auth_dept_name", "loc_name", "region",
    "campus", "pat_enc_dep", "pos_loc_name", "loc_add", "loc_add_2", "loc_city",
    "loc_state", "loc_zip", "loc_emerg_phone", "loc_fax_num", "financial_class_name",
    "appt_req_status",
)


def filtered_orders(src: Sources, cfg: WorklistConfig, type_name: bool = True) -> DataFrame:
    """Orders passing the type, class, category, expiry and optional type-name
    tests, joined to their procedure.

    Each exclusion list may be empty, which skips that test.  With a
    category list the procedure join is inner (no procedure row, or a NULL
    category, drops the order); without one it is a left join.
    ``type_name=False`` omits ``order_type`` where no test needs it.
    """
    orders = src.table("order_proc")
    orders = exclude_values(orders, "order_type_c", cfg.excluded_order_types)
    orders = exclude_values(orders, "order_class_c", [str(c) for c in cfg.excluded_order_classes])
    orders = not_expired(orders, "standing_exp_date", cfg.as_of)
    if type_name or cfg.excluded_order_type_names:
        orders = decode(orders, src.codes("zc_order_type"), "order_type_c", "order_type")
    orders = exclude_names(orders, "order_type", cfg.excluded_order_type_names)
    procs = src.table("clarity_eap").select(
        "proc_id", "proc_code", "proc_name", "order_display_name", "proc_cat_id"
    )
    if cfg.excluded_proc_categories:
        procs = exclude_values(procs, "proc_cat_id", [str(c) for c in cfg.excluded_proc_categories])
        orders = orders.join(procs, "proc_id", "inner")
    else:
        orders = orders.join(procs, "proc_id", "left")
    if cfg.restrict_orders_to_referrals:
        orders = semi_join(orders, src.table("referral_order_id"), "order_proc_id", "order_id")
    return orders


def encounters(src: Sources, patient_class: bool = True) -> DataFrame:
    """Encounter columns the orders carry, with the decoded patient class."""
    enc = src.table("pat_enc").select(
        F.col("pat_enc_csn_id").alias("__enc_csn"),
        F.col("pat_id").alias("enc_pat_id"),
        "hsp_account_id",
        F.col("contact_date").alias("encounter_contact_date"),
        "adt_pat_class_c",
        F.col("department_id").alias("enc_department_id"),
        F.col("referral_id").alias("enc_referral_id"),
    )
    if not patient_class:
        return enc.withColumn("patient_class", F.lit(None).cast("string"))
    return decode(enc, src.codes("zc_pat_class"), "adt_pat_class_c", "patient_class")


def with_encounter(src: Sources, orders: DataFrame, patient_class: bool = True) -> DataFrame:
    """Left-joins each order's encounter; encounter ids are unique, so one
    row per order, with NULL encounter columns when there is none.
    ``found_csn`` is the encounter's id, where it exists."""
    enc = encounters(src, patient_class)
    return orders.join(enc, orders["pat_enc_csn_id"] == enc["__enc_csn"], "left").withColumnRenamed("__enc_csn", "found_csn")


def _order_details(src: Sources, orders: DataFrame, cfg: WorklistConfig) -> DataFrame:
    """Provider, departments, locations, region and campus, the place of
    service, financial class and appointment-request status of each order.

    The referred-from location name, phone and fax come from the
    encounter department's location, while its address comes from the
    order's own patient location, as in the source report.  Lookups follow
    one another: where a provider or location has no row, what lies behind it
    stays NULL even if a later table holds the id.
    """
    o = decode(orders, src.codes("zc_order_result_status"), "order_result_status_c", "order_result_status")
    o = decode(o, src.codes("zc_fin_class"), "fin_class_c", "financial_class_name")
    o = optional_enrich(src, o, "clarity_ser", "authrzing_prov_id", "prov_id", {"auth_provider": "prov_name", "__prov": "prov_id"})
    o = optional_enrich(src, o, "clarity_ser_2", "__prov", "prov_id", {"order_prov_npi": "npi"})
    o = optional_enrich(
        src, o, "clarity_ser_spec", "__prov", "prov_id", {"order_prov_specialty": "specialty"},
        prepare=lambda spec: spec.filter(F.col("line") == 1),
    )
    o = optional_enrich(src, o, "order_proc_2", "order_proc_id", "order_proc_id", {"pat_loc_id": "pat_loc_id"})
    o = optional_enrich(src, o, "clarity_dep", "pat_loc_id", "department_id",
                        {"department_name": "department_name", "__order_loc_id": "rev_loc_id"})
    o = optional_enrich(src, o, "clarity_dep", "authrzing_dept_id", "department_id",
                        {"auth_dept_name": "department_name"})
    o = optional_enrich(
        src, o, "clarity_loc", "__order_loc_id", "loc_id",
        {"loc_name": "loc_name", "region": "region", "campus": "campus", "__order_pos_id": "loc_id"},
        prepare=lambda loc: decode(
            decode(loc, src.codes("zc_loc_rpt_grp_6"), "rpt_grp_six", "region"),
            src.codes(cfg.campus_code_set), cfg.campus_group, "campus",
        ),
    )
    o = optional_enrich(src, o, "clarity_dep", "enc_department_id", "department_id",
                        {"pat_enc_dep": "department_name", "__enc_loc_id": "rev_loc_id"})
    o = optional_enrich(src, o, "clarity_loc", "__enc_loc_id", "loc_id",
                        {"pos_loc_name": "loc_name", "loc_emerg_phone": "emerg_phone", "loc_fax_num": "fax_num"})
    o = optional_enrich(
        src, o, "clarity_pos", "__order_pos_id", "pos_id",
        {"loc_add": "address_line_1", "loc_add_2": "address_line_2", "loc_city": "city",
         "loc_state": "pos_state", "loc_zip": "zip"},
        prepare=lambda pos: decode(pos, src.codes("zc_state"), "state_c", "pos_state"),
    )
    o = optional_enrich(
        src, o, "appt_request", "order_proc_id", "request_id", {"appt_req_status": "appt_req_status"},
        prepare=lambda req: decode(req, src.codes("zc_appt_req_status"), "appt_req_status_c", "appt_req_status"),
    )
    return o


def order_info(
    src: Sources, cfg: WorklistConfig, detail: bool = False, statuses: bool = True,
    links: DataFrame | None = None, found_csn: bool = False,
) -> DataFrame:
    """In-scope, unexpired orders with procedure, encounter and decoded fields;
    one row per kept order.

    ``statuses=False`` leaves ``order_status`` and ``patient_class`` NULL
    for callers that do not output them, saving their lookups.  With
    ``links`` only orders whose id is among its ``order_id`` are kept, before
    encounters and details are joined.  ``found_csn`` adds the encounter's id
    where the encounter exists.
    """
    orders = filtered_orders(src, cfg)
    if links is not None:
        orders = semi_join(orders, links, "order_proc_id", "order_id")
    if statuses:
        orders = decode(orders, src.codes("zc_order_status"), "order_status_c", "order_status")
        orders = with_encounter(src, orders)
    else:
        orders = orders.withColumn("order_status", F.lit(None).cast("string"))
        orders = with_encounter(src, orders, patient_class=False)
    columns = [
        F.col("order_proc_id"), F.col("pat_id"), F.col("pat_enc_csn_id").alias("order_csn"),
        calendar_day("ordering_date").alias("order_date"), F.col("order_inst"),
        F.col("description"), F.col("proc_id"), F.col("proc_code"), F.col("proc_name"),
        F.col("standing_exp_date"), F.col("order_type"), F.col("order_status"),
        F.col("hsp_account_id"), F.col("encounter_contact_date"), F.col("patient_class"),
    ]
    if found_csn:
        columns.append(F.col("found_csn"))
    if detail:
        orders = _order_details(src, orders, cfg)
        columns += [F.col(c) for c in ORDER_DETAIL_COLUMNS]
    return orders.select(*columns)


def primary_diagnoses(src: Sources) -> DataFrame:
    """Diagnosis rows flagged primary, whether or not their encounter exists."""
    return keep_flag(src.table("pat_enc_dx"), "primary_dx_yn", "Y").select("pat_enc_csn_id", "line", "dx_id")


def with_diagnosis_names(src: Sources, rows: DataFrame, prefix: str = "") -> DataFrame:
    """Adds ``dx_code`` (the ICD-10 list, else the ICD-9 list; an empty string is
    kept) and ``dx_name`` of each row's ``dx_id``; all three names carry ``prefix``."""
    return optional_enrich(
        src, rows, "clarity_edg", f"{prefix}dx_id", "dx_id", {f"{prefix}dx_code": "dx_code", f"{prefix}dx_name": "dx_name"},
        prepare=lambda edg: edg.withColumn("dx_code", F.coalesce("current_icd10_list", "current_icd9_list")),
    )


def encounter_dx(src: Sources, orders: DataFrame | None, detail: bool = False) -> DataFrame:
    """Primary diagnoses of the encounters that carry ``orders`` (of every
    encounter when ``orders`` is None), with their names when ``detail``."""
    dx = primary_diagnoses(src)
    if orders is not None:
        dx = semi_join(dx, orders, "pat_enc_csn_id", "order_csn")
    dx = dx.join(src.table("pat_enc").select("pat_enc_csn_id", "referral_id"), "pat_enc_csn_id", "inner")
    columns = ["pat_enc_csn_id", "referral_id", "dx_id"]
    if detail:
        dx = with_diagnosis_names(src, dx)
        columns += ["dx_code", "dx_name"]
    return dx.select(*columns)


CPT_COLUMNS = ("proc_id", "contact_date", "cpt_code", "description", "name_history")


def latest_cpt(history: DataFrame) -> DataFrame:
    """Newest version of each procedure in ``history``; undated versions rank
    lowest, future dates count."""
    return latest_per_key(history.select(*CPT_COLUMNS), ["proc_id"], ["contact_date"])


def procedure_cpt(src: Sources, orders: DataFrame) -> DataFrame:
    """Newest CPT version of every procedure that ``orders`` order.

    The procedure ids of the orders are pre-aggregated before the semi
    join, so a procedure held by a large share of orders is one row per
    task rather than a hot shuffle partition.
    """
    history = semi_join(src.table("clarity_eap_ot"), orders, "proc_id", "proc_id", distinct_keys=True)
    return latest_cpt(history)
