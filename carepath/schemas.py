"""Declared schemas of the source tables.

Types follow the reporting database's conventions: ``*_id`` columns are
``bigint`` (patient and provider ids are text), ``*_c`` columns are ``int``
codes decoded through ``zc_codes``, date-times carry no time zone
(``timestamp_ntz``) and everything else is text.

``CORE_TABLES`` are required by the worklist.  ``OPTIONAL_TABLES`` only add
descriptive columns to the full extract (provider, department, location,
payor and diagnosis-master details); when a site does not supply one, the
columns it would add are NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "ts": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


CORE_TABLES: dict[str, T.StructType] = {
    "patient": _schema(
        "pat_id string, pat_mrn_id string, pat_first_name string, pat_last_name string,"
        " pat_middle_name string, pat_name_suffix_c int, add_line_1 string, add_line_2 string,"
        " city string, state_c int, zip string, birth_date ts, ssn string, home_phone string,"
        " work_phone string, email_address string, sex_c int, ethnic_group_c int,"
        " marital_status_c int, language_c int, cur_prim_loc_id bigint, pat_living_stat_c int,"
        " send_sms_yn string, notif_pat_email_yn string"
    ),
    "referral": _schema(
        "referral_id bigint, entry_date ts, close_date ts, pat_id string, rfl_status_c int,"
        " sched_status_c int, referral_prov_id string, rsn_for_rfl_c int, rfl_class_c int,"
        " rfl_type_c int, ref_status_c int, refd_to_dept_id bigint, refd_to_loc_pos_id bigint"
    ),
    "referral_order_id": _schema("referral_id bigint, line int, order_id bigint"),
    "referral_cvg": _schema("referral_id bigint, line int, cvg_id bigint"),
    "order_proc": _schema(
        "order_proc_id bigint, pat_id string, pat_enc_csn_id bigint, ordering_date ts,"
        " order_inst ts, description string, proc_id bigint, standing_exp_date ts,"
        " order_status_c int, order_result_status_c int, authrzing_prov_id string,"
        " order_type_c int, authrzing_dept_id bigint, fin_class_c int, order_class_c string"
    ),
    "clarity_eap": _schema(
        "proc_id bigint, proc_code string, proc_name string, order_display_name string,"
        " proc_cat_id string"
    ),
    "clarity_eap_ot": _schema(
        "proc_id bigint, contact_date ts, cpt_code string, description string, name_history string"
    ),
    "pat_enc": _schema(
        "pat_enc_csn_id bigint, pat_id string, contact_date ts, hsp_account_id bigint,"
        " adt_pat_class_c int, department_id bigint, referral_id bigint"
    ),
    "pat_enc_dx": _schema(
        "pat_enc_csn_id bigint, line int, dx_id bigint, primary_dx_yn string, comments string"
    ),
    "f_sched_appt": _schema(
        "pat_enc_csn_id bigint, referral_id bigint, pat_id string, contact_date ts,"
        " appt_status_c int, department_id bigint, prov_id string, appt_made_dttm ts,"
        " appt_length int"
    ),
    "coverage_mem_list": _schema(
        "coverage_id bigint, line int, pat_id string, mem_eff_from_date ts,"
        " mem_eff_to_date ts, mem_covered_yn string"
    ),
    "zc_codes": _schema("code_set string, code int, name string"),
}

OPTIONAL_TABLES: dict[str, T.StructType] = {
    "coverage": _schema(
        "coverage_id bigint, payor_id bigint, subscr_name string, subscr_num string,"
        " group_num string"
    ),
    "clarity_epm": _schema("payor_id bigint, payor_name string"),
    "other_communctn": _schema(
        "pat_id string, other_communic_c int, contact_priority int, other_communic_num string"
    ),
    "patient_race": _schema("pat_id string, line int, patient_race_c int"),
    "clarity_ser": _schema("prov_id string, prov_name string"),
    "clarity_ser_2": _schema("prov_id string, npi string"),
    "clarity_ser_spec": _schema("prov_id string, line int, specialty string"),
    "clarity_dep": _schema(
        "department_id bigint, department_name string, specialty string, rev_loc_id bigint"
    ),
    "clarity_loc": _schema(
        "loc_id bigint, loc_name string, emerg_phone string, fax_num string,"
        " rpt_grp_six int, rpt_grp_seven int"
    ),
    "clarity_pos": _schema(
        "pos_id bigint, address_line_1 string, address_line_2 string, city string,"
        " state_c int, zip string, area_code string, phone string"
    ),
    "order_proc_2": _schema("order_proc_id bigint, pat_loc_id bigint"),
    "appt_request": _schema("request_id bigint, appt_req_status_c int"),
    "clarity_edg": _schema(
        "dx_id bigint, current_icd10_list string, current_icd9_list string, dx_name string"
    ),
    "pat_cvg_file_order": _schema("pat_id string, coverage_id bigint, filing_order int"),
    "v_coverage_payor_plan": _schema(
        "coverage_id bigint, payor_id bigint, benefit_plan_id bigint, payor_name string,"
        " benefit_plan_name string"
    ),
    "clarity_epp": _schema(
        "payor_id bigint, benefit_plan_id bigint, bp_addr_line1 string, bp_addr_line2 string,"
        " bp_city string, bp_state_c int, bp_zip string, bp_phone string, bp_fax string"
    ),
}

# Optional tables that a folder may hold merged: the file, and the columns whose
# names differ there.
MERGED_TABLES: dict[str, tuple[str, dict[str, str]]] = {
    "clarity_edg": ("master_details", {"dx_id": "id"}),
    "clarity_dep": ("master_details", {"department_id": "id"}),
    "clarity_loc": ("master_details", {"loc_id": "id"}),
    "clarity_pos": ("master_details", {"pos_id": "id"}),
    "clarity_epm": ("master_details", {"payor_id": "id"}),
    "clarity_epp": ("master_details", {"benefit_plan_id": "id"}),
    "clarity_ser": ("person_details", {"prov_id": "person_id"}),
    "clarity_ser_2": ("person_details", {"prov_id": "person_id"}),
    "clarity_ser_spec": ("person_details", {"prov_id": "person_id"}),
    "other_communctn": ("person_details", {"pat_id": "person_id", "contact_priority": "line"}),
    "patient_race": ("person_details", {"pat_id": "person_id"}),
    "coverage": ("coverage_details", {}),
    "v_coverage_payor_plan": ("coverage_details", {}),
    "pat_cvg_file_order": ("coverage_details", {}),
    "order_proc_2": ("order_details", {"order_proc_id": "order_id"}),
    "appt_request": ("order_details", {"request_id": "order_id"}),
}

# Code tables that may come in ``master_details`` instead of ``zc_codes``.
MERGED_CODE_SETS = ("zc_pat_race", "zc_appt_req_status", "zc_loc_rpt_grp_6", "zc_loc_rpt_grp_7")
# The columns that hold those code tables and the codes behind them.
MERGED_CODE_COLUMNS = {"master_details": {"name": T.StringType()}}

ALL_TABLES: dict[str, T.StructType] = {**CORE_TABLES, **OPTIONAL_TABLES}


def schema_of(table: str) -> T.StructType:
    try:
        return ALL_TABLES[table]
    except KeyError:
        raise KeyError(f"no declared schema for table {table!r}") from None


def declared_schema(file: str) -> T.StructType:
    """The schema of a table's files; merged files have the columns of all their tables."""
    if file in ALL_TABLES:
        return schema_of(file)
    fields = {"source": T.StringType()}
    for table, (merged, stored) in MERGED_TABLES.items():
        if merged == file:
            fields |= {stored.get(f.name, f.name): f.dataType for f in schema_of(table).fields}
    for merged, columns in MERGED_CODE_COLUMNS.items():
        if merged == file:
            fields |= columns
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])
