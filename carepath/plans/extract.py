"""The 105-column worklist extract delivered to schedulers.

Built from the detailed stages (``build_stages(..., detail=True)``) and
the same joins as the worklist.  Column names keep the report's names even
where they mislead: ``patient_opt_out_*`` are the raw send/notify flags,
``patient_deceased_flag`` is the raw living-status code, ``insurance_1_code``
is the plan name, the member name repeats the subscriber, and
``order_procedure`` repeats ``procedure_code``.  Descriptive columns whose
source table a site does not supply are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.config import WorklistConfig
from carepath.functions.dates import calendar_day
from carepath.plans.worklist import WorklistStages, assemble, build_stages
from carepath.sources.tables import Sources

# Output column -> prefixed stage column, in delivery order.  A date in
# brackets means the calendar day of that column.
EXTRACT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("patient_id", "r_pat_id"),
    ("encounter_csn_id", "o_order_csn"),
    ("account_number", "o_hsp_account_id"),
    ("patient_mrn", "r_pat_mrn_id"),
    ("patient_first_name", "r_pat_first_name"),
    ("patient_last_name", "r_pat_last_name"),
    ("patient_middle_name", "r_pat_middle_name"),
    ("patient_suffix", "r_suffix"),
    ("patient_address1", "r_add_line_1"),
    ("patient_address2", "r_add_line_2"),
    ("patient_city", "r_city"),
    ("patient_state", "r_patient_state"),
    ("patient_zip", "r_zip"),
    ("patient_birth_date", "r_birth_date"),
    ("patient_ssn", "r_ssn"),
    ("patient_mobile_phone", "r_patient_cell_phone"),
    ("patient_home_phone", "r_home_phone"),
    ("patient_work_phone", "r_work_phone"),
    ("patient_email", "r_email_address"),
    ("patient_gender", "r_patient_sex"),
    ("patient_ethnicity", "r_patient_ethnicity"),
    ("patient_marital_status", "r_patient_marital_status"),
    ("patient_primary_race", "r_patient_race"),
    ("patient_class", "o_patient_class"),
    ("patient_language", "r_patient_language"),
    ("patient_deceased_flag", "r_pat_living_stat_c"),
    ("patient_opt_out_sms", "r_send_sms_yn"),
    ("patient_opt_out_email", "r_notif_pat_email_yn"),
    ("specialty", "r_pat_specialty"),
    ("encounter_department", "o_pat_enc_dep"),
    ("encounter_contact_date", "[o_encounter_contact_date]"),
    ("referral_id", "r_referral_id"),
    ("referral_class", "r_rfl_class"),
    ("clinical_category", "r_rfl_type"),
    ("referral_status", "r_referral_status"),
    ("referral_status_detail", "r_ref_status_detail"),
    ("referral_entry_date", "[r_entry_date]"),
    ("referral_close_date", "[r_close_date]"),
    ("order_id", "o_order_proc_id"),
    ("order_type", "o_order_type"),
    ("order_date", "o_order_date"),
    ("order_entry_date", "[o_order_inst]"),
    ("order_expiration_date", "o_standing_exp_date"),
    ("order_name", "o_proc_name"),
    ("order_provider_name", "o_auth_provider"),
    ("order_provider_npi", "o_order_prov_npi"),
    ("order_mnemonic", "o_order_display_name"),
    ("order_procedure", "o_proc_code"),
    ("order_description", "o_description"),
    ("order_status", "o_order_status"),
    ("order_result_status", "o_order_result_status"),
    ("order_age", "__order_age"),
    ("ordering_department_name", "o_auth_dept_name"),
    ("ordering_provider_specialty", "o_order_prov_specialty"),
    ("procedure_id", "o_proc_id"),
    ("procedure_code", "o_proc_code"),
    ("dx_code", "d_dx_code"),
    ("dx_description", "d_dx_name"),
    ("cpt_code", "c_cpt_code"),
    ("cpt_procedure_description", "c_description"),
    ("cpt_description", "c_name_history"),
    ("max_procedure_contact_date", "c_contact_date"),
    ("appointment_id", "a_pat_enc_csn_id"),
    ("appointment_date", "a_contact_date"),
    ("appointment_status", "a_appt_status"),
    ("appointment_request_status", "o_appt_req_status"),
    ("scheduling_status", "r_sched_status"),
    ("financial_class", "o_financial_class_name"),
    ("insurance_1_code", "v_pat_benefit_plan_name"),
    ("insurance_1_payor_name", "v_pat_payor_name"),
    ("insurance_1_policy_holder", "v_subscr_name"),
    ("insurance_1_member_name", "v_subscr_name"),
    ("insurance_1_member_id", "v_subscr_num"),
    ("insurance_1_group_number", "v_group_num"),
    ("insurance_1_effective_date", "v_mem_eff_from_date"),
    ("insurance_1_expiration_date", "v_mem_eff_to_date"),
    ("insurance_1_address1", "v_bp_addr_line1"),
    ("insurance_1_address2", "v_bp_addr_line2"),
    ("insurance_1_city", "v_bp_city"),
    ("insurance_1_state", "v_bp_state"),
    ("insurance_1_zip", "v_bp_zip"),
    ("insurance_1_phone", "v_bp_phone"),
    ("insurance_1_fax", "v_bp_fax"),
    ("region", "o_region"),
    ("campus", "o_campus"),
    ("location", "o_loc_name"),
    ("referred_from_location", "o_pos_loc_name"),
    ("referred_from_location_address1", "o_loc_add"),
    ("referred_from_location_address2", "o_loc_add_2"),
    ("referred_from_location_city", "o_loc_city"),
    ("referred_from_location_state", "o_loc_state"),
    ("referred_from_location_zip", "o_loc_zip"),
    ("referred_from_location_phone_number", "o_loc_emerg_phone"),
    ("referred_from_location_fax_number", "o_loc_fax_num"),
    ("referred_to_provider_npi", "r_ref_to_prov_npi"),
    ("referred_to_provider_name", "r_ref_to_prov"),
    ("referred_to_reason", "r_rsn_for_rfl"),
    ("referred_to_location", "r_ref_to_loc_name"),
    ("referred_to_location_address", "r_ref_to_addr_1"),
    ("referred_to_location_city", "r_ref_to_loc_city"),
    ("referred_to_department", "r_ref_to_dept"),
    ("referred_to_location_state", "r_ref_to_loc_state"),
    ("referred_to_location_zip", "r_ref_to_loc_zip"),
    ("referred_to_location_area_code", "r_ref_to_loc_area_code"),
    ("referred_to_location_phone_number", "r_ref_to_loc_phone"),
)


def _column(out: str, source: str) -> F.Column:
    if source.startswith("["):
        return calendar_day(source.strip("[]")).alias(out)
    if out == "order_age":
        return F.col(source).cast("int").alias(out)
    return F.col(source).alias(out)


def unscheduled_referrals(
    src: Sources, cfg: WorklistConfig, stages: WorklistStages | None = None
) -> DataFrame:
    """The distinct 105-column extract rows (unsorted; ``write_extract`` sorts)."""
    stages = stages or build_stages(src, cfg, detail=True, rank_all_spans=False, narrow=False)
    rows = assemble(stages, cfg)
    return rows.select(*[_column(out, source) for out, source in EXTRACT_COLUMNS]).distinct()
