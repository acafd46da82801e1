"""The 105-column extract with its descriptive tables present.

The descriptive tables are made up for this test: they are derived from the
ids in the given tables, with invented names, codes and addresses.
"""

import collections
import contextlib
import io

import pytest
from pyspark.sql import functions as F

from carepath.config import WorklistConfig
from carepath.plans.extract import unscheduled_referrals
from carepath.plans.worklist import unscheduled_referral_worklist
from carepath.schemas import CORE_TABLES
from carepath.sources.tables import Sources


@pytest.fixture(scope="module")
def detailed(spark, data_root):
    core = Sources.from_folder(spark, f"{data_root}/sf0.001")
    t = {name: core.table(name) for name in CORE_TABLES}
    s = F.col("id").cast("string")
    provs = (t["referral"].select(F.col("referral_prov_id").alias("id"))
             .union(t["order_proc"].select("authrzing_prov_id")).distinct().filter("id IS NOT NULL"))
    depts = (t["pat_enc"].select(F.col("department_id").alias("id"))
             .union(t["referral"].select("refd_to_dept_id"))
             .union(t["order_proc"].select("authrzing_dept_id"))
             .union(t["patient"].select("cur_prim_loc_id")).distinct().filter("id IS NOT NULL"))
    locs = (depts.select((F.col("id") + 100000).alias("id"))
            .union(t["referral"].select("refd_to_loc_pos_id")).distinct().filter("id IS NOT NULL"))
    dx = t["pat_enc_dx"].select(F.col("dx_id").alias("id")).distinct()
    cvg = t["coverage_mem_list"].select(F.col("coverage_id").alias("id")).distinct()
    extra = {
        "clarity_ser": provs.select(F.col("id").alias("prov_id"), F.concat(F.lit("Prov "), s).alias("prov_name")),
        "clarity_ser_2": provs.select(F.col("id").alias("prov_id"), F.concat(F.lit("NPI"), s).alias("npi")),
        "clarity_ser_spec": provs.select(F.col("id").alias("prov_id"), F.lit(1).alias("line"),
                                         F.lit("Cardiology").alias("specialty")),
        "clarity_dep": depts.select(F.col("id").alias("department_id"),
                                    F.concat(F.lit("Dept "), s).alias("department_name"),
                                    F.concat(F.lit("Spec "), s).alias("specialty"),
                                    (F.col("id") + 100000).alias("rev_loc_id")),
        "clarity_loc": locs.select(F.col("id").alias("loc_id"), F.concat(F.lit("Loc "), s).alias("loc_name"),
                                   F.concat(F.lit("E"), s).alias("emerg_phone"),
                                   F.concat(F.lit("F"), s).alias("fax_num"),
                                   F.lit(1).alias("rpt_grp_six"),
                                   F.lit(2).alias("rpt_grp_seven")),
        "clarity_pos": locs.select(F.col("id").alias("pos_id"), F.concat(s, F.lit(" Main St")).alias("address_line_1"),
                                   F.lit(None).cast("string").alias("address_line_2"),
                                   F.lit("Springfield").alias("city"), F.lit(None).cast("int").alias("state_c"),
                                   F.lit("01234").alias("zip"), F.lit("555").alias("area_code"),
                                   F.concat(F.lit("P"), s).alias("phone")),
        "order_proc_2": t["order_proc"].select("order_proc_id", F.col("authrzing_dept_id").alias("pat_loc_id")),
        "other_communctn": t["patient"].select(
            "pat_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("other_communic_c")
        ).select("pat_id", "other_communic_c", F.lit(1).alias("contact_priority"),
                 F.concat(F.lit("555-"), F.col("pat_id"), F.col("other_communic_c").cast("string"))
                 .alias("other_communic_num")),
        "clarity_edg": dx.select(
            F.col("id").alias("dx_id"),
            F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 3 == 1, "")
            .otherwise(F.concat(F.lit("I10."), s)).alias("current_icd10_list"),
            F.concat(F.lit("9."), s).alias("current_icd9_list"),
            F.concat(F.lit("Dx "), s).alias("dx_name")),
        "coverage": cvg.select(F.col("id").alias("coverage_id"), F.lit(7).cast("bigint").alias("payor_id"),
                               F.concat(F.lit("Sub "), s).alias("subscr_name"),
                               F.concat(F.lit("M"), s).alias("subscr_num"), F.lit("G1").alias("group_num")),
        "v_coverage_payor_plan": cvg.select(F.col("id").alias("coverage_id"), F.lit(7).cast("bigint").alias("payor_id"),
                                            F.lit(70).cast("bigint").alias("benefit_plan_id"),
                                            F.lit("Payor Seven").alias("payor_name"),
                                            F.concat(F.lit("Plan "), s).alias("benefit_plan_name")),
        "clarity_epp": spark.createDataFrame(
            [(7, 70, "1 Plan Way", None, "Capital", 1, "99999", "555-0100", "555-0101")],
            "payor_id long, benefit_plan_id long, bp_addr_line1 string, bp_addr_line2 string, bp_city string, "
            "bp_state_c int, bp_zip string, bp_phone string, bp_fax string"),
    }
    # Made-up region and campus code tables.
    groups = spark.createDataFrame(
        [("zc_loc_rpt_grp_6", 1, "North Region"), ("zc_loc_rpt_grp_7", 2, "Main Campus")],
        "code_set string, code int, name string",
    )
    t = {**t, "zc_codes": t["zc_codes"].unionByName(groups)}
    src = Sources.from_tables(spark, {**t, **extra})
    cfg = WorklistConfig()
    return t, extra, unscheduled_referrals(src, cfg), unscheduled_referral_worklist(src, cfg)


def test_provider_phone_and_insurance_columns(detailed):
    t, _, extract, _ = detailed
    rows = extract.join(t["referral"].select("referral_id", "referral_prov_id"), "referral_id").collect()
    assert rows
    for r in rows:
        assert r.referred_to_provider_name == (f"Prov {r.referral_prov_id}" if r.referral_prov_id else None)
        assert r.patient_mobile_phone == f"555-{r.patient_id}1"
        insured = r.insurance_1_effective_date is not None
        assert (r.insurance_1_code is not None) == insured
        if insured:
            assert r.insurance_1_payor_name == "Payor Seven" and r.insurance_1_city == "Capital"
            assert r.insurance_1_member_name == r.insurance_1_policy_holder


def test_referred_from_name_and_address_come_from_different_locations(detailed):
    t, _, extract, _ = detailed
    enc = t["pat_enc"].select(F.col("pat_enc_csn_id").alias("encounter_csn_id"), "department_id")
    orders = t["order_proc"].select(F.col("order_proc_id").alias("order_id"), "authrzing_dept_id")
    rows = extract.join(enc, "encounter_csn_id", "left").join(orders, "order_id").collect()
    for r in rows:
        enc_loc = r.department_id + 100000 if r.department_id is not None else None
        order_loc = r.authrzing_dept_id + 100000 if r.authrzing_dept_id is not None else None
        assert r.referred_from_location == (f"Loc {enc_loc}" if enc_loc else None)
        assert r.referred_from_location_address1 == (f"{order_loc} Main St" if order_loc else None)
        assert r.location == (f"Loc {order_loc}" if order_loc else None)


def test_diagnosis_code_falls_back_and_keeps_empty_text(detailed):
    _, extra, extract, worklist = detailed
    edg = {r.dx_id: r for r in extra["clarity_edg"].collect()}

    def code(dx_id):
        if dx_id is None:
            return None
        e = edg[dx_id]
        return e.current_icd10_list if e.current_icd10_list is not None else e.current_icd9_list

    expected = collections.Counter(
        {(r.referral_id, r.order_id, code(r.dx_id)) for r in worklist.collect()}
    )
    got = collections.Counter({(r.referral_id, r.order_id, r.dx_code) for r in extract.collect()})
    assert got == expected
    assert any(k[2] == "" for k in got)


# Output columns of the extract with their types, in delivery order.
EXTRACT_TYPES = (
    ("patient_id", "string"),
    ("encounter_csn_id", "bigint"),
    ("account_number", "bigint"),
    ("patient_mrn", "string"),
    ("patient_first_name", "string"),
    ("patient_last_name", "string"),
    ("patient_middle_name", "string"),
    ("patient_suffix", "string"),
    ("patient_address1", "string"),
    ("patient_address2", "string"),
    ("patient_city", "string"),
    ("patient_state", "string"),
    ("patient_zip", "string"),
    ("patient_birth_date", "date"),
    ("patient_ssn", "string"),
    ("patient_mobile_phone", "string"),
    ("patient_home_phone", "string"),
    ("patient_work_phone", "string"),
    ("patient_email", "string"),
    ("patient_gender", "string"),
    ("patient_ethnicity", "string"),
    ("patient_marital_status", "string"),
    ("patient_primary_race", "string"),
    ("patient_class", "string"),
    ("patient_language", "string"),
    ("patient_deceased_flag", "int"),
    ("patient_opt_out_sms", "string"),
    ("patient_opt_out_email", "string"),
    ("specialty", "string"),
    ("encounter_department", "string"),
    ("encounter_contact_date", "date"),
    ("referral_id", "bigint"),
    ("referral_class", "string"),
    ("clinical_category", "string"),
    ("referral_status", "string"),
    ("referral_status_detail", "string"),
    ("referral_entry_date", "date"),
    ("referral_close_date", "date"),
    ("order_id", "bigint"),
    ("order_type", "string"),
    ("order_date", "date"),
    ("order_entry_date", "date"),
    ("order_expiration_date", "timestamp_ntz"),
    ("order_name", "string"),
    ("order_provider_name", "string"),
    ("order_provider_npi", "string"),
    ("order_mnemonic", "string"),
    ("order_procedure", "string"),
    ("order_description", "string"),
    ("order_status", "string"),
    ("order_result_status", "string"),
    ("order_age", "int"),
    ("ordering_department_name", "string"),
    ("ordering_provider_specialty", "string"),
    ("procedure_id", "bigint"),
    ("procedure_code", "string"),
    ("dx_code", "string"),
    ("dx_description", "string"),
    ("cpt_code", "string"),
    ("cpt_procedure_description", "string"),
    ("cpt_description", "string"),
    ("max_procedure_contact_date", "timestamp_ntz"),
    ("appointment_id", "bigint"),
    ("appointment_date", "timestamp_ntz"),
    ("appointment_status", "string"),
    ("appointment_request_status", "string"),
    ("scheduling_status", "string"),
    ("financial_class", "string"),
    ("insurance_1_code", "string"),
    ("insurance_1_payor_name", "string"),
    ("insurance_1_policy_holder", "string"),
    ("insurance_1_member_name", "string"),
    ("insurance_1_member_id", "string"),
    ("insurance_1_group_number", "string"),
    ("insurance_1_effective_date", "timestamp_ntz"),
    ("insurance_1_expiration_date", "timestamp_ntz"),
    ("insurance_1_address1", "string"),
    ("insurance_1_address2", "string"),
    ("insurance_1_city", "string"),
    ("insurance_1_state", "string"),
    ("insurance_1_zip", "string"),
    ("insurance_1_phone", "string"),
    ("insurance_1_fax", "string"),
    ("region", "string"),
    ("campus", "string"),
    ("location", "string"),
    ("referred_from_location", "string"),
    ("referred_from_location_address1", "string"),
    ("referred_from_location_address2", "string"),
    ("referred_from_location_city", "string"),
    ("referred_from_location_state", "string"),
    ("referred_from_location_zip", "string"),
    ("referred_from_location_phone_number", "string"),
    ("referred_from_location_fax_number", "string"),
    ("referred_to_provider_npi", "string"),
    ("referred_to_provider_name", "string"),
    ("referred_to_reason", "string"),
    ("referred_to_location", "string"),
    ("referred_to_location_address", "string"),
    ("referred_to_location_city", "string"),
    ("referred_to_department", "string"),
    ("referred_to_location_state", "string"),
    ("referred_to_location_zip", "string"),
    ("referred_to_location_area_code", "string"),
    ("referred_to_location_phone_number", "string"),
)


def test_extract_columns_and_types(spark, data_root, detailed):
    from carepath.jobs.worklist import unscheduled_referrals as extract_job

    assert extract_job(spark, f"{data_root}/sf0.001").dtypes == list(EXTRACT_TYPES)
    assert detailed[2].dtypes == list(EXTRACT_TYPES)


def test_region_and_configurable_campus(spark, detailed):
    t, extra, extract, _ = detailed
    located = extract.filter("location IS NOT NULL").select("region", "campus").distinct().collect()
    assert located and all(r.region == "North Region" and r.campus == "Main Campus" for r in located)
    src = Sources.from_tables(spark, {**t, **extra})
    other = unscheduled_referrals(src, WorklistConfig(campus_group="rpt_grp_six", campus_code_set="zc_loc_rpt_grp_6"))
    assert {r.campus for r in other.filter("location IS NOT NULL").select("campus").collect()} == {"North Region"}


def test_a_missing_provider_or_location_hides_what_lies_behind_it(spark, detailed):
    t, extra, _, _ = detailed
    # The later tables still hold every id.
    broken = {**extra, "clarity_ser": extra["clarity_ser"].limit(0), "clarity_loc": extra["clarity_loc"].limit(0)}
    rows = unscheduled_referrals(Sources.from_tables(spark, {**t, **broken}), WorklistConfig()).select(
        "order_provider_npi", "ordering_provider_specialty", "referred_to_provider_npi",
        "referred_from_location_address1", "referred_to_location_address").distinct().collect()
    assert [tuple(r) for r in rows] == [(None,) * 5]


def test_details_of_patients_and_referrals_join_last(spark, data_root):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.debug.maxToStringFields": "1000"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        extract = unscheduled_referrals(Sources.from_folder(spark, f"{data_root}/sf0.001"), WorklistConfig())
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            extract.explain("formatted")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    shuffled = [step.split("\nArguments")[0] for step in plan.getvalue().split("\n\n") if ") Exchange" in step.split("\n")[0]]
    # Orders and patients' addresses travel together only once.
    with_rows = [step for step in shuffled if "add_line_1#" in step and "order_proc_id#" in step]
    assert len(shuffled) > 20 and len(with_rows) == 1
