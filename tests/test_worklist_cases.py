"""The worklist of small made-up rows, each case beside the rows worked out for it by hand.

Every case has a patient, a referral, an order, an encounter, and so on of its own, under
one number, so all cases run together. A case changes only what it names.
"""

import copy
import datetime as dt

import pytest

from carepath.config import WorklistConfig
from carepath.plans.worklist import unscheduled_referral_pairs, unscheduled_referral_worklist
from carepath.schemas import CORE_TABLES
from carepath.sources.tables import Sources

CFG = WorklistConfig(as_of=dt.date(2025, 6, 30))
READY, CALLED, CALLED_BLANK, CANCELED, UNKNOWN = 1, 2, 3, 4, 99
CODES = [("zc_sched_status", READY, "Ready"), ("zc_sched_status", CALLED, "Called 1x"), ("zc_sched_status", CALLED_BLANK, "CALLED 1X "),
         ("zc_sched_status", CANCELED, "Appointment Canceled"), ("zc_order_type", 5, "Therapy"), ("zc_order_type", 8, "Audiology")]


def at(text):
    return dt.datetime.fromisoformat(text)


def base(i):
    person = f"P{i}"
    return {
        "patient": [{"pat_id": person, "pat_living_stat_c": 1}],
        "referral": [{"referral_id": i, "pat_id": person, "entry_date": at("2025-06-01"), "sched_status_c": READY}],
        "referral_order_id": [{"referral_id": i, "line": 1, "order_id": i}],
        "referral_cvg": [{"referral_id": i, "line": 1, "cvg_id": i}],
        "order_proc": [{"order_proc_id": i, "pat_id": person, "pat_enc_csn_id": i, "ordering_date": at("2025-06-10 14:30"),
                        "proc_id": i, "order_type_c": 5, "order_class_c": "5"}],
        "clarity_eap": [{"proc_id": i, "proc_cat_id": "1"}],
        "clarity_eap_ot": [{"proc_id": i, "contact_date": at("2024-01-01"), "cpt_code": "old"}],
        "pat_enc": [{"pat_enc_csn_id": i, "pat_id": person, "hsp_account_id": i}],
        "pat_enc_dx": [{"pat_enc_csn_id": i, "line": 1, "dx_id": 1, "primary_dx_yn": "Y"}],
        "coverage_mem_list": [{"coverage_id": i, "pat_id": person, "mem_eff_from_date": at("2025-01-01")}],
        "f_sched_appt": [],
    }


def change(table, **values):
    return lambda rows, i: [row.update(values) for row in rows[table]]


def add(table, **values):
    """One more row, like the table's first one but for the values."""
    return lambda rows, i: rows[table].append({**(rows[table] or [{"referral_id": i}])[0], **values})


def without(table):
    return lambda rows, i: rows[table].clear()


def spans(*ranges):
    def put(rows, i):
        first = rows["coverage_mem_list"][0]
        rows["coverage_mem_list"] = [
            {**first, "mem_eff_from_date": a and at(a), "mem_eff_to_date": b and at(b)} for a, b in ranges]
    return put


def second_order(rows, i):
    rows["order_proc"].append({**rows["order_proc"][0], "order_proc_id": i + 1000})
    rows["referral_order_id"].append({"referral_id": i, "line": 2, "order_id": i + 1000})


ONE, NONE = [{}], []
INSURED = lambda start: [{"insurance_effective_date": at(start)}]
UNINSURED = [{"insurance_coverage_id": None, "insurance_effective_date": None}]
CASES = {
    "base": ([], [{"order_age": 20, "dx_id": 1, "cpt_code": "old", "appointment_id": None, "insurance_effective_date": at("2025-01-01")}]),
    "entered on the first day": ([change("referral", entry_date=at("2024-06-30"))], ONE),
    "entered in the future": ([change("referral", entry_date=at("2025-07-15"))], ONE),
    "entered a minute too early": ([change("referral", entry_date=at("2024-06-29 23:59"))], NONE),
    "entered at no time": ([change("referral", entry_date=None)], NONE),
    "deceased": ([change("patient", pat_living_stat_c=2)], NONE),
    "living status missing": ([change("patient", pat_living_stat_c=None)], NONE),
    "patient missing": ([without("patient")], NONE),
    "called once": ([change("referral", sched_status_c=CALLED)], NONE),
    "called once, capitals and a blank": ([change("referral", sched_status_c=CALLED_BLANK)], NONE),
    "status missing": ([change("referral", sched_status_c=None)], NONE),
    "status unknown": ([change("referral", sched_status_c=UNKNOWN)], NONE),
    "appointment canceled": ([change("referral", sched_status_c=CANCELED)], ONE),
    "type out of scope": ([change("order_proc", order_type_c=7)], NONE),
    "type missing": ([change("order_proc", order_type_c=None)], NONE),
    "class out of scope": ([change("order_proc", order_class_c="1")], NONE),
    "class missing": ([change("order_proc", order_class_c=None)], NONE),
    "category out of scope": ([change("clarity_eap", proc_cat_id="93")], NONE),
    "category missing": ([change("clarity_eap", proc_cat_id=None)], NONE),
    "procedure missing": ([without("clarity_eap")], NONE),
    "type name that sites may exclude": ([change("order_proc", order_type_c=8)], ONE),
    "expires today": ([change("order_proc", standing_exp_date=at("2025-06-30"))], ONE),
    "expired a minute before today": ([change("order_proc", standing_exp_date=at("2025-06-29 23:59"))], NONE),
    "no order linked": ([without("referral_order_id")], NONE),
    "two orders": ([second_order], [{}, {}]),
    "order of another patient": ([change("order_proc", pat_id="other")], ONE),
    "ordered a minute before today": ([change("order_proc", ordering_date=at("2025-06-29 23:59"))], [{"order_age": 1}]),
    "dated appointment": ([add("f_sched_appt", pat_enc_csn_id=501, contact_date=at("2025-07-01"))], NONE),
    "dated and undated appointment": (
        [add("f_sched_appt", pat_enc_csn_id=502, contact_date=at("2025-07-01")), add("f_sched_appt", pat_enc_csn_id=503, contact_date=None)],
        [{"appointment_id": 503}]),
    "two diagnoses": ([add("pat_enc_dx", line=2, dx_id=2)], [{"dx_id": 1}, {"dx_id": 2}]),
    "the same diagnosis twice": ([add("pat_enc_dx", line=2)], [{"dx_id": 1}]),
    "no primary diagnosis": ([change("pat_enc_dx", primary_dx_yn="N")], [{"dx_id": None}]),
    "encounter missing": ([without("pat_enc")], [{"dx_id": None, "account_number": None}]),
    "three procedure versions": (
        [add("clarity_eap_ot", contact_date=at("2026-01-01"), cpt_code="new"), add("clarity_eap_ot", contact_date=None, cpt_code="undated")],
        [{"cpt_code": "new"}]),
    "two procedure versions on a day": ([add("clarity_eap_ot", cpt_code="other")], ONE),
    "open and closed span": ([spans(("2025-02-01", "2025-12-31"), ("2025-01-01", None))], INSURED("2025-01-01")),
    "first span ended before the order": ([spans(("2024-01-01", "2024-12-31"), ("2025-01-01", "2025-12-31"))], UNINSURED),
    "first span ended before the lookback": ([spans(("2024-01-01", "2024-06-29"), ("2025-01-01", "2025-12-31"))], INSURED("2025-01-01")),
    "span of the order's day": ([spans(("2025-06-10", "2025-06-10"))], INSURED("2025-06-10")),
    "span starts later that day": ([spans(("2025-06-10 08:00", None))], UNINSURED),
    "span without a start": ([spans((None, None))], UNINSURED),
    "coverage on the second line": ([change("referral_cvg", line=2)], UNINSURED),
    "coverage of another member": ([change("coverage_mem_list", pat_id="other")], UNINSURED),
}


@pytest.fixture(scope="module")
def sources(spark):
    tables = {name: [] for name in CORE_TABLES}
    tables["zc_codes"] = [dict(zip(("code_set", "code", "name"), c, strict=True)) for c in CODES]
    for i, (changes, _) in enumerate(CASES.values(), start=1):
        rows = copy.deepcopy(base(i))
        for apply in changes:
            apply(rows, i)
        for name, found in rows.items():
            tables[name] += found
    return Sources.from_tables(spark, {
        name: spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in tables[name]], schema)
        for name, schema in CORE_TABLES.items()})


@pytest.fixture(scope="module")
def worklist(sources):
    return unscheduled_referral_worklist(sources, CFG).collect()


@pytest.mark.parametrize("name", CASES)
def test_case(worklist, name):
    i = list(CASES).index(name) + 1
    want = CASES[name][1]
    got = sorted((r for r in worklist if r.referral_id == i), key=lambda r: (r.order_id, r.dx_id or 0))
    assert len(got) == len(want)
    for row, values in zip(got, want, strict=True):
        assert row.patient_id == f"P{i}"
        assert {k: row[k] for k in values} == values


def test_excluded_type_name_takes_only_its_own_case_away(sources):
    pairs = lambda cfg: {r.referral_id for r in unscheduled_referral_pairs(sources, cfg).collect()}
    every = pairs(CFG)
    assert every == {i for i, (_, want) in enumerate(CASES.values(), start=1) if want}
    assert every - pairs(CFG.replace(excluded_order_type_names=("Audiology",))) == {list(CASES).index("type name that sites may exclude") + 1}
