"""Tests for lab request, result and form rules on handwritten rows. All records and answers are synthetic."""

from tests.made_up import at, to_multiset, records
from wardhouse.marts import diagnostics, forms
from wardhouse.sources.schemas import (
    ADMISSIONS,
    BILLING_TRANSACTIONS,
    CATALOG_OBJECTS,
    LAB_REQUESTS,
    OBSERVATIONS,
    ORG_UNITS,
    PATIENT_RECORDS,
    SERVICE_ORDERS,
)

ENCOUNTER = {"patient_id": 1, "admission_id": 1}
ORDER_LINE = {"obj_id": "t", "order_no": 1, **ENCOUNTER}
OPTION_SCRIPT = (
    '$VAL_OPTION["1"] = "old"; $VAL_OPTION["5"] = "a, b"; $VAL_OPTION["1"] = "new";'
)


def deliver_form_answers(hospital, panel_id, *answers, **defaults):
    rows = (
        (obs_id, str(obs_id), *answer)
        for obs_id, answer in enumerate(answers, start=panel_id)
    )
    observations = records(
        "obs_id order_ref obj_id obs_value long_value is_long", *rows
    )
    hospital.deliver(
        OBSERVATIONS, *observations, feed="form", panel_id=panel_id, **defaults
    )


def test_lab_order_requires_known_test_admission_date_and_medical_record_number(
    hospital,
):
    hospital.deliver(ORG_UNITS, {"org_id": 5, "org_name": "Lab"})
    hospital.deliver(
        CATALOG_OBJECTS, {"obj_id": "t", "standard_code": ""}, {"obj_id": " "}
    )
    hospital.deliver(
        PATIENT_RECORDS, {"patient_id": 1, "medical_no": "m"}, {"patient_id": 2}
    )
    admissions = records(
        "patient_id admission_id admitted_at",
        (1, 1, at("01-01")),
        (1, 2),
        (2, 1, at("01-01")),
    )
    hospital.deliver(ADMISSIONS, *admissions)
    invalid_lines = [
        {"obj_id": " "},
        {"obj_id": "?"},
        {"admission_id": 2},
        {"patient_id": 2},
        {"form_kind": "LAB"},
    ]
    lines = (
        {"form_number": number, **line}
        for number, line in enumerate([{}, *invalid_lines])
    )
    hospital.deliver(
        LAB_REQUESTS,
        *lines,
        form_kind="lab",
        dest_org_id=5,
        diagnosis=" \tfever ",
        **ORDER_LINE
    )
    result = hospital.run(diagnostics.fact_lab_order)
    assert to_multiset(
        result, "form_number", "standard_code", "diagnosis", "org_name", "dest_org_name"
    ) == to_multiset([(0, None, "\tfever", None, "Lab")])


def test_lab_results_apply_corrections_parse_order_ref_and_require_request(hospital):
    requests = (1, "9^hb", at("01-02")), (2, "9^hb", at("01-01")), (3, "8")
    hospital.deliver(
        LAB_REQUESTS,
        *records("form_number lab_ref created_at", *requests),
        **ORDER_LINE
    )
    observations = records(
        "obs_id order_ref",
        (1, "9^hb^x^"),
        (2, "9^hb^y^"),
        (2, "9^hb^y^"),
        (3, "8"),
        (4, "9^na^Na"),
    )
    hospital.deliver(OBSERVATIONS, *observations, feed="lab", obj_id="a", **ENCOUNTER)
    result = hospital.run(diagnostics.fact_lab_result)
    assert to_multiset(
        result, "obs_id", "lab_no", "test_code", "test_name", "requested_at"
    ) == to_multiset([(2, "9", "hb", "", at("01-01")), (3, "8", "8", "8", None)])


def test_pathology_billing_uses_highest_priority_ledger_or_placeholder(hospital):
    hospital.deliver(CATALOG_OBJECTS, {"obj_id": "t", "ehr_obj_id": "twin"})
    requests = records("form_number admission_id", (1, 1), (2, 2), (3, 3))
    hospital.deliver(
        LAB_REQUESTS, *requests, form_kind="sito", status="approved", **ORDER_LINE
    )
    order_rows = (
        ("1", 1, "t", "H", "1"),
        ("2", 1, "twin", "E"),
        ("3", 2, "t", "H", "0"),
        ("4", 2, "twin", "E"),
    )
    orders = records("order_id admission_id obj_id billing_id paid", *order_rows)
    hospital.deliver(SERVICE_ORDERS, *orders, patient_id=1, status="new")
    transactions = (
        ("his", "H", "his"),
        ("insured", "E", "ehr_insured"),
        ("self", "E", "ehr_self"),
    )
    hospital.deliver(
        BILLING_TRANSACTIONS,
        *records("transaction_id billing_id ledger", *transactions)
    )
    assert to_multiset(
        hospital.run(diagnostics.fact_pathology_order),
        "form_number",
        "transaction_id",
        "billed_obj_id",
    ) == to_multiset([(1, "his", "t"), (2, "insured", "twin"), (3, "0", "twin")])


def test_row_difference_and_changeset_report_new_request_rows_and_lines(hospital):
    hospital.deliver(LAB_REQUESTS, {"form_number": 1}, **ORDER_LINE)
    updates = records(
        "form_number status diagnosis",
        (1,),
        (1, "new"),
        (1, "new"),
        (2, None, ' a,"b"\r\n\t'),
    )
    hospital.deliver(
        LAB_REQUESTS,
        updates[0] | {"polled_at": at("03-01")},
        *updates[1:],
        polled_at=at("03-02"),
        **ORDER_LINE
    )
    diff_df = hospital.run(diagnostics.extract_row_difference)
    assert to_multiset(diff_df, "form_number", "key_known") == to_multiset(
        [(1, True), (1, True), (2, False)]
    )
    assert to_multiset(
        hospital.run(diagnostics.changeset_export), "diagnosis"
    ) == to_multiset([(updates[3]["diagnosis"],)])


def test_bmi_uses_only_latest_measurement(hospital):
    hospital.deliver(PATIENT_RECORDS, {"patient_id": 1, "medical_no": "m"})
    deliver_form_answers(
        hospital, 100, ("42022", "earlier detail"), observed_at=at("01-01"), **ENCOUNTER
    )
    deliver_form_answers(
        hospital,
        310,
        ("41923", "21.5"),
        ("41923", "0", "9.9", "1"),
        observed_at=at("01-02"),
        **ENCOUNTER
    )
    assert to_multiset(
        hospital.run(forms.fact_bmi), "order_ref", "bmi", "bmi_detail"
    ) == to_multiset([("311", "9.9", None)])


def test_decodes_answers_and_reports_unknown_codes(hospital):
    questions = records(
        "obj_id", ("55600",), ("55606",), ("55614",), ("53835",), ("163038",)
    )
    concepts = [{"option_label": "b", "concept_code": "C"}]
    hospital.deliver(
        CATALOG_OBJECTS, *questions, option_script=OPTION_SCRIPT, concepts=concepts
    )
    positional_answers = ("55600", "x"), ("55600", "3"), ("55600", "4", "a\tb", "1")
    deliver_form_answers(
        hospital, 905, *positional_answers, ("55606", "1^2|7^3"), ("55614", "2^why")
    )
    deliver_form_answers(hospital, 1653, ("53835", "5|8"), ("163038", "1|8^note^more"))
    assert to_multiset(
        hospital.run(forms.fact_pathology_result), "answer"
    ) == to_multiset([("old",), (None,), ("a b",), ("new = 2, 7 = 3",), ("new: why",)])
    assert to_multiset(
        hospital.run(forms.fact_urology_form), "seq_no", "answer", "concept_code"
    ) == to_multiset(
        [
            (1, "a", "-"),
            (2, "b", "C"),
            (3, "8", "-"),
            (1, "new, Unknown(8) : note^more", "-"),
        ]
    )
    assert to_multiset(hospital.run(forms.form_unknown_codes)) == to_multiset(
        [("55600", "3", 1), ("55606", "7", 1), ("53835", "8", 1), ("163038", "8", 1)]
    )
    options = (
        hospital.run(forms.form_option_dictionary)
        .filter("obj_id = '55600'")
        .drop("obj_id")
    )
    assert to_multiset(options) == to_multiset([("5", "a, b", 2), ("1", "new", 3)])


def test_parses_tumour_codes_from_text_or_valid_json(hospital):
    json_answers = [
        '{"diag_code": "?", "diag_name": "Breast", "diag_code": "C50.9"}',
        '{"diag_code": "NONE_0", "diag_naratif": "unclear"}',
        '{"diag_code": "C1", "diag_name": "cut short"},1]',
    ]
    deliver_form_answers(
        hospital,
        905,
        ("68725", "M8500/3/x"),
        *(("68724", None, text, "1") for text in json_answers)
    )
    assert to_multiset(
        hospital.run(forms.pathology_tumour_codes),
        "diagnosis",
        "topography",
        "behaviour",
    ) == to_multiset(
        [
            ("M8500/3/x", "-", "3/x"),
            ("Breast C50.9", "C50.9", "-"),
            ("unclear", "-", "-"),
            (None, "-", "-"),
        ]
    )
