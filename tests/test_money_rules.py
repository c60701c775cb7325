"""Tests for order, fee, billing and pharmacy business rules. All records are synthetic."""

from decimal import Decimal

import pytest

from tests.made_up import at, to_multiset, day, records
from wardhouse.marts import audits, billing, fees, indicators, orders, pharmacy, stays
from wardhouse.sources.schemas import (
    ADMISSIONS,
    APPOINTMENTS,
    BILLING_TRANSACTIONS,
    CATALOG_OBJECTS,
    ORG_UNITS,
    PATIENT_RECORDS,
    PRESCRIPTIONS,
    SERVICE_ORDERS,
    STAFF,
)

ENCOUNTER = {"patient_id": 1, "admission_id": 1}
FINAL_BILL = {"status": "normal", "bill_status": "final"}


def make_dispense(order_id, *lines, **header):
    drug_lines = records(
        "seq_no drug_id quantity total_price",
        *((seq_no, *line) for seq_no, line in enumerate(lines)),
    )
    return {
        "order_id": order_id,
        "status": "normal",
        "dispensed_at": at("03-05"),
        "drug_lines": drug_lines,
        **header,
    }


def deliver_prescription(hospital, *dispenses, **columns):
    prescription = {
        "prescription_id": "p",
        "status": "final",
        "dispenses": list(dispenses),
        **ENCOUNTER,
        **columns,
    }
    hospital.deliver(PRESCRIPTIONS, prescription)


def test_ehr_roles_populate_fees_details_and_monthly_totals(hospital):
    hospital.deliver(STAFF, {"employee_id": 7})
    roles = (1, "PEG.7", 10, 1), (2, "PEG.7.x", 5), (3, "PEG.07", 8, 0), (4, "7")
    order = {
        "order_id": "001",
        "order_roles": records("role_no performer tariff discount", *roles),
        "accounts": records(
            "account_id amount", ("srn1", 2), ("srn1", 2), ("SRN2",), ("xSRN", 50)
        ),
    }
    hospital.deliver(
        SERVICE_ORDERS,
        order,
        {"order_id": "2"},
        status="new",
        paid="1",
        ordered_at=at("02-29"),
    )
    assert to_multiset(hospital.run(fees.fact_fee_components)) == to_multiset(
        ("001", role, 7, "-", 2024, 2, "normal", "Non BPJS", 0, fee, 4)
        for role, fee in [(1, 9), (2, 0)]
    )
    assert to_multiset(
        hospital.run(fees.fact_order_detail), "doctor_ref", "discount", "facility_fee"
    ) == to_multiset([("7", 1, 4), ("7", None, 4), ("07", 0, 4), ("-", None, 4)])
    assert to_multiset(
        hospital.run(fees.fact_order_role), "role_no", "source_system", "role_tariff"
    ) == to_multiset([(1, 1, 10), (2, 1, 5), (3, 1, 8), (4, 1, 0), (0, 2, 0)])
    assert to_multiset(hospital.run(fees.clinician_fees_monthly)) == to_multiset(
        [(7, day("02-01"), 1, 9, 0, 9, 9)]
    )
    assert to_multiset(
        hospital.run(audits.audit_missing_incentives), "order_id"
    ) == to_multiset([("2",)])


def test_service_category_uses_first_matching_rule(hospital):
    cases = {
        "Visit konsul": "jalan",
        "VISITE": "visitasi",
        "CT head": "penunjang",
        "act now": "tindakan",
    }
    cases |= {"Transportasi": "penunjang", "00 Transportasi": "tindakan"}
    hospital.deliver(
        CATALOG_OBJECTS, *({"obj_id": name, "obj_name": name} for name in cases)
    )
    hospital.deliver(
        SERVICE_ORDERS, *({"order_id": name, "obj_id": name} for name in cases)
    )
    assert to_multiset(hospital.run(fees.order_service_category)) == to_multiset(
        cases.items()
    )


def test_verified_procedures_are_deduplicated(hospital):
    hospital.deliver(
        CATALOG_OBJECTS,
        {"obj_id": "listed", "ministry_category": "big"},
        {"obj_id": "other"},
    )
    lines = records("role_no verified_at", (1, at("03-01")), (2, at("03-01")), (3,))
    hospital.deliver(
        SERVICE_ORDERS,
        *records("order_id obj_id", ("1", "listed"), ("2", "other")),
        mart_lines=lines,
    )
    assert to_multiset(
        hospital.run(fees.fact_procedure), "order_id", "list_tariff"
    ) == to_multiset([("1", None)])


def test_daily_extract_uses_separate_window_per_timestamp_column(hospital):
    voided = "void", None, at("04-01 23:00")
    created_orders = (
        ("early", at("03-29 23:59")),
        ("new", at("03-30")),
        ("today", at("04-01")),
    )
    hospital.deliver(
        SERVICE_ORDERS,
        *records("order_id created_at nullified_at", *created_orders, voided),
    )
    extract_df = hospital.run(orders.order_incremental_extract)
    assert to_multiset(
        extract_df, "order_id", "by_created", "by_nullified"
    ) == to_multiset([("new", True, False), ("void", False, True)])


def test_revenue_segments(hospital):
    cases = {
        ("ehr_self", 8): ("umum", "reguler", "pelayanan"),
        ("ehr_insured", 71): ("jkn", "reguler", "pelayanan"),
        ("ehr_insured", 35): ("asuransi", "reguler", "pelayanan"),
        ("ehr_insured", 99): ("perusahaan", "reguler", "pelayanan"),
        ("his", 17, "payor2_pay", 4, "ASURANSI"): (
            "asuransi",
            "eksekutif",
            "pelayanan",
        ),
        ("his", 17, "payor2_pay", 4, "PT"): ("perusahaan", "eksekutif", "pelayanan"),
        ("his", 8, "patient_pay"): ("umum", "eksekutif", "pelayanan"),
        ("his", 17, None, 0, None, 2): ("perusahaan", "reguler", "penunjang"),
    }
    unmatched_cases = [
        ("ehr_insured", 8),
        ("ehr_insured",),
        ("his", 17, "payor2_pay", 4),
        ("ehr_self", 8, None, None, None, 2),
    ]
    columns = "transaction_id ledger payplan_id payer_kind company_id company_type admission_id"
    transactions = records(
        columns, *((str(case), *case) for case in [*cases, *unmatched_cases])
    )
    hospital.deliver(BILLING_TRANSACTIONS, *transactions, **ENCOUNTER, **FINAL_BILL)
    hospital.deliver(ADMISSIONS, {"admission_type": "inpatient"}, **ENCOUNTER)
    segments_df = hospital.run(billing.fact_revenue_segments)
    assert to_multiset(
        segments_df, "transaction_id", "payer_group", "service_class", "revenue_type"
    ) == to_multiset((str(case), *segment) for case, segment in cases.items())


def test_invoice_status_and_change_detection(hospital):
    hospital.deliver(PATIENT_RECORDS, {"patient_id": 1, "medical_no": ""})
    corporate_fields = {"ledger": "his", "payplan_id": 17, "patient_id": 1}
    hospital.deliver(
        BILLING_TRANSACTIONS,
        {"transaction_id": "open"},
        {"transaction_id": "sent"},
        **corporate_fields,
    )
    states = ("open",), ("sent", 0), ("paid", None, 1), ("unknown patient", 1, 1, 2)
    second_batch = records("transaction_id invoice_id payment_id patient_id", *states)
    hospital.deliver(
        BILLING_TRANSACTIONS, *second_batch, polled_at=at("03-01"), **corporate_fields
    )
    assert to_multiset(
        hospital.run(billing.fact_invoice_status), "transaction_id", "invoice_status"
    ) == to_multiset(
        [
            ("open", "Belum ada invoice"),
            ("sent", "Sudah Ditagihkan"),
            ("paid", "Sudah Dibayarkan"),
        ]
    )
    assert to_multiset(
        hospital.run(billing.billing_change_detection), "transaction_id", "change_type"
    ) == to_multiset(
        [
            ("open", "unchanged"),
            ("sent", "modified"),
            ("paid", "inserted"),
            ("unknown patient", "inserted"),
        ]
    )


def test_charges_reconcile_with_bills_per_encounter_and_per_day(hospital):
    order_rows = records(
        "order_id admission_id tariff billing_id",
        ("2", 1, 100, "B"),
        ("3", 2, 5),
        ("4", 0, 5),
    )
    hospital.deliver(SERVICE_ORDERS, *order_rows, patient_id=1, status="new")
    sale_dispense = make_dispense(
        "1", ("D", "1", 30), payor_pay="0.0", patient_pay="2.005"
    )
    deliver_prescription(
        hospital, sale_dispense, make_dispense("5", ("D", "1", 10), return_ind="1")
    )
    bills = records(
        "transaction_id admission_id amount billing_id",
        ("a", 1, Decimal("120.99"), "B"),
        ("b", 3),
    )
    hospital.deliver(
        BILLING_TRANSACTIONS, *bills, patient_id=1, bill_total=121, **FINAL_BILL
    )
    assert to_multiset(
        hospital.run(billing.encounter_billing_reconcile),
        "admission_id",
        "drug_amount",
        "finding",
    ) == to_multiset([(1, 20, "balanced"), (2, 0, "unbilled"), (3, 0, "no_charges")])
    inpatient_fields = {
        "patient_id": 1,
        "admission_type": "inpatient",
        "payplan_id": 8,
        "admitted_at": at("03-31"),
    }
    hospital.deliver(
        ADMISSIONS, {"admission_id": 1}, {"admission_id": 3}, **inpatient_fields
    )
    expected_charges = [
        ("prosedur_non_bedah", 100),
        ("obat", Decimal("2.01")),
        ("obat", 0),
    ]
    assert to_multiset(
        hospital.run(stays.inpatient_charges),
        "claim_group",
        "amount",
        "bill_total",
        "guarantor",
    ) == to_multiset(
        [
            *((*charge, 121, "perusahaan") for charge in expected_charges),
            (None, None, None, None),
        ]
    )


def test_dispense_headers_returns_and_daily_count(hospital):
    hospital.deliver(PATIENT_RECORDS, {"patient_id": 1})
    hospital.deliver(CATALOG_OBJECTS, {"obj_id": "D"})
    sale_dispense = make_dispense("1", ("D", " 2", 30), payor_pay=" 1.005")
    return_dispense = make_dispense("2", ("D", "1", 10), return_ind="1")
    deliver_prescription(
        hospital,
        sale_dispense,
        return_dispense,
        make_dispense("3", payor_pay="1,5"),
        doctor_id=7,
    )
    assert to_multiset(
        hospital.run(pharmacy.fact_dispense_header), "billed_amount"
    ) == to_multiset([(Decimal("1.01"),), (None,), (0,)])
    assert to_multiset(
        hospital.run(pharmacy.fact_dispense_returns),
        "quantity",
        "total_price",
        "doctor_id",
    ) == to_multiset([("2", 30, 7), ("1", -10, 0)])
    assert to_multiset(hospital.run(indicators.kpi_pharmacy_services)) == to_multiset(
        [(day("03-05"), 2, 0)]
    )


def test_prescription_lines_and_fulfilment_status(hospital):
    prescribed_drugs = [("short", "3", " 20"), ("filled", "2", "020"), ("over", "1")]
    prescribed_drugs += [("unreadable", "1/2"), ("not_dispensed", "1")]
    lines = records(
        "seq_no status drug_id quantity freq_cd",
        *((seq_no, "normal", *line) for seq_no, line in enumerate(prescribed_drugs)),
    )
    dispensed_drugs = "short", "filled", "over", "unreadable", "not_prescribed", ""
    dispense = make_dispense("1", *((f" {drug}", "3") for drug in dispensed_drugs))
    deliver_prescription(
        hospital,
        dispense,
        make_dispense("2", ("short", "0.00005"), ("filled", "1"), return_ind="1"),
        prescribed=lines,
    )
    findings = hospital.run(pharmacy.prescription_fulfilment).collect()
    assert len(findings) == 6 and all(row.drug_id == row.finding for row in findings)
    assert to_multiset(
        hospital.run(pharmacy.fact_prescription).filter("seq_no < 3"),
        "frequency",
        "is_formulary",
    ) == to_multiset([("5 kali per hari", 0), ("020", 0), (None, 0)])


def test_drug_costs_use_latest_purchases_and_are_rounded_once(hospital):
    cases = {
        "third": (9_000_000, ["0.333333333333333"], "3000000.0000"),
        "bulk": (2, ["1234567890123"], "2469135780246"),
        "halves": (Decimal("0.0001"), ["0.25", "0.25"], "0.0001"),
        "negative half": (Decimal("0.0001"), ["-1", "0.5"], "-0.0001"),
    }
    for drug, (cost, _, _) in cases.items():
        deliveries = (
            ("a", at("03-05"), cost),
            ("b", at("03-05"), 0),
            ("c", at("03-06"), 1),
        )
        purchases = records("purchase_id delivered_at unit_cost", *deliveries)
        hospital.deliver(CATALOG_OBJECTS, {"obj_id": drug, "purchases": purchases * 2})
    lines = [
        (drug, quantity, 0)
        for drug, (_, quantities, _) in cases.items()
        for quantity in quantities
    ]
    deliver_prescription(hospital, make_dispense("1", *lines, billing_id="B"))
    assert to_multiset(
        hospital.run(pharmacy.drug_margin_monthly), "drug_id", "net_cost"
    ) == to_multiset((drug, Decimal(case[2])) for drug, case in cases.items())
    hospital.deliver(
        BILLING_TRANSACTIONS, {"transaction_id": "t", "billing_id": "B"}, **ENCOUNTER
    )
    assert to_multiset(
        hospital.run(pharmacy.fact_drug_cost), "purchase_id"
    ) == to_multiset([("a",), ("b",)] * len(lines))


def test_turnaround_sums_before_rounding_and_looks_up_staff_names(hospital):
    hospital.deliver(
        STAFF,
        *records(
            "employee_id user_id employee_name", (2, 9, "Second"), (1, 9, "First")
        ),
    )
    hospital.deliver(
        ADMISSIONS,
        {"medical_no": "m", "org_id": 1, "admitted_at": at("03-01 08:00")},
        **ENCOUNTER,
    )
    appointment = {
        "appointment_id": 1,
        "medical_no": "m",
        "org_id": 1,
        "appointment_at": at("03-01"),
        "status": "normal",
    }
    hospital.deliver(APPOINTMENTS, appointment)
    drugs = enumerate(["D", "RACIKAN ", "RACIKAN", "RACIKAN"])
    lines = records(
        "seq_no drug_id status quantity",
        *((*drug, "normal", "0.33333") for drug in drugs),
    )
    timing = {
        "dispensed_at": at("03-02"),
        "finished_at": at("03-01"),
        "checked_at": at("01-01").replace(year=1000),
    }
    deliver_prescription(
        hospital, prescribed=lines, timing={**timing, "given_by": 9, "checked_by": 8}
    )
    assert to_multiset(hospital.run(pharmacy.fact_pharmacy_turnaround)) == to_multiset(
        [("p", 1, 1, 0, None, "-", "-", "-", "-", "First", "ONLINE")]
    )


def test_drug_mappings_exclude_duplicates_and_unknown_codes(hospital):
    mappings = (
        (1, "a", "nullified"),
        (1, "a", "nullified"),
        (2, "b", "duplicate"),
        (3, "c"),
        (4, None, "normal"),
    )
    codes = records("map_id national_code status", *mappings)
    hospital.deliver(CATALOG_OBJECTS, {"obj_id": "D", "national_codes": codes})
    assert to_multiset(hospital.run(pharmacy.dim_drug), "map_id") == to_multiset([(1,)])


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (indicators.kpi_radiology_services, [("03-01", 3), ("03-02", 1)]),
        (indicators.kpi_first_ward_rounds, [("03-01", 1)]),
        (
            indicators.kpi_ward_rounds_by_time,
            [
                ("03-01", "before_10", 1),
                ("03-01", "10_to_12", 1),
                ("03-02", "after_12", 1),
            ],
        ),
    ],
)
def test_service_kpi_feeds(hospital, job, expected):
    hospital.deliver(ORG_UNITS, {"org_id": 1, "kind": "radiology"})
    hospital.deliver(
        CATALOG_OBJECTS,
        *records("obj_id obj_name", ("v", "Visite"), ("k", "Visit Konsul")),
    )
    service_times = [
        ("v", "03-01 09:59:59"),
        ("v", "03-01 10:00"),
        ("v", "03-02 12:00"),
        ("k", "03-01"),
    ]
    active_orders = (
        (ordered_at, service, at(ordered_at)) for service, ordered_at in service_times
    )
    polls = records(
        "order_id obj_id ordered_at status",
        *active_orders,
        ("x", "v", at("02-01"), None),
    )
    hospital.deliver(SERVICE_ORDERS, *polls, org_id=1, status="new", **ENCOUNTER)
    assert to_multiset(hospital.run(job)) == to_multiset(
        (day(txn_date), *rest, 0) for txn_date, *rest in expected
    )
