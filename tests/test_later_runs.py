"""Tests for incremental runs and initial runs with a date window. All test data is synthetic."""

from datetime import datetime

from tests.made_up import at, to_multiset, day, records
from wardhouse.functions.times import DayRange
from wardhouse.marts import (
    billing,
    diagnostics,
    facilities,
    fees,
    indicators,
    orders,
    patients,
    pharmacy,
    stays,
)
from wardhouse.marts.diagnostics.pathology import PATHOLOGY_ORDERS
from wardhouse.marts.fees.month_close import (
    MONTH_TOTALS,
    MOVED_ORDERS,
    RECONCILED_ROLES,
)
from wardhouse.marts.fees.tariff_bridge import PROCEDURE_TARIFFS
from wardhouse.marts.indicators.services import LAB_FEEDS
from wardhouse.marts.stays.flags import STAYS
from wardhouse.sources.schemas import (
    ADMISSIONS,
    BILLING_TRANSACTIONS,
    CATALOG_OBJECTS,
    LAB_REQUESTS,
    OBSERVATIONS,
    ORG_UNITS,
    PATIENT_RECORDS,
    PRESCRIPTIONS,
    SERVICE_ORDERS,
    UNIT_RECORDS,
)

INPATIENT = {
    "patient_id": 1,
    "admission_type": "inpatient",
    "payplan_id": 8,
    "status": "normal",
    "org_id": 5,
}


def test_windowed_validation_keeps_old_lines_and_reclassifies_updated_lines(hospital):
    def deliver_prescriptions(**quantities):
        lines = [
            (key, quantity and [{"seq_no": 1, "drug_id": "D", "quantity": quantity}])
            for key, quantity in quantities.items()
        ]
        common = {"patient_id": 1, "admission_id": 1, "created_at": at("01-01")}
        hospital.deliver(
            PRESCRIPTIONS, *records("prescription_id prescribed", *lines), **common
        )

    deliver_prescriptions(old="1")
    hospital.backdate(PRESCRIPTIONS, at("01-02"))
    deliver_prescriptions(mended="x", spoilt="2", emptied="1")
    hospital.run(pharmacy.prescription_line_validation, at("03-30"))
    hospital.take_back_last(PRESCRIPTIONS)
    deliver_prescriptions(mended="3", spoilt="?", emptied=None)
    validation_df = hospital.run(
        pharmacy.prescription_line_validation, since=day("03-31")
    )
    assert to_multiset(validation_df, "prescription_id", "verdict") == to_multiset(
        [("old", "ok"), ("mended", "ok"), ("spoilt", "no_quantity")]
    )


def test_orders_are_loaded_to_warehouse_regardless_of_age(hospital):
    hospital.deliver(
        SERVICE_ORDERS,
        {"order_id": "old"},
        {"order_id": "new", "polled_at": at("03-20")},
    )
    assert to_multiset(
        hospital.run(orders.order_staging_to_warehouse), "order_id"
    ) == to_multiset([("old",), ("new",)])
    hospital.deliver(SERVICE_ORDERS, {"order_id": "late", "polled_at": at("02-01")})
    loaded_df = hospital.run(orders.order_staging_to_warehouse, at("06-01"))
    assert to_multiset(loaded_df, "order_id", "change_type") == to_multiset(
        [("late", "inserted"), ("new", "unchanged")]
    )


def test_initial_inpatient_load_covers_all_days_and_any_day_can_be_recomputed(hospital):
    placements = [
        {
            "org_id": 5,
            "location_id": "b",
            "status": "normal",
            "start_at": at("02-01"),
            "stop_at": at("02-02"),
        }
    ]
    hospital.deliver(
        ORG_UNITS, {"org_id": 5, "locations": [{"location_id": "b", "census": "1"}]}
    )
    hospital.deliver(ADMISSIONS, {"admission_id": 1, "stays": placements}, **INPATIENT)
    next_year = datetime(2025, 1, 3)
    feed_df = hospital.run(
        indicators.kpi_inpatients_by_class, next_year, since=next_year.date()
    )
    assert to_multiset(feed_df) == to_multiset(
        [(day("02-01"), "-", 1, 0), (day("02-02"), "-", 1, 0)]
    )
    hospital.deliver(
        ADMISSIONS,
        {"patient_id": 2, "admission_id": 1, "stays": placements},
        **INPATIENT,
    )
    feed_df = hospital.run(
        indicators.kpi_inpatients_by_class,
        next_year,
        days=DayRange(day("02-02"), day("02-02")),
    )
    assert to_multiset(feed_df, "txn_date", "total") == to_multiset(
        [(day("02-01"), 1), (day("02-02"), 2)]
    )


def test_late_admissions_and_discharges_correct_reported_days(hospital):
    hospital.deliver(
        ADMISSIONS, {"admission_id": 1, "admitted_at": at("03-01")}, **INPATIENT
    )
    hospital.run(stays.inpatient_census, at("03-04"), since=day("03-03"))
    late_records = records(
        "admission_id admitted_at discharged_at",
        (1, at("03-01"), at("03-02")),
        (2, at("03-02")),
    )
    hospital.deliver(ADMISSIONS, *late_records, **INPATIENT, polled_at=at("03-05"))
    single_day_run_df = hospital.run(
        stays.inpatient_census, at("03-05"), days=DayRange(day("03-02"), day("03-02"))
    )
    assert to_multiset(single_day_run_df, "report_date", "admission_id") == to_multiset(
        [(day("03-01"), 1), (day("03-02"), 2), (day("03-03"), 1)]
    )
    windowed_run_df = hospital.run(
        stays.inpatient_census, at("03-05"), since=day("03-04")
    )
    assert to_multiset(windowed_run_df, "report_date", "admission_id") == to_multiset(
        [(day("03-01"), 1), (day("03-02"), 2), (day("03-03"), 2), (day("03-04"), 2)]
    )


def test_service_with_no_remaining_orders_is_resent_as_zero(hospital, warehouse):
    hospital.deliver(ORG_UNITS, {"org_id": 1, "kind": "lab"})
    hospital.deliver(CATALOG_OBJECTS, {"obj_id": "a", "obj_name": "Hb"})
    common = {"org_id": 1, "ordered_at": at("03-30"), "status": "new"}
    hospital.deliver(
        SERVICE_ORDERS, {"order_id": "1", "obj_id": "a"}, {"order_id": "2"}, **common
    )
    hospital.run(indicators.kpi_lab_services, at("03-31"))
    warehouse.mark_sent(LAB_FEEDS.split.table, warehouse.unsent(LAB_FEEDS.split.table))
    hospital.deliver(
        SERVICE_ORDERS,
        {"order_id": "1", "status": "cancelled", "polled_at": at("04-01")},
        **common,
    )
    assert to_multiset(
        hospital.run(indicators.kpi_lab_services).drop("txn_date")
    ) == to_multiset([("Hb", 0, 1, 0), ("-", 1, 1, 1)])


def test_resent_report_is_deduplicated_across_runs(hospital):
    report = {
        "mrn": "1234567",
        "ordered_text": "20240230120000",
        "addendum": "clear",
        "addendum_observer_id": "7",
    }
    common = {
        "feed": "radiology",
        "order_ref": "xCT-0042a",
        "obj_id": "1",
        "report": report,
    }
    hospital.deliver(OBSERVATIONS, {"obs_id": 1}, **common)
    hospital.run(diagnostics.fact_radiology_report, at("03-30"))
    hospital.deliver(OBSERVATIONS, {"obs_id": 2}, **common)
    assert to_multiset(
        hospital.run(diagnostics.fact_radiology_report, since=day("03-31"))
    ) == to_multiset(
        [(2, "123-45-67", "CT", "0042", "1", None, None, "clear", "7", "y")]
    )


def test_orphan_repair_only_backfills_missing_stays(hospital, warehouse):
    hospital.deliver(ORG_UNITS, {"org_id": 5})
    hospital.deliver(PATIENT_RECORDS, {"patient_id": 2, "is_test": True})
    hospital.deliver(
        SERVICE_ORDERS,
        *records("order_id patient_id", ("1", 1), ("2", 2), ("3", 3)),
        admission_id=1,
    )
    hospital.deliver(
        ADMISSIONS, {"patient_id": 1}, {"patient_id": 2}, admission_id=1, org_id=5
    )
    hospital.run(stays.fact_stay, at("03-30"))
    hospital.deliver(ADMISSIONS, {"patient_id": 3}, admission_id=1, org_id=5)
    assert to_multiset(
        hospital.run(stays.repair_orphan_stays), "patient_id", "outcome"
    ) == to_multiset([(3, "repaired")])
    assert to_multiset(warehouse.read(STAYS), "patient_id") == to_multiset([(1,), (3,)])


def test_out_of_order_poll_is_ignored_and_logged(hospital, caplog):
    hospital.deliver(
        SERVICE_ORDERS, {"order_id": "1", "paid": "1"}, polled_at=at("02-02")
    )
    hospital.run(orders.order_upsert)
    hospital.deliver(
        SERVICE_ORDERS, {"order_id": "1", "paid": "0"}, polled_at=at("02-01")
    )
    assert to_multiset(hospital.run(orders.order_upsert), "paid") == to_multiset(
        [("1",)]
    )
    assert "ignored 1 polls that came out of order" in caplog.text


def test_late_patient_poll_updates_scd_history_and_order_surrogate_keys(hospital):
    hospital.deliver(
        PATIENT_RECORDS, {"patient_id": 1, "medical_no": "2"}, polled_at=at("02-03")
    )
    hospital.deliver(
        SERVICE_ORDERS, {"order_id": "1", "patient_id": 1, "ordered_at": at("02-04")}
    )
    assert to_multiset(
        hospital.run(orders.fact_order_patient_version, at("03-30")), "patient_sk"
    ) == to_multiset([(1,)])
    late_records = records(
        "medical_no polled_at", ("1", at("02-01")), ("2", at("02-02"))
    )
    hospital.deliver(PATIENT_RECORDS, *late_records, patient_id=1)
    assert to_multiset(
        hospital.run(orders.fact_order_patient_version, only_new=True), "patient_sk"
    ) == to_multiset([(3,)])
    assert to_multiset(
        hospital.run(patients.dim_patient_publish), "patient_sk", "scd_start", "scd_end"
    ) == to_multiset(
        [
            (2, at("02-01"), at("02-02")),
            (3, at("02-02"), None),
            (1, at("02-03"), at("02-03")),
        ]
    )


def test_bill_supersedes_pathology_request_placeholder(hospital, warehouse):
    request = {"patient_id": 1, "admission_id": 1, "obj_id": "a"}
    hospital.deliver(
        LAB_REQUESTS,
        request,
        form_number=1,
        order_no=1,
        form_kind="his",
        status="approved",
    )
    hospital.deliver(SERVICE_ORDERS, request, order_id="1", paid="1", billing_id="B")
    assert to_multiset(
        hospital.run(diagnostics.fact_pathology_order, at("03-30")), "transaction_id"
    ) == to_multiset([("0",)])
    hospital.deliver(
        BILLING_TRANSACTIONS,
        {"transaction_id": "t", "billing_id": "B", "ledger": "his"},
    )
    billed_df = hospital.run(
        diagnostics.fact_pathology_order, at("03-31"), only_new=True
    )
    assert to_multiset(billed_df, "transaction_id") == to_multiset([("t",)])
    assert to_multiset(
        warehouse.withdrawn(PATHOLOGY_ORDERS),
        "transaction_id",
        "insert_stamp",
        "update_stamp",
    ) == to_multiset([("0", at("03-30"), at("03-31"))])


def test_order_moved_from_closed_month_is_returned_once_and_reported(
    hospital, warehouse
):
    def close_month(poll_date, month):
        lines = [{"role_no": 1, "fee": 7, "verified_at": at(f"{month}-15")}]
        hospital.deliver(
            SERVICE_ORDERS,
            {"order_id": "1", "mart_lines": lines},
            polled_at=at(poll_date),
        )
        return to_multiset(
            hospital.run(fees.payroll_month_close, months=[day(f"{month}-01")]),
            "pay_month",
        )

    january, february = day("01-01"), day("02-01")
    close_month("03-01", "01")
    assert close_month("03-02", "02") == to_multiset([(february,)])
    assert to_multiset(warehouse.rows(RECONCILED_ROLES), "pay_month") == to_multiset(
        [(january,), (february,)]
    )
    assert to_multiset(warehouse.rows(MOVED_ORDERS)) == to_multiset(
        [("1", january, february)]
    )
    assert close_month("03-03", "01") == to_multiset([(january,)])


def test_stay_missing_from_poll_is_preserved_until_reregistration(hospital):
    hospital.deliver(
        ORG_UNITS, {"org_id": 5, "locations": [{"location_id": "b", "census": "1"}]}
    )
    placements = [{"org_id": 5, "location_id": "b", "status": "normal"}]
    hospital.deliver(
        ADMISSIONS,
        {"admission_id": 1},
        {"admission_id": 2},
        stays=placements,
        **INPATIENT,
    )
    polls_without_stays = {"admission_id": 1}, {"admission_id": 2, "medical_no": "new"}
    hospital.deliver(
        ADMISSIONS, *polls_without_stays, polled_at=at("03-02"), **INPATIENT
    )
    flags_df = hospital.run(stays.fact_stay_guarded_load)
    assert to_multiset(
        flags_df, "admission_id", "stay_ind", "ignored_polls"
    ) == to_multiset([(1, "y", 1), (2, "n", 0)])


def test_approved_line_ignores_polls_with_different_order_id(hospital):
    polls = (
        ("new", None, at("02-01")),
        ("approved", "1", at("02-02")),
        ("approved", "2", at("03-02")),
    )
    hospital.deliver(
        LAB_REQUESTS,
        *records("status order_id polled_at", *polls),
        form_number=1,
        obj_id="a",
        order_no=1,
    )
    assert to_multiset(
        hospital.run(diagnostics.lab_order_lifecycle_load), "order_id", "skipped_polls"
    ) == to_multiset([("1", 1)])


def test_repriced_order_marks_bridge_tariff_as_stale(hospital):
    order = {
        "order_roles": [{"role_no": 1}],
        "mart_lines": [{"role_no": 2, "verified_at": at("01-01")}],
    }
    hospital.deliver(
        SERVICE_ORDERS,
        {"tariff": 5},
        {"tariff": 6, "polled_at": at("03-02")},
        order_id="1",
        **order,
    )
    assert to_multiset(
        hospital.run(fees.procedure_tariff_bridge, all_roles=True)
    ) == to_multiset([("1", None, None, 5, 1, True)])


def test_fanout_loads_each_final_line_once_per_target(hospital):
    prescriptions = records("prescription_id status", ("1", "final"), ("2", "new"))
    hospital.deliver(PRESCRIPTIONS, *prescriptions, prescribed=[{"seq_no": 1}])
    hospital.run(pharmacy.prescription_fanout_load)
    loaded_df = hospital.run(pharmacy.prescription_fanout_load)
    assert to_multiset(loaded_df, "target_name", "prescription_id") == to_multiset(
        [("primary", "1"), ("secondary", "1")]
    )


def test_parent_changes_create_child_versions_and_preserve_surrogate_keys(hospital):
    def deliver_units(poll_date, *units):
        hospital.deliver(
            UNIT_RECORDS,
            *records("org_id org_name parent_id status", *units),
            polled_at=at(poll_date),
        )

    deliver_units("01-02", (2, "child", 1))
    deliver_units("01-03", (1, "old"))
    initial_versions = to_multiset(
        hospital.run(facilities.dim_unit_history, at("01-04"), his_roots=[1]),
        "unit_sk",
        "org_id",
        "scd_start",
    )
    deliver_units("01-05", (1, "new"), (1, "new"))
    deliver_units("01-06", (1, "new", None, "deleted"))
    deliver_units("01-07", (1, "new"), (2, "child", 1, "deleted"))
    versions_df = hospital.run(
        facilities.dim_unit_history, since=day("01-05"), his_roots=[1]
    )
    assert to_multiset(
        versions_df, "org_name", "parent_name", "source_system", "scd_start", "scd_end"
    ) == to_multiset(
        (name, parent, 2, at(start), end and at(end))
        for name, parent, start, end in [
            ("old", None, "01-03", "01-05"),
            ("new", None, "01-05", "01-06"),
            ("new", None, "01-07", None),
            ("child", None, "01-02", "01-03"),
            ("child", "old", "01-03", "01-05"),
            ("child", "new", "01-05", "01-06"),
            ("child", None, "01-06", "01-07"),
        ]
    )
    assert initial_versions < to_multiset(versions_df, "unit_sk", "org_id", "scd_start")


def test_star_load_keeps_dimension_versions_of_unchanged_lines_and_defers_unknown_patients(
    hospital,
):
    lines = records("form_number patient_id", (1, 1), (2, 1), (3, 2), (4, 3))
    common = {
        "obj_id": "a",
        "order_no": 1,
        "form_kind": "lab",
        "org_id": 5,
        "dest_org_id": 6,
    }
    hospital.deliver(
        LAB_REQUESTS,
        *lines,
        {**lines[1], "status": "approved", "polled_at": at("03-02")},
        **common,
    )
    patient_rows = (
        (1, "Ani", at("01-02")),
        (1, "Anita", at("03-02")),
        (2, "Budi", at("03-02")),
    )
    hospital.deliver(
        PATIENT_RECORDS,
        *records("patient_id patient_name polled_at", *patient_rows),
        medical_no="1",
    )
    unit_rows = (
        (5, "Ward", at("01-02")),
        (5, "Wing", at("03-02")),
        (6, "Lab", at("01-02")),
        (6, "", at("03-02"), "deleted"),
    )
    hospital.deliver(
        UNIT_RECORDS, *records("org_id org_name polled_at status", *unit_rows)
    )
    star_df = hospital.run(diagnostics.lab_order_star_load)
    name_columns = "patient_name", "org_name", "dest_org_name"
    assert to_multiset(
        star_df, "form_number", *name_columns, "approval_org_sk", "change_type"
    ) == to_multiset(
        [
            (1, "Ani", "Ward", "Lab", 0, "unchanged"),
            (2, "Anita", "Wing", None, 0, "modified"),
            (3, "Budi", "Wing", None, 0, "inserted"),
        ]
    )


def test_late_result_or_bill_updates_milestones_of_unchanged_request(hospital):
    encounter = {"patient_id": 1, "admission_id": 1}
    line = {
        "obj_id": "a",
        "order_no": 1,
        "status": "approved",
        "created_at": at("01-01"),
        **encounter,
    }
    hospital.deliver(
        LAB_REQUESTS,
        {"form_number": 1, "lab_ref": "9^hb"},
        {"form_number": 2, "order_id": "7"},
        **line,
    )
    hospital.deliver(SERVICE_ORDERS, {"order_id": "7", "billing_id": "B"})
    hospital.run(diagnostics.fact_lab_milestones, at("03-30"))
    lab_results = records(
        "obs_id obj_id status",
        (1, "x", "final"),
        (2, "y", "final"),
        (3, "y", "nullified"),
    )
    sample = {"feed": "lab", "order_ref": "9^hb^Hb", "observed_at": at("01-01 00:01")}
    hospital.deliver(OBSERVATIONS, *lab_results, **sample, **encounter)
    bill = {
        "billing_id": "B",
        "status": "normal",
        "bill_status": "final",
        "final_at": at("02-01"),
    }
    hospital.deliver(
        BILLING_TRANSACTIONS, bill, transaction_id="t", polled_at=at("03-31")
    )
    milestones_df = hospital.run(diagnostics.fact_lab_milestones, since=day("03-31"))
    assert to_multiset(
        milestones_df,
        "form_number",
        "approved_at",
        "result_count",
        "turnaround_seconds",
        "billed_at",
    ) == to_multiset(
        [(1, at("01-02"), 1, 60, None), (2, at("01-02"), 0, None, at("02-01"))]
    )


def test_month_close_preserves_other_months_and_published_tariffs(hospital, warehouse):
    def deliver_orders(poll_date, *order_specs):
        roles = records(
            "role_no role_obj_id tariff discount",
            (1, "surgeon", 9, 2),
            (2, "assistant", 4),
        )
        for order_id, tariff, month in order_specs:
            lines = records(
                "role_no fee verified_at",
                (1, 7, at(f"{month}-15")),
                (3, 1, at("03-15")),
                (2, 4),
            )
            order = {
                "order_id": order_id,
                "tariff": tariff,
                "order_roles": roles,
                "mart_lines": lines,
            }
            hospital.deliver(SERVICE_ORDERS, order, obj_id="s", polled_at=at(poll_date))

    hospital.deliver(
        CATALOG_OBJECTS, {"obj_id": "s", "prices": [{"payplan_id": 71, "tariff": 80}]}
    )
    deliver_orders("03-20", ("1", 50, "01"), ("002", 0, "02"))
    hospital.run(fees.payroll_month_close, at("03-21"))
    deliver_orders("03-22", ("1", 55, "01"), ("002", 90, "02"))
    reconciled_df = hospital.run(fees.payroll_month_close, months=[day("01-31")])
    assert to_multiset(
        reconciled_df, "order_id", "finding", "role_fee", "proc_tariff"
    ) == to_multiset(
        [("1", "agreed", 7, 55), ("1", "no_line", 0, 55), ("1", "no_role", None, None)]
        + [
            ("002", "agreed", 7, 80),
            ("002", "no_line", 0, None),
            ("002", "no_role", None, None),
        ]
    )
    assert to_multiset(warehouse.read(PROCEDURE_TARIFFS), "proc_tariff") == to_multiset(
        [(50,), (50,), (80,)]
    )
    assert to_multiset(
        warehouse.read(MONTH_TOTALS).filter("finding = 'agreed'"), "roles", "role_fees"
    ) == to_multiset([(1, 7)] * 2)


def test_receivables_age_close_and_reopen_and_only_requested_days_are_restated(
    hospital,
):
    def deliver_transaction(poll_time, **overrides):
        receivable = {
            "ledger": "his",
            "payplan_id": 3,
            "status": "normal",
            "bill_status": "final",
            "amount": 5,
            **overrides,
        }
        hospital.deliver(
            BILLING_TRANSACTIONS,
            receivable,
            transaction_id="t",
            final_at=at("01-01 23:00"),
            polled_at=at(poll_time),
        )

    def restate(start_date, end_date):
        days = DayRange(day(start_date), day(end_date))
        return to_multiset(
            hospital.run(billing.receivables_ageing, days=days, corporate_plans=[3])
        )

    deliver_transaction("01-31 23:00")
    deliver_transaction("02-02", payment_id=1)
    deliver_transaction("02-03", invoice_id=1)
    open_days = ("01-31", "0-30", 5), ("02-01", "31-60", 5), ("02-03", "31-60", 0)
    expected = [
        (day(report_date), 0, age_bucket, 1, 5, uninvoiced)
        for report_date, age_bucket, uninvoiced in open_days
    ]
    assert restate("01-30", "02-03") == to_multiset(expected)
    deliver_transaction("01-31 23:30", payment_id=1)
    assert restate("02-01", "02-01") == to_multiset(expected[::2])
