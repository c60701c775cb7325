"""Tests for data mart business rules and incremental runs, using handwritten cases."""

from decimal import Decimal

import pytest

from tests.made_up import at, to_multiset, day, create_df
from wardhouse.functions.times import DayRange
from wardhouse.marts import (
    audits,
    facilities,
    fees,
    forms,
    indicators,
    orders,
    patients,
    pharmacy,
    stays,
    workforce,
)
from wardhouse.marts.audits.completeness import COUNT_ALERTS
from wardhouse.marts.fees.splits import FEES
from wardhouse.marts.fees.tariff_bridge import build_procedure_tariffs
from wardhouse.marts.forms.radiotherapy import INVALID_GRIDS
from wardhouse.marts.indicators.services import LAB_SERVICES, PROCEDURE_SERVICES
from wardhouse.marts.orders.staging import STAGED_ORDERS
from wardhouse.marts.pharmacy.dispenses import DISPENSED
from wardhouse.marts.pharmacy.prescriptions import REJECTED_LINES
from wardhouse.sources.schemas import (
    ADMISSIONS,
    ATTENDANCE_PUNCHES,
    CATALOG_OBJECTS,
    OBSERVATIONS,
    ORG_UNITS,
    PATIENT_RECORDS,
    PRESCRIPTIONS,
    SERVICE_ORDERS,
    STAFF,
    UNIT_RECORDS,
)


def test_facility_fee_is_residual_after_clinician_fees(hospital, warehouse):
    roles = [
        {
            "role_no": role_no,
            "role_obj_id": role_obj_id,
            "employee_id": 7,
            "tariff": Decimal(fee + 5),
            "discount": Decimal(5),
        }
        for role_no, (role_obj_id, fee) in enumerate(
            [("1", 30), ("2", 20), ("42386", 99)]
        )
    ]
    for service, price in {"Konsul": 100, "CT kepala": 40, "Jahit": 0}.items():
        prices = [{"payplan_id": 8, "tariff": Decimal(price)}]
        hospital.deliver(
            CATALOG_OBJECTS, {"obj_id": service, "obj_name": service, "prices": prices}
        )
        in_window = {"order_id": service}
        before_window = {"order_id": f"old {service}", "created_at": at("02-29")}
        hospital.deliver(
            SERVICE_ORDERS,
            in_window,
            before_window,
            obj_id=service,
            payplan_id=8,
            order_roles=roles,
            created_at=at("03-01"),
        )
    hospital.run(fees.fact_fee_residual, days=DayRange.month_before(day("04-01")))
    expected = [
        (category, clinician_fee, facility_fee)
        for category, facility_fee in {
            "jalan": 50,
            "penunjang": -10,
            "tindakan": 0,
        }.items()
        for clinician_fee in (30, 20)
    ]
    assert to_multiset(
        warehouse.read(FEES), "category", "clinician_fee", "facility_fee"
    ) == to_multiset(expected)


def test_remuneration_is_appended_month_by_month(hospital):
    lines = [
        {"role_no": month, "verified_at": at(f"0{month}-15"), "status": "normal"}
        for month in (1, 2, 3)
    ]
    hospital.deliver(SERVICE_ORDERS, {"order_id": "1", "mart_lines": lines})
    hospital.run(fees.fact_remuneration, months=[day("02-20")])
    loaded_df = hospital.run(
        fees.fact_remuneration, months=[day("02-01"), day("03-01")]
    )
    assert to_multiset(loaded_df, "pay_month") == to_multiset(
        [(day("02-01"),), (day("03-01"),)]
    )


def test_attendance_combines_app_and_clock_feeds(hospital):
    def make_punch(feed, date, start, stop):
        return {
            "feed": feed,
            "work_date": day(date),
            "start_at": at(f"{date} {start}"),
            "stop_at": at(stop),
        }

    hospital.deliver(
        STAFF, {"employee_id": 1}, {"employee_id": 2}, employee_no="77", status="active"
    )
    hospital.deliver(
        ATTENDANCE_PUNCHES,
        make_punch("app", "03-01", "07:10", "03-01 16:00"),
        make_punch("clock", "03-01", "07:05", "03-01 15:00"),
        make_punch("clock", "03-02", "08:00", "03-02 08:00"),
        make_punch("app", "03-03", "07:00", "03-04 08:30"),
        make_punch("app", "03-05", "00:00", "03-05 00:00"),
        employee_id=1,
        employee_no=" 77\r\n",
    )
    attendance_df = hospital.run(workforce.fact_attendance)
    assert to_multiset(
        attendance_df,
        "employee_id",
        "stop_at",
        "clock_start",
        "clock_stop",
        "working_hours",
        "is_attend",
    ) == to_multiset(
        [
            (1, at("03-01 16:00"), 1, 0, "08:55:00", 1),
            (1, at("03-02"), 1, 1, "00:00:00", 1),
            (1, at("03-04 08:30"), 0, 0, "25:30:00", 1),
            (1, at("03-05"), 0, 0, "00:00:00", 0),
        ]
    )


def test_census_counts_midnight_inpatients_and_day_cases(hospital):
    open_stay = {"admission_id": 1}
    day_case = {
        "admission_id": 2,
        "admitted_at": at("03-05 08:00"),
        "discharged_at": at("03-05 12:00"),
    }
    discharged_at_noon = {"admission_id": 3, "discharged_at": at("03-05 12:00")}
    insured = {
        "admission_id": 4,
        "payplan_id": 71,
    }
    common = {
        "patient_id": 1,
        "admission_type": "inpatient",
        "payplan_id": 8,
        "admitted_at": at("03-01"),
    }
    hospital.deliver(
        ADMISSIONS, open_stay, day_case, discharged_at_noon, insured, **common
    )
    census_df = hospital.run(
        stays.inpatient_census, days=DayRange(day("03-05"), day("03-05"))
    )
    assert to_multiset(census_df, "admission_id") == to_multiset([(1,), (2,)])


def test_only_unresolved_orphans_remain_after_repair(hospital):
    hospital.deliver(
        ORG_UNITS, {"org_id": 5, "locations": [{"location_id": "bed", "census": "1"}]}
    )
    placements = [
        {"org_id": 5, "location_id": location_id, "status": "normal"}
        for location_id in ("bed", "chair", "bed")
    ]
    hospital.deliver(
        ADMISSIONS,
        {"patient_id": 1, "stays": placements},
        {"patient_id": 2},
        admission_id=2,
        org_id=5,
    )
    encounters = [(1, 2), (1, 2), (2, 1), (1, None)]
    hospital.deliver(
        SERVICE_ORDERS,
        *(
            {"order_id": str(i), "patient_id": patient_id, "admission_id": admission_id}
            for i, (patient_id, admission_id) in enumerate(encounters)
        ),
    )
    unresolved = (2, 1, 1, "unresolved", None, None, None)
    assert to_multiset(hospital.run(stays.repair_orphan_stays)) == to_multiset(
        [(1, 2, 2, "repaired", None, "n,y,y", "y"), unresolved]
    )
    assert to_multiset(hospital.run(stays.repair_orphan_stays)) == to_multiset(
        [unresolved]
    )


def test_only_downgrades_are_rechecked_and_rerun_is_idempotent(hospital):
    def make_poll(admission_id, poll_date, *start_dates):
        placements = [
            {
                "org_id": 5,
                "location_id": "bed",
                "status": "normal",
                "start_at": at(start),
            }
            for start in start_dates
        ]
        return {
            "admission_id": admission_id,
            "polled_at": at(poll_date),
            "stays": placements,
        }

    hospital.deliver(
        ORG_UNITS, {"org_id": 5, "locations": [{"location_id": "bed", "census": "1"}]}
    )
    outside_window_polls = make_poll(1, "02-28", "02-27"), make_poll(
        1, "03-02", "02-27"
    )
    voided_stay_polls = make_poll(2, "02-28", "02-27"), make_poll(2, "03-02")
    hospital.deliver(
        ADMISSIONS,
        *outside_window_polls,
        *voided_stay_polls,
        make_poll(3, "03-02", "02-27"),
        patient_id=1,
        org_id=5,
    )
    expected = to_multiset(
        [
            (1, "y", True, "unchanged"),
            (2, "n", True, "modified"),
            (3, "n", False, "inserted"),
        ]
    )
    stay_columns = "admission_id", "stay_ind"
    assert (
        to_multiset(
            hospital.run(stays.fact_stay_recheck_load),
            *stay_columns,
            "rechecked",
            "change_type",
        )
        == expected
    )
    assert to_multiset(
        hospital.run(stays.fact_stay_recheck_load), *stay_columns
    ) == to_multiset(row[:2] for row in expected)


def test_test_patients_are_staged_but_not_published(hospital, warehouse):
    hospital.deliver(CATALOG_OBJECTS, {"obj_id": "D"})
    hospital.deliver(
        PATIENT_RECORDS, {"patient_id": 1}, {"patient_id": 2, "is_test": True}
    )
    dispenses = [{"order_id": "9", "drug_lines": [{"seq_no": 1, "drug_id": "D "}]}]
    prescriptions = (
        {"prescription_id": str(patient_id), "patient_id": patient_id}
        for patient_id in (1, 2, 3)
    )
    hospital.deliver(
        PRESCRIPTIONS,
        *prescriptions,
        admission_id=1,
        status="final",
        dispenses=dispenses,
    )
    assert to_multiset(
        hospital.run(pharmacy.fact_dispense), "patient_id"
    ) == to_multiset([(1,)])
    staged_df = warehouse.read(DISPENSED.staged)
    assert to_multiset(staged_df, "patient_id", "held_back") == to_multiset(
        [(1, None), (2, "test_patient"), (3, "unknown_patient")]
    )


def test_rejected_lines_keep_their_raw_values(hospital, warehouse):
    lines = [
        {"seq_no": 1, "drug_id": "D", "quantity": "0.125 "},
        {"seq_no": 2, "drug_id": "D", "quantity": "1/2"},
    ]
    hospital.deliver(
        PRESCRIPTIONS,
        {
            "prescription_id": "1",
            "patient_id": 1,
            "admission_id": 1,
            "prescribed": lines,
        },
    )
    validation_df = hospital.run(pharmacy.prescription_line_validation)
    assert to_multiset(validation_df, "quantity", "verdict") == to_multiset(
        [(Decimal("0.12"), "ok"), (None, "no_quantity")]
    )
    assert to_multiset(warehouse.read(REJECTED_LINES), "raw.quantity") == to_multiset(
        [("1/2",)]
    )


def test_invalid_grids_are_quarantined(hospital, warehouse):
    # Synthetic grids; the second one is truncated JSON.
    grids = [
        '{"body": [["CT", " 2024-01-02 ", "clear"], ["MRI"]]}',
        '{"body": [["CT"',
        "{}",
        None,
    ]
    answers = (
        {"obs_id": obs_id, "order_ref": str(obs_id), "long_value": grid}
        for obs_id, grid in enumerate(grids)
    )
    hospital.deliver(
        OBSERVATIONS, *answers, feed="form", panel_id=2172, obj_id="54774", is_long="1"
    )
    result_df = hospital.run(forms.fact_radiotherapy_form)
    assert to_multiset(
        result_df, "seq_no", "checkup", "checkup_date", "answer"
    ) == to_multiset([(1, "CT", "2024-01-02", "clear"), (2, "MRI", None, None)])
    assert to_multiset(warehouse.read(INVALID_GRIDS), "value") == to_multiset(
        [(grids[1],)]
    )


def test_conflicting_poll_leaves_staged_orders_unchanged(hospital, warehouse):
    hospital.deliver(
        SERVICE_ORDERS,
        {"ordered_at": at("01-01")},
        {"ordered_at": at("03-01"), "polled_at": at("03-02")},
        order_id="1",
    )
    expected = to_multiset([(at("03-01"), at("01-02"), at("03-02"))])
    assert (
        to_multiset(
            hospital.run(orders.order_upsert),
            "ordered_at",
            "insert_stamp",
            "update_stamp",
        )
        == expected
    )
    hospital.deliver(
        SERVICE_ORDERS,
        {"accounts": None},
        {"accounts": []},
        order_id="1",
        polled_at=at("03-03"),
    )
    with pytest.raises(Exception, match="a poll holds different rows for one key"):
        hospital.run(orders.order_upsert)
    assert (
        to_multiset(
            warehouse.read(STAGED_ORDERS), "ordered_at", "insert_stamp", "update_stamp"
        )
        == expected
    )


def test_only_recently_inserted_or_updated_orders_are_loaded(hospital):
    hospital.deliver(PATIENT_RECORDS, {"patient_id": 2, "is_test": True})
    hospital.deliver(
        SERVICE_ORDERS,
        {"order_id": "same"},
        {"order_id": "paid"},
        polled_at=at("03-02"),
    )
    hospital.run(orders.order_staging_to_warehouse)
    second_batch = (
        {"order_id": "same"},
        {"order_id": "paid", "paid": "1"},
        {"order_id": "new"},
        {
            "order_id": "test",
            "patient_id": 2,
        },
    )
    hospital.deliver(SERVICE_ORDERS, *second_batch, polled_at=at("03-09"))
    loaded_df = hospital.run(orders.order_staging_to_warehouse, since=day("03-09"))
    assert to_multiset(loaded_df, "order_id", "change_type") == to_multiset(
        [("paid", "modified"), ("new", "inserted")]
    )
    rerun_df = hospital.run(orders.order_staging_to_warehouse, since=day("03-09"))
    assert to_multiset(rerun_df, "change_type") == to_multiset([("unchanged",)] * 2)


def test_chunked_backfill_covers_all_days_and_is_restartable(hospital):
    creation_times = [
        "02-29 23:59",
        "03-01",
        "03-16 23:59:59",
        "03-17",
        "03-26",
        "03-31 23:59:59",
        "04-01",
    ]
    hospital.deliver(
        SERVICE_ORDERS,
        *({"order_id": time, "created_at": at(time)} for time in creation_times),
    )
    hospital.run(orders.order_backfill_month, days=DayRange(day("03-01"), day("03-05")))
    backfilled_df = hospital.run(orders.order_backfill_month, slice_days=16)
    assert to_multiset(backfilled_df, "order_id", "change_type") == to_multiset(
        (time, "inserted") for time in creation_times[1:-1]
    )


def test_incremental_forensic_load_uses_two_week_lookback(hospital):
    def deliver_forensic_orders(*dates):
        hospital.deliver(
            SERVICE_ORDERS,
            *({"order_id": date, "ordered_at": at(date)} for date in dates),
            org_id=429,
        )

    deliver_forensic_orders("01-01")
    hospital.run(orders.fact_forensic_order)
    deliver_forensic_orders("03-17", "03-18")
    assert to_multiset(
        hospital.run(orders.fact_forensic_order), "order_id"
    ) == to_multiset([("01-01",), ("03-18",)])


def deliver_orders(hospital, batch_name, org_id, *dates):
    rows = (
        {"order_id": f"{batch_name} {org_id} {date}", "ordered_at": at(date)}
        for date in dates
    )
    hospital.deliver(SERVICE_ORDERS, *rows, org_id=org_id, status="normal")


def test_each_category_is_recomputed_within_its_own_lookback_window(
    hospital, warehouse
):
    hospital.deliver(
        ORG_UNITS, {"org_id": 1, "kind": "surgery"}, {"org_id": 2, "kind": "forensic"}
    )
    for org_id in (1, 2):
        deliver_orders(hospital, "first", org_id, "03-20")
    hospital.run(indicators.kpi_procedure_services)
    warehouse.mark_sent(
        PROCEDURE_SERVICES.table, warehouse.unsent(PROCEDURE_SERVICES.table)
    )
    for org_id in (1, 2):
        deliver_orders(hospital, "late", org_id, "03-16", "03-20")
    feed_df = hospital.run(indicators.kpi_procedure_services)
    assert to_multiset(feed_df) == to_multiset(
        [(day("03-20"), "surgery", 1, 1), (day("03-20"), "forensic", 2, 0)]
    )


def test_refresh_resends_only_new_and_corrected_days(hospital, warehouse):
    hospital.deliver(ORG_UNITS, {"org_id": 1, "kind": "lab"})
    deliver_orders(hospital, "first", 1, "03-28", "03-29", "03-30")
    hospital.run(indicators.indicator_outbox_refresh, at("03-31"))
    warehouse.mark_sent(LAB_SERVICES.table, warehouse.unsent(LAB_SERVICES.table))
    deliver_orders(hospital, "late", 1, "03-28", "03-29", "03-31")
    assert to_multiset(
        hospital.run(
            indicators.indicator_outbox_refresh, at("04-01 03:00"), horizon_days=3
        )
    ) == to_multiset(
        [
            (day("03-28"), 1, 1, None),
            (day("03-29"), 2, 0, at("04-01 03:00")),
            (day("03-30"), 1, 1, None),
            (day("03-31"), 1, 0, None),
        ]
    )


def test_each_count_mismatch_raises_one_alert(hospital, warehouse):
    hospital.deliver(
        PATIENT_RECORDS, {"patient_id": 1, "created_at": at("01-01 09:00")}
    )
    hospital.run(patients.dim_patient_history)
    hospital.deliver(PATIENT_RECORDS, {"patient_id": 2})
    hospital.run(audits.audit_patient_counts)
    counts_df = hospital.run(audits.audit_patient_counts)
    assert to_multiset(counts_df) == to_multiset(
        [("2024-01-01", 1, 1, False), ("unknown", 1, 0, True), ("all", 2, 1, True)]
    )
    assert to_multiset(warehouse.read(COUNT_ALERTS), "bucket") == to_multiset(
        [("unknown",), ("all",)]
    )


def test_replica_audit_accepts_custom_table_list(hospital, data_dir):
    hospital.deliver(
        SERVICE_ORDERS,
        {"polled_at": at("01-02")},
        {"polled_at": at("01-03")},
        order_id="1",
    )
    counts_df = hospital.run(
        audits.audit_replica_table_counts,
        replica_dir=str(data_dir / "sf0.001"),
        tables=[ORG_UNITS, SERVICE_ORDERS],
    )
    unit_counts, order_counts = sorted(counts_df.collect())
    assert (
        unit_counts[:3] == (1, "org_units", 0)
        and unit_counts.difference == -unit_counts.replica_rows < 0
    )
    assert order_counts[:3] == (2, "service_orders", 1)


def test_unit_counts_match_after_dimension_load(hospital):
    hospital.deliver(UNIT_RECORDS, {"org_id": 1})
    days = DayRange(day("03-01"), day("03-01"))
    assert to_multiset(
        hospital.run(audits.audit_unit_counts, at("03-01"), days=days)
    ) == to_multiset([(days.first, 1, 0, 1, 0, True)])
    hospital.run(facilities.dim_unit_history, at("03-02"))
    assert to_multiset(
        hospital.run(audits.audit_unit_counts, at("03-02"), days=days)
    ) == to_multiset([(days.first, 1, 1, 0, 0, False)])


@pytest.mark.parametrize(
    ("all_roles", "bridged"), [(False, ["surgeon"]), (True, ["surgeon", "assistant"])]
)
def test_verification_applies_to_single_role_or_all_roles(spark, all_roles, bridged):
    roles = [
        {"role_no": 1, "role_obj_id": "surgeon"},
        {"role_no": 2, "role_obj_id": "assistant"},
    ]
    lines = [{"role_no": 1, "verified_at": at("03-01")}, {"role_no": 2}]
    verified_order = {
        "order_id": "1",
        "tariff": Decimal("2.5"),
        "order_roles": roles,
        "mart_lines": lines,
    }
    orders_df = create_df(
        spark,
        SERVICE_ORDERS.columns,
        [verified_order, {**verified_order, "order_id": "2", "mart_lines": lines[1:]}],
    )
    tariffs_df = build_procedure_tariffs(
        orders_df, create_df(spark, CATALOG_OBJECTS.columns, []), all_roles=all_roles
    )
    assert to_multiset(tariffs_df, "role_obj_id", "proc_tariff") == to_multiset(
        (role, 2) for role in bridged
    )
