"""Tests for data quality audits and workforce counts on handwritten rows. All records are synthetic."""

from tests.made_up import at, to_multiset, day, records
from wardhouse.marts import audits, workforce
from wardhouse.sources.schemas import (
    ADMISSIONS,
    APPOINTMENTS,
    ATTENDANCE_PUNCHES,
    ORG_UNITS,
    PATIENT_RECORDS,
    PRESCRIPTIONS,
    SERVICE_ORDERS,
    STAFF,
)


def test_broken_link_audit_ignores_unset_foreign_keys(hospital):
    hospital.deliver(ADMISSIONS, {"patient_id": 1, "admission_id": 1})
    prescriptions = records(
        "prescription_id admission_id",
        ("fine", 1),
        ("none", 0),
        ("null",),
        ("lost", 2),
        ("lost too", 2),
    )
    hospital.deliver(PRESCRIPTIONS, *prescriptions, patient_id=1)
    hospital.deliver(
        APPOINTMENTS,
        *records("appointment_id medical_no", (1, ""), (2, " "), (3, "lost")),
    )
    assert to_multiset(
        hospital.run(audits.audit_broken_links)
        .filter("linked_records > 0")
        .drop("parent_table")
    ) == to_multiset(
        [("prescriptions", 3, 2, 1), ("appointments", 1, 1, 1), ("admissions", 1, 1, 1)]
    )


def test_audits_patient_fields_and_shared_record_numbers(hospital):
    patients = (
        (1, None, "m"),
        (2, "", "m"),
        (3, "  ", ""),
        (4, "tdk", ""),
        (5, "Bogor", "own"),
        (6, "BOGOR"),
    )
    hospital.deliver(
        PATIENT_RECORDS, *records("patient_id birthplace medical_no", *patients)
    )
    audit_df = hospital.run(audits.audit_patient_fields).filter("field = 'birthplace'")
    assert to_multiset(audit_df, "missing", "junk", "respelled", "fine") == to_multiset(
        [(3, 1, 1, 1)]
    )
    assert to_multiset(hospital.run(audits.audit_shared_record_numbers)) == to_multiset(
        [("m", 2, 1, 2, 0)]
    )


def test_audits_order_load_metrics_delivery_delays_and_daily_volume(hospital):
    hospital.deliver(
        SERVICE_ORDERS, {"order_id": "1"}, {"order_id": "2"}, created_at=at("01-01")
    )
    second_batch = records("order_id accounts", ("1",), ("1",), ("2", []), ("003",))
    hospital.deliver(
        SERVICE_ORDERS, *second_batch, created_at=at("01-01"), polled_at=at("01-09")
    )
    assert to_multiset(
        hospital.run(audits.audit_load_metrics).drop("table_name")
    ) == to_multiset([(at("01-02"), 2, 0, 2, 0, 0), (at("01-09"), 4, 1, 1, 1, 1)])
    assert to_multiset(
        hospital.run(audits.audit_delivery_delays).drop("table_name")
    ) == to_multiset([(1, 2, 1), (8, 1, 0)])
    assert to_multiset(
        hospital.run(audits.audit_order_volume), "source_system", "row_total"
    ) == to_multiset([(2, 2), (1, 1)])


def test_stay_volume_keeps_duplicates_and_excludes_entries_without_location(hospital):
    hospital.deliver(
        ORG_UNITS, {"org_id": 687, "locations": [{"location_id": "bed", "census": "1"}]}
    )
    stays = records(
        "org_id location_id",
        (687, "bed"),
        (687, "bed"),
        (687, "?"),
        (687, "0"),
        (687,),
        (9, "bed"),
    )
    hospital.deliver(ADMISSIONS, {"patient_id": 1, "admission_id": 1, "stays": stays})
    assert to_multiset(hospital.run(audits.audit_stay_volume)) == to_multiset(
        [(None, 2, "1", 2), (None, 2, "null", 1)]
    )


def test_counts_only_active_staff_and_lists_every_profession(hospital):
    employees = (
        (1, "MEDIS", "dentist"),
        (2, "medis", "Dentist"),
        (3,),
        (4, "MEDIS", "dentist", "retired"),
    )
    hospital.deliver(
        STAFF,
        *records("employee_id job_group profession status", *employees),
        status="active",
    )
    headcount = hospital.run(workforce.fact_headcount)
    assert to_multiset(headcount, "staff_type", "total") == to_multiset(
        [("JumlahDokter", 1), ("Tidak Diketahui", 2)]
    )
    professions = hospital.run(workforce.kpi_staff_by_profession)
    assert to_multiset(professions, "profession_no", "total") == to_multiset(
        (number, int(number == 6)) for number in range(1, 14)
    )


def test_attendance_reconciliation_counts_matching_conflicting_and_single_feed_starts(
    hospital,
):
    hospital.deliver(STAFF, {"employee_id": 1, "employee_no": "7", "status": "active"})
    for date, app_time, clock_time in [
        ("03-01", "07:00", "07:01"),
        ("03-02", "07:00", "10:00"),
        ("03-03", "00:00", "07:00"),
    ]:
        punches = records(
            "feed start_at",
            ("app", at(f"{date} {app_time}")),
            ("clock", at(f"{date} {clock_time}")),
        )
        hospital.deliver(
            ATTENDANCE_PUNCHES,
            *punches,
            employee_id=1,
            employee_no="7",
            work_date=day(date),
        )
    assert to_multiset(
        hospital.run(workforce.attendance_feed_agreement)
    ) == to_multiset([(0, day("03-01"), 0, 1, 1, 1)])
