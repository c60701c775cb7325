"""Tests for the patient, stay and queue business rules, using handwritten rows. All records are synthetic."""

import pytest

from tests.made_up import at, to_multiset, day, records
from wardhouse.functions.times import DayRange
from wardhouse.marts import (
    appointments,
    facilities,
    indicators,
    orders,
    patients,
    stays,
)
from wardhouse.sources.schemas import (
    ADMISSIONS,
    APPOINTMENTS,
    ORG_UNITS,
    PATIENT_RECORDS,
    SERVICE_ORDERS,
)

EHR_UNIT = 5
HIS_UNIT = 700
HIS_GRANDCHILD = 701
OBSERVATION = 104
VISIT = {
    "patient_id": 1,
    "org_id": EHR_UNIT,
    "status": "normal",
    "admitted_at": at("03-01 08:40"),
}
BOOKING = {"org_id": EHR_UNIT, "status": "normal", "appointment_at": at("03-01 13:00")}


@pytest.fixture(autouse=True)
def units(hospital):
    locations = records("location_id census", ("bed", "1"), ("chair", "0"))
    bed_polls = (
        (" 1", "good", at("01-01")),
        ("1", "good", at("01-02")),
        ("1 ", "broken", at("03-02 23:00")),
    )
    beds = [
        {**bed, "location_id": "bed "}
        for bed in records("bed_id condition_cd polled_at", *bed_polls)
    ]
    org_units = (
        (EHR_UNIT, 0, "clinic", beds),
        (HIS_UNIT, 687),
        (HIS_GRANDCHILD, HIS_UNIT),
        (OBSERVATION, 0, "emergency"),
    )
    hospital.deliver(
        ORG_UNITS,
        *records("org_id parent_id kind beds", *org_units),
        locations=locations,
    )


def make_placement(
    start=None, stop=None, unit=EHR_UNIT, location="bed", status="normal"
):
    timestamps = {"start_at": start and at(start), "stop_at": stop and at(stop)}
    return {"org_id": unit, "location_id": location, "status": status, **timestamps}


def test_stay_classification_depends_on_source_system(hospital):
    cases = [
        (EHR_UNIT, [make_placement()], 1, "y"),
        (EHR_UNIT, None, 1, "n"),
        (
            EHR_UNIT,
            [
                make_placement(location="chair"),
                make_placement(status=None),
                make_placement(unit=9),
            ],
            1,
            "n",
        ),
        (
            EHR_UNIT,
            [make_placement(status="reserved"), make_placement(unit=OBSERVATION)],
            1,
            "n",
        ),
        (HIS_UNIT, [make_placement(status="reserved", unit=OBSERVATION)], 2, "y"),
        (HIS_UNIT, [make_placement(status="nullified")], 2, "n"),
        (HIS_GRANDCHILD, [make_placement(status="reserved")], 1, "n"),
    ]
    visits = records(
        "admission_id org_id stays",
        *((admission_id, *case) for admission_id, case in enumerate(cases)),
        (99, 9),
    )
    hospital.deliver(ADMISSIONS, *visits, {"patient_id": 2, "admission_id": 1}, **VISIT)
    hospital.deliver(PATIENT_RECORDS, {"patient_id": 2, "is_test": True})
    assert to_multiset(
        hospital.run(stays.fact_stay),
        "admission_id",
        "source_system",
        "stay_ind",
        "admission_stay_ind",
    ) == to_multiset(
        (admission_id, *case[2:], None) for admission_id, case in enumerate(cases)
    )


def test_site_codes_are_read_from_session_config(spark, hospital):
    hospital.deliver(
        ADMISSIONS,
        {"admission_id": 1},
        {"admission_id": 2, "org_id": HIS_UNIT},
        **VISIT,
    )
    spark.conf.set("spark.wardhouse.hisRootUnits", f"{EHR_UNIT}, 6")
    try:
        assert to_multiset(
            hospital.run(stays.fact_stay), "admission_id", "source_system"
        ) == to_multiset([(1, 2), (2, 1)])
    finally:
        spark.conf.unset("spark.wardhouse.hisRootUnits")


def test_eight_hours_of_observation_count_as_stay(hospital):
    four_hours, under_eight_hours = (
        make_placement("03-01", stop, OBSERVATION)
        for stop in ("03-01 04:00", "03-01 07:59:59")
    )
    edge_cases = [
        under_eight_hours,
        make_placement("03-02", "03-01", OBSERVATION),
        make_placement("03-01", None, OBSERVATION),
    ]
    visits = records(
        "admission_id stays",
        (1, [four_hours, four_hours]),
        (2, edge_cases),
        (3, [make_placement("03-01", "03-06")]),
        (4, []),
    )
    hospital.deliver(ADMISSIONS, *visits, **VISIT)
    assert to_multiset(
        hospital.run(stays.fact_stay_by_duration), "stay_hours", "stay_ind"
    ) == to_multiset(
        [("08:00:00", "y"), ("07:59:59", "n"), ("120:00:00", "y"), ("00:00:00", "n")]
    )


def test_occupancy_does_not_double_count_overlapping_or_adjacent_placements(hospital):
    first_visit_placements = [
        make_placement("02-28", "03-01 08:00"),
        make_placement("03-01 06:00", "03-01 12:00"),
        make_placement("03-02", "03-01"),
    ]
    visits = (
        (1, first_visit_placements),
        (2, [make_placement("03-01 12:00")]),
        (3, [make_placement("03-02 06:00", "03-02 07:00")]),
    )
    hospital.deliver(ADMISSIONS, *records("admission_id stays", *visits), **VISIT)
    report_df = hospital.run(
        stays.ward_occupancy_daily, days=DayRange(day("03-01"), day("03-02"))
    )
    assert to_multiset(
        report_df.filter(f"org_id IN ({EHR_UNIT}, {HIS_UNIT})").drop(
            "org_id", "report_date"
        )
    ) == to_multiset(
        [(86_400, 1, 1, 1.0), (90_000, 2, 0, None), (0, 0, 0, None), (0, 0, 0, None)]
    )


def test_bed_history_adds_version_only_on_change(hospital):
    assert to_multiset(
        hospital.run(facilities.dim_bed_history),
        "bed_sk",
        "bed_id",
        "condition_cd",
        "scd_end",
    ) == to_multiset([(1, "1", "good", at("03-02 23:00")), (2, "1", "broken", None)])


def test_ehr_queue_and_candidate_audit(hospital):
    tickets = records(
        "queue_id org_id queue_no", (1, EHR_UNIT, 8), (2, EHR_UNIT, 3), (3, 9, 1)
    )
    letters = records(
        "sep_no sent_at",
        ("a", at("03-01 09:00")),
        ("b", at("03-01 09:00")),
        ("z", at("03-02")),
    )
    booked_visit = {
        "admission_id": 2,
        "medical_no": "m",
        "payplan_id": 71,
        "tickets": tickets,
        "letters": letters,
    }
    hospital.deliver(
        ADMISSIONS,
        {"admission_id": 1},
        booked_visit,
        {"patient_id": 2, "admission_id": 1},
        **VISIT,
    )
    bookings = (10, 0), (11, 6), (12, 7, at("02-01")), (13, 9, None, "cancelled")
    hospital.deliver(
        APPOINTMENTS,
        *records("appointment_id queue_no created_at status", *bookings),
        medical_no="m",
        **BOOKING,
    )
    assert to_multiset(
        hospital.run(appointments.fact_appointment_queue_ehr).drop(
            "patient_id", "admission_id"
        )
    ) == to_multiset(
        [
            (10, "1-2", "JKN", "-", 3, "b"),
            (11, "1-2", "JKN", "-", 6, "b"),
            (0, "2-1", "Non JKN", "-", 0, "-"),
        ]
    )
    candidates = [
        (2, appointment_id, queue_id, 3 - queue_id, 1 + (appointment_id == 12), 1)
        for appointment_id in (10, 11, 12)
        for queue_id in (1, 2)
    ]
    assert to_multiset(
        hospital.run(appointments.audit_queue_candidates).drop(
            "patient_id", "patient_type"
        )
    ) == to_multiset(
        (*row, row[3:] == (1, 1, 1)) for row in [*candidates, (1, 0, None, 1, 1, 2)]
    )


def test_his_queue_selects_one_booking_of_any_status_or_falls_back_to_finished_first_ticket(
    hospital,
):
    def make_tickets(*rows):
        return [
            {**ticket, "org_id": HIS_UNIT}
            for ticket in records("queue_id queue_no status queued_at", *rows)
        ]

    finished_ticket = (2, 4, "finish", at("03-01 09:00"))
    waiting_ticket = (3, 5, "new", at("03-01 08:00"))
    visits = (
        (1, "m"),
        (2, "w", make_tickets((1, 9, "new"), finished_ticket)),
        (3, "w", make_tickets(finished_ticket, waiting_ticket)),
        (4, ""),
    )
    his_overrides = {"org_id": HIS_UNIT, "doctor_id": 77}
    hospital.deliver(
        ADMISSIONS,
        *records("admission_id medical_no tickets", *visits),
        **VISIT | his_overrides,
    )
    bookings = records(
        "appointment_id created_at status",
        (10,),
        (12, at("02-01")),
        (11, at("02-01"), "cancelled"),
    )
    hospital.deliver(
        APPOINTMENTS, *bookings, medical_no="m", **BOOKING | {"org_id": HIS_UNIT}
    )
    queue_df = hospital.run(appointments.fact_appointment_queue_his)
    assert to_multiset(
        queue_df,
        "admission_id",
        "appointment_id",
        "doctor_id",
        "queue_no",
        "booking_method",
    ) == to_multiset(
        [(1, 11, None, None, "-"), (2, 0, 77, 4, "-"), (3, 0, 77, None, "-")]
    )


def test_practice_hours_and_quota_depend_on_booking_method(hospital):
    slot = {
        "start_at": at("03-01 07:15"),
        "end_at": at("03-01 11:45"),
        "quota": 20,
        "used": 3,
    }
    bookings = (1, "a", "online", slot), (2, "b", "langsung"), (3, "c", "telepon", slot)
    hospital.deliver(
        APPOINTMENTS,
        *records("appointment_id medical_no booking_method slot", *bookings),
        **BOOKING,
    )
    visits = records(
        "admission_id medical_no payplan_id",
        (1, "a", 8),
        (2, "b", 8),
        (3, "c"),
        (4, None, 71),
    )
    hospital.deliver(ADMISSIONS, *visits, admission_type="outpatient", **VISIT)
    assert to_multiset(
        hospital.run(appointments.appointment_hours_and_quota).drop(
            "patient_id", "admission_id"
        )
    ) == to_multiset(
        [
            (1, "07:15:00", "11:45:00", 20, 17),
            (2, "13:00:00", "15:00:00", 0, 0),
            (3, "09:00:00", "15:00:00", 0, 0),
            (0, "09:00:00", "10:00:00", 50, 5),
        ]
    )


def test_upcoming_appointments_are_enriched_from_latest_patient_record_for_ehr_only(
    hospital,
):
    patient_rows = (
        (1, "m", "gone"),
        (2, "m", "N", "1|2|3"),
        (3, "m", "other"),
        (4, "t", None, None, True),
    )
    hospital.deliver(
        PATIENT_RECORDS,
        *records("patient_id medical_no national_id telecom is_test", *patient_rows),
    )
    hospital.deliver(
        PATIENT_RECORDS,
        {"patient_id": 1, "medical_no": "renumbered"},
        polled_at=at("02-01"),
    )
    cards = records("admission_id card_no", (1, "1" * 13 + " "), (2, "9" * 12))
    hospital.deliver(ADMISSIONS, *cards, patient_id=2, payplan_id=71)
    in_window_bookings = (
        (1, "m", EHR_UNIT, 71),
        (2, "m", HIS_UNIT),
        (3, "m", EHR_UNIT, 8),
        (4, "t", HIS_UNIT),
        (5, "?", HIS_UNIT),
    )
    out_of_window_booking = 6, "m", EHR_UNIT, 71, at("04-03")
    bookings = records(
        "appointment_id medical_no org_id payplan_id appointment_at",
        *in_window_bookings,
        out_of_window_booking,
    )
    hospital.deliver(
        APPOINTMENTS,
        *bookings,
        status="normal",
        card_no="",
        appointment_at=at("04-02 23:59"),
    )
    assert to_multiset(
        hospital.run(appointments.fact_upcoming_appointments).drop("appointment_at")
    ) == to_multiset(
        [
            (1, 1, 2, "N", "1" * 13, "2"),
            (2, 2, 2, "-", "-", "2"),
            (5, 2, 0, "-", "-", "-"),
        ]
    )


def test_clinic_queue_requires_medical_no_and_wait_percentiles_are_exact(hospital):
    waits = (
        (minutes, at("03-01"), at(f"03-01 00:{minutes}:59"))
        for minutes in range(10, 20)
    )
    tickets = records("queue_id queued_at called_at", *waits)
    hospital.deliver(
        PATIENT_RECORDS, {"patient_id": 1, "medical_no": "m"}, {"patient_id": 2}
    )
    visits = records(
        "patient_id tickets", (1, [*tickets[:2], {"queue_id": 1}]), (2, tickets[2:])
    )
    hospital.deliver(ADMISSIONS, *visits, admission_id=1)
    queue_df = hospital.run(appointments.fact_clinic_queue)
    assert to_multiset(queue_df, "queue_id", "patient_sk", "org_name") == to_multiset(
        [(1, 1, None), (10, 1, None), (11, 1, None)]
    )
    assert to_multiset(hospital.run(appointments.clinic_waiting_times)) == to_multiset(
        [(day("03-01"), None, 10, 14, 18, 19)]
    )


def test_patient_dimension_cleanses_fields_and_uses_latest_card(hospital):
    raw_fields = {
        "patient_name": "éka",
        "birthplace": "Tdk tahu",
        "nationality": "wni",
        "phone": "08x",
        "postcode": " 123 ",
    }
    hospital.deliver(
        PATIENT_RECORDS, {"patient_id": 1, **raw_fields}, {"patient_id": 2}
    )
    cards = (1, 1, "old"), (1, 2, "new"), (1, 3), (2, 1, "")
    hospital.deliver(ADMISSIONS, *records("patient_id admission_id card_no", *cards))
    assert to_multiset(
        hospital.run(patients.dim_patient_clean), *raw_fields, "card_no"
    ) == to_multiset(
        [
            ("ÉKA", "-", "INDONESIA", "-", "123", "new"),
            (None, None, None, None, None, "-"),
        ]
    )


def test_orders_and_published_dimension_reflect_each_patient_version(hospital):
    versions = ("a", "1990-02-30", at("02-01")), ("b", "1990-02-28", at("03-02"))
    hospital.deliver(
        PATIENT_RECORDS,
        *records("medical_no birth_date polled_at", *versions),
        patient_id=1,
    )
    published_df = hospital.run(patients.dim_patient_publish).selectExpr(
        "medical_no", "day(birth_date)", "change_type"
    )
    assert to_multiset(published_df) == to_multiset(
        [("a", None, "modified"), ("b", 28, "inserted")]
    )
    order_rows = [
        (order_date, at(order_date)) for order_date in ("01-31", "03-01", "03-02")
    ]
    hospital.deliver(
        SERVICE_ORDERS, *records("order_id ordered_at", *order_rows), patient_id=1
    )
    linked_df = hospital.run(orders.fact_order_patient_version)
    assert to_multiset(linked_df, "order_id", "medical_no") == to_multiset(
        [("01-31", None), ("03-01", "a"), ("03-02", "b")]
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (indicators.kpi_outpatient_visits, [("-", 2, 2)]),
        (indicators.kpi_emergency_patients, [(1,)]),
        (indicators.kpi_patients_by_payer, [("BPJS", 1), ("Non BPJS", 1)]),
    ],
)
def test_kpi_feeds_count_visits_or_distinct_patients(hospital, job, expected):
    visits = (
        (1, EHR_UNIT, 71),
        (2, EHR_UNIT),
        (3, OBSERVATION),
        (4, OBSERVATION),
        (5, EHR_UNIT, 8, None, 2),
    )
    polls = records("admission_id org_id payplan_id status patient_id", *visits)
    hospital.deliver(ADMISSIONS, *polls, admission_type="outpatient", **VISIT)
    assert to_multiset(hospital.run(job)) == to_multiset(
        (day("03-01"), *row, 0) for row in expected
    )
