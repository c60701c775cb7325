"""Tests for jobs that record run history in their output, and for inpatient episodes. All data is synthetic."""

import random
from datetime import timedelta

import pytest

from tests.made_up import at, to_multiset, day, create_df, records
from wardhouse.incremental.progress import Progress
from wardhouse.marts import fees, patients, stays
from wardhouse.marts.fees.journal import CLOSES
from wardhouse.marts.patients.corrections import PATIENT_ENRICHED_FACTS
from wardhouse.operators.intervals import merge_intervals
from wardhouse.sources.schemas import (
    ADMISSIONS,
    BILLING_TRANSACTIONS,
    OBSERVATIONS,
    PATIENT_RECORDS,
    SERVICE_ORDERS,
)


@pytest.fixture
def stop_before_marks(monkeypatch, hospital):
    """Return a runner that interrupts a job after it writes its output but before it commits its checkpoints."""
    original_commit = Progress.commit

    def commit_or_interrupt(checkpoint):
        if checkpoint.consumer.startswith("warehouse."):
            raise InterruptedError
        original_commit(checkpoint)

    def run_until_commit(job, run_time):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Progress, "commit", commit_or_interrupt)
            hospital.run(job, run_time)

    return run_until_commit


def test_discharges_are_fetched_once_per_poll_with_their_current_records(
    hospital, stop_before_marks
):
    admissions = records("admission_id discharged_at", (1, at("01-01")), (2, None))
    hospital.deliver(ADMISSIONS, *admissions, patient_id=7)
    hospital.deliver(
        SERVICE_ORDERS,
        *records("order_id admission_id", ("a", 1), ("b", 1), ("c", None)),
        patient_id=7,
    )
    stop_before_marks(stays.encounter_record_fetch, at("01-03"))
    hospital.run(stays.encounter_record_fetch, at("01-04"))
    hospital.deliver(ADMISSIONS, *admissions, patient_id=7, polled_at=at("01-04"))
    hospital.deliver(
        SERVICE_ORDERS,
        {"order_id": "b", "admission_id": 2},
        patient_id=7,
        polled_at=at("01-04"),
    )
    assert to_multiset(
        hospital.run(stays.encounter_record_fetch, at("01-05")), "run_no", "record_key"
    ) == to_multiset([(1, "7|1"), (1, "a"), (1, "b"), (3, "7|1"), (3, "a")])


def test_patient_corrections_update_only_changed_rows(
    hospital, warehouse, stop_before_marks
):
    def poll(poll_time, *patient_rows):
        hospital.deliver(
            PATIENT_RECORDS,
            *records("patient_id patient_name phone", *patient_rows),
            polled_at=at(poll_time),
        )

    poll("01-02", (1, "Ani"), (2, "Budi"), (3, "Cici"))
    hospital.deliver(
        SERVICE_ORDERS,
        *({"order_id": f"o{key}", "patient_id": key} for key in (1, 2, 3, 4, None)),
    )
    hospital.deliver(
        OBSERVATIONS,
        {"obs_id": 8, "patient_id": 1},
        {"obs_id": 8, "patient_id": 1},
        {"obs_id": 9},
    )
    hospital.run(patients.nightly_patient_corrections, at("01-03"))
    poll("01-03", (1, "Anita"), (2, "Budi", "123"), (3, "mistyped"))
    poll("01-08", (3, "Cici"))
    hospital.deliver(
        SERVICE_ORDERS, {"order_id": "o4", "patient_id": 1}, polled_at=at("01-05")
    )
    stop_before_marks(patients.nightly_patient_corrections, at("01-09"))
    facts_df = hospital.run(patients.nightly_patient_corrections, at("01-09"))
    assert set(to_multiset(facts_df, "inserted_run", "is_test")) == {(1, False)}
    assert to_multiset(
        facts_df, "record_key", "patient_name", "updated_run", "update_cause"
    ) == to_multiset(
        [
            ("o1", "Anita", 2, "patient"),
            ("o4", "Anita", 2, "record"),
            ("8", "Anita", 2, "patient"),
        ]
        + [
            (key, name, None, None)
            for key, name in [
                ("o2", "Budi"),
                ("o3", "Cici"),
                ("oNone", None),
                ("9", None),
            ]
        ]
    )
    assert to_multiset(
        warehouse.rows(PATIENT_ENRICHED_FACTS[0].run_log)
    ) == to_multiset([(1, 5, 5, 5, 0), (2, 1, 3, 0, 2)])


def test_journal_adjusts_closed_months_without_reopening_them(hospital, warehouse):
    def poll(poll_time, *fee_lines, status="normal"):
        for order_id, employee_id, verified_at, fee in fee_lines:
            line = {
                "role_no": 1,
                "employee_id": employee_id,
                "verified_at": at(verified_at),
                "fee": fee,
                "status": "ok",
            }
            order = {"order_id": order_id, "status": status, "mart_lines": [line]}
            hospital.deliver(SERVICE_ORDERS, order, polled_at=at(poll_time))

    poll(
        "02-01 23:00",
        *(
            (name, 1, "01-10", 10)
            for name in ("kept", "repriced", "moved", "reassigned", "voided")
        ),
    )
    first_close_entries = to_multiset(
        hospital.run(fees.payroll_adjustment_journal, close_dates=[day("02-01")])
    )
    poll("01-20", ("late", 1, "01-10", 3))
    poll(
        "02-05",
        ("repriced", 1, "01-10", 12),
        ("moved", 1, "02-03", 10),
        ("reassigned", 2, "01-10", 10),
    )
    poll("02-05", ("voided", 1, "01-10", 10), status="nullified")
    journal_df = hospital.run(fees.payroll_adjustment_journal)
    assert (
        to_multiset(journal_df.filter("close_date = '2024-02-01'"))
        == first_close_entries
    )
    assert to_multiset(
        journal_df.filter("close_date > '2024-02-01'"),
        "order_id",
        "entry_type",
        "amount",
        "balance",
    ) == to_multiset(
        [
            ("late", "late", 3, 3),
            ("repriced", "correction", 2, 12),
            ("moved", "regular", 10, 10),
        ]
        + [
            ("reassigned", "late", 10, 10),
            *((name, "reversal", -10, 0) for name in ("moved", "reassigned", "voided")),
        ]
    )
    assert to_multiset(warehouse.rows(CLOSES)) == to_multiset(
        [(day("02-01"), 5, 50), (day("03-01"), 7, -5), (day("04-01"), 0, 0)]
    )


def test_merge_intervals_matches_sweep_line_reference(spark):
    rng, rows, expected = random.Random(1), [], []
    for _ in range(600):
        start = at("01-01") + timedelta(hours=rng.randrange(200))
        duration = timedelta(hours=rng.choice([0, 1, 1, 2, 5, 30]))
        rows.append(
            (
                rng.randrange(20),
                start,
                None if rng.random() < 0.01 else start + duration,
                1,
            )
        )
    for key, start, end, _ in sorted(rows, key=lambda row: row[:2]):
        if (
            expected
            and (last := expected[-1])[0] == key
            and (last[2] is None or last[2] >= start)
        ):
            expected[-1] = (
                key,
                last[1],
                last[2] and end and max(last[2], end),
                last[3] + 1,
            )
        else:
            expected.append((key, start, end, 1))
    intervals_df = create_df(
        spark, "k int, a timestamp_ntz, b timestamp_ntz, n int", rows
    )
    assert to_multiset(
        merge_intervals(intervals_df, ["k"], "a", "b", ["n"])
    ) == to_multiset(expected)


def test_episodes_merge_transfers_and_flag_readmissions_within_window(hospital):
    intervals = [
        ("01-01", "01-03"),
        ("01-03", "01-05"),
        ("01-12", "01-13"),
        ("01-15", "01-14"),
        ("01-21", None),
    ]
    admissions = [
        (admission_id, at(start), end and at(end))
        for admission_id, (start, end) in enumerate(intervals)
    ]
    for patient_id in (1, 2):
        common_fields = {
            "patient_id": patient_id,
            "admission_type": "inpatient",
            "status": "normal",
        }
        hospital.deliver(
            ADMISSIONS,
            *records("admission_id admitted_at discharged_at", *admissions),
            **common_fields,
        )
    transactions = records(
        "transaction_id admission_id amount", ("a", 0, 5), ("b", 1, 7), ("c", 1, None)
    )
    hospital.deliver(
        BILLING_TRANSACTIONS,
        *transactions,
        patient_id=1,
        status="normal",
        bill_status="final",
    )
    episodes_df = hospital.run(
        stays.inpatient_episodes, readmission_days=7, shared_patients=[2]
    )
    assert to_multiset(episodes_df.drop("started_at", "ended_at")) == to_multiset(
        [(1, 2, 4, 12, None, False), (1, 1, 1, 0, 7, True), (1, 1, None, 0, 8, False)]
    )
