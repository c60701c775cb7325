"""Tests for the source state store, its change feed and the cost of incremental loads. All records are synthetic."""

import random
from datetime import timedelta

import pytest

from tests.made_up import HospitalFixture, at, to_multiset, create_df, records
from tests.metrics import count_scanned_files, measured
from wardhouse.incremental.state import RecordStore
from wardhouse.marts import appointments, diagnostics
from wardhouse.marts.stays.records import fetch_encounters
from wardhouse.plans.intake import update_source_state
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.schemas import (
    ENCOUNTER_KEY,
    LAB_REQUESTS,
    OBSERVATIONS,
    PATIENT_RECORDS,
    SERVICE_ORDERS,
)

NUM_ORDERS = 60_000


def create_orders_df(spark, *rows):
    return create_df(
        spark,
        SERVICE_ORDERS.columns,
        records("order_id polled_at patient_id admission_id status", *rows),
    )


def create_encounters_df(spark, *keys):
    return create_df(spark, "patient_id bigint, admission_id bigint", keys)


def test_out_of_order_merges_keep_latest_polls_and_all_historical_values(
    spark, warehouse
):
    rng = random.Random(4)
    polls = [
        (
            str(key),
            at("01-01") + timedelta(day_offset),
            rng.choice([None, 1, 1, 2]),
            1,
            rng.choice([None, "a", "b"]),
        )
        for key in range(40)
        for day_offset in rng.sample(range(9), rng.randint(1, 6))
    ]
    store = RecordStore(warehouse, SERVICE_ORDERS)
    shuffled_polls = rng.sample(polls * 2, 2 * len(polls))
    for batch_index in range(3):
        store.merge(create_orders_df(spark, *shuffled_polls[batch_index::3]))
    latest_polls = {poll[0]: poll for poll in sorted(polls, key=lambda poll: poll[1])}
    assert to_multiset(
        store.records(), "order_id", "polled_at", *ENCOUNTER_KEY, "status"
    ) == to_multiset(latest_polls.values())
    history_df = store.history(create_encounters_df(spark, (2, 1)), ENCOUNTER_KEY)
    assert set(to_multiset(history_df, "order_id")) == {
        poll[:1] for poll in polls if poll[2] == 2
    }


def test_change_feed_returns_only_records_with_tracked_column_changes_since_given_polls(
    spark, warehouse
):
    def create_polls_df(poll_date, *patients):
        rows = records(
            "polled_at patient_id medical_no patient_name",
            *((at(poll_date), *patient) for patient in patients),
        )
        return create_df(spark, PATIENT_RECORDS.columns, rows)

    def get_changed_ids(polls_df, *columns):
        return sorted(
            row.patient_id for row in store.changed_by(polls_df, columns).collect()
        )

    store = RecordStore(warehouse, PATIENT_RECORDS)
    store.merge(
        create_polls_df(
            "03-01", (1, None, "a"), (2, "2", "b"), (3, "3", "c"), (4, "4", "d")
        )
    )
    second_batch_df = create_polls_df(
        "03-02",
        (1, None, "a"),
        (2, "2", "renamed"),
        (3, None, "c"),
        (4, "undone", "d"),
        (5,),
    )
    third_batch_df = create_polls_df("03-03", (3, None, "c"), (4, "4", "d"))
    store.merge(second_batch_df.union(third_batch_df))
    assert get_changed_ids(second_batch_df.union(third_batch_df), "medical_no") == [
        3,
        4,
        5,
    ]
    assert get_changed_ids(third_batch_df, "medical_no") == [4]
    assert get_changed_ids(second_batch_df) == [5]
    with pytest.raises(ValueError, match="does not watch phone"):
        PATIENT_RECORDS.changes("phone")


def test_large_store_prunes_files_reassigns_records_and_recovers_from_failed_merge(
    spark, warehouse, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def fetch_orders(*keys):
        return fetch_encounters(
            warehouse, create_encounters_df(spark, *keys), [SERVICE_ORDERS]
        )[SERVICE_ORDERS]

    store = RecordStore(warehouse, SERVICE_ORDERS)
    store.merge(
        create_orders_df(
            spark,
            *(
                (f"{key:06}", at("01-01"), key // 2 * 7919 % 30_011, 1)
                for key in range(NUM_ORDERS)
            ),
        )
    )
    reassigned_df = create_orders_df(spark, ("000002", at("01-02"), 0, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "apply", raise_interrupted)
        store.merge(reassigned_df)
    assert to_multiset(fetch_orders((0, 1)), "order_id") == to_multiset(
        [("000000",), ("000001",)]
    )
    with measured(spark) as metrics:
        assert store.merge(reassigned_df) == (0, 1, 0)
        orders_df = fetch_orders((0, 1), (7919, 1), (0, None), (0, 2))
        assert [row.patient_id for row in sorted(orders_df.collect())] == [
            0,
            0,
            0,
            7919,
        ]
    assert (
        count_scanned_files(orders_df) <= 6 < 25 < count_scanned_files(store.records())
        and metrics.rows_read < NUM_ORDERS / 4
    )


def measure_incremental_lab_load(hospital, old_polls):
    """Return metrics for an incremental load of one new result and a phone-only change to the results' shared patient."""
    encounter = {"patient_id": 1, "admission_id": 1}
    history = [
        {"polled_at": at("01-01") + timedelta(minutes=minute)}
        for minute in range(old_polls)
    ]
    request = {
        "form_number": 1,
        "obj_id": "a",
        "order_no": 1,
        "lab_ref": "9^hb",
        **encounter,
    }
    result = {
        "feed": "lab",
        "order_ref": "9^hb^Hb",
        "observed_at": at("01-01"),
        **encounter,
    }
    hospital.deliver(PATIENT_RECORDS, *history, patient_id=1, medical_no="1")
    hospital.deliver(LAB_REQUESTS, *history, **request)
    hospital.deliver(
        OBSERVATIONS,
        *({"obs_id": key, "obj_id": str(key)} for key in range(50)),
        **result,
    )
    hospital.run(diagnostics.fact_lab_result, at("03-29"))
    hospital.run(
        update_source_state,
        at("03-29"),
        tables=[PATIENT_RECORDS, LAB_REQUESTS, OBSERVATIONS],
    )
    hospital.deliver(
        PATIENT_RECORDS,
        {"phone": "new"},
        patient_id=1,
        medical_no="1",
        polled_at=at("03-30"),
    )
    hospital.deliver(LAB_REQUESTS, request, status="approved", polled_at=at("03-30"))
    hospital.deliver(OBSERVATIONS, {"obs_id": 50, "obj_id": "50"}, **result)
    with measured(hospital.spark) as metrics:
        hospital.run(diagnostics.fact_lab_result, at("03-30"), only_new=True)
    return metrics


def test_incremental_load_processes_only_changes_regardless_of_history_size(
    spark, hospital, tmp_path, caplog
):
    caplog.set_level("INFO", "wardhouse")
    baseline_metrics = measure_incremental_lab_load(hospital, old_polls=2)
    assert "staging/fact_lab_result: 1 inserted, 0 modified, 0 unchanged" in caplog.text
    long_history_metrics = measure_incremental_lab_load(
        HospitalFixture(spark, tmp_path / "older"), old_polls=20_000
    )
    assert (
        long_history_metrics.rows_read <= 1.1 * baseline_metrics.rows_read
        and long_history_metrics.bytes_read <= 1.1 * baseline_metrics.bytes_read
    )

    hospital.deliver(
        PATIENT_RECORDS, {"patient_id": 1, "medical_no": "2"}, polled_at=at("03-31")
    )
    assert to_multiset(
        hospital.run(diagnostics.fact_lab_result, only_new=True), "medical_no"
    ) == to_multiset([("2",)] * 51)


def test_initial_appointments_load_runs_few_spark_jobs(spark, data_dir):
    with measured(spark) as metrics:
        appointments.fact_upcoming_appointments(spark, str(data_dir / "sf0.01"))
    assert metrics.jobs <= 10
