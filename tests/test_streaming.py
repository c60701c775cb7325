"""Tests for the streaming jobs across file arrivals, restarts and replayed micro-batches."""

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import at, to_multiset, day, records
from wardhouse.sources.schemas import (
    ADMISSIONS,
    CATALOG_OBJECTS,
    PATIENT_RECORDS,
    SERVICE_ORDERS,
)
from wardhouse.storage import folders
from wardhouse.storage import table as storage
from wardhouse.streaming import (
    stream_daily_counts,
    stream_encounter_charges,
    stream_fee_upsert,
    stream_patient_history,
    stream_poll_dedup,
)
from wardhouse.streaming.arrivals import Arrivals
from wardhouse.streaming.daily_counts import LIVE_PATIENT_COUNTS
from wardhouse.streaming.orders import ORDER_VERSIONS


@pytest.fixture
def run_with_replay(hospital, monkeypatch):
    """Return a runner that fails a job after its first write, before Spark commits the batch, and then restarts it."""
    original_create_marker = storage.create_marker

    def fail_after_commit(spark, marker, *args):
        original_create_marker(spark, marker, *args)
        if "_COMMITTED" in marker:
            raise RuntimeError("the job died")

    def run(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="the job died"
        ):
            patch.setattr(storage, "create_marker", fail_after_commit)
            hospital.run(job)
        return hospital.run(job)

    return run


def test_fee_upsert_uses_latest_qualifying_poll_regardless_of_arrival_order(
    hospital, run_with_replay
):
    def deliver_poll(poll_date, fee, status="normal"):
        role = {
            "role_no": 1,
            "employee_id": 7,
            "tariff": Decimal(fee),
            "discount": Decimal(0),
        }
        order = {
            "order_id": "1",
            "obj_id": "5",
            "payplan_id": 8,
            "polled_at": at(poll_date),
            "order_roles": [role],
        }
        hospital.deliver(SERVICE_ORDERS, order, order, status=status)

    hospital.deliver(
        CATALOG_OBJECTS,
        {"obj_id": "5", "prices": [{"payplan_id": 8, "tariff": Decimal(100)}]},
    )
    deliver_poll("03-02", 30)
    run_with_replay(stream_fee_upsert)
    deliver_poll("03-01", 10)
    deliver_poll("03-03", 50, status="nullified")
    assert to_multiset(
        hospital.run(stream_fee_upsert), "clinician_fee", "facility_fee", "polled_at"
    ) == to_multiset([(30, 70, at("03-02"))])


def test_reassigned_order_retracts_charges_from_previous_encounter(
    hospital, run_with_replay, caplog
):
    def deliver_polls(poll_date, *orders):
        polls = records("order_id admission_id tariff paid status", *orders)
        hospital.deliver(
            SERVICE_ORDERS,
            *polls,
            patient_id=1,
            status="normal",
            polled_at=at(poll_date)
        )

    deliver_polls(
        "03-02",
        ("moved", 1, 10),
        ("kept", 2, 5, "1"),
        ("voided", 2, 7),
        ("no encounter", None, 1),
    )
    hospital.run(stream_encounter_charges)
    deliver_polls("03-03", ("moved", 2, 20), ("voided", 2, 7, None, "nullified"))
    deliver_polls("03-01", ("kept", 3, 99))
    hospital.deliver(
        ADMISSIONS,
        {"admission_id": 2, "payplan_id": 8},
        {"admission_id": 4},
        patient_id=1,
    )
    assert to_multiset(run_with_replay(stream_encounter_charges)) == to_multiset(
        [(1, 2, True, 8, None, 2, 25, 20), (1, 4, True, None, None, 0, 0, 0)]
    )
    assert "charged_orders: ignored 1 polls that came out of order" in caplog.text


def test_dedup_logs_each_version_once_despite_late_duplicates(
    hospital, run_with_replay
):
    hospital.deliver(
        SERVICE_ORDERS,
        {"polled_at": at("01-03")},
        {"polled_at": at("01-02")},
        order_id="1",
    )
    hospital.run(stream_poll_dedup, arrivals=Arrivals(files_per_batch=1))
    duplicate_poll = {"polled_at": at("11-01")}
    updated_poll = {"polled_at": at("11-02"), "updated_at": at("11-01")}
    hospital.deliver(
        SERVICE_ORDERS, duplicate_poll, updated_poll, updated_poll, order_id="1"
    )
    versions_df = run_with_replay(stream_poll_dedup)
    assert to_multiset(versions_df, "updated_at", "polled_at") == to_multiset(
        [(None, at("01-02")), (at("11-01"), at("11-02"))]
    )


def test_patient_history_handles_multiple_changes_in_one_batch(
    hospital, run_with_replay
):
    def deliver_polls(*polls):
        rows = (
            {"polled_at": at(poll_date), "phone": phone, "occupation": poll_date}
            for poll_date, phone in polls
        )
        hospital.deliver(PATIENT_RECORDS, *rows, patient_id=1)

    deliver_polls(("01-01", "1"), ("01-02", "1"), ("01-03", None))
    hospital.run(stream_patient_history)
    deliver_polls(("01-04", None), ("01-05", "2"), ("01-06", "1"))
    assert to_multiset(
        run_with_replay(stream_patient_history),
        "phone",
        "scd_start",
        "scd_end",
        "scd_active",
    ) == to_multiset(
        [
            ("1", at("01-01"), at("01-03"), 0),
            (None, at("01-03"), at("01-05"), 0),
            ("2", at("01-05"), at("01-06"), 0),
            ("1", at("01-06"), None, 1),
        ]
    )


def test_daily_counts_update_only_within_allowed_lateness(
    hospital, warehouse, run_with_replay, caplog
):
    def deliver_polls(poll_time, *visits):
        rows = (
            {
                "patient_id": patient_id,
                "payplan_id": payplan_id,
                "admitted_at": at(admitted_at),
            }
            for patient_id, payplan_id, admitted_at in visits
        )
        hospital.deliver(
            ADMISSIONS, *rows, polled_at=at(poll_time), admission_id=1, status="normal"
        )

    deliver_polls("03-15 01:00", (1, 8, "03-10 23:30"), (1, 71, "03-15 00:10"))
    hospital.run(stream_daily_counts, arrivals=Arrivals(state_partitions=2))
    warehouse.mark_sent(LIVE_PATIENT_COUNTS, warehouse.unsent(LIVE_PATIENT_COUNTS))
    deliver_polls(
        "03-15 13:00",
        (1, 8, "03-10 08:00"),
        (2**40, 8, "03-10"),
        (3, 71, "03-11 08:00"),
        (4, 8, "03-09 23:59"),
    )
    with caplog.at_level(logging.INFO, logger="wardhouse"):
        counts_df = run_with_replay(stream_daily_counts)
    assert to_multiset(counts_df) == to_multiset(
        [(day("03-10"), "Non BPJS", 2), (day("03-15"), "BPJS", 1)]
    )
    assert to_multiset(
        warehouse.unsent(LIVE_PATIENT_COUNTS), "txn_date"
    ) == to_multiset([(day("03-10"),)])
    assert "2 rows came too late" in caplog.text


def test_running_stream_picks_up_new_files(spark, hospital, warehouse):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            hospital.run, stream_poll_dedup, arrivals=Arrivals(every="200 milliseconds")
        )
        hospital.deliver(SERVICE_ORDERS, {"order_id": "1"})
        deadline = time.monotonic() + 120
        while (
            not (warehouse.has(ORDER_VERSIONS) or future.done())
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        assert to_multiset(future.result(), "order_id") == to_multiset([("1",)])


@pytest.mark.parametrize("job", [stream_patient_history, stream_encounter_charges])
def test_out_of_order_batches_produce_same_rows_and_clean_up_temp_files(
    hospital, monkeypatch, tmp_path, job
):
    monkeypatch.setattr(folders, "shared_folder", lambda _: str(tmp_path / "scratch"))
    for poll_date, value in (("01-04", 1), ("01-02", 1), ("01-03", 2)):
        hospital.deliver(
            PATIENT_RECORDS,
            {"patient_id": 1, "phone": str(value)},
            polled_at=at(poll_date),
        )
        hospital.deliver(
            ADMISSIONS,
            {"patient_id": 1, "admission_id": 1, "payplan_id": value},
            polled_at=at(poll_date),
        )
        result_df = hospital.run(job)
    assert not any((tmp_path / "scratch").iterdir())
    if job is stream_patient_history:
        assert to_multiset(result_df, "phone", "scd_end") == to_multiset(
            [("1", at("01-03")), ("2", at("01-04")), ("1", None)]
        )
    else:
        assert to_multiset(result_df, "payplan_id") == to_multiset([(1,)])
