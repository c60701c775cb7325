"""Tests for the nightly run: load order, extract validation and resuming after an interruption."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.made_up import at, to_multiset, day
from wardhouse.plans.nightly import (
    PUBLISHED_TABLES,
    RUN_LOG,
    STAGED_TABLES,
    NightlyRun,
    nightly_warehouse_run,
)
from wardhouse.sources.checks import InvalidExtractError, check_poll_key, check_schema
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import PATIENT_RECORDS, SERVICE_ORDERS


@pytest.fixture
def night(spark, hospital, warehouse):
    def make_nightly_run(run_time, **options):
        return NightlyRun(
            Extracts(spark, str(hospital.source_dir)),
            warehouse.at(at(run_time)),
            [SERVICE_ORDERS],
            **options,
        )

    return make_nightly_run


def test_interrupted_run_resumes_after_last_completed_load(hospital, night):
    def interrupt_before_publishing_orders(loaded_table):
        if loaded_table == STAGED_TABLES[SERVICE_ORDERS]:
            raise InterruptedError

    hospital.deliver(
        PATIENT_RECORDS, {"patient_id": 1}, {"patient_id": 2, "is_test": True}
    )
    hospital.deliver(
        SERVICE_ORDERS,
        *(
            {"order_id": str(patient_id), "patient_id": patient_id}
            for patient_id in (1, 2, 3, None)
        ),
    )
    with pytest.raises(InterruptedError):
        night("01-03", after_load=interrupt_before_publishing_orders).run()
    loaded_tables = []
    resumed_run = night("01-03", after_load=loaded_tables.append)
    resumed_run.run()
    assert loaded_tables == [PUBLISHED_TABLES[SERVICE_ORDERS]]
    assert to_multiset(resumed_run.summary()) == to_multiset(
        [
            ("patient_records", 2, 1, 2, at("01-02")),
            ("service_orders", 4, 3, 4, at("01-02")),
        ]
    )


def test_rows_are_backfilled_when_test_patient_flag_is_cleared(
    hospital, warehouse, night
):
    hospital.deliver(PATIENT_RECORDS, {"patient_id": 1, "is_test": True})
    hospital.deliver(SERVICE_ORDERS, {"order_id": "held", "patient_id": 1})
    night("01-02").run()
    hospital.deliver(
        SERVICE_ORDERS, {"order_id": "other", "patient_id": 2}, polled_at=at("01-03")
    )
    night("01-03").run()
    hospital.deliver(
        PATIENT_RECORDS,
        {"patient_id": 1},
        {"patient_id": 2, "is_test": True},
        polled_at=at("01-04"),
    )
    night("01-04").run()
    published_df = warehouse.read(PUBLISHED_TABLES[SERVICE_ORDERS])
    assert to_multiset(published_df, "order_id", "insert_stamp") == to_multiset(
        [("held", at("01-04")), ("other", at("01-03"))]
    )


def test_windowed_run_validates_and_loads_files_from_missed_runs(hospital):
    hospital.run(nightly_warehouse_run, at("01-02"))
    for poll_date in ("01-02", "01-09"):
        hospital.deliver(
            SERVICE_ORDERS, {"order_id": poll_date}, polled_at=at(poll_date)
        )
    summary_df = hospital.run(nightly_warehouse_run, at("01-10"), since=day("01-09"))
    assert to_multiset(summary_df.filter("new_rows > 0")) == to_multiset(
        [("service_orders", 2, 2, 2, at("01-09"))]
    )


def test_invalid_extract_raises_and_is_logged_but_not_loaded(
    hospital, warehouse, night
):
    hospital.deliver(SERVICE_ORDERS, {"status": "1"}, {"paid": "1"}, order_id="7")
    with pytest.raises(InvalidExtractError, match="different rows for one key"):
        night("01-03").run()
    failure = warehouse.read(RUN_LOG).filter("outcome = 'failed'").first()
    assert (
        failure.target == "staging/service_orders"
        and "'order_id': '7'" in failure.error
    )
    assert not warehouse.has(STAGED_TABLES[SERVICE_ORDERS])


@pytest.mark.parametrize("retyped", [False, True])
def test_schema_drift_leaves_staged_and_published_tables_unchanged(
    hospital, warehouse, night, retyped
):
    hospital.deliver(SERVICE_ORDERS, {"order_id": "1", "tariff": 5})
    night("01-02").run()
    hospital.deliver(
        SERVICE_ORDERS, {"order_id": "1", "tariff": 6}, polled_at=at("01-03")
    )
    # Simulate schema drift in the second file by dropping a column or changing its type.
    file = max(hospital.extract_dir(SERVICE_ORDERS).iterdir())
    invalid_table = pq.read_table(file).drop_columns("tariff")
    pq.write_table(
        (
            invalid_table.append_column("tariff", pa.array(["6"]))
            if retyped
            else invalid_table
        ),
        file,
    )
    with pytest.raises(
        InvalidExtractError,
        match=f"{file.name}: tariff is {'string' if retyped else 'missing'}",
    ):
        night("01-03").run()
    assert to_multiset(
        warehouse.read(RUN_LOG).filter("outcome = 'failed'"), "target"
    ) == to_multiset([("staging/service_orders",)])
    for layer in (STAGED_TABLES, PUBLISHED_TABLES):
        assert to_multiset(
            warehouse.read(layer[SERVICE_ORDERS]), "tariff"
        ) == to_multiset([(5,)])


def test_validation_errors_report_null_keys_and_schema_mismatches(
    spark, hospital, tmp_path
):
    hospital.deliver(PATIENT_RECORDS, {"patient_id": None})
    with pytest.raises(InvalidExtractError, match="lacks its key"):
        check_poll_key(Extracts(spark, str(hospital.source_dir)), PATIENT_RECORDS)
    pq.write_table(pa.table({"order_id": [1]}), tmp_path / "service_orders.parquet")
    with pytest.raises(
        InvalidExtractError,
        match="order_id is bigint, not string; patient_id is missing",
    ):
        check_schema(Extracts(spark, str(tmp_path)), SERVICE_ORDERS)
