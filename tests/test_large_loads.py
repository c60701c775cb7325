"""Tests for the shuffle, write and read volumes of large loads. All test data is synthetic."""

import random
from dataclasses import replace

import pytest

from tests.made_up import at, to_multiset, create_df
from tests.metrics import count_scanned_files, measured
from wardhouse.incremental.state import RecordStore
from wardhouse.marts.patients import nightly_patient_corrections
from wardhouse.marts.stays.records import fetch_encounters
from wardhouse.plans.intake import update_source_state
from wardhouse.plans.nightly import PUBLISHED_TABLES, RUN_LOG, STAGED_TABLES, NightlyRun
from wardhouse.plans.tables import Table
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import (
    ENCOUNTER_KEY,
    OBSERVATIONS,
    PATIENT_RECORDS,
    SERVICE_ORDERS,
)
from wardhouse.storage.table import MIN_ROWS_PER_FILE_SETTING
from wardhouse.streaming.charges import CHARGED_ORDERS

NUM_ROWS = 20_000


@pytest.fixture
def small_files(spark):
    spark.conf.set(MIN_ROWS_PER_FILE_SETTING, "4000")
    yield
    spark.conf.unset(MIN_ROWS_PER_FILE_SETTING)


def make_order_polls(spark, poll_date, every=1, admission_id=1):
    return spark.range(0, NUM_ROWS, every, numPartitions=2).selectExpr(
        "format_string('%06d', id) AS order_id",
        "id DIV 2 AS patient_id",
        f"{admission_id}L AS admission_id",
        "'normal' AS status",
        "'1' AS paid",
        "CAST(5 AS decimal(15,2)) AS tariff",
        f"TIMESTAMP_NTZ '{at(poll_date)}' AS polled_at",
    )


def test_corrections_do_not_shuffle_or_rewrite_unused_columns(spark, hospital):
    rng = random.Random(0)
    num_rows = 200
    value_length = 20_000
    observations = (
        {"obs_id": key, "long_value": rng.randbytes(value_length // 2).hex()}
        for key in range(num_rows)
    )
    hospital.deliver(OBSERVATIONS, *observations, patient_id=1)
    hospital.deliver(PATIENT_RECORDS, {"patient_id": 1, "patient_name": "Ani"})
    with measured(spark) as first_run_metrics:
        hospital.run(nightly_patient_corrections, at("01-03"))
    hospital.deliver(
        PATIENT_RECORDS,
        {"patient_id": 1, "patient_name": "Anita"},
        polled_at=at("01-03"),
    )
    with measured(spark) as second_run_metrics:
        facts_df = hospital.run(nightly_patient_corrections, at("01-04"))
    assert to_multiset(
        facts_df, "patient_name", "inserted_run", "updated_run"
    ) == to_multiset([("Anita", 1, 2)] * num_rows)
    assert first_run_metrics.bytes_shuffled < 1.5 * num_rows * value_length
    assert (
        second_run_metrics.bytes_shuffled + second_run_metrics.bytes_written
        < 0.1 * num_rows * value_length
    )


def test_initial_run_excludes_records_after_cutoff_stored_by_another_job(hospital):
    hospital.deliver(
        SERVICE_ORDERS,
        {"order_id": "seen"},
        {"order_id": "later", "polled_at": at("01-09")},
    )
    hospital.run(update_source_state, tables=[SERVICE_ORDERS])
    facts_df = hospital.run(nightly_patient_corrections, at("01-03"), until=at("01-03"))
    assert to_multiset(facts_df, "record_key") == to_multiset([("seen",)])


def test_large_nightly_run_shuffles_and_writes_rows_once_per_layer(
    spark, hospital, warehouse, small_files
):
    def deliver_patients(poll_date, keys):
        patient_rows = ({"patient_id": key} for key in keys)
        hospital.deliver(
            PATIENT_RECORDS,
            *patient_rows,
            patient_name=poll_date,
            polled_at=at(poll_date),
        )

    def run_nightly(run_date):
        NightlyRun(
            Extracts(spark, str(hospital.source_dir)), warehouse.at(at(run_date)), []
        ).run()

    deliver_patients("01-02", range(NUM_ROWS))
    with measured(spark) as metrics:
        run_nightly("01-03")
    assert (
        metrics.rows_written < 2.1 * NUM_ROWS and metrics.rows_shuffled < 3.6 * NUM_ROWS
    )
    deliver_patients("01-01", [1, 2, NUM_ROWS])
    deliver_patients("01-04", [2, 2, NUM_ROWS])
    run_nightly("01-05")
    for layer in (STAGED_TABLES, PUBLISHED_TABLES):
        result_df = warehouse.read_for(
            layer[PATIENT_RECORDS],
            create_df(spark, "patient_id bigint", [(1,), (2,), (NUM_ROWS,)]),
        )
        assert to_multiset(
            result_df, "patient_id", "patient_name", "insert_stamp", "update_stamp"
        ) == to_multiset(
            [(1, "01-02", at("01-03"), None), (2, "01-04", at("01-03"), at("01-05"))]
            + [(NUM_ROWS, "01-04", at("01-05"), None)]
        )
        assert (
            count_scanned_files(
                warehouse.read_for(
                    layer[PATIENT_RECORDS], create_df(spark, "patient_id int", [(1,)])
                )
            )
            == 1
        )
    staging_log_df = warehouse.read(RUN_LOG).filter("target LIKE 'staging%'")
    assert to_multiset(
        staging_log_df, "inserted", "modified", "unchanged"
    ) == to_multiset([(NUM_ROWS, 0, 0), (1, 1, NUM_ROWS - 1)])


def test_hot_key_is_deduplicated_before_shuffle(spark, warehouse, small_files):
    table = Table("versions", "id bigint, version bigint", key=("id",))
    skewed_df = spark.range(NUM_ROWS).selectExpr(
        "least(id, 100) AS id", "id AS version"
    )
    with measured(spark) as metrics:
        assert warehouse.merge_latest(table, skewed_df, newer_by="version") == (
            101,
            0,
            0,
        )
    assert metrics.rows_shuffled < NUM_ROWS / 20
    assert to_multiset(warehouse.rows(table).filter("id >= 99")) == to_multiset(
        [(99, 99), (100, NUM_ROWS - 1)]
    )


def test_sparse_batch_scans_store_once_and_shuffles_only_matching_records(
    spark, warehouse, small_files
):
    store = RecordStore(warehouse, CHARGED_ORDERS)
    store.merge(make_order_polls(spark, "01-01"))
    store.merge(make_order_polls(spark, "01-02", every=4))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    with measured(spark) as metrics:
        counts = RecordStore(replace(warehouse, spark=session), CHARGED_ORDERS).merge(
            make_order_polls(session, "01-03", every=1001, admission_id=2)
        )
    assert counts == (0, 20, 0)
    assert metrics.rows_read < 1.6 * NUM_ROWS and metrics.rows_shuffled < NUM_ROWS / 2
    assert to_multiset(store.records().groupBy("admission_id").count()) == to_multiset(
        [(1, NUM_ROWS - 20), (2, 20)]
    )


def test_large_initial_merge_writes_records_and_index_once(
    spark, warehouse, small_files
):
    store = RecordStore(warehouse, CHARGED_ORDERS)
    reassigned_df = make_order_polls(spark, "01-03", every=1000, admission_id=2)
    polls_df = (
        make_order_polls(spark, "01-01")
        .union(reassigned_df)
        .union(make_order_polls(spark, "01-02", every=500))
        .union(reassigned_df)
    )
    with measured(spark) as metrics:
        assert store.merge(polls_df) == (NUM_ROWS, 0, 0)
    assert (
        metrics.rows_written < 2.1 * NUM_ROWS and metrics.rows_shuffled < 2.3 * NUM_ROWS
    )
    keys_df = create_df(
        spark, "patient_id bigint, admission_id bigint", [(0, 1), (0, 2), (250, 1)]
    )
    result_df = store.fetch(keys_df, ENCOUNTER_KEY)
    assert to_multiset(result_df, "order_id", "polled_at") == to_multiset(
        [
            ("000000", at("01-03")),
            ("000001", at("01-01")),
            ("000500", at("01-02")),
            ("000501", at("01-01")),
        ]
    )
    assert to_multiset(
        store.versions(result_df), "polled_at", "admission_id"
    ) == to_multiset([(at("01-01"), 1)] * 4 + [(at("01-03"), 2)])
    assert count_scanned_files(result_df) == 1


def test_large_encounter_lookup_scans_store_once(spark, warehouse, small_files):
    store = RecordStore(warehouse, CHARGED_ORDERS)
    store.merge(make_order_polls(spark, "01-01"))
    store.merge(make_order_polls(spark, "01-02", every=1000, admission_id=2))
    keys_df = spark.range(NUM_ROWS // 4).selectExpr(
        "id AS patient_id", "1L AS admission_id"
    )
    with measured(spark) as metrics:
        order_ids = to_multiset(
            fetch_encounters(warehouse, keys_df, [CHARGED_ORDERS])[CHARGED_ORDERS],
            "order_id",
        )
    assert order_ids == to_multiset(
        (f"{key:06}",) for key in range(NUM_ROWS // 2) if key % 1000
    )
    assert metrics.rows_written == NUM_ROWS // 4 and metrics.rows_read < 1.8 * NUM_ROWS
