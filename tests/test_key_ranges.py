"""Tests for key range partitioning and file pruning. All test data is synthetic."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.made_up import at, to_multiset, day, create_df
from tests.metrics import count_scanned_files, measured
from wardhouse.marts.orders import order_upsert
from wardhouse.marts.patients import dim_patient_publish
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import CATALOG_OBJECTS, PATIENT_RECORDS, SERVICE_ORDERS
from wardhouse.storage.key_ranges import KeyOrder, compute_file_count
from wardhouse.storage.table import MIN_ROWS_PER_FILE_SETTING
from wardhouse.streaming import stream_fee_upsert, stream_poll_dedup

NUM_ROWS = 40_000
NUMBERS = Table(
    "numbers", "id bigint, v int", key=("id",), least_file_rows=10, counter="id"
)


def create_numbers_df(spark, start, stop, value=0):
    return spark.range(start, stop).withColumn("v", F.lit(value))


def test_file_size_and_count_scale_with_square_root_of_row_count():
    assert [
        compute_file_count(num_rows, 50_000)
        for num_rows in (0, 99_999, 10**6, 10**10, 10**12)
    ] == [1, 1, 20, 12_500, 125_000]


def test_small_batch_prunes_most_files(spark, warehouse):
    warehouse.merge(NUMBERS, create_numbers_df(spark, 0, NUM_ROWS))
    assert count_scanned_files(warehouse.read(NUMBERS)) == 25
    assert (
        count_scanned_files(
            warehouse.read_for(
                NUMBERS,
                create_numbers_df(spark, 7, 9).union(
                    create_numbers_df(spark, 39_000, 39_001)
                ),
            )
        )
        == 2
    )
    assert (
        count_scanned_files(
            warehouse.read_for(
                NUMBERS, create_numbers_df(spark, NUM_ROWS, 2 * NUM_ROWS)
            )
        )
        == 0
    )
    with measured(spark) as metrics:
        assert warehouse.merge(
            NUMBERS, create_numbers_df(spark, NUM_ROWS - 5, NUM_ROWS + 5, value=1)
        ) == (5, 5, 0)
    assert 0 < metrics.rows_read < NUM_ROWS / 15
    with measured(spark) as metrics:
        assert warehouse.highest(NUMBERS, "id") == NUM_ROWS + 4
    assert metrics.jobs == 0


def test_skewed_leading_key_spans_files_and_second_key_prunes_them(spark, warehouse):
    table = Table(
        "visits",
        "patient int, visit bigint",
        key=("patient", "visit"),
        least_file_rows=10,
    )
    warehouse.merge(
        table,
        spark.range(NUM_ROWS).selectExpr(
            "if(id % 2 = 0, 1, id) AS patient", "id AS visit"
        ),
    )
    rows_per_file_df = (
        warehouse.stored(table)
        .scan(warehouse.stored(table).loads())
        .groupBy("_metadata.file_name")
        .count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < NUM_ROWS / 15
    keys_df = create_df(spark, table.columns, [(1, 500)])
    assert count_scanned_files(warehouse.read_for(table, keys_df)) == 1
    patient_visits_df = warehouse.read_for(table, keys_df, ["patient"])
    assert (
        patient_visits_df.count() == NUM_ROWS // 2 + 1
        and count_scanned_files(patient_visits_df) < 16
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            "string",
            [None, "", " ", "a", "A", "a\0", "'", "é", "\uffff", "😀", "10", "9"],
        ),
        ("bigint", [None, -(2**63), -1, 0, 1, 9, 10, 2**53 + 1, 2**63 - 1]),
        (
            "date",
            [
                None,
                day("01-01"),
                day("01-10"),
                day("10-01"),
                day("12-31").replace(year=9999),
            ],
        ),
        (
            "timestamp_ntz",
            [
                None,
                at("03-10 02:30"),
                at("03-10 02:30:00.5"),
                at("03-10 03:30"),
                at("11-03 01:30"),
            ],
        ),
    ],
)
def test_merges_and_lookups_match_reference_dict(spark, warehouse, kind, values):
    table = Table(
        "pairs",
        f"a {kind}, b int, v int",
        key=("a", "b"),
        null_in_key=True,
        least_file_rows=1,
    )
    rng, keys, expected = (
        random.Random(0),
        [(a, b) for a in values for b in (None, *range(300))],
        {},
    )
    for version, batch_size in enumerate((len(keys) // 2, 400, 3)):
        batch = dict.fromkeys(rng.sample(keys, batch_size), version)
        counts = warehouse.merge(
            table,
            create_df(spark, table.columns, [(*key, v) for key, v in batch.items()]),
        )
        assert counts.modified == len(batch.keys() & expected.keys())
        expected |= batch
    for lookup_keys in (list(batch), rng.sample(keys, 4), keys[::301]):
        result_df = warehouse.read_for(
            table, create_df(spark, table.columns, lookup_keys)
        )
        assert to_multiset(result_df, "a", "b", "v") == to_multiset(
            (*key, expected[key]) for key in lookup_keys if key in expected
        )


def test_loads_with_different_clustering_are_fully_scanned(spark, warehouse):
    value_clustered_table = replace(NUMBERS, clustered_by=("v",), counter=None)
    warehouse.merge(
        value_clustered_table, spark.range(1000).selectExpr("id", "-id AS v")
    )
    warehouse.merge(NUMBERS, create_numbers_df(spark, 2000, 2001))
    assert to_multiset(
        warehouse.read_for(NUMBERS, create_numbers_df(spark, 5, 6)), "v"
    ) == to_multiset([(-5,)])
    assert warehouse.highest(NUMBERS, "id") == 2000


def test_range_partitioning_failure_leaves_table_unchanged(
    spark, warehouse, monkeypatch
):
    def fail(*_):
        raise InterruptedError

    warehouse.merge(NUMBERS, create_numbers_df(spark, 0, 1))
    monkeypatch.setattr(KeyOrder, "ranges", fail)
    with pytest.raises(InterruptedError):
        warehouse.merge(NUMBERS, create_numbers_df(spark, 0, 1000, value=1))
    assert len(list(Path(warehouse.stored(NUMBERS).path).iterdir())) == 1
    assert to_multiset(warehouse.rows(NUMBERS)) == to_multiset([(0, 0)])


@pytest.fixture
def small_files(spark):
    spark.conf.set(MIN_ROWS_PER_FILE_SETTING, "10")
    yield
    spark.conf.unset(MIN_ROWS_PER_FILE_SETTING)


@pytest.mark.parametrize(
    "job", [order_upsert, dim_patient_publish, stream_fee_upsert, stream_poll_dedup]
)
def test_job_avoids_full_scan_for_late_duplicate_and_new_keys(
    spark, hospital, small_files, job
):
    def deliver_batch(poll_date, keys):
        if job is dim_patient_publish:
            hospital.deliver(
                PATIENT_RECORDS,
                *({"patient_id": key} for key in keys),
                polled_at=at(poll_date),
            )
        else:
            order = {
                "obj_id": "5",
                "payplan_id": 8,
                "order_roles": [{"role_no": 1, "employee_id": 7}],
            }
            order_keys = ({"order_id": str(100_000 + key)} for key in keys)
            hospital.deliver(
                SERVICE_ORDERS,
                *order_keys,
                **order,
                status="normal",
                polled_at=at(poll_date),
            )

    hospital.deliver(
        CATALOG_OBJECTS, {"obj_id": "5", "prices": [{"payplan_id": 8, "tariff": 100}]}
    )
    deliver_batch("01-02", range(NUM_ROWS))
    hospital.run(job, at("03-30"))
    deliver_batch("03-31", [5, NUM_ROWS, NUM_ROWS + 1])
    with measured(spark) as metrics:
        result_df = hospital.run(job, only_new=True)
    assert result_df.count() == NUM_ROWS + 2 and 0 < metrics.rows_read < NUM_ROWS / 4
