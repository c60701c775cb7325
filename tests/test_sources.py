"""Tests for extract, database and text file sources."""

import uuid
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.made_up import at, to_multiset, day, create_df
from wardhouse.incremental.extracts import IncrementalExtracts
from wardhouse.incremental.progress import Progress
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import OBSERVATIONS, PRESCRIPTIONS, SERVICE_ORDERS
from wardhouse.sources.text_files import read_csv, write_csv


def test_polled_extract_views(spark, hospital):
    hospital.deliver(
        SERVICE_ORDERS,
        {"order_id": "1"},
        {"order_id": "2"},
        status="new",
        polled_at=at("03-01"),
    )
    hospital.deliver(
        SERVICE_ORDERS,
        {"order_id": "1"},
        {"order_id": "1"},
        status="normal",
        polled_at=at("03-05"),
    )
    source = Extracts(spark, str(hospital.source_dir))
    columns = "order_id", "status"
    assert source.rows(SERVICE_ORDERS).count() == 4
    assert to_multiset(source.current(SERVICE_ORDERS), *columns) == to_multiset(
        [("1", "normal"), ("2", "new")]
    )
    assert to_multiset(
        source.before(day("03-05")).current(SERVICE_ORDERS), *columns
    ) == to_multiset([("1", "new"), ("2", "new")])
    assert to_multiset(
        source.starting(day("03-05")).recent(SERVICE_ORDERS), *columns
    ) == to_multiset([("1", "normal")])
    assert to_multiset(
        source.current_where(SERVICE_ORDERS, F.col("status") == "new"), *columns
    ) == to_multiset([("2", "new")])


def test_lookback_includes_undated_rows_late_activity_new_files_and_whole_groups(
    spark, hospital, warehouse
):
    hospital.deliver(
        PRESCRIPTIONS,
        {"prescription_id": "old"},
        {
            "prescription_id": "returned lately",
            "dispenses": [{"dispensed_at": at("03-09")}],
        },
        {"prescription_id": "undated", "created_at": None},
        created_at=at("01-01"),
    )
    observations = [(1, "a", at("03-09")), (2, "a", at("01-01")), (3, "b", at("01-01"))]
    hospital.deliver(
        OBSERVATIONS,
        *(
            dict(zip(("obs_id", "order_ref", "observed_at"), row))
            for row in observations
        ),
    )
    previous_checkpoint = Progress(warehouse, "job")
    for table in (PRESCRIPTIONS, OBSERVATIONS):
        previous_checkpoint.backlog(Extracts(spark, str(hospital.source_dir)), table)
    previous_checkpoint.commit()
    hospital.deliver(
        OBSERVATIONS,
        {"obs_id": 4, "order_ref": "weeks late", "observed_at": at("01-01")},
    )
    source = IncrementalExtracts(
        spark,
        str(hospital.source_dir),
        day("03-01"),
        progress=Progress(warehouse, "job"),
    )
    assert to_multiset(source.recent(PRESCRIPTIONS), "prescription_id") == to_multiset(
        [("returned lately",), ("undated",)]
    )
    assert to_multiset(
        source.recent_rows(OBSERVATIONS, whole_groups=["order_ref"]), "obs_id"
    ) == to_multiset([(1,), (2,), (4,)])


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic edge cases: every string of up to four special characters, plus a few other values.
    values = [
        "".join(characters)
        for length in range(5)
        for characters in product(' \t\r\n"\\,#\0Né雲', repeat=length)
    ]
    values += [None, "null", "007", "\ufeff", "x" * 200_000]
    expected_rows = [
        (index, value, at("03-10 02:30:00.000001"), value)
        for index, value in enumerate(values)
    ]
    df = create_df(spark, "n int, a string, t timestamp_ntz, b string", expected_rows)
    write_csv(
        df.orderBy(F.desc("n")).coalesce(1), str(tmp_path / "export"), order=["n"]
    )
    assert (
        read_csv(spark, str(tmp_path / "export"), df.schema).collect() == expected_rows
    )
