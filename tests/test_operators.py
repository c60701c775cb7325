"""Tests for joins, rankings, set operations and change detection."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.made_up import at, to_multiset, day, evaluate, create_df
from wardhouse.functions.times import DayRange
from wardhouse.operators.asof import asof_join
from wardhouse.operators.changes import detect_changes
from wardhouse.operators.conform import conform_to_schema, require_unique
from wardhouse.operators.joins import (
    flag_key_exists,
    having_key,
    lacking_key,
    lookup,
    lookup_roles,
)
from wardhouse.operators.nested import days_within, sum_array
from wardhouse.operators.numbering import add_row_numbers
from wardhouse.operators.ranking import (
    Ranking,
    fill_within_group,
    get_first_per_key,
    max_at_latest_time,
    filter_top_ranked,
)
from wardhouse.operators.sets import (
    union_with_source_index,
    union_by_priority,
    anti_join_rows,
)


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = create_df(spark, "a int, b string", [(1, "x"), (1, "x"), (1, None), (2, "y")])
    lookup_df = create_df(
        spark,
        "a bigint, b string, v int",
        [(1, "x", 10), (1, None, 20), (2, "x", 30), (1, "y", 40)],
    )
    join_keys = ["a", "b"]
    assert to_multiset(lookup(df, lookup_df, join_keys)) == to_multiset(
        [(1, "x", 10), (1, "x", 10), (1, None, None), (2, "y", None)]
    )
    assert to_multiset(
        lookup(df, lookup_df, join_keys, required=True, null_safe=True), "v"
    ) == to_multiset([(10,), (10,), (20,)])
    assert to_multiset(
        having_key(df, lookup_df.union(lookup_df), join_keys)
    ) == to_multiset([(1, "x"), (1, "x")])
    assert to_multiset(lacking_key(df, lookup_df, join_keys)) == to_multiset(
        [(1, None), (2, "y")]
    )
    assert to_multiset(
        lacking_key(df, lookup_df, join_keys, null_safe=True)
    ) == to_multiset([(2, "y")])
    assert to_multiset(
        flag_key_exists(df, lookup_df.union(lookup_df), join_keys, "known"), "known"
    ) == to_multiset([(True,)] * 2 + [(False,)] * 2)


def test_lookup_by_computed_key_and_by_role(spark):
    names_df = create_df(spark, "id string, name string", [("1", "one"), ("2", "two")])
    df = create_df(spark, "id string, checker string", [(" 1 ", "2"), ("3", None)])
    joined_df = lookup_roles(
        df,
        names_df,
        "id",
        "name",
        {"maker_name": F.trim("id"), "checker_name": "checker"},
    )
    assert to_multiset(joined_df) == to_multiset(
        [(" 1 ", "2", "one", "two"), ("3", None, None, None)]
    )


def test_first_row_and_top_ranked_ties_per_key(spark):
    df = create_df(
        spark,
        "k int, t int, v string",
        [(1, 5, "a"), (1, 5, "b"), (1, 2, "c"), (None, None, "d"), (None, 1, "e")],
    )
    assert to_multiset(
        get_first_per_key(df, ["k"], [F.desc("t"), "v"]), "v"
    ) == to_multiset([("a",), ("e",)])
    assert to_multiset(
        filter_top_ranked(df, Ranking(["k"], "t", descending=True)), "v"
    ) == to_multiset([("a",), ("b",), ("e",)])
    assert to_multiset(filter_top_ranked(df, Ranking(["k"], "t")), "v") == to_multiset(
        [("c",), ("d",)]
    )


def test_multiple_rankings_are_independent(spark):
    df = create_df(
        spark, "k int, a int, b int", [(1, 1, 2), (1, 2, 1), (2, 1, 1), (2, 2, 2)]
    )
    assert to_multiset(
        filter_top_ranked(df, Ranking(["k"], "a"), Ranking(["k"], "b"))
    ) == to_multiset([(2, 1, 1)])


def test_max_at_latest_time_does_not_fall_back_to_earlier_values(spark):
    df = create_df(
        spark,
        "k int, t int, v string",
        [(1, 1, "z"), (1, 2, "a"), (1, 2, None), (2, 1, "z"), (2, 2, None)],
    )
    assert to_multiset(
        df.groupBy("k").agg(max_at_latest_time(F.col("v"), "t"))
    ) == to_multiset([(1, "a"), (2, None)])


def test_group_fill_uses_first_non_null_value_instead_of_forward_fill(spark):
    df = create_df(
        spark,
        "k int, n int, v string",
        [(1, 1, None), (1, 2, "a"), (1, 3, "b"), (1, 4, None), (2, 5, None)],
    )
    expected = [(1, "a"), (2, "a"), (3, "b"), (4, "a"), (5, None)]
    assert to_multiset(
        fill_within_group(df, ["k"], ["v"], order="n"), "n", "v"
    ) == to_multiset(expected)


def test_unions_and_anti_join(spark):
    first_df = create_df(spark, "k int, v string", [(1, "a")])
    second_df = create_df(spark, "w int, k int", [(7, 1), (8, 2)])
    assert to_multiset(
        union_with_source_index([first_df, second_df], "n"), "k", "n"
    ) == to_multiset([(1, 1), (1, 2), (2, 2)])
    assert to_multiset(union_by_priority([first_df, second_df], ["k"])) == to_multiset(
        [(1, "a", None), (2, None, 8)]
    )
    df = create_df(spark, "v string", [("x",), ("x",), ("y",), ("y",), (None,)])
    assert to_multiset(
        anti_join_rows(df, create_df(spark, "v string", [("x",), (None,)]))
    ) == to_multiset([("y",), ("y",)])


def test_conform_to_schema_is_strict_by_default(spark):
    df = create_df(
        spark, "b string, a string, spare int", [("x", "1", 0), ("y", "one", 0)]
    )
    target_schema = StructType.fromDDL("a int, b string, c date")
    assert to_multiset(
        conform_to_schema(df, target_schema, lenient=True)
    ) == to_multiset([(1, "x", None), (None, "y", None)])
    with pytest.raises(PySparkException, match="UNRESOLVED_COLUMN"):
        conform_to_schema(df, target_schema)
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        conform_to_schema(df, StructType.fromDDL("a int")).collect()


def test_require_unique_rejects_and_reports_duplicate_key(spark):
    with pytest.raises(PySparkException, match='more than one row for a key: {"k":2}'):
        require_unique(create_df(spark, "k int", [(1,), (2,), (2,)]), ["k"]).count()


def test_sum_array_and_days_within(spark):
    amounts = [[Decimal("1.25"), None, Decimal("1.25")], [None], [], None]
    assert evaluate(
        spark, sum_array(F.col("x"), "decimal(9,2)"), "x array<decimal(3,2)>", amounts
    ) == [
        2.5,
        None,
        None,
        None,
    ]
    days_expr = days_within(
        F.col("a"), F.col("b"), DayRange(day("03-02"), day("03-03"))
    )
    intervals = [
        (day("03-01"), None),
        (day("03-03"), day("03-09")),
        (day("03-03"), day("03-02")),
        (None, day("03-03")),
    ]
    assert evaluate(spark, days_expr, "a date, b date", intervals) == [
        [day("03-02"), day("03-03")],
        [day("03-03")],
        None,
        None,
    ]


def test_change_detection_uses_exact_null_safe_comparison(spark):
    schema = "k int, a string, b string, items array<int>"
    stored_rows = [
        (1, "a"),
        (2, "b"),
        (3, None),
        (5, "a", None),
        (6, "a", "b", None),
        (None, "n"),
        (9, "z"),
    ]
    incoming_rows = [
        (1, "a"),
        (2, None),
        (3, None),
        (4, "d"),
        (5, None, "a"),
        (6, "a", "b", []),
        (None, "n"),
    ]
    changes_df = detect_changes(
        create_df(spark, schema, incoming_rows),
        create_df(spark, schema, stored_rows),
        ["k"],
        keep_old=["a"],
    )
    assert to_multiset(changes_df, "k", "change_type", "old_a") == to_multiset(
        [
            (1, "unchanged", "a"),
            (2, "modified", "b"),
            (3, "unchanged", None),
            (4, "inserted", None),
            (5, "modified", "a"),
            (6, "modified", "a"),
            (None, "unchanged", "n"),
        ]
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 3000, numPartitions=5).select(
        "id", F.greatest(F.col("id") % 6, F.lit(3)).alias("hot")
    )
    numbered_df = add_row_numbers(df, ["hot", F.desc("id")], "n", start=101)
    sorted_ids = sorted(range(3000), key=lambda row_id: (max(row_id % 6, 3), -row_id))
    assert to_multiset(numbered_df, "n", "id") == to_multiset(
        enumerate(sorted_ids, start=101)
    )
    assert add_row_numbers(df.filter("id < 0"), ["id"], "n").isEmpty()


@pytest.mark.parametrize("bucket_days", [1, 7, 400])
def test_asof_join_matches_brute_force(spark, bucket_days):
    rng = random.Random(bucket_days)

    def random_timestamp():
        return rng.choice(
            [
                None,
                datetime(1969, 12, 31, 23),
                *(at("01-01") + timedelta(hours=20 * n) for n in range(60)),
            ]
        )

    rows = [
        (row_id, rng.choice(["a", "a", "b", "c", "unbought", None]), random_timestamp())
        for row_id in range(400)
    ]
    history = [
        (rng.choice(["a", "a", "a", "b", "c", None]), random_timestamp(), price)
        for price in range(70)
    ]
    expected = []
    for row_id, key, event_time in rows:
        candidates = [
            (valid_from, price)
            for history_key, valid_from, price in history
            if key
            and history_key == key
            and event_time
            and valid_from
            and valid_from <= event_time
        ]
        latest_matches = [
            entry for entry in candidates if entry[0] == max(candidates)[0]
        ]
        expected += [(row_id, *entry) for entry in latest_matches or [(None, None)]]
    joined_df = asof_join(
        create_df(spark, "n int, k string, t timestamp_ntz", rows),
        create_df(spark, "k string, since timestamp_ntz, price int", history),
        ["k"],
        time="t",
        known_at="since",
        bucket_days=bucket_days,
    )
    assert to_multiset(joined_df, "n", "since", "price") == to_multiset(expected)
