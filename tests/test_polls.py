"""Tests that the poll operators match a row-by-row reference implementation, regardless of batching."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.made_up import at, to_multiset, create_df
from wardhouse.operators.polls import (
    upsert_guarded_polls,
    upsert_lifecycle_polls,
    compute_poll_metrics,
    upsert_polls,
)
from wardhouse.plans.dimensions import VERSION_COLUMNS, Dimension
from wardhouse.plans.tables import POLL_OUTCOME_COLUMNS, Table

POLLS_SCHEMA = "polled_at timestamp_ntz, k int, state string, link string"
NIGHTS = [at("01-01") + timedelta(days=offset) for offset in range(12)]

# Each batch is a (start, stop) slice of NIGHTS. The "overlapping" case delivers some polls twice, then replays all of them.
BATCHINGS = {"at once": [(0, 12)], "overlapping": [(0, 4), (2, 5), (5, 12), (0, 12)]}


def random_polls():
    """Generate chronological polls with nulls, gaps, repeated states and reversions to earlier states."""
    rng = random.Random(7)
    return [
        (
            polled_at,
            key,
            rng.choice(["new", "done", "done", None]),
            rng.choice(["A", "A", "A", "B", None]),
        )
        for polled_at in NIGHTS
        for key in range(80)
        if rng.random() < 0.5
    ]


@pytest.fixture(params=BATCHINGS)
def batches(request, spark):
    polls = random_polls()
    polls_with_duplicates = polls + polls[::3]
    return [
        create_df(
            spark,
            POLLS_SCHEMA,
            [poll for poll in polls_with_duplicates if poll[0] in NIGHTS[start:stop]],
        )
        for start, stop in BATCHINGS[request.param]
    ]


def apply_polls_sequentially(should_reject):
    """Apply polls one at a time and return each key's final state, link, acceptance time and rejected poll count."""
    outcomes_by_key = {}
    for polled_at, key, *incoming in random_polls():
        *stored, accepted_at, rejected_count = outcomes_by_key.get(
            key, (*incoming, polled_at, 0)
        )
        outcomes_by_key[key] = (
            (*stored, accepted_at, rejected_count + 1)
            if should_reject(stored, incoming)
            else (*incoming, polled_at, rejected_count)
        )
    return to_multiset((key, *outcome) for key, outcome in outcomes_by_key.items())


def test_upsert_updates_audit_timestamps_only_when_values_change(warehouse, batches):
    table = Table(
        "t",
        "k int, state string, link string, insert_stamp timestamp_ntz, update_stamp timestamp_ntz",
        ("k",),
        stamped=False,
    )
    for batch_df in batches:
        warehouse.apply(table, upsert_polls(warehouse.read(table), batch_df, ["k"]))
    expected = {}
    for polled_at, key, *incoming in random_polls():
        *stored, inserted_at, _ = expected.setdefault(key, (*incoming, polled_at, None))
        if stored != incoming:
            expected[key] = (*incoming, inserted_at, polled_at)
    assert to_multiset(warehouse.read(table)) == to_multiset(
        (key, *row) for key, row in expected.items()
    )


def test_scd2_versions_and_surrogate_keys(warehouse, batches):
    table = Table(
        "t",
        f"sk bigint, k int, state string, link string, {VERSION_COLUMNS}",
        key=("sk",),
    )
    for batch_df in batches:
        Dimension(table, record_key=("k",), tracked=("state",), surrogate="sk").load(
            warehouse, batch_df
        )
    versions, active_by_key = [], {}
    for polled_at in NIGHTS:
        nightly_rows = sorted(
            (poll[1:] for poll in random_polls() if poll[0] == polled_at),
            key=lambda row: (row[0] not in active_by_key, row[0]),
        )
        for key, state, link in nightly_rows:
            if key in active_by_key and active_by_key[key][2] == state:
                continue
            if key in active_by_key:
                active_by_key[key][-2:] = polled_at, 0
            active_by_key[key] = [
                len(versions) + 1,
                key,
                state,
                link,
                polled_at,
                None,
                1,
            ]
            versions.append(active_by_key[key])
    assert to_multiset(warehouse.rows(table)) == to_multiset(
        [*version, None] for version in versions
    )


POLL_OUTCOME_TABLE = Table(
    "t",
    f"k int, state string, link string, {POLL_OUTCOME_COLUMNS}",
    key=("k",),
    stamped=False,
)


def test_guarded_upsert_rejects_transition_from_protected_state(warehouse, batches):
    for batch_df in batches:
        warehouse.apply(
            POLL_OUTCOME_TABLE,
            upsert_guarded_polls(
                warehouse.read(POLL_OUTCOME_TABLE),
                batch_df,
                ["k"],
                F.col("state") == "done",
                ["link"],
            ),
        )
    expected = apply_polls_sequentially(
        lambda stored, incoming: stored[0] == "done"
        and incoming[0] != "done"
        and stored[1] == incoming[1]
    )
    assert (
        to_multiset(warehouse.rows(POLL_OUTCOME_TABLE).drop("last_polled_at"))
        == expected
    )


def test_lifecycle_upsert_rejects_late_key_change_once_closed(warehouse, batches):
    for batch_df in batches:
        warehouse.apply(
            POLL_OUTCOME_TABLE,
            upsert_lifecycle_polls(
                warehouse.read(POLL_OUTCOME_TABLE),
                batch_df,
                ["k"],
                "link",
                F.col("state") == "new",
            ),
        )
    expected = apply_polls_sequentially(
        lambda stored, incoming: stored[0] != "new" and stored[1] != incoming[1]
    )
    assert (
        to_multiset(warehouse.rows(POLL_OUTCOME_TABLE).drop("last_polled_at"))
        == expected
    )


def test_poll_metrics_sum_to_input_row_count(spark):
    first_night, second_night = NIGHTS[:2]
    polls = [
        (first_night, 1, "a"),
        (first_night, 1, "a"),
        (first_night, 2, None),
        (second_night, 1, "b"),
        (second_night, 2, None),
        (second_night, 3, None),
    ]
    assert to_multiset(
        compute_poll_metrics(create_df(spark, POLLS_SCHEMA, polls), ["k"])
    ) == to_multiset([(first_night, 3, 1, 2, 0, 0), (second_night, 3, 0, 1, 1, 1)])
