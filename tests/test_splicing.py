"""Tests that SCD Type 2 histories with late-arriving polls match a full in-order build. All records are synthetic."""

import random
from datetime import timedelta
from itertools import groupby
from operator import itemgetter

import pytest

from tests.duck import assert_matches_sql
from tests.made_up import at, to_multiset, create_df, records
from wardhouse.jobs import get_reference_sql
from wardhouse.marts import facilities, patients
from wardhouse.plans.dimensions import VERSION_COLUMNS, Dimension
from wardhouse.plans.tables import Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.schemas import PATIENT_RECORDS, UNIT_RECORDS

POLLS_SCHEMA = "k int, polled_at timestamp_ntz, state string"
STATES = Dimension(
    Table(
        "states",
        f"sk bigint, k int, state string, {VERSION_COLUMNS}",
        key=("sk",),
        counter="sk",
    ),
    record_key=("k",),
    surrogate="sk",
)


def reference_history(polls):
    for key, key_polls in groupby(sorted(set(polls)), itemgetter(0)):
        change_polls = [next(group) for _, group in groupby(key_polls, itemgetter(2))]
        for (_, start, state), end in zip(
            change_polls, [poll[1] for poll in change_polls[1:]] + [None]
        ):
            yield key, state, start, end, int(end is None)


def test_out_of_order_loads_produce_same_versions_and_preserve_surrogate_keys(
    spark, warehouse
):
    rng = random.Random(7)
    poll_times = [at("01-01") + timedelta(day_offset) for day_offset in range(8)]
    polls = [
        (key, polled_at, rng.choice([None, "a"]))
        for key in range(60)
        for polled_at in poll_times
    ]
    shuffled_polls, loaded_polls, previous_by_sk, reinstated_count = (
        rng.sample(polls + polls[::5], len(polls) * 6 // 5),
        [],
        {},
        0,
    )
    for batch_index in range(4):
        loaded_polls += shuffled_polls[batch_index::4]
        STATES.load(
            warehouse, create_df(spark, POLLS_SCHEMA, shuffled_polls[batch_index::4])
        )
        stored_by_sk = {row.sk: row for row in warehouse.rows(STATES.table).collect()}
        valid_versions = [
            row[1:6] for row in stored_by_sk.values() if not row.replacement_start
        ]
        assert to_multiset(valid_versions) == to_multiset(
            reference_history(loaded_polls)
        )
        assert sorted(stored_by_sk) == list(
            range(1, len({(row.k, row.scd_start) for row in stored_by_sk.values()}) + 1)
        )
        assert all(
            stored_by_sk[sk][:4] == row[:4] for sk, row in previous_by_sk.items()
        )
        for row in filter(itemgetter("replacement_start"), stored_by_sk.values()):
            replacement_start = max(
                start
                for key, _, start, *_ in valid_versions
                if key == row.k and start <= row.scd_start
            )
            assert (row.scd_end, row.scd_active, row.replacement_start) == (
                row.scd_start,
                0,
                replacement_start,
            )
        reinstated_count += sum(
            bool(row.replacement_start) > bool(stored_by_sk[sk].replacement_start)
            for sk, row in previous_by_sk.items()
        )
        previous_by_sk = stored_by_sk
    assert reinstated_count
    assert STATES.load(warehouse, create_df(spark, POLLS_SCHEMA, polls)) == (0, 0, 0)
    assert warehouse.read(STATES.sightings).count() == len(polls)


def test_failed_or_interrupted_repair_loses_no_data(spark, warehouse, monkeypatch):
    def load_polls(*polls):
        STATES.load(
            warehouse,
            create_df(
                spark,
                POLLS_SCHEMA,
                [(1, at(poll_date), state) for poll_date, state in polls],
            ),
        )
        return to_multiset(STATES.versions(warehouse), "scd_start", "state")

    def raise_interrupted(*_):
        raise InterruptedError

    initial_versions = load_polls(("01-01", "a"), ("01-09", "a"))
    with pytest.raises(Exception, match="different rows for one key"):
        load_polls(("01-03", "b"), ("01-03", "c"))
    assert load_polls() == initial_versions
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "append", raise_interrupted)
        load_polls(("01-03", "b"), ("01-05", "b"))
    load_polls(("01-03", "b"), ("01-05", "b"))
    assert load_polls(("01-04", "c")) == to_multiset(
        (at(f"01-0{day_of_month}"), state)
        for day_of_month, state in zip("13459", "abcba")
    )


def test_repair_loads_recovered_files_and_reports_change_types(hospital):
    def deliver_polls(*polls):
        rows = [
            (patient_id, at(poll_date), phone) for patient_id, poll_date, phone in polls
        ]
        hospital.deliver(PATIENT_RECORDS, *records("patient_id polled_at phone", *rows))

    deliver_polls((1, "01-10", "old"), (1, "03-10", "new"), (2, "01-10", "same"))
    hospital.run(patients.repair_patient_history, at("03-31"))
    deliver_polls((1, "02-10", "new"), (2, "02-10", "same"))
    repaired_df = hospital.run(patients.repair_patient_history)
    assert to_multiset(
        repaired_df,
        "patient_sk",
        "scd_start",
        "scd_end",
        "change_type",
        "replacement_start",
    ) == to_multiset(
        [
            (1, at("01-10"), at("02-10"), "modified", None),
            (2, at("01-10"), None, "unchanged", None),
            (3, at("03-10"), at("03-10"), "superseded", at("02-10")),
            (4, at("02-10"), None, "inserted", None),
        ]
    )


def test_late_parent_polls_correct_child_versions(hospital):
    rng = random.Random(3)
    polls = [
        (
            org_id,
            at("03-01") + timedelta(day_offset),
            rng.choice("aab"),
            rng.randrange(3),
            status,
        )
        for org_id in range(12)
        for day_offset in rng.sample(range(20), 6)
        for status in [rng.choice(["active"] * 4 + ["deleted"])]
    ]
    rng.shuffle(polls)
    for batch_index in range(3):
        hospital.deliver(
            UNIT_RECORDS,
            *records(
                "org_id polled_at org_name parent_id status", *polls[batch_index::3]
            ),
        )
        versions_df = hospital.run(facilities.dim_unit_history, only_new=True)
    reference_sql = f"SELECT * EXCLUDE (unit_sk) FROM ({get_reference_sql(facilities.dim_unit_history)})"
    assert (
        assert_matches_sql(
            versions_df.drop("unit_sk"), reference_sql, hospital.source_dir
        )
        > 50
    )
