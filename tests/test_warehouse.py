"""Tests for the warehouse load methods and the underlying storage layout."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.made_up import at, to_multiset, create_df
from wardhouse.plans.fanout import TargetWriteError, fan_out
from wardhouse.plans.tables import Table
from wardhouse.storage import table as storage
from wardhouse.storage.folders import shared_folder, spooled

THINGS = Table("things", "k int, v string", key=("k",))
FIRST = at("03-01")
SECOND = at("03-02")
THIRD = at("03-03")


@pytest.fixture
def things(spark):
    return lambda *rows: create_df(spark, THINGS.columns, rows)


def list_load_dirs(warehouse, table):
    return sorted(Path(warehouse.stored(table).path).iterdir())


def test_merge_rejects_null_key(warehouse, things):
    with pytest.raises(Exception, match="a row lacks its key"):
        warehouse.merge(THINGS, things((1, "a"), (None, "b")))
    assert not warehouse.has(THINGS)


def test_merge_upserts_without_deleting(warehouse, things):
    table = replace(THINGS, null_in_key=True)
    warehouse.at(FIRST).merge(
        table, things((1, "a"), (2, "b"), (3, None), (None, "n"), (9, "z"))
    )
    batch_df = things((1, "a"), (2, None), (3, None), (None, "m"), (4, "d"))
    assert warehouse.at(SECOND).merge(table, batch_df) == (1, 2, 2)
    load_dirs = list_load_dirs(warehouse, table)
    assert warehouse.at(THIRD).merge(table, batch_df) == (0, 0, 5)
    assert list_load_dirs(warehouse, table) == load_dirs
    assert [load.rows for load in warehouse.stored(table).loads()] == [5, 3]
    assert to_multiset(warehouse.read(table)) == to_multiset(
        [
            (1, "a", FIRST, None),
            (2, None, FIRST, SECOND),
            (3, None, FIRST, None),
            (None, "m", FIRST, SECOND),
            (4, "d", SECOND, None),
            (9, "z", FIRST, None),
        ]
    )


def test_merge_by_version_ignores_older_rows(warehouse, things):
    warehouse.merge(THINGS, things((1, "b"), (2, "b")))
    assert warehouse.merge(THINGS, things((1, "a"), (2, "c")), newer_by="v") == (
        0,
        1,
        1,
    )
    assert to_multiset(warehouse.rows(THINGS)) == to_multiset([(1, "b"), (2, "c")])


def test_failed_load_is_rolled_back(warehouse, things):
    warehouse.merge(THINGS, things((1, "a")))
    load_dirs = list_load_dirs(warehouse, THINGS)
    with pytest.raises(Exception, match="more than one row for a key"):
        warehouse.merge(THINGS, things((1, "b"), (2, "c"), (2, "d")))
    assert list_load_dirs(warehouse, THINGS) == load_dirs
    assert to_multiset(warehouse.rows(THINGS)) == to_multiset([(1, "a")])


def test_uncommitted_load_is_ignored(warehouse, things):
    warehouse.merge(THINGS, things((1, "a")))
    things((1, "half")).write.parquet(
        f"{warehouse.stored(THINGS).path}/load=00000002-upsert-20240401T020000-killed"
    )
    assert to_multiset(warehouse.rows(THINGS)) == to_multiset([(1, "a")])
    warehouse.merge(THINGS, things((1, "b")))
    assert to_multiset(warehouse.rows(THINGS)) == to_multiset([(1, "b")])


def test_compaction_preserves_rows_audit_timestamps_and_snapshots(
    warehouse, things, monkeypatch
):
    monkeypatch.setattr(storage, "LOADS_BEFORE_COMPACTION", 2)
    warehouse.at(FIRST).merge(THINGS, things((1, "a"), (2, "a")))
    snapshot_df = warehouse.rows(THINGS)
    warehouse.at(SECOND).merge(THINGS, things((1, "b")))
    warehouse.at(THIRD).merge(THINGS, things((1, "c")))
    stored_table = warehouse.stored(THINGS)
    assert [load.kind for load in stored_table.loads()] == [storage.FULL]
    assert len(stored_table.superseded_folders()) == 3
    assert to_multiset(warehouse.read(THINGS)) == to_multiset(
        [(1, "c", FIRST, THIRD), (2, "a", FIRST, None)]
    )
    assert to_multiset(warehouse.stamped_since(THINGS, THIRD), "k") == to_multiset(
        [(1,)]
    )
    assert to_multiset(snapshot_df) == to_multiset([(1, "a"), (2, "a")])


def test_appended_loads_are_compacted(warehouse, things, monkeypatch):
    monkeypatch.setattr(storage, "LOADS_BEFORE_COMPACTION", 2)
    for key in (1, 2, 2):
        warehouse.append(THINGS, things((key, "a")))
    assert [load.kind for load in warehouse.stored(THINGS).loads()] == [storage.FULL]
    assert to_multiset(warehouse.rows(THINGS), "k") == to_multiset([(1,), (2,), (2,)])


def test_small_changes_do_not_rewrite_table(warehouse, things, monkeypatch):
    monkeypatch.setattr(storage, "LOADS_BEFORE_COMPACTION", 1)
    warehouse.merge(THINGS, things(*((key, "a") for key in range(100))))
    warehouse.merge(THINGS, things((1, "b")))
    assert [load.rows for load in warehouse.stored(THINGS).loads()] == [100, 1]


@pytest.mark.parametrize("key", [("k",), ()])
def test_small_loads_are_compacted_without_rewriting_base_load(
    warehouse, things, monkeypatch, key
):
    monkeypatch.setattr(storage, "LOADS_BEFORE_COMPACTION", 3)
    table = replace(THINGS, key=key)
    base = [(i, "a") for i in range(100)]
    deltas = [(1, "b"), (200, "b"), (1, "c")]
    for batch in (base, *([row] for row in deltas)):
        (warehouse.merge if key else warehouse.append)(table, things(*batch))
    assert [load.rows for load in warehouse.stored(table).loads()] == [
        100,
        2 if key else 3,
    ]
    assert len(warehouse.stored(table).superseded_folders()) == 3
    assert to_multiset(warehouse.rows(table)) == to_multiset(
        dict(base + deltas).items() if key else base + deltas
    )


def test_replace_with_empty_batch_truncates_table(warehouse, things):
    warehouse.replace(THINGS, things((1, "a")))
    assert warehouse.replace(THINGS, things()) == 0
    assert warehouse.has(THINGS) and warehouse.read(THINGS).isEmpty()


def test_append_once_per_skips_existing_groups(warehouse, things):
    table = replace(THINGS, key=(), partition_by=("k",))
    assert warehouse.append(table, things((1, "a"), (1, "a")), once_per=["k"]) == 2
    assert warehouse.append(table, things((1, "b"), (2, "c")), once_per=["k"]) == 1
    assert warehouse.append(table, things((2, "c"))) == 1
    assert to_multiset(warehouse.rows(table)) == to_multiset(
        [(1, "a"), (1, "a"), (2, "c"), (2, "c")]
    )


def test_insert_missing_records_updates_without_applying_them(warehouse, things):
    unapplied_table = replace(THINGS, name="unapplied")
    warehouse.merge(THINGS, things((1, "a")))
    assert (
        warehouse.insert_missing(
            THINGS, things((1, "b"), (2, "c")), ["v"], unapplied_table
        )
        == 1
    )
    assert to_multiset(warehouse.rows(THINGS)) == to_multiset([(1, "a"), (2, "c")])
    assert to_multiset(warehouse.rows(unapplied_table)) == to_multiset([(1, "b")])


def test_only_new_or_changed_rows_become_unsent(warehouse, things):
    feed = replace(THINGS, outbound=True)
    warehouse.at(FIRST).merge(feed, things((1, "5"), (2, "7"), (3, "9")))
    delivered_df = warehouse.unsent(feed)
    warehouse.at(SECOND).merge(feed, things((3, "changed while it was on its way")))
    assert warehouse.at(SECOND).mark_sent(feed, delivered_df) == 2
    warehouse.at(THIRD).merge(feed, things((1, "5"), (2, "8"), (4, "1")))
    assert to_multiset(warehouse.unsent(feed), "k") == to_multiset([(2,), (3,), (4,)])


def test_publish_skips_held_back_rows_and_recovers_interrupted_runs(spark, warehouse):
    def create_staging_df(*rows):
        return create_df(spark, THINGS.staged.columns, rows)

    warehouse.at(FIRST).stage_and_publish(
        THINGS, create_staging_df((1, "a", None), (2, "b", "test_patient"))
    )
    assert to_multiset(warehouse.rows(THINGS)) == to_multiset([(1, "a")])
    warehouse.at(SECOND).merge(
        THINGS.staged, create_staging_df((3, "staged by a run that then stopped", None))
    )
    warehouse.at(THIRD).stage_and_publish(THINGS, create_staging_df((2, "b", None)))
    assert to_multiset(warehouse.read(THINGS), "k", "insert_stamp") == to_multiset(
        [(1, FIRST), (2, THIRD), (3, THIRD)]
    )


def test_rows_are_marked_processed_only_on_success(warehouse, things):
    def consume_pending_keys():
        with warehouse.carrying(THINGS.staged, THINGS) as pending_df:
            return to_multiset(pending_df, "k")

    warehouse.at(FIRST).stage_and_publish(THINGS, things((1, "a")))
    warehouse.at(SECOND).merge(
        THINGS.staged, things((2, "b")).withColumn("held_back", F.lit(None))
    )
    with pytest.raises(InterruptedError), warehouse.carrying(THINGS.staged, THINGS):
        raise InterruptedError
    assert consume_pending_keys() == to_multiset([(2,)])
    assert consume_pending_keys() == to_multiset([])


def test_fan_out_reports_failed_target_and_can_be_retried(warehouse, things, tmp_path):
    (tmp_path / "a_file").touch()
    df = things((1, "a"), (2, "b")).withColumn("v", F.expr("uuid()"))
    with pytest.raises(TargetWriteError, match="'second'"):
        fan_out(
            df,
            THINGS,
            {
                "first": warehouse,
                "second": replace(warehouse, folder=str(tmp_path / "a_file")),
            },
        )
    second, third = (
        replace(warehouse, folder=str(tmp_path / name)) for name in ("second", "third")
    )
    fan_out(df, THINGS, {"first": warehouse, "second": second, "third": third})
    assert warehouse.read(THINGS).count() == 2
    assert to_multiset(second.rows(THINGS)) == to_multiset(third.rows(THINGS))


def test_spool_is_written_to_shared_dir_and_cleaned_up(spark, things):
    with spooled(things((1, "a"))) as spooled_df:
        spool_dir = Path(urlparse(spooled_df.inputFiles()[0]).path).parent
        assert spool_dir.parent == Path(urlparse(shared_folder(spark)).path)
    assert not spool_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///x"}
            )
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
