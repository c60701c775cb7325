"""Warehouse load operations. Only `replace` and `restate` delete rows that are missing from a batch."""

import dataclasses
import logging
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import datetime
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import DayRange, timestamp_ntz_lit
from wardhouse.functions.values import ColumnOrName
from wardhouse.operators.changes import (
    CHANGE_TYPE,
    INSERTED,
    MODIFIED,
    UNCHANGED,
    change_counts,
    detect_changes,
    detect_latest_changes,
)
from wardhouse.operators.conform import (
    conform_to_schema,
    create_empty_df,
    fail_on_condition,
    require_unique,
)
from wardhouse.operators.joins import having_key, join_records, lacking_key
from wardhouse.operators.polls import (
    INSERT_STAMP,
    POLLED_AT,
    UPDATE_STAMP,
    find_late_polls,
)
from wardhouse.operators.ranking import get_first_per_key
from wardhouse.operators.sets import union_all
from wardhouse.plans.tables import EXCLUSION_REASON, IS_SENT, IS_WITHDRAWN, Table
from wardhouse.storage.folders import materialized, spooled
from wardhouse.storage.table import StoredTable

log = logging.getLogger(__name__)

_WITHDRAWN = "withdrawn"


class LoadCounts(NamedTuple):
    """Counts of inserted, modified and unchanged rows in a batch."""

    inserted: int
    modified: int
    unchanged: int


@dataclasses.dataclass(frozen=True)
class Warehouse:
    """The tables under one directory, loaded as of `run_time` by a run that catches up on any `missed_nights`."""

    spark: SparkSession
    folder: str
    run_time: datetime
    missed_nights: int = 0

    def at(self, run_time: datetime) -> Self:
        """Return a warehouse that loads the same tables as of a different run time."""
        return dataclasses.replace(self, run_time=run_time)

    def last_days(self, days: int) -> DayRange:
        """Return a lookback window of the run day and the preceding `days` days, extended by any missed nights."""
        return DayRange.looking_back(self.run_time.date(), days + self.missed_nights)

    def stored(self, table: Table) -> StoredTable:
        """Return the storage handle for a table's files."""
        return StoredTable(
            self.spark,
            f"{self.folder}/{table.location}",
            table.stored_schema,
            table.key,
            table.partition_by,
            table.null_in_key,
            table.file_order,
            table.counter,
            table.least_file_rows,
        )

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been loaded."""
        return bool(self.stored(table).loads())

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table, including audit timestamps and flags. Later loads do not affect it."""
        return _exclude_withdrawn(table, self.stored(table).read())

    def withdrawn(self, table: Table) -> DataFrame:
        """Return the last version of rows soft-deleted by restatements; the update timestamp is the deletion time."""
        return self.stored(table).read().filter(F.col(IS_WITHDRAWN)).drop(IS_WITHDRAWN)

    def read_for(
        self, table: Table, batch_df: DataFrame, key_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the stored rows that match a batch on `key_cols`, which defaults to the table's key.

        Files whose key range does not overlap the batch are skipped. If Spark knows the batch is
        small, it filters out unmatched rows during the scan, without a shuffle.
        """
        keys_df = batch_df.select(*(key_cols or table.key)).distinct()
        return _exclude_withdrawn(
            table, self.stored(table).matching(keys_df, table.null_in_key)
        )

    def read_for_polls(
        self,
        table: Table,
        polls_df: DataFrame,
        stored_at: Column,
        key_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Call `read_for` on the poll keys, materialized so their size is known, and log a count of late polls.

        `stored_at` is the time of the poll that a stored row reflects.
        """
        if not self.has(table):
            return self.read(table)
        key_cols = key_cols or table.key
        poll_keys_df = materialized(polls_df.select(*key_cols, POLLED_AT).distinct())
        existing_df = self.read_for(table, poll_keys_df, key_cols)
        if num_late := find_late_polls(
            existing_df, stored_at, poll_keys_df, key_cols
        ).count():
            log.warning(
                "%s: ignored %d polls that came out of order or were read again",
                table.location,
                num_late,
            )
        return existing_df

    def rows(self, table: Table, *extra_cols: ColumnOrName) -> DataFrame:
        """Select the table's declared columns, followed by any `extra_cols`."""
        return self.read(table).select(*table.schema.names, *extra_cols)

    def highest(self, table: Table, counter_col: str) -> int:
        """Return the highest value assigned in a 1-based sequence column, or 0. A declared counter needs no scan."""
        return self.stored(table).highest(counter_col)

    def change_type(self) -> Column:
        """Return a stored row's change type for this run, derived from its audit timestamps."""
        run_ts = timestamp_ntz_lit(self.run_time)
        change = F.when(F.col(INSERT_STAMP) == run_ts, INSERTED).when(
            F.col(UPDATE_STAMP) == run_ts, MODIFIED
        )
        return change.otherwise(UNCHANGED).alias(CHANGE_TYPE)

    def replace(self, table: Table, df: DataFrame, *, expected_rows: int = 0) -> int:
        """Overwrite the table and return the row count. An `expected_rows` estimate avoids rewriting a large batch."""
        df = self._stamp(table, conform_to_schema(df, table.schema))
        num_written = self.stored(table).replace(
            df, self.run_time, expected_rows=expected_rows
        )
        log.info("%s: replaced by %d rows", table.location, num_written)
        return num_written

    def append(
        self, table: Table, df: DataFrame, *, once_per: Sequence[str] = ()
    ) -> int:
        """Append rows and return the number written.

        Rows whose `once_per` values already exist in the table are skipped, which makes reruns idempotent.
        """
        storage = self.stored(table)
        df = conform_to_schema(df, table.schema)
        if once_per and storage.loads():
            with spooled(df) as batch_df:
                existing_df = storage.matching(
                    batch_df.select(*once_per).distinct(), null_safe=True
                )
                new_df = lacking_key(batch_df, existing_df, once_per, null_safe=True)
                num_written = storage.append(self._stamp(table, new_df), self.run_time)
        else:
            num_written = storage.append(self._stamp(table, df), self.run_time)
        log.info("%s: appended %d rows", table.location, num_written)
        return num_written

    def merge(
        self, table: Table, df: DataFrame, *, newer_by: str | None = None
    ) -> LoadCounts:
        """Upsert rows by key, updating on any difference or, if `newer_by` is given, on a newer value in that column.

        Unchanged rows keep their audit timestamps and sent flag. Duplicate keys fail the load.
        """
        storage = self.stored(table)
        with _materialize_batch(
            storage, require_unique(conform_to_schema(df, table.schema), table.key)
        ) as batch_df:
            return self._apply(
                table, storage, _changes(table, storage, batch_df, newer_by=newer_by)
            )

    def merge_latest(self, table: Table, df: DataFrame, newer_by: str) -> LoadCounts:
        """Upsert the latest row for each key if its `newer_by` value is newer than the stored row's.

        Large batches are shuffled and written only once. Hot keys are deduplicated before the shuffle.
        """
        storage = self.stored(table)
        df = conform_to_schema(df, table.schema)
        if (num_ranges := storage.range_count(df)) > 1:
            return self._merge_in_ranges(table, storage, df, newer_by, num_ranges)
        return self.merge(
            table,
            get_first_per_key(df, table.key, [F.desc(newer_by)]),
            newer_by=newer_by,
        )

    def restate(
        self, table: Table, df: DataFrame, superseded_df: DataFrame
    ) -> LoadCounts:
        """Replace `superseded_df`, a subset of the `read` result such as a date range, with `df` in one load.

        Keys in that subset that are missing from `df` are soft-deleted. As in `merge`, unchanged rows are not written.
        """
        storage = self.stored(table)
        with _materialize_batch(
            storage, require_unique(conform_to_schema(df, table.schema), table.key)
        ) as batch_df:
            deleted_df = join_records(
                superseded_df,
                batch_df,
                table.key,
                "left_anti",
                null_safe=table.null_in_key,
            )
            change_dfs = [
                _classify_changes(table, batch_df, superseded_df),
                deleted_df.withColumn(CHANGE_TYPE, F.lit(_WITHDRAWN)),
            ]
            return self._apply(table, storage, union_all(change_dfs))

    def changes(
        self,
        table: Table,
        batch_df: DataFrame,
        *,
        compare: Sequence[str] | None = None,
        newer_by: str | None = None,
    ) -> DataFrame:
        """Classify a batch against the table with `detect_changes`, for use with `apply`. Nothing is written."""
        return _changes(table, self.stored(table), batch_df, compare, newer_by)

    def apply(
        self, table: Table, changes_df: DataFrame, *, in_ranges: bool = False
    ) -> LoadCounts:
        """Write the rows classified as inserted or modified in one load.

        For a stamped table, modified rows must include the `insert_stamp` of the row they replace. Set `in_ranges`
        if the rows are already range-partitioned by key, so they need not be split into files afterwards.
        """
        return self._apply(table, self.stored(table), changes_df, in_ranges)

    def insert_missing(
        self, table: Table, df: DataFrame, compare: Sequence[str], unapplied: Table
    ) -> int:
        """Insert rows with new keys without updating existing rows, and return the number of skipped updates.

        The `unapplied` table is overwritten with those updates: rows that differ from the stored ones in `compare`.
        """
        with (
            _materialize_batch(
                self.stored(table),
                require_unique(conform_to_schema(df, table.schema), table.key),
            ) as batch_df,
            spooled(
                self.changes(table, batch_df, compare=compare).filter(
                    F.col(CHANGE_TYPE) != UNCHANGED
                )
            ) as changes_df,
        ):
            self.append(table, changes_df.filter(F.col(CHANGE_TYPE) == INSERTED))
            return self.replace(
                unapplied, changes_df.filter(F.col(CHANGE_TYPE) == MODIFIED)
            )

    def stage_and_publish(
        self, table: Table, df: DataFrame, *, newer_by: str | None = None
    ) -> LoadCounts:
        """Merge rows into the staging table, then publish the resulting changes to the target table.

        Rows with an exclusion reason in the optional `held_back` column remain in staging.
        """
        if EXCLUSION_REASON not in df.columns:
            df = df.withColumn(EXCLUSION_REASON, F.lit(None))
        self.merge(table.staged, df, newer_by=newer_by)
        with self.carrying(table.staged, table) as pending_df:
            return self.publish(table, pending_df.filter(F.isnull(EXCLUSION_REASON)))

    @contextmanager
    def carrying(self, staged: Table, target: Table) -> Iterator[DataFrame]:
        """Yield the staged rows changed since the last checkpoint for `target`, for the `with` block to load.

        The checkpoint advances only if the block succeeds, so rows from an interrupted run are picked up later.
        A table without audit timestamps yields all rows written since, possibly with duplicate keys.
        """
        storage = self.stored(staged)
        consumer = f"{target.layer}.{target.name}"
        pending_loads = storage.uncarried_loads(consumer)
        if not self.has(target):
            yield storage.read()
        elif pending_loads:
            since = min(load.run_time for load in pending_loads)
            yield (
                self.stamped_since(staged, since)
                if staged.stamped
                else storage.scan(pending_loads)
            )
        else:
            yield create_empty_df(self.spark, staged.stored_schema)
        if pending_loads:
            storage.note_carried(pending_loads[-1], consumer)

    def stamped_since(self, table: Table, since: datetime) -> DataFrame:
        """Return the rows inserted or updated at or after `since`. Files from earlier loads are skipped."""
        recent_df = self.stored(table).read(written_since=since)
        return recent_df.filter(
            F.greatest(INSERT_STAMP, UPDATE_STAMP) >= timestamp_ntz_lit(since)
        )

    def publish(
        self, table: Table, df: DataFrame, *, newer_by: str | None = None
    ) -> LoadCounts:
        """`merge` without the uniqueness check, for rows read from a table with the same key or grouped by it."""
        storage = self.stored(table)
        df = conform_to_schema(df, table.schema)
        if newer_by and (num_ranges := storage.range_count(df)) > 1:
            return self._merge_in_ranges(table, storage, df, newer_by, num_ranges)
        with spooled(df) if storage.is_large() else nullcontext(df) as batch_df:
            return self._apply(
                table, storage, _changes(table, storage, batch_df, newer_by=newer_by)
            )

    def unsent(self, table: Table) -> DataFrame:
        """Return the rows of an outbound table that have not yet been delivered to its consumer."""
        return self.read(table).filter(F.col(IS_SENT) == 0).select(*table.schema.names)

    def mark_sent(self, table: Table, delivered_df: DataFrame) -> int:
        """Mark delivered rows as sent unless they have changed since, and return the number marked."""
        unsent_df = self.read(table).filter(F.col(IS_SENT) == 0)
        confirmed_df = having_key(
            unsent_df,
            conform_to_schema(delivered_df, table.schema),
            table.schema.names,
            null_safe=True,
        )
        return self.stored(table).upsert(
            confirmed_df.withColumn(IS_SENT, F.lit(1)), self.run_time
        )

    def _merge_in_ranges(
        self,
        table: Table,
        storage: StoredTable,
        df: DataFrame,
        newer_by: str,
        num_ranges: int,
    ) -> LoadCounts:
        existing_df = storage.near(df.select(*table.key))
        preserved_cols = [INSERT_STAMP] if table.stamped else []
        changes_df = detect_latest_changes(
            df, existing_df, table.key, newer_by, num_ranges, preserved_cols
        )
        changes_df = changes_df.withColumnRenamed(f"old_{INSERT_STAMP}", INSERT_STAMP)
        return self._apply(table, storage, changes_df, in_ranges=True)

    def _apply(
        self,
        table: Table,
        storage: StoredTable,
        changes_df: DataFrame,
        in_ranges: bool = False,
    ) -> LoadCounts:
        observation = Observation()
        upserts_df = changes_df.observe(observation, *change_counts()).filter(
            F.col(CHANGE_TYPE) != UNCHANGED
        )
        if not table.null_in_key:
            has_null_key = F.expr(
                " OR ".join(f"`{name}` IS NULL" for name in table.key)
            )
            upserts_df = fail_on_condition(
                upserts_df, has_null_key, "a row lacks its key", table.key
            )
        write = storage.append if table.immutable else storage.upsert
        write(
            self._stamp(table, upserts_df, F.col(CHANGE_TYPE) != INSERTED),
            self.run_time,
            in_ranges=in_ranges,
        )
        counts = LoadCounts(**observation.get)
        log.info("%s: %d inserted, %d modified, %d unchanged", table.location, *counts)
        return counts

    def _stamp(
        self, table: Table, df: DataFrame, is_update: Column | None = None
    ) -> DataFrame:
        """Add the table's audit timestamps and flags. Rows are treated as inserts unless `is_update` is true."""
        metadata_cols = {IS_SENT: F.lit(0)} if table.outbound else {}
        if table.restated:
            metadata_cols[IS_WITHDRAWN] = F.col(CHANGE_TYPE) == _WITHDRAWN
        if table.stamped:
            run_ts = timestamp_ntz_lit(self.run_time)
            metadata_cols[INSERT_STAMP] = (
                F.coalesce(INSERT_STAMP, run_ts)
                if INSERT_STAMP in df.columns
                else run_ts
            )
            metadata_cols[UPDATE_STAMP] = (
                F.lit(None) if is_update is None else F.when(is_update, run_ts)
            )
        return df.withColumns(metadata_cols)


def _materialize_batch(
    storage: StoredTable, batch_df: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Materialize a batch if it will be joined to stored rows, so that Spark knows its size when planning the join."""
    return spooled(batch_df) if storage.loads() else nullcontext(batch_df)


def _exclude_withdrawn(table: Table, df: DataFrame) -> DataFrame:
    return df.filter(~F.col(IS_WITHDRAWN)).drop(IS_WITHDRAWN) if table.restated else df


def _changes(
    table: Table,
    storage: StoredTable,
    batch_df: DataFrame,
    compare: Sequence[str] | None = None,
    newer_by: str | None = None,
) -> DataFrame:
    if not storage.loads():
        return batch_df.withColumn(CHANGE_TYPE, F.lit(INSERTED))
    existing_df = storage.matching(batch_df.select(*table.key), table.null_in_key)
    return _classify_changes(table, batch_df, existing_df, compare, newer_by)


def _classify_changes(
    table: Table,
    batch_df: DataFrame,
    existing_df: DataFrame,
    compare: Sequence[str] | None = None,
    newer_by: str | None = None,
) -> DataFrame:
    preserved_cols = [INSERT_STAMP] if table.stamped else []
    changes_df = detect_changes(
        batch_df,
        existing_df,
        table.key,
        compare=compare,
        newer_by=newer_by,
        keep_old=preserved_cols,
        null_in_key=table.null_in_key,
    )
    return changes_df.withColumnRenamed(f"old_{INSERT_STAMP}", INSERT_STAMP)
