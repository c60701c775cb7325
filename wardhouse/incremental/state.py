"""Persisted current state of source records, so that jobs can look them up by key instead of scanning old polls.

Each record is stored once, in files that are range-partitioned by key. A polled record also carries the
`versions` of its watched columns, one entry per change. From these, a job that is any number of runs behind can
tell whether new polls changed a column it uses, and which encounter or bill a record used to belong to.

A secondary index maps current and past values of other columns to record keys. It only narrows the search:
entries are written before their records and never deleted, and every hit is verified against the record itself.
"""

import threading
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.incremental.progress import Progress
from wardhouse.operators.changes import (
    CHANGE_TYPE,
    INSERTED,
    MODIFIED,
    UNCHANGED,
    detect_changes,
)
from wardhouse.operators.joins import having_key, join_records
from wardhouse.operators.polls import POLLED_AT
from wardhouse.operators.ranking import get_first_per_key
from wardhouse.operators.sets import union_all
from wardhouse.plans.parallel import run_in_parallel
from wardhouse.plans.tables import SMALL_FILE_ROWS, STATE, Table
from wardhouse.plans.warehouse import LoadCounts, Warehouse
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import SourceTable
from wardhouse.storage.folders import materialized, spooled

VERSIONS = "versions"

# A lookup for this fraction of the records or more touches most files, so an index would only add joins.
_MAX_INDEXED_FRACTION = 0.05

_LATEST = "_latest"
_STORED = "_stored"
_FIRST_NEW = "_first_new"
_POSITION = "_place"

# Concurrent jobs share the stores, and a table supports only one writer at a time.
_WRITE_LOCKS: dict[str, threading.Lock] = {}


@dataclass(frozen=True)
class RecordStore:
    """Stores the latest state of each record in one extract."""

    warehouse: Warehouse
    extract: SourceTable

    @cached_property
    def table(self) -> Table:
        """The state table, which includes all source columns."""
        extract = self.extract
        schema_ddl = self.extract.columns
        if extract.is_polled:
            version_fields = ", ".join(
                f"{name}: {extract.type_of(name)}"
                for name in (POLLED_AT, *extract.watched)
            )
            schema_ddl += f", {VERSIONS} array<struct<{version_fields}>>"
        return Table(
            extract.name,
            schema_ddl,
            key=(*extract.filed_under, *extract.key),
            layer=STATE,
            stamped=False,
            null_in_key=bool(extract.filed_under),
            least_file_rows=SMALL_FILE_ROWS,
            immutable=extract.events,
        )

    @cached_property
    def indexes(self) -> list[Table]:
        """The secondary index tables, which are built once the state table spans several files."""

        def define_index(by: tuple[str, ...]) -> Table:
            schema_ddl = ", ".join(
                f"{name} {self.extract.type_of(name)}"
                for name in (*by, *self.table.key)
            )
            name = f"{self.extract.name}_by_{'_'.join(by)}"
            return Table(
                name,
                schema_ddl,
                layer=STATE,
                stamped=False,
                clustered_by=by,
                least_file_rows=SMALL_FILE_ROWS,
            )

        return list(map(define_index, self.extract.found_by))

    def catch_up(self, source: Extracts) -> bool:
        """Merge the rows not covered by the store's own checkpoint, and return whether the store was empty before.

        The state is never rolled back to an earlier time.
        """
        warehouse = self.warehouse
        with _WRITE_LOCKS.setdefault(
            warehouse.stored(self.table).path, threading.Lock()
        ):
            checkpoint = Progress.of_table(warehouse, self.table, source.until)
            backlog = checkpoint.backlog(source, self.extract)
            if not backlog.is_empty():
                self.merge(union_all(backlog.scans()))
                checkpoint.commit()
            return checkpoint.afresh

    def merge(self, source_df: DataFrame) -> LoadCounts:
        """Upsert possibly duplicate or out-of-order rows in one write. An older poll never overwrites a newer one."""
        warehouse = self.warehouse
        records_df = self._summarized(source_df)
        built_indexes = list(filter(warehouse.has, self.indexes))
        if warehouse.has(self.table) or built_indexes:
            with spooled(records_df) as batch_df, self._known(
                batch_df, built_indexes
            ) as existing_df:
                if built_indexes:
                    run_in_parallel(
                        warehouse.spark,
                        lambda index: self._extend(index, batch_df, existing_df),
                        built_indexes,
                    )
                counts = warehouse.apply(
                    self.table, self._changes(batch_df, existing_df)
                )
        elif (
            num_partitions := warehouse.stored(self.table).range_count(source_df)
        ) > 1:
            records_df = self._summarized_in_ranges(source_df, num_partitions)
            counts = warehouse.apply(
                self.table, warehouse.changes(self.table, records_df), in_ranges=True
            )
        else:
            counts = warehouse.publish(self.table, records_df)
        if warehouse.stored(self.table).is_large():
            run_in_parallel(
                warehouse.spark,
                self._build,
                [index for index in self.indexes if index not in built_indexes],
            )
        return counts

    def records(self) -> DataFrame:
        """Return all stored records."""
        return self.warehouse.read(self.table)

    def fetch(self, keys_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the current records that match `keys_df` on the `by` columns (default: the key). Nulls never match."""
        keys_df = self._listed(keys_df, by)
        candidates_df, is_exact = self._candidates(keys_df, ever=False)
        return (
            candidates_df
            if is_exact
            else having_key(candidates_df, keys_df, keys_df.columns)
        )

    def history(self, keys_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the `versions` that match `keys_df` on the key or watched columns in `by` (default: the key)."""
        keys_df = self._listed(keys_df, by)
        candidates_df, is_exact = self._candidates(keys_df, ever=True)
        return (
            self.versions(candidates_df)
            if is_exact
            else having_key(self.versions(candidates_df), keys_df, keys_df.columns)
        )

    def versions(self, records_df: DataFrame) -> DataFrame:
        """Return the key, poll time and watched columns of each record's first poll and of every later change."""
        return records_df.select(*self.extract.key, F.inline(VERSIONS))

    def changed_by(self, polls_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the records added, or changed in the watched `columns`, at or after their first poll in `polls_df`."""
        key = self.extract.key
        first_polls_df = materialized(
            polls_df.groupBy(*key).agg(F.min(POLLED_AT).alias(_FIRST_NEW))
        )
        polled_df = join_records(
            self._matching(first_polls_df.select(*key)), first_polls_df, key, "inner"
        )
        changed_at = F.array_max(
            _filter_changed_entries(F.col(VERSIONS), columns)[POLLED_AT]
        )
        return polled_df.filter(changed_at >= F.col(_FIRST_NEW)).drop(_FIRST_NEW)

    def _listed(self, keys_df: DataFrame, by: Sequence[str]) -> DataFrame:
        return materialized(
            keys_df.select(*(by or self.extract.key)).dropna().distinct()
        )

    def _candidates(self, keys_df: DataFrame, ever: bool) -> tuple[DataFrame, bool]:
        """Return a superset of the matching records, including past matches if `ever`, and whether it is exact."""
        warehouse, by = self.warehouse, keys_df.columns
        if self.table.key[0] not in by:
            for index in self.indexes:
                if (
                    index.clustered_by[0] in by
                    and warehouse.has(index)
                    and self._is_short(keys_df)
                ):
                    hits_df = warehouse.read_for(
                        index,
                        keys_df,
                        [name for name in index.clustered_by if name in by],
                    )
                    return (
                        self._matching(materialized(hits_df.select(*self.table.key))),
                        False,
                    )
        if ever and not set(by) <= set(self.table.key):
            return self.records(), False
        return self._matching(keys_df), True

    def _is_short(self, keys_df: DataFrame) -> bool:
        return (
            keys_df.count()
            < _MAX_INDEXED_FRACTION * self.warehouse.stored(self.table).written_rows()
        )

    def _matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the records that match a materialized `keys_df`, which has few duplicates and so needs no shuffle."""
        return self.warehouse.stored(self.table).matching(
            keys_df, self.table.null_in_key
        )

    def _known(
        self, batch_df: DataFrame, built_indexes: Sequence[Table]
    ) -> AbstractContextManager[DataFrame]:
        """Look up the existing records for a batch's keys once, for reuse by the merge and all index updates."""
        existing_df = self._matching(batch_df.select(*self.table.key))
        if built_indexes and self.extract.events:
            existing_df = existing_df.select(
                *dict.fromkeys(
                    name for index in built_indexes for name in index.schema.names
                )
            )
        return spooled(existing_df) if built_indexes else nullcontext(existing_df)

    def _summarized(self, source_df: DataFrame) -> DataFrame:
        """Deduplicate to one row per key in the state table's schema, with partial aggregation before the shuffle."""
        if not self.extract.is_polled:
            return source_df.dropDuplicates(list(self.extract.key))
        aggregated_df = source_df.groupBy(*self.extract.key).agg(
            F.max_by(F.struct(*source_df.columns), POLLED_AT).alias(_LATEST),
            F.collect_set(F.struct(POLLED_AT, *self.extract.watched)).alias(VERSIONS),
        )
        return aggregated_df.select(f"{_LATEST}.*", self._compacted(F.col(VERSIONS)))

    def _summarized_in_ranges(
        self, source_df: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Deduplicate like `_summarized`, in one shuffle that also range-partitions the output. Assumes no hot keys."""
        key = self.table.key
        source_df = source_df.repartitionByRange(num_partitions, *key)
        if not self.extract.is_polled:
            return get_first_per_key(source_df, key, self.extract.key)
        latest_first = Window.partitionBy(*key).orderBy(F.desc(POLLED_AT))
        unbounded_window = latest_first.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        entries = F.collect_list(F.struct(POLLED_AT, *self.extract.watched)).over(
            unbounded_window
        )
        ranked_df = source_df.withColumns(
            {_POSITION: F.row_number().over(latest_first), VERSIONS: entries}
        )
        versions = F.when(
            F.size(VERSIONS) > 1, self._compacted(F.col(VERSIONS))
        ).otherwise(F.col(VERSIONS))
        return (
            ranked_df.filter(F.col(_POSITION) == 1)
            .drop(_POSITION)
            .withColumn(VERSIONS, versions)
        )

    def _compacted(self, entries: Column) -> Column:
        return _filter_changed_entries(
            F.sort_array(entries), self.extract.watched
        ).alias(VERSIONS)

    def _changes(self, batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        key = self.table.key
        if not self.extract.is_polled:
            # Events are immutable, so only their keys need to be read.
            compare_columns = key if self.extract.events else None
            return detect_changes(
                batch_df,
                existing_df,
                key,
                compare=compare_columns,
                null_in_key=self.table.null_in_key,
            )
        new, old = F.col(_LATEST), F.col(_STORED)

        def get_version_entries(record: Column) -> Column:
            # Include the latest poll: it becomes a change if a late-arriving poll with other values precedes it.
            latest_poll = F.struct(
                *(
                    record[name].alias(name)
                    for name in (POLLED_AT, *self.extract.watched)
                )
            )
            return F.array_append(record[VERSIONS], latest_poll)

        join_inputs = (
            df.select(*key, F.struct("*").alias(name))
            for df, name in ((batch_df, _LATEST), (existing_df, _STORED))
        )
        latest_record = F.when(old[POLLED_AT] > new[POLLED_AT], old).otherwise(new)
        merged_record = latest_record.withField(
            VERSIONS,
            self._compacted(
                F.concat(get_version_entries(old), get_version_entries(new))
            ),
        )
        merged_df = join_records(*join_inputs, key, "left").withColumn(
            _LATEST, F.when(old.isNull(), new).otherwise(merged_record)
        )
        change_type = (
            F.when(old.isNull(), INSERTED)
            .when(new != old, MODIFIED)
            .otherwise(UNCHANGED)
        )
        return merged_df.select(f"{_LATEST}.*", change_type.alias(CHANGE_TYPE))

    def _entries(self, index: Table, records_df: DataFrame) -> DataFrame:
        is_watched = set(index.clustered_by) <= set(self.extract.watched)
        values_df = self.versions(records_df) if is_watched else records_df
        return values_df.select(*index.schema.names).dropna(
            subset=index.clustered_by[0]
        )

    def _extend(
        self, index: Table, batch_df: DataFrame, existing_df: DataFrame
    ) -> None:
        self.warehouse.append(
            index,
            self._entries(index, batch_df).subtract(self._entries(index, existing_df)),
        )

    def _build(self, index: Table) -> None:
        row_count = self.warehouse.stored(self.table).written_rows()
        self.warehouse.replace(
            index, self._entries(index, self.records()), expected_rows=row_count
        )


def _filter_changed_entries(entries: Column, columns: Sequence[str]) -> Column:
    """Keep the first of the time-ordered `entries` and each one that differs from its predecessor in `columns`."""

    def drop_consecutive_duplicates(sorted_entries: Column) -> Column:
        def is_changed(entry: Column, i: Column) -> Column:
            values = (
                F.struct(*(version[name].alias(name) for name in columns))
                for version in (entry, sorted_entries[i - 1])
            )
            return F.when(i == 0, True).otherwise(next(values) != next(values))

        return F.filter(sorted_entries, is_changed)

    # Wrap the entries in a single-element array so that they are evaluated once, however often they are referenced.
    return F.transform(F.array(entries), drop_consecutive_duplicates)[0]
