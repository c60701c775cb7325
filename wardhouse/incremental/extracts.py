"""Source extract readers for checkpointed jobs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.incremental.progress import Progress
from wardhouse.incremental.state import VERSIONS, RecordStore
from wardhouse.operators.joins import having_key
from wardhouse.operators.sets import union_all
from wardhouse.plans.parallel import run_in_parallel
from wardhouse.plans.tables import Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.extracts import Extracts, ChangeDependency
from wardhouse.sources.schemas import Changes, Corrections, SourceTable
from wardhouse.storage.folders import materialized, scratch_scope

_REFERENCED = "_named"


@dataclass(frozen=True, kw_only=True)
class FullExtracts(Extracts):
    """Reader for full loads. Input files are checkpointed so that the next run can be incremental."""

    progress: Progress

    def rows(self, table: SourceTable) -> DataFrame:
        """Return all source rows, including duplicates and earlier polls."""
        if table.active_at:
            self.progress.backlog(self, table)
        return super().rows(table)

    def recent_rows(
        self,
        table: SourceTable,
        whole_groups: Sequence[str] = (),
        following: Sequence[ChangeDependency] = (),
    ) -> DataFrame:
        """Return the source rows in the window, and register their master data dependencies with the checkpoint."""
        for corrections in _filter_corrections(following):
            while corrections:
                self.progress.master(self, corrections)
                corrections = corrections.via
        return super().recent_rows(table, whole_groups, following)


@dataclass(frozen=True, kw_only=True)
class IncrementalExtracts(FullExtracts):
    """Reader for incremental loads. The window covers unprocessed rows plus any active on or after `since`.

    Records outside the window are read from the `RecordStore`s, which are refreshed on first use.
    """

    _stores: dict[SourceTable, RecordStore] = field(default_factory=dict, repr=False)
    _newly_stored: set[SourceTable] = field(default_factory=set, repr=False)

    @property
    def is_windowed(self) -> bool:
        """Always true, because the checkpoint defines a window even without `since`."""
        return True

    def before(self, day: date) -> Extracts:
        """Return a reader for all data before `day`, which can only be reconstructed from the source files."""
        return self.starting(None).before(day)

    def starting(self, day: date | None) -> Extracts:
        """Return a reader whose window also extends back to `day`, or an unwindowed reader if `day` is None."""
        if day is None:
            return FullExtracts(
                self.spark, self.folder, until=self.until, progress=self.progress
            )
        return super().starting(day)

    def in_whole_days(self, table: SourceTable) -> Extracts:
        """Return a reader whose window starts on the earliest day that has a pending row."""
        first_day = (
            self._window(table)
            .agg(F.min(F.to_date(F.expr(table.active_at))))
            .first()[0]
        )
        return self.starting(first_day or date.max)

    def store(self, table: SourceTable) -> RecordStore:
        """Return an extract's record store, which covers at least all rows that this run processes."""
        if table not in self._stores:
            self.progress.backlog(self, table)
            store = RecordStore(self.progress.warehouse, table)
            if store.catch_up(self):
                self._newly_stored.add(table)
            self._stores[table] = store
        return self._stores[table]

    def stores(self, *tables: SourceTable) -> list[RecordStore]:
        """Return the record stores of several extracts, refreshing them in parallel."""
        return run_in_parallel(self.spark, self.store, tables)

    def recent_scans(self, table: SourceTable) -> list[DataFrame]:
        """Return non-overlapping scans of the unprocessed rows and the rows active on or after `since`."""
        pending_scans = self.progress.backlog(self, table).scans()
        if self.since is None:
            return pending_scans
        return [
            *(df.filter(~self._is_recent(table)) for df in pending_scans),
            *super().recent_scans(table),
        ]

    def recent_rows(
        self,
        table: SourceTable,
        whole_groups: Sequence[str] = (),
        following: Sequence[ChangeDependency] = (),
    ) -> DataFrame:
        """Return the rows in or affected by the window. Old files are read only for full poll histories."""
        if table.is_stored and not table.is_polled:
            return self.recent(table, whole_groups, following)
        return super().recent_rows(table, whole_groups, following)

    def recent(
        self,
        table: SourceTable,
        whole_groups: Sequence[str] = (),
        following: Sequence[ChangeDependency] = (),
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return the latest state of the records in or affected by the window, even after a late-arriving poll.

        The result is materialized so that downstream lookups share a single read of the store. If `columns`
        is given, only the key and those columns are read, shuffled and written.
        """

        def select_columns(df: DataFrame) -> DataFrame:
            return df.select(*table.key, *columns) if columns else df.drop(VERSIONS)

        if not table.is_stored:
            return select_columns(super().recent(table, whole_groups, following))
        if not whole_groups and self._takes_whole_store(table, following):
            return select_columns(self.store(table).records())
        window_df = self._window(table)
        affected_dfs = self._concerned(table, following)
        if whole_groups:
            return materialized(
                select_columns(
                    self.store(table).fetch(
                        union_all([window_df, *affected_dfs]), whole_groups
                    )
                )
            )
        if not table.is_polled and not affected_dfs:
            return select_columns(window_df)
        latest_df = self.store(table).fetch(window_df) if table.is_polled else window_df
        records_df = select_columns(union_all([latest_df, *affected_dfs]))
        return materialized(
            records_df.dropDuplicates(list(table.key)) if affected_dfs else records_df
        )

    def current(
        self, table: SourceTable, near: DataFrame | None = None, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the latest state of all records, or only of those `linked_to` the rows in `near`."""
        if near is None and table.is_polled:
            return self.store(table).records().drop(VERSIONS)
        return super().current(table, near, by)

    def linked_to(
        self, table: SourceTable, keys_df: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the current records that match a small `keys_df` on the `by` columns (default: the key)."""
        return (
            self.store(table).fetch(keys_df, by).drop(VERSIONS)
            if table.is_stored
            else super().linked_to(table, keys_df, by)
        )

    def current_where(self, table: SourceTable, predicate: Column | None) -> DataFrame:
        """Return the `current` records, filtered by an optional predicate that is pushed down to the scan."""
        return (
            self.current(table)
            if predicate is None
            else self.current(table).filter(predicate)
        )

    def history(
        self, table: SourceTable, near: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the polls that changed a watched column and match a row in `near`."""
        return self.store(table).history(near, by)

    def changed(self, changes: Changes) -> DataFrame:
        """Return the keys of the records that are new in the window or changed there in `changes.columns`."""
        return self._changed_records(changes).select(*changes.table.key)

    def touched(
        self,
        dependency: SourceTable | Changes,
        columns: Sequence[str],
        following: Sequence[ChangeDependency] = (),
    ) -> DataFrame:
        """Return the current and historical values of key or watched `columns` for recent or changed records."""
        table = dependency.table if isinstance(dependency, Changes) else dependency
        if not table.is_polled:
            return super().touched(table, columns, following)
        affected_dfs = self._concerned(table, following)
        store = self.store(table)
        latest_df = (
            self._changed_records(dependency)
            if isinstance(dependency, Changes)
            else store.fetch(self._window(table))
        )
        return store.versions(union_all([latest_df, *affected_dfs])).select(*columns)

    def _takes_whole_store(
        self, table: SourceTable, following: Sequence[ChangeDependency]
    ) -> bool:
        """Check whether this initial run populated the store, which then holds only the window's records."""
        needs_store = table.is_polled or following
        if not (
            self.progress.afresh
            and needs_store
            and all(isinstance(dep, Changes) for dep in following)
        ):
            return False
        self.stores(table, *(dep.table for dep in following))
        return table in self._newly_stored

    def _changed_records(self, changes: Changes) -> DataFrame:
        return self.store(changes.table).changed_by(
            self._window(changes.table), changes.columns
        )

    def _concerned(
        self, table: SourceTable, following: Sequence[ChangeDependency]
    ) -> list[DataFrame]:
        if polled_tables := [
            dep.table for dep in following if isinstance(dep, Changes)
        ]:
            self.stores(table, *polled_tables)
        return [
            self.store(table).fetch(keys_df, keys_df.columns)
            for keys_df in self._followed(table, following)
        ]

    def _followed(
        self, table: SourceTable, following: Sequence[ChangeDependency]
    ) -> list[DataFrame]:
        """Add the keys of records that reference corrected master data. The scan runs only if there are corrections."""
        key_dfs = super()._followed(table, following)
        for corrections in _filter_corrections(following):
            key_dfs += self._naming_corrected(table, corrections)
        return key_dfs

    def _naming_corrected(
        self, table: SourceTable, corrections: Corrections
    ) -> list[DataFrame]:
        """Return the keys of records that reference a corrected record: one DataFrame, or none without corrections."""
        corrected_dfs = (
            self._naming_corrected(corrections.table, corrections.via)
            if corrections.via
            else []
        )
        if (
            corrected_keys_df := self.progress.master(self, corrections).corrected
        ) is not None:
            corrected_dfs.append(corrected_keys_df)
        if not corrected_dfs:
            return []
        records_df = (
            self.store(table).records() if table.is_stored else self.rows(table)
        )
        refs_df = records_df.select(
            *table.key, F.explode(F.expr(corrections.named_in)).alias(_REFERENCED)
        )
        return [
            having_key(
                refs_df,
                union_all(corrected_dfs),
                {corrections.table.key[0]: _REFERENCED},
            ).drop(_REFERENCED)
        ]


def _filter_corrections(following: Sequence[ChangeDependency]) -> list[Corrections]:
    return [dep for dep in following if isinstance(dep, Corrections)]


@contextmanager
def taking_news(
    source: Extracts, warehouse: Warehouse, target: Table
) -> Iterator[IncrementalExtracts]:
    """Yield a reader for the rows not yet loaded into `target`, and commit the checkpoint if the block succeeds."""
    checkpoint = Progress.of_table(warehouse, target, source.until)
    with scratch_scope():
        yield IncrementalExtracts(
            source.spark, source.folder, until=source.until, progress=checkpoint
        )
        checkpoint.commit()
