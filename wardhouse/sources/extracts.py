"""Read source extracts using their declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from operator import methodcaller
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import timestamp_ntz_lit
from wardhouse.operators.joins import join_records
from wardhouse.operators.polls import POLLED_AT
from wardhouse.operators.ranking import get_first_per_key
from wardhouse.operators.sets import union_all
from wardhouse.sources.schemas import Changes, Corrections, SourceTable
from wardhouse.storage.folders import materialized

# A dependency that adds rows to a look-back window: a change to a record that the row references by
# that table's key, a DataFrame of values matching some of the row's columns, or, for a job with
# watermarks, a correction to the master data that the row references.
ChangeDependency = Changes | DataFrame | Corrections


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Semi-join `df` to `keys_df`. The keys are materialized first so Spark knows if it can avoid a shuffle."""
    return join_records(
        df, materialized(keys_df.select(*join_keys).distinct()), join_keys, "left_semi"
    )


def get_latest_polls(polls: DataFrame, table: SourceTable) -> DataFrame:
    """Return the latest polled version of each record."""
    return get_first_per_key(polls, table.key, [F.desc(POLLED_AT)])


def get_histories_where(
    polls: DataFrame, table: SourceTable, predicate: Column
) -> DataFrame:
    """Return the full poll history of records with at least one poll matching a highly selective predicate."""
    return _filter_by_keys(polls, polls.filter(predicate), table.key)


def get_latest_polls_where(
    polls: DataFrame, table: SourceTable, predicate: Column | None
) -> DataFrame:
    """Return the result of `get_latest_polls`, optionally filtered by a highly selective predicate (e.g. a date range).

    Filtering before deduplicating would return a stale version of a record that no longer matches. Instead,
    records with any matching poll are selected at the scan, and only their polls are shuffled.
    """
    if predicate is None:
        return get_latest_polls(polls, table)
    return get_latest_polls(get_histories_where(polls, table, predicate), table).filter(
        predicate
    )


@dataclass(frozen=True)
class Extracts:
    """A single run's view of the extracts in a folder.

    `since` is the start of the run's look-back window: jobs derive their output from `recent` records and use
    `current` records for lookups. `until` is an exclusive upper bound on poll and event times. This class always
    reads the extract files; a job with watermarks uses `IncrementalExtracts`, which reads only a few of them.
    """

    spark: SparkSession
    folder: str
    since: date | None = None
    until: date | None = None

    @property
    def is_windowed(self) -> bool:
        """Whether the run is limited to a look-back window."""
        return self.since is not None

    def before(self, cutoff_date: date) -> Self:
        """Return a view of the extracts as they were before the polls of `cutoff_date` arrived."""
        return replace(
            self,
            until=min(
                cutoff_date, self.until or cutoff_date, key=methodcaller("isoformat")
            ),
        )

    def starting(self, start_date: date | None) -> Self:
        """Return a view whose look-back window begins on `start_date`, or an unwindowed view if it is None."""
        return replace(self, since=start_date)

    def in_whole_days(self, table: SourceTable) -> Self:
        """Return a view whose window contains all of the table's rows from `since` onward, and no earlier ones."""
        return self

    def path(self, table: SourceTable) -> str:
        """Return the path of the table's extract."""
        return f"{self.folder}/{table.name}.parquet"

    def delivered(self, table: SourceTable) -> DataFrame:
        """Read all rows in the extract's files, ignoring `until`."""
        return self.spark.read.schema(table.columns).parquet(self.path(table))

    def rows(self, table: SourceTable) -> DataFrame:
        """Return the raw rows visible to the run, including duplicates and earlier polls."""
        df = self.delivered(table)
        if self.until and table.has_arrival_time:
            return df.filter(F.expr(table.active_at) < timestamp_ntz_lit(self.until))
        return df

    def recent_scans(self, table: SourceTable) -> list[DataFrame]:
        """Return the raw rows in the window as plain scans that still expose source file metadata."""
        df = self.rows(table)
        return [
            df.filter(self._is_recent(table)) if self.since and table.active_at else df
        ]

    def recent_rows(
        self,
        table: SourceTable,
        whole_groups: Sequence[str] = (),
        following: Sequence[ChangeDependency] = (),
    ) -> DataFrame:
        """Return the raw rows in the look-back window.

        A job that selects among the rows of a group passes the grouping key as `whole_groups` to get all rows
        of each group that overlaps the window. A job that joins other changing tables lists them in
        `following` to also get the older records affected by their changes.
        """
        if not self.is_windowed or table.active_at is None:
            return self.rows(table)
        recent_df = self._window(table)
        dependency_keys = self._followed(table, following)
        if not whole_groups and not dependency_keys:
            return recent_df
        df = self.rows(table)
        affected_dfs = [
            _filter_by_keys(df, keys_df, keys_df.columns) for keys_df in dependency_keys
        ]
        return _filter_by_keys(
            df, union_all([recent_df, *affected_dfs]), whole_groups or table.key
        )

    def current(
        self, table: SourceTable, near: DataFrame | None = None, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the latest version of every record.

        `near` is the DataFrame that will be joined to the result, and `by` is the join key (default: the table's key).
        In a windowed run `near` is small, so only the matching records are returned (see `linked_to`).
        """
        if near is not None and self.is_windowed:
            return self.linked_to(table, near, by)
        return _deduplicate_if_polled(self.rows(table), table)

    def linked_to(
        self, table: SourceTable, keys_df: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the latest version of records that ever matched a small `keys_df` on `by` (default: the table's key).

        Other records are dropped at the scan to avoid shuffling their full history.
        """
        df = self.rows(table)
        matched_df = _filter_by_keys(df, keys_df, by or table.key)
        if table.is_polled and not set(by) <= set(table.key):
            matched_df = _filter_by_keys(df, matched_df, table.key)
        return _deduplicate_if_polled(matched_df, table)

    def current_where(self, table: SourceTable, predicate: Column | None) -> DataFrame:
        """Return the `current` records of a polled table, optionally filtered by a highly selective predicate."""
        return get_latest_polls_where(self.rows(table), table, predicate)

    def recent(
        self,
        table: SourceTable,
        whole_groups: Sequence[str] = (),
        following: Sequence[ChangeDependency] = (),
    ) -> DataFrame:
        """Return the latest version of each record in `recent_rows`."""
        return _deduplicate_if_polled(
            self.recent_rows(table, whole_groups, following), table
        )

    def history(
        self, table: SourceTable, near: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return key, time and watched columns for at least the polls that match `near` and changed a watched value."""
        polls = self.rows(table).select(*table.key, POLLED_AT, *table.watched)
        return (
            _filter_by_keys(polls, near, by or table.key) if self.is_windowed else polls
        )

    def changed(self, changes: Changes) -> DataFrame:
        """Return the keys of records that may have changed within the window."""
        return self.recent_rows(changes.table).select(*changes.table.key)

    def touched(
        self,
        source: SourceTable | Changes,
        columns: Sequence[str],
        following: Sequence[ChangeDependency] = (),
    ) -> DataFrame:
        """Return current and past values of `columns` in recent records, for use as another table's dependency."""
        table = source.table if isinstance(source, Changes) else source
        return self.recent_rows(
            table, table.key if table.is_polled else (), following
        ).select(*columns)

    def _followed(
        self, table: SourceTable, following: Sequence[ChangeDependency]
    ) -> list[DataFrame]:
        """Return the affected join keys per dependency. Corrections are skipped, as detecting them needs watermarks."""
        dependencies = [dep for dep in following if not isinstance(dep, Corrections)]
        return [
            self.changed(dep) if isinstance(dep, Changes) else dep
            for dep in dependencies
        ]

    def _window(self, table: SourceTable) -> DataFrame:
        return union_all(self.recent_scans(table))

    def _is_recent(self, table: SourceTable) -> Column:
        active_at = F.expr(table.active_at)
        # Include rows with a null timestamp, which every window would otherwise miss.
        return active_at.isNull() | (active_at >= timestamp_ntz_lit(self.since))


def _deduplicate_if_polled(df: DataFrame, table: SourceTable) -> DataFrame:
    return get_latest_polls(df, table) if table.is_polled else df
