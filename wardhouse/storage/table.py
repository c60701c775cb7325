"""A table stored as one Parquet folder per load.

    <table>/load=00000001-full-20240301T020000-<random>/
    <table>/load=00000002-upsert-20240302T020000-<random>/

A load writes only new or changed rows, and becomes visible when its commit marker is created after
the last row. As a result, the cost of a nightly load scales with the changes rather than the table
size, a failed load has no effect, and a DataFrame is a snapshot of the loads it was created from.
Concurrent writers are not supported.

A large load is range-partitioned into files by key, and each load records its key ranges. A lookup
turns them into a filter on file names, so Spark prunes files before opening any of them.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from itertools import dropwhile, takewhile
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardhouse.functions.values import is_listed
from wardhouse.operators.conform import conform_to_schema, create_empty_df
from wardhouse.operators.joins import join_records
from wardhouse.operators.ranking import get_first_per_key
from wardhouse.operators.sets import union_all
from wardhouse.storage.folders import (
    UniqueFolder,
    create_marker,
    glob_paths,
    read_marker,
    write_parquet,
)
from wardhouse.storage.key_ranges import (
    FILE_NAME_COLUMN,
    KeyOrder,
    KeyRange,
    compute_file_count,
)

FULL = "full"
APPEND = "append"
UPSERT = "upsert"

# Reads must consider every load, so compaction runs once this many follow the first. It starts at the oldest load
# whose successors total at least this fraction of its rows. This keeps loads few and rewrites proportional to change.
LOADS_BEFORE_COMPACTION = 30
COMPACTION_THRESHOLD_RATIO = 0.25

# Minimum file size when splitting a load: opening a file costs about as much as reading this many rows.
MIN_ROWS_PER_FILE_SETTING = "spark.wardhouse.leastFileRows"
MIN_ROWS_PER_FILE = 50_000

# Range-partitioned input is repartitioned if it produced more than this multiple of the target file count.
_MAX_EXCESS_FILES = 8

# Number of hash buckets used to detect key skew.
_NUM_KEY_BUCKETS = 1024

_LOAD_COLUMN = "load"
_SUMMARY = "_SUMMARY"
_COMMIT_MARKER = "_COMMITTED_ROWS_"
_MERGED_FROM = "_FROM_"
_CARRIED_MARKER = "_CARRIED_TO_"
_TIME_FORMAT = "%Y%m%dT%H%M%S"


@dataclass(frozen=True)
class Load:
    """A committed load. If `merged_from` is set, it supersedes all earlier loads from that load number onward."""

    number: int
    kind: str
    run_time: datetime
    rows: int
    folder: str
    merged_from: int | None

    @classmethod
    def of_marker(cls, marker_path: str) -> Self:
        """Parse a load from the path of its commit marker."""
        folder, _, suffix = marker_path.rpartition(f"/{_COMMIT_MARKER}")
        row_count, _, first_merged = suffix.partition(_MERGED_FROM)
        number, kind, run_time, _ = folder.rpartition("=")[2].split("-")
        merged_from = 1 if kind == FULL else int(first_merged) if first_merged else None
        return cls(
            int(number),
            kind,
            datetime.strptime(run_time, _TIME_FORMAT),
            int(row_count),
            folder,
            merged_from,
        )


def _select_loads_to_merge(loads: list[Load]) -> list[Load]:
    for index, load in enumerate(
        loads[:-1] if len(loads) > LOADS_BEFORE_COMPACTION else ()
    ):
        if (
            sum(later_load.rows for later_load in loads[index + 1 :])
            >= COMPACTION_THRESHOLD_RATIO * load.rows
        ):
            return loads[index:]
    return []


@dataclass(frozen=True)
class StoredTable:
    """A table backed by the loads under one path. The loads are listed on first use and cached.

    Files are sorted by the `clustered_by` columns, whose values must never change for a key. Each load also
    records its maximum value of the `counter` column. Input already range-partitioned in that order (`in_ranges`)
    is written once; any other large load is written as is and then repartitioned.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    null_in_key: bool = False
    clustered_by: Sequence[str] = ()
    counter: str | None = None
    least_file_rows: int | None = None

    def loads(self) -> list[Load]:
        """Return the active loads: those not superseded by a later load."""
        active_loads = []
        for load in self._history:
            while (
                active_loads
                and load.merged_from
                and active_loads[-1].number >= load.merged_from
            ):
                active_loads.pop()
            active_loads.append(load)
        return active_loads

    def superseded_folders(self) -> list[str]:
        """Return the folders of superseded loads, which a retention policy can delete."""
        active_loads = set(self.loads())
        return [load.folder for load in self._history if load not in active_loads]

    def uncarried_loads(self, consumer: str) -> list[Load]:
        """Return the loads after the last one marked as processed by a consumer."""
        marker_paths = glob_paths(
            self.spark, f"{self.path}/{_LOAD_COLUMN}=*/{_CARRIED_MARKER}{consumer}"
        )
        last_processed_folder = max(
            (marker_path.rpartition("/")[0] for marker_path in marker_paths), default=""
        )
        return [load for load in self._history if load.folder > last_processed_folder]

    def note_carried(self, load: Load, consumer: str) -> None:
        """Mark a load and all earlier loads as processed by a consumer."""
        create_marker(self.spark, f"{load.folder}/{_CARRIED_MARKER}{consumer}")

    def read(self, written_since: datetime | None = None) -> DataFrame:
        """Read the table. If `written_since` is set, only loads at or after that run time are scanned."""
        loads = self.loads()
        if written_since is not None:
            loads = list(
                dropwhile(
                    lambda load: load.run_time < written_since.replace(microsecond=0),
                    loads,
                )
            )
        return self._newest(loads, {})

    def written_rows(self) -> int:
        """Return the total row count of the active loads, including overwritten rows."""
        return sum(load.rows for load in self.loads())

    def is_large(self) -> bool:
        """Return whether the table is large enough for file pruning to be cheaper than a full scan."""
        return bool(self.loads()) and self._file_count(self.written_rows()) > 1

    def matching(self, lookup_df: DataFrame, null_safe: bool) -> DataFrame:
        """Return the rows that match a row of `lookup_df` on all its columns. `lookup_df` is evaluated twice.

        If those columns include the first clustering column, only files that may contain matches are opened.
        If Spark knows that `lookup_df` is small, it filters out the other rows without a shuffle.
        """

        def filter_matches(df: DataFrame) -> DataFrame:
            return join_records(
                df, lookup_df, lookup_df.columns, "left_semi", null_safe=null_safe
            )

        # Either all versions of a key match or none do, so the filter can run before deduplicating across loads.
        if set(lookup_df.columns) <= set(self.key):
            return self._newest(*self._opened_for(lookup_df), filter_matches)
        return filter_matches(self.near(lookup_df))

    def near(self, lookup_df: DataFrame) -> DataFrame:
        """Return the `matching` rows plus other rows from the same files. The extra rows may be stale."""
        return self._newest(*self._opened_for(lookup_df))

    def range_count(self, df: DataFrame) -> int:
        """Return the number of key ranges, one per output file, for input that may contain duplicate keys.

        Returns 1 if the input is small, the table is not clustered by key, or a hot key would overfill its range.
        """
        if not self.clustered_by or tuple(self.key[: len(self.clustered_by)]) != tuple(
            self.clustered_by
        ):
            return 1
        bucket_counts_df = df.groupBy(
            F.pmod(F.xxhash64(*self.key), F.lit(_NUM_KEY_BUCKETS))
        ).count()
        bucket_sizes = [size for _, size in bucket_counts_df.collect()]
        num_files = self._file_count(total := sum(bucket_sizes))
        return (
            num_files
            if max(bucket_sizes, default=0) - total / _NUM_KEY_BUCKETS
            <= total / num_files
            else 1
        )

    def highest(self, counter: str) -> int:
        """Return a counter's high-water mark, or 0 if none. Only loads whose summary lacks it are scanned."""
        stat_name = f"highest_{counter}"
        summaries = {load: self._summary(load) for load in self.loads()}
        max_values = [summary.get(stat_name) for summary in summaries.values()]
        if loads_without_stat := [
            load for load, summary in summaries.items() if stat_name not in summary
        ]:
            max_values.append(
                self.scan(loads_without_stat).agg(F.max(counter)).first()[0]
            )
        return max(filter(None, max_values), default=0)

    def scan(self, loads: Sequence[Load]) -> DataFrame:
        """Read all rows written by the given loads, including rows that have since been overwritten."""
        schema = StructType(
            [*self.schema.fields, StructField(_LOAD_COLUMN, StringType())]
        )
        if not loads:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*(load.folder for load in loads))
        )

    def replace(
        self, df: DataFrame, run_time: datetime, *, expected_rows: int = 0
    ) -> int:
        """Overwrite the table and return the row count. An `expected_rows` estimate allows partitioning up front."""
        if self.clustered_by and (num_files := self._file_count(expected_rows)) > 1:
            return self._write(
                self._order.arrange(df, num_files, self.key),
                FULL,
                run_time,
                in_ranges=True,
            )
        return self._write(df, FULL, run_time)

    def append(
        self, df: DataFrame, run_time: datetime, *, in_ranges: bool = False
    ) -> int:
        """Append rows without checking existing ones, and return the number written."""
        return self._write(df, APPEND, run_time, in_ranges=in_ranges)

    def upsert(
        self, df: DataFrame, run_time: datetime, *, in_ranges: bool = False
    ) -> int:
        """Upsert rows by key and return the number written. `df` must have one row per key."""
        return self._write(df, UPSERT, run_time, in_ranges=in_ranges)

    @cached_property
    def _history(self) -> list[Load]:
        marker_paths = glob_paths(
            self.spark, f"{self.path}/{_LOAD_COLUMN}=*/{_COMMIT_MARKER}*"
        )
        return [Load.of_marker(marker_path) for marker_path in marker_paths]

    @cached_property
    def _order(self) -> KeyOrder:
        return KeyOrder(tuple(self.schema[name] for name in self.clustered_by))

    def _file_count(self, row_count: int) -> int:
        min_rows = (
            self.spark.conf.get(MIN_ROWS_PER_FILE_SETTING, None)
            or self.least_file_rows
            or MIN_ROWS_PER_FILE
        )
        return compute_file_count(row_count, int(min_rows))

    def _summary(self, load: Load) -> dict[str, Any]:
        return json.loads(read_marker(self.spark, f"{load.folder}/{_SUMMARY}") or "{}")

    def _opened_for(
        self, lookup_df: DataFrame
    ) -> tuple[list[Load], dict[Load, list[str]]]:
        """Return the loads that may contain matches, and the files to read for loads that can be pruned."""
        order = self._order.within(lookup_df.columns)
        files_by_load = (
            self._reached(order, lookup_df) if order.fields and self.is_large() else {}
        )
        return [
            load for load in self.loads() if files_by_load.get(load, True)
        ], files_by_load

    def _reached(self, order: KeyOrder, lookup_df: DataFrame) -> dict[Load, list[str]]:
        """Return the files that may contain matches, for each load that does not need a full scan."""
        ranges = [
            (load, KeyRange(*entry))
            for load in self.loads()
            if (summary := self._summary(load)).get("clustered_by")
            == list(self.clustered_by)
            for entry in summary["ranges"]
        ]
        files_by_load = {load: [] for load, _ in ranges}
        for (load, key_range), hit in zip(
            ranges, order.reached([r for _, r in ranges], lookup_df) if ranges else ()
        ):
            if hit:
                files_by_load[load].append(key_range.file)
        return {
            load: file_names
            for load, file_names in files_by_load.items()
            if None not in file_names
        }

    def _newest(
        self,
        loads: list[Load],
        files: Mapping[Load, list[str]],
        filter_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest row per key that passes `filter_keys`. Loads in `files` are pruned to the listed files."""

        def scan_pruned(subset: list[Load]) -> DataFrame:
            unpruned = [load for load in subset if load not in files]
            pruned = [load for load in subset if load in files]
            if not pruned:
                return self.scan(unpruned)
            df = self.scan(pruned).filter(
                is_listed(
                    FILE_NAME_COLUMN, (name for load in pruned for name in files[load])
                )
            )
            return union_all([df, self.scan(unpruned)]) if unpruned else df

        base_loads = loads[:1] + list(
            takewhile(lambda load: load.kind != UPSERT, loads[1:])
        )
        deltas = loads[len(base_loads) :]
        df = filter_keys(scan_pruned(base_loads))
        if deltas:
            updates = filter_keys(delta_df := scan_pruned(deltas))
            unchanged = join_records(
                df,
                delta_df.select(*self.key),
                self.key,
                "left_anti",
                null_safe=self.null_in_key,
            )
            df = unchanged.unionByName(
                get_first_per_key(updates, self.key, [F.desc(_LOAD_COLUMN)])
                if deltas[1:]
                else updates
            )
        return df.select(*self.schema.names)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        run_time: datetime,
        merged_from: int | None = None,
        in_ranges: bool = False,
    ) -> int:
        load_number = 1 + max((load.number for load in self._history), default=0)
        folder_prefix = (
            f"{_LOAD_COLUMN}={load_number:08d}-{kind}-{run_time:{_TIME_FORMAT}}"
        )
        folders = [UniqueFolder(self.spark, self.path, folder_prefix)]
        try:
            row_count, summary = self._write_observed(df, folders[0].path)
            if not row_count and kind != FULL:
                return 0
            num_files = self._file_count(row_count)
            reader = self.spark.read.schema(self.schema)
            ranges = (
                self._order.ranges(reader.parquet(folders[0].path))
                if in_ranges and row_count
                else []
            )
            if num_files / 2 <= len(ranges) <= num_files * _MAX_EXCESS_FILES:
                summary["ranges"] = ranges
            elif ranges or (self.clustered_by and num_files > 1):
                # Range partitioning needs the row count and a sample, so read back the initial write.
                folders.append(UniqueFolder(self.spark, self.path, folder_prefix))
                write_parquet(
                    self._order.arrange(
                        reader.parquet(folders[0].path), num_files, self.key
                    ),
                    folders[1].path,
                )
                summary["ranges"] = self._order.ranges(reader.parquet(folders[1].path))
            if summary:
                create_marker(
                    self.spark, f"{folders[-1].path}/{_SUMMARY}", json.dumps(summary)
                )
            merge_suffix = f"{_MERGED_FROM}{merged_from}" if merged_from else ""
            create_marker(
                self.spark,
                marker_path := f"{folders.pop().path}/{_COMMIT_MARKER}{row_count}{merge_suffix}",
            )
        finally:
            for folder in folders:
                folder.discard()
        self._history.append(Load.of_marker(marker_path))
        if not merged_from and (to_merge := _select_loads_to_merge(self.loads())):
            kind = (
                FULL
                if to_merge == self.loads()
                else UPSERT if any(load.kind == UPSERT for load in to_merge) else APPEND
            )
            self._write(self._newest(to_merge, {}), kind, run_time, to_merge[0].number)
        return row_count

    def _write_observed(self, df: DataFrame, folder: str) -> tuple[int, dict[str, Any]]:
        """Write without range partitioning, and return the row count and the statistics observed during the write."""
        df = conform_to_schema(df, self.schema)
        if self.partition_by:
            # Rebalance to write few files per partition while still spreading large partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        metrics = [F.expr("count(*) AS rows")]
        observation = Observation()
        if self.counter:
            metrics.append(F.expr(f"max({self.counter}) AS highest_{self.counter}"))
        if self.clustered_by:
            sort_key = self._order.position()
            metrics.append(
                F.to_json(F.array(F.min(sort_key), F.max(sort_key))).alias("ends")
            )
        write_parquet(df.observe(observation, *metrics), folder, self.partition_by)
        summary = observation.get
        row_count = summary.pop("rows")
        bounds_json = summary.pop("ends", None)
        if row_count and bounds_json:
            load_range = KeyRange(
                None, *(list(bound.values()) for bound in json.loads(bounds_json))
            )
            summary |= {"clustered_by": self.clustered_by, "ranges": [load_range]}
        return row_count, summary
