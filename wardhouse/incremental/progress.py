"""Checkpoints that track which source files a job has processed, and up to what watermark.

A file is identified by its path within the extract, its size and its modification time. These are compared only
with the checkpoint, never with the clock, so late-arriving files are picked up regardless of age, replaced files
are reprocessed, and an extract can move to another folder. A checkpoint advances only after the job succeeds.
Loads are idempotent, so a failed job can simply be rerun.
"""

import re
import threading
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.times import timestamp_ntz_lit
from wardhouse.functions.values import holds, is_listed
from wardhouse.incremental.masters import MasterSnapshot
from wardhouse.operators.sets import union_all
from wardhouse.plans.tables import PROGRESS, Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import Corrections, SourceTable
from wardhouse.storage.folders import create_marker, glob_paths

# Per-file watermark: rows before this time have been processed. Null once the file is fully processed.
PROCESSED_UNTIL = "taken_until"

_CHECKPOINT_COLUMNS = f"source string, file string, size bigint, modified bigint, {PROCESSED_UNTIL} timestamp_ntz"
_PATH = "_metadata.file_path"


class Backlog:
    """The rows in an extract's current files that `checkpoint_df` does not cover, or all rows if it is None."""

    def __init__(
        self,
        source: Extracts,
        table: SourceTable,
        checkpoint_df: DataFrame | None,
        until: date | None,
    ) -> None:
        self._table = table
        self._until = until if table.has_arrival_time else None
        self._is_whole = checkpoint_df is None
        files_df = (
            source.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(source.path(table))
        )
        # Only file metadata is read, so a few tasks are enough for any number of files.
        self._files = files_df.coalesce(
            source.spark.sparkContext.defaultParallelism
        ).select(
            F.lit(table.name).alias("source"),
            F.regexp_extract(
                _PATH, rf"/{re.escape(table.name)}\.parquet(/.*|)$", 1
            ).alias("file"),
            F.col("_metadata.file_size").alias("size"),
            F.unix_millis("_metadata.file_modification_time").alias("modified"),
            F.col(_PATH).alias("path"),
        )
        if checkpoint_df is not None:
            has_pending = (
                F.col(PROCESSED_UNTIL) < timestamp_ntz_lit(self._until)
                if self._until
                else F.isnotnull(PROCESSED_UNTIL)
            )
            joined_df = self._files.join(
                checkpoint_df.withColumn("is_known", F.lit(True)),
                checkpoint_df.columns[:-1],
                "left",
            )
            self._files = joined_df.filter(F.isnull("is_known") | has_pending)
        # Create the scan after listing the files, so that no file is checkpointed without being read.
        self._delivered = source.delivered(table)

    def is_empty(self) -> bool:
        """Return True only if it is certain that no rows are pending."""
        return not self._is_whole and not self._waiting.num_rows

    def scans(self) -> list[DataFrame]:
        """Return the unprocessed rows as one or more scans, pruned to the pending files."""
        df, active_at = self._delivered, F.expr(self._table.active_at)
        if self._until:
            df = df.filter(active_at < timestamp_ntz_lit(self._until))
        if self._is_whole:
            return [df]

        def is_unprocessed(watermark: date | None) -> Column:
            return (
                active_at.isNull() | (active_at >= timestamp_ntz_lit(watermark))
                if watermark
                else F.lit(True)
            )

        paths_by_watermark = defaultdict(list)
        for file in self._waiting.to_pylist():
            paths_by_watermark[file[PROCESSED_UNTIL]].append(file["path"])
        scan_dfs = [
            df.filter(is_listed(_PATH, paths) & is_unprocessed(watermark))
            for watermark, paths in paths_by_watermark.items()
        ]
        return scan_dfs or [df.filter(F.lit(False))]

    def marks(self) -> DataFrame:
        """Return the checkpoint entries for this backlog. Only files with rows left to process get a watermark."""
        files_df = (
            self._files
            if self._is_whole
            else self._files.sparkSession.createDataFrame(self._waiting).coalesce(1)
        )
        if not self._until:
            return files_df.withColumn(PROCESSED_UNTIL, F.lit(None))
        remaining_df = self._delivered.filter(
            ~holds(F.expr(self._table.active_at) < timestamp_ntz_lit(self._until))
        )
        if not self._is_whole:
            remaining_df = remaining_df.filter(
                is_listed(_PATH, self._waiting["path"].to_pylist())
            )
        watermarks_df = remaining_df.select(
            F.col(_PATH).alias("path"),
            timestamp_ntz_lit(self._until).alias(PROCESSED_UNTIL),
        ).distinct()
        return files_df.drop(PROCESSED_UNTIL).join(watermarks_df, "path", "left")

    @cached_property
    def _waiting(self) -> pa.Table:
        # Collects one row per pending file, which Spark has to list anyway to plan the scan.
        return self._files.toArrow()


@dataclass(frozen=True)
class Progress:
    """A consumer's checkpoint for one run, which processes rows before `until` and starts over if `afresh` is set."""

    warehouse: Warehouse
    consumer: str
    until: date | None = None
    afresh: bool = False
    _backlogs: dict[SourceTable, Backlog] = field(
        default_factory=dict, init=False, repr=False
    )
    _masters: dict[tuple, MasterSnapshot] = field(
        default_factory=dict, init=False, repr=False
    )
    _lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    @classmethod
    def of_table(cls, warehouse: Warehouse, target: Table, until: date | None) -> Self:
        """Return the checkpoint of a table's only writer, which does a full load if the table does not exist."""
        return cls(
            warehouse,
            f"{target.layer}.{target.name}",
            until,
            afresh=not warehouse.has(target),
        )

    @cached_property
    def table(self) -> Table:
        """The checkpoint table, with one row per file."""
        return Table(
            self.consumer,
            _CHECKPOINT_COLUMNS,
            key=("source", "file"),
            layer=PROGRESS,
            stamped=False,
        )

    @cached_property
    def last_run_day(self) -> date | None:
        """The date of the last successful run that processed any data, or None if there was none."""
        return max(
            (
                load.run_time.date()
                for load in self.warehouse.stored(self.table).loads()
            ),
            default=None,
        )

    def backlog(self, source: Extracts, table: SourceTable) -> Backlog:
        """Return an extract's backlog, which is fixed on first access for the rest of the run."""
        with self._lock:
            if table not in self._backlogs:
                checkpoint_df = (
                    self.warehouse.rows(self.table)
                    if self.last_run_day and not self.afresh
                    else None
                )
                self._backlogs[table] = Backlog(
                    source, table, checkpoint_df, self.until
                )
            return self._backlogs[table]

    def master(self, source: Extracts, dependency: Corrections) -> MasterSnapshot:
        """Return a master data dependency's snapshot, which is fixed on first access for the rest of the run."""
        with self._lock:
            if (
                cache_key := (dependency.table, dependency.columns)
            ) not in self._masters:
                source_df = source.delivered(dependency.table)
                self._masters[cache_key] = MasterSnapshot(
                    self.warehouse, self.consumer, dependency, source_df
                )
            return self._masters[cache_key]

    def commit(self) -> None:
        """Commit the master data snapshots, then checkpoint all of this run's backlogs in a single write."""
        for snapshot in self._masters.values():
            snapshot.commit()
        checkpoint_dfs = [
            backlog.marks()
            for backlog in self._backlogs.values()
            if not backlog.is_empty()
        ]
        if checkpoint_dfs and self.afresh:
            self.warehouse.publish(self.table, union_all(checkpoint_dfs))
        elif checkpoint_dfs:
            self.warehouse.stored(self.table).upsert(
                union_all(checkpoint_dfs), self.warehouse.run_time
            )


def run_number(warehouse: Warehouse, job_name: str) -> int:
    """Return the job's 1-based run number. A rerun with the same run time keeps its number."""
    runs_dir = f"{warehouse.folder}/{PROGRESS}/{job_name}.runs"
    run_time = f"{warehouse.run_time:%Y%m%dT%H%M%S.%f}"
    run_times = [
        path.rpartition("-")[2]
        for path in glob_paths(warehouse.spark, f"{runs_dir}/[0-9]*")
    ]
    if run_time not in run_times:
        run_times.append(run_time)
        create_marker(warehouse.spark, f"{runs_dir}/{len(run_times):08d}-{run_time}")
    return run_times.index(run_time) + 1
