"""Job configuration other than the source location."""

from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from typing import Self

from pyspark.sql import SparkSession

from wardhouse.functions.times import DayRange, start_of
from wardhouse.incremental.extracts import IncrementalExtracts, FullExtracts
from wardhouse.incremental.progress import Progress
from wardhouse.plans.tables import Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.extracts import Extracts
from wardhouse.storage.folders import create_temp_folder


@dataclass(frozen=True)
class Settings:
    """Settings for a single run. Jobs never read the wall clock, so every run is reproducible.

    Attributes:
        warehouse_dir: Directory where tables persist between runs. If unset, a job loads its own empty
            warehouse under `spark.checkpoint.dir`, which suits trial runs and is removed with the application.
        run_time: The audit timestamp for rows the run writes, and the reference time for all date windows.
        since: Like `only_new`, but also reprocesses records active on or after this date.
        first_report_day: The start date of daily reports.
        only_new: Compute only the results added or changed by rows the job has not yet consumed. Without this
            or `since`, and on an initial load, a job processes all records.
        until: Defer polls and events at or after this time, and undated ones, to a later run.
        progress: The running job's checkpoint, set by `incremental`.
    """

    warehouse_dir: str | None = None
    run_time: datetime = datetime(2024, 4, 1, 2)
    since: date | None = None
    first_report_day: date = date(2024, 1, 1)
    only_new: bool = False
    until: date | None = None
    progress: Progress | None = field(default=None, compare=False, repr=False)

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is not None:
            raise ValueError(
                "the run time must be local time without a zone, like the times in the extracts"
            )

    @property
    def is_windowed(self) -> bool:
        """Whether the run is incremental and processes only a subset of records."""
        return self.only_new or self.since is not None

    @property
    def resumed_from(self) -> date | None:
        """The date of the previous run that this incremental run resumes from, if any."""
        return (
            self.progress.last_run_day if self.progress and self.is_windowed else None
        )

    @property
    def run_day(self) -> date:
        """The calendar day of the run."""
        return self.run_time.date()

    @property
    def cutover(self) -> date:
        """The first day of the previous month, which separates finalized history from recent polls."""
        return DayRange.month_before(self.run_day).first

    @property
    def recent_from(self) -> date:
        """The start of the lookback window for reports on new data: `since` if set, otherwise the cutover."""
        return self.since or self.cutover

    @property
    def yesterday(self) -> date:
        """The last full day before the run."""
        return self.run_day - timedelta(days=1)

    def report_days(self, end_date: date) -> DayRange:
        """Return a daily report's date range up to `end_date`. Incremental runs skip finalized days."""
        start_date = min(
            filter(None, (self.since, self.resumed_from)), default=date.min
        )
        return DayRange(min(max(start_date, self.first_report_day), end_date), end_date)

    def unwindowed(self) -> Self:
        """Return a copy of these settings that processes all records."""
        return replace(self, since=None, only_new=False)

    def source(self, spark: SparkSession, source_dir: str) -> Extracts:
        """Return the extracts in `source_dir`, configured with this run's window."""
        if self.progress is None:
            return Extracts(spark, str(source_dir), self.since, self.until)
        extracts_cls = IncrementalExtracts if self.is_windowed else FullExtracts
        return extracts_cls(
            spark, str(source_dir), self.since, self.until, progress=self.progress
        )

    def warehouse(self, spark: SparkSession) -> Warehouse:
        """Return the target warehouse for this run."""
        folder = self.warehouse_dir or create_temp_folder(spark, "warehouse")
        missed_nights = max(
            (self.yesterday - (self.resumed_from or self.yesterday)).days, 0
        )
        return Warehouse(spark, str(folder), self.run_time, missed_nights)

    def open(self, spark: SparkSession, source_dir: str) -> tuple[Extracts, Warehouse]:
        """Return the source extracts and the target warehouse."""
        return self.source(spark, source_dir), self.warehouse(spark)

    def instalments(
        self, source: Extracts, warehouse: Warehouse, table: Table
    ) -> list[tuple[Extracts, Warehouse]]:
        """Return the (source, warehouse) batches that bring a poll-based table up to date, oldest first.

        An empty table is first backfilled with finalized history as of the cutover, then loaded with later polls.
        The long backfill is thus committed separately, and this run's audit timestamps mark only recent changes.
        """
        if warehouse.has(table):
            return [(source, warehouse)]
        history = source.starting(None).before(self.cutover)
        return [
            (history, warehouse.at(start_of(self.cutover))),
            (source.starting(self.cutover), warehouse),
        ]


DEFAULT_SETTINGS = Settings()
