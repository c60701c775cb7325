"""Shared aggregation and refresh logic for daily indicator feeds."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.times import DayRange
from wardhouse.functions.values import case_when
from wardhouse.operators.joins import lookup
from wardhouse.operators.sets import union_all
from wardhouse.plans.tables import FEEDS, IS_SENT, Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.storage.folders import spooled

DAY = "txn_date"
TOTAL = "total"


@dataclass(frozen=True)
class DailyFeed:
    """An outbound feed of counts grouped by `event_time` date and, optionally, by the `split_by` category.

    Counts events, or the unique values of the `distinct` column if set. The initial load covers all
    dates. Incremental loads recompute only a lookback window of `horizon_days`, which may vary by
    category, measured from the run date or the first missed nightly run. Only new or changed counts are
    marked unsent. A count with no remaining events is reset to 0, unless `keeps_vanished` is set.
    """

    name: str
    event_time: str
    horizon_days: int | Mapping[str, int]
    split_by: str | None = None
    distinct: str | None = None
    keeps_vanished: bool = False

    @cached_property
    def table(self) -> Table:
        """The feed's target table."""
        category_columns = [self.split_by] if self.split_by else []
        schema_ddl = ", ".join(
            [
                f"{DAY} date",
                *(f"{name} string" for name in category_columns),
                f"{TOTAL} bigint",
            ]
        )
        return Table(
            self.name,
            schema_ddl,
            key=(DAY, *category_columns),
            layer=FEEDS,
            outbound=True,
        )

    def needed_events(self, warehouse: Warehouse) -> Column | None:
        """Return a filter covering every event this run must count, or None if a full load is required."""
        if not warehouse.has(self.table):
            return None
        max_lookback = (
            self.horizon_days
            if isinstance(self.horizon_days, int)
            else max(self.horizon_days.values())
        )
        return _is_in_last_days(warehouse, max_lookback, self.event_time)

    def count(self, events: DataFrame) -> DataFrame:
        """Aggregate events into daily counts, ignoring those with a null event time."""
        total = F.count_distinct(self.distinct) if self.distinct else F.count("*")
        dated_events = events.filter(F.isnotnull(self.event_time)).withColumn(
            DAY, F.to_date(self.event_time)
        )
        return dated_events.groupBy(*self.table.key).agg(total.alias(TOTAL))

    def revise(
        self, warehouse: Warehouse, counts: DataFrame, days: DayRange | None = None
    ) -> DataFrame:
        """Upsert the counts for `days` (default: the lookback window) and return the feed with its sent flags."""
        if warehouse.has(self.table):
            if not self.keeps_vanished:
                zero_counts = warehouse.rows(self.table).withColumn(TOTAL, F.lit(0))
                counts = (
                    union_all([counts, zero_counts])
                    .groupBy(*self.table.key)
                    .agg(F.max(TOTAL).alias(TOTAL))
                )
            counts = counts.filter(
                days.covers(DAY) if days else self._in_horizon(warehouse)
            )
        warehouse.publish(self.table, counts)
        return warehouse.rows(self.table, IS_SENT)

    def refresh(
        self, warehouse: Warehouse, events: DataFrame, days: DayRange | None = None
    ) -> DataFrame:
        """Count the events and upsert the results into the feed with `revise`."""
        return self.revise(warehouse, self.count(events), days)

    def _in_horizon(self, warehouse: Warehouse) -> Column:
        if isinstance(self.horizon_days, int):
            return _is_in_last_days(warehouse, self.horizon_days, DAY)
        lookbacks = self.horizon_days.items()
        return case_when(
            (F.col(self.split_by) == category, _is_in_last_days(warehouse, days, DAY))
            for category, days in lookbacks
        )


def _is_in_last_days(warehouse: Warehouse, days: int, time_column: str) -> Column:
    return warehouse.last_days(days).covers(time_column)


@dataclass(frozen=True)
class FeedPair:
    """A per-category feed and its daily rollup feed, both derived from the same aggregation."""

    split: DailyFeed
    overall: DailyFeed

    def needed_events(self, warehouse: Warehouse) -> Column | None:
        """Return the event filter for both feeds; see `DailyFeed.needed_events`."""
        return (
            self.overall.needed_events(warehouse)
            if warehouse.has(self.split.table)
            else None
        )

    def refresh(self, warehouse: Warehouse, events: DataFrame) -> DataFrame:
        """Refresh both feeds and return the per-category feed with a `day_total` column."""
        with spooled(self.split.count(events)) as counts:
            by_category = self.split.revise(warehouse, counts)
            by_day = self.overall.revise(
                warehouse, counts.groupBy(DAY).agg(F.sum(TOTAL).alias(TOTAL))
            )
        joined = lookup(
            by_category, by_day.select(DAY, F.col(TOTAL).alias("day_total")), [DAY]
        )
        return joined.select(*self.split.table.key, TOTAL, "day_total", IS_SENT)
