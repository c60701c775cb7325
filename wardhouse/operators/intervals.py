"""Merging overlapping time intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.values import holds

_DAY = "_day"
_ISLAND = "_island"


def merge_intervals(
    df: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals that overlap directly or transitively. Endpoints are inclusive.

    Each merged row has the earliest `start`, the latest `end` and the totals of `sum_cols`. A null end means
    open-ended and counts as later than any other. Starts must be non-null and no later than their ends.

    To handle skew, intervals with the same start are merged before the shuffle, followed by those that start
    on the same day. This spreads a hot key across many tasks; only the remaining intervals go to a single task.
    """
    totals = [F.sum(name).alias(name) for name in sum_cols]
    latest_end = F.when(F.count(end) == F.count("*"), F.max(end)).alias(end)

    def merge_overlaps(
        intervals_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(start)

        def over_preceding(aggregate: Column) -> Column:
            return aggregate.over(window.rowsBetween(Window.unboundedPreceding, -1))

        has_overlap = holds(
            over_preceding(F.bool_or(F.isnull(end)))
            | (over_preceding(F.max(end)) >= F.col(start))
        )
        flagged_df = intervals_df.withColumn(_ISLAND, (~has_overlap).cast("int"))
        numbered_df = flagged_df.withColumn(_ISLAND, F.sum(_ISLAND).over(window))
        return numbered_df.groupBy(*partition_cols, _ISLAND).agg(
            F.min(start).alias(start), latest_end, *totals
        )

    by_start_df = df.groupBy(*key, start).agg(latest_end, *totals)
    by_day_df = merge_overlaps(
        by_start_df.withColumn(_DAY, F.to_date(start)), [*key, _DAY]
    )
    return merge_overlaps(by_day_df, key).drop(_ISLAND)
