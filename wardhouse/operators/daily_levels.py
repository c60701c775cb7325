"""Daily totals over intervals, without exploding each interval into one row per day."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.times import DayRange
from wardhouse.operators.polls import POLLED_AT

FIRST_DAY = "first_day"
END_DAY = "end_day"


def build_calendar(spark: SparkSession, days: DayRange, output_col: str) -> DataFrame:
    """Return one row per day in `days`."""
    offsets_df = spark.range((days.last - days.first).days + 1, numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(days.first), F.col("id").cast("int")).alias(output_col)
    )


def with_effective_dates(polls_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the date range [`first_day`, `end_day`) in which each distinct poll is its key's latest at end of day."""
    next_polled_at = F.lead(POLLED_AT).over(Window.partitionBy(*key).orderBy(POLLED_AT))
    return polls_df.distinct().withColumns(
        {FIRST_DAY: F.to_date(POLLED_AT), END_DAY: F.to_date(next_polled_at)}
    )


def compute_period_totals(
    df: DataFrame, days: DayRange, key: Sequence[str], **amounts: Column
) -> DataFrame:
    """Return consecutive periods per key within `days`, summing `amounts` over the intervals that cover each.

    Intervals and periods are half-open, [`first_day`, `end_day`); a null end means open-ended. Each interval
    emits a positive delta at its start and a negative delta at its end. The deltas are pre-aggregated before
    the shuffle, so even a hot key has at most one row per day.
    """
    range_end = F.lit(days.last + timedelta(days=1))
    start = F.greatest(FIRST_DAY, F.lit(days.first))
    end = F.least(END_DAY, range_end)
    boundaries = F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias("day", "sign")
    deltas_df = (
        df.filter(start < end)
        .select(
            *key, boundaries, *(amount.alias(name) for name, amount in amounts.items())
        )
        .groupBy(*key, F.col("day").alias(FIRST_DAY))
        .agg(
            *(
                F.sum(
                    F.when(F.col("sign") > 0, F.col(name)).otherwise(-F.col(name))
                ).alias(name)
                for name in amounts
            )
        )
    )
    window = Window.partitionBy(*key).orderBy(FIRST_DAY)
    running_totals = {
        name: F.coalesce(F.sum(name).over(window), F.lit(0)) for name in amounts
    }
    return deltas_df.withColumns(
        {END_DAY: F.lead(FIRST_DAY).over(window), **running_totals}
    ).filter(F.isnotnull(END_DAY))


def compute_daily_totals(
    df: DataFrame, days: DayRange, key: Sequence[str], day: str, **amounts: Column
) -> DataFrame:
    """Explode `compute_period_totals` into one row per key and `day`, from each key's first covered day to its last."""
    exploded_days = F.explode(F.sequence(FIRST_DAY, F.date_sub(END_DAY, 1)))
    return compute_period_totals(df, days, key, **amounts).select(
        exploded_days.alias(day), *key, *amounts
    )
