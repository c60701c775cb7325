"""Daily ward occupancy metrics: occupied time, peak occupancy and usable beds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.times import DayRange, elapsed_seconds, timestamp_ntz_lit
from wardhouse.functions.values import null_to_zero
from wardhouse.hospital import has_active_status
from wardhouse.marts.facilities.units import get_unit_locations
from wardhouse.marts.stays.entries import (
    in_census_location,
    explode_stay_entries,
    is_actual_placement,
)
from wardhouse.operators.daily_levels import compute_daily_totals, with_effective_dates
from wardhouse.operators.joins import having_key, join_records
from wardhouse.operators.polls import POLLED_AT
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.sources.schemas import ADMISSIONS, ENCOUNTER_KEY, ORG_UNITS

DAY_SECONDS = 86_400

_UNIT_DAY_KEY = ("org_id", "report_date")


def _duration_seconds(days: DayRange) -> int:
    return ((days.last - days.first).days + 1) * DAY_SECONDS


def build_occupancy_intervals(
    admissions: DataFrame, units: DataFrame, days: DayRange
) -> DataFrame:
    """Build the intervals each encounter spent in a unit's census locations.

    `start` and `stop` are offsets in seconds from the start of `days`. Each interval is clipped to start no
    earlier than the end of the encounter's previous intervals in the unit, so overlaps are not double-counted.
    """

    def to_offset(time_col: str) -> Column:
        return F.least(
            elapsed_seconds(timestamp_ntz_lit(days.first), time_col),
            F.lit(_duration_seconds(days)),
        )

    is_eligible = (
        is_actual_placement() & in_census_location() & F.isnotnull("stay.start_at")
    )
    placements = (
        explode_stay_entries(admissions.filter(has_active_status()), units)
        .filter(is_eligible)
        .select(
            *ENCOUNTER_KEY,
            "stay.org_id",
            to_offset("stay.start_at").alias("start"),
            to_offset("stay.stop_at").alias("stop"),
        )
    )
    preceding_window = (
        Window.partitionBy(*ENCOUNTER_KEY, "org_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return placements.withColumn(
        "start", F.greatest("start", F.max("stop").over(preceding_window))
    ).filter("start < stop")


def compute_daily_occupancy(
    intervals: DataFrame, wards: DataFrame, days: DayRange
) -> DataFrame:
    """Compute `occupied_seconds` and `peak_encounters` per ward and day with a sweep line over arrivals and departures.

    The running total is partitioned by ward and day and starts from the occupancy carried over at midnight.
    Each partition has at most one event per second.
    """
    deltas = intervals.select(
        "org_id",
        F.stack(F.lit(2), "start", F.lit(1), "stop", F.lit(-1)).alias(
            "second", "change"
        ),
    )
    day_boundaries = F.explode(
        F.sequence(F.lit(0), F.lit(_duration_seconds(days) - 1), F.lit(DAY_SECONDS))
    )
    day_index = F.floor(F.col("second") / DAY_SECONDS)
    events = (
        deltas.union(wards.select("org_id", day_boundaries, F.lit(0)))
        .filter(F.col("second") < _duration_seconds(days))
        .groupBy("org_id", "second")
        .agg(F.sum("change").alias("change"))
        .withColumn("report_date", F.date_add(F.lit(days.first), day_index.cast("int")))
    )
    daily_deltas = events.groupBy(*_UNIT_DAY_KEY).agg(F.sum("change").alias("net"))
    opening_occupancy = F.sum("net").over(
        Window.partitionBy("org_id").orderBy("report_date")
    ) - F.col("net")
    day_window = Window.partitionBy(*_UNIT_DAY_KEY).orderBy("second")
    segment_end = F.coalesce(
        F.lead("second").over(day_window), (day_index + 1) * DAY_SECONDS
    )
    return (
        join_records(
            events,
            daily_deltas.withColumn("carried", opening_occupancy),
            _UNIT_DAY_KEY,
            "inner",
        )
        .withColumns(
            {
                "load": F.col("carried") + F.sum("change").over(day_window),
                "lasts": segment_end - F.col("second"),
            }
        )
        .groupBy(*_UNIT_DAY_KEY)
        .agg(
            F.sum(F.col("load") * F.col("lasts")).alias("occupied_seconds"),
            F.max("load").alias("peak_encounters"),
        )
    )


def count_usable_beds(
    units: DataFrame, census_locations: DataFrame, days: DayRange
) -> DataFrame:
    """Count the beds per unit and day last polled as in good condition and in one of the unit's `census_locations`."""
    bed_polls = units.select("org_id", F.inline("beds")).select(
        "org_id",
        POLLED_AT,
        "condition_cd",
        *(F.trim(name).alias(name) for name in ("bed_id", "location_id")),
    )
    good_beds = with_effective_dates(bed_polls, ["org_id", "bed_id"]).filter(
        F.col("condition_cd") == "good"
    )
    usable_beds = having_key(good_beds, census_locations, ["org_id", "location_id"])
    return compute_daily_totals(
        usable_beds, days, ["org_id"], "report_date", bed_count=F.lit(1)
    )


def ward_occupancy_daily(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: DayRange | None = None,
) -> DataFrame:
    """Report daily occupied time, peak occupancy and bed occupancy rate for each unit with census locations.

    `days` defaults to the run's report days. The rate is not capped, and is null if there are no usable beds.
    """
    source = settings.source(spark, source_dir)
    days = days or settings.report_days(settings.yesterday)
    units = source.current(ORG_UNITS)
    census_locations = get_unit_locations(units).filter(in_census_location())
    occupancy = compute_daily_occupancy(
        build_occupancy_intervals(source.current(ADMISSIONS), units, days),
        census_locations.select("org_id").distinct(),
        days,
    )
    rate = F.try_divide("occupied_seconds", DAY_SECONDS * F.col("bed_count"))
    with_bed_counts = join_records(
        occupancy,
        count_usable_beds(units, census_locations, days),
        _UNIT_DAY_KEY,
        "left",
    )
    return with_bed_counts.withColumns(
        {"bed_count": null_to_zero("bed_count"), "occupancy_rate": rate}
    )
