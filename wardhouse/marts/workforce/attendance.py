"""Attendance reconciled from the mobile app and time-clock feeds. Both use midnight as a missing-punch sentinel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.text import replace_literal
from wardhouse.functions.times import (
    elapsed_seconds,
    format_duration,
    truncate_to_day,
    month_start,
)
from wardhouse.functions.values import holds, int_flag, null_to_zero
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.workforce.staff import is_active
from wardhouse.operators.joins import lookup
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import ATTENDANCE_PUNCHES, STAFF

ATTENDANCE = Table(
    "fact_attendance",
    """employee_id bigint, work_date date, org_id bigint, start_at timestamp_ntz, stop_at timestamp_ntz,
    clock_start int, clock_stop int, working_hours string, is_attend int""",
    key=("employee_id", "work_date"),
)

APP = "app"
CLOCK = "clock"

# Start punches that differ by more than this are counted as conflicting.
MATCH_TOLERANCE_SECONDS = 15 * 60

_PUNCH_COLUMNS = ("start_at", "stop_at")


def _get_earliest_feed_punches(
    punches: DataFrame, feed: str, employee_col: str
) -> DataFrame:
    by_day = punches.filter(F.col("feed") == feed).groupBy(employee_col, "work_date")
    return by_day.agg(
        *(F.min(column).alias(f"{feed}_{column}") for column in _PUNCH_COLUMNS)
    )


def get_earliest_punches(punches: DataFrame, staff: DataFrame) -> DataFrame:
    """Return each feed's earliest punches per active employee and day, as `<feed>_start_at` and `<feed>_stop_at`.

    The app feed is keyed by `employee_id`, while the clock feed only has a padded `employee_no`. A number
    shared by several employees resolves to the lowest id.
    """
    active_staff = staff.filter(is_active() & (F.col("employee_no") != ""))
    employee_id_lookup = active_staff.groupBy("employee_no").agg(
        F.min("employee_id").alias("employee_id")
    )
    clean_employee_no = replace_literal(F.trim("employee_no"), "\r\n", "")
    by_employee_no = _get_earliest_feed_punches(
        punches.withColumn("employee_no", clean_employee_no), CLOCK, "employee_no"
    )
    clock_punches = lookup(
        by_employee_no, employee_id_lookup, ["employee_no"], required=True
    )
    # Each side has one row per employee and day, so this join has no key skew.
    daily_punches = _get_earliest_feed_punches(punches, APP, "employee_id").join(
        clock_punches, ["employee_id", "work_date"], "full"
    )
    return lookup(
        daily_punches,
        active_staff.select("employee_id", "org_id"),
        ["employee_id"],
        required=True,
    )


def _null_if_midnight(time_col: str) -> Column:
    return F.nullif(time_col, truncate_to_day(time_col))


def reconcile_attendance(punches: DataFrame, staff: DataFrame) -> DataFrame:
    """Return one row per employee and day, using the earlier start and the later stop of the two feeds.

    `clock_start` and `clock_stop` flag which times match the clock feed. A single swipe, which the clock reports
    as both start and stop, counts as a start only. Working hours are zero unless both punches are present.
    """
    daily_punches = get_earliest_punches(punches, staff).withColumns(
        {
            "started": F.least(
                _null_if_midnight("app_start_at"), _null_if_midnight("clock_start_at")
            ),
            "stopped": F.greatest(
                _null_if_midnight("app_stop_at"), _null_if_midnight("clock_stop_at")
            ),
        }
    )
    midnight_sentinel = truncate_to_day("work_date")
    start = F.coalesce("started", midnight_sentinel)
    stop = F.coalesce("stopped", midnight_sentinel)
    start_matches_clock = start == F.col("clock_start_at")
    stop_matches_clock = stop == F.col("clock_stop_at")
    valid_stop = F.when(
        ~holds(start_matches_clock & stop_matches_clock & (start == stop)),
        F.col("stopped"),
    )
    return daily_punches.select(
        "employee_id",
        "work_date",
        null_to_zero("org_id").alias("org_id"),
        start.alias("start_at"),
        F.coalesce(valid_stop, midnight_sentinel).alias("stop_at"),
        int_flag(start_matches_clock).alias("clock_start"),
        int_flag(stop_matches_clock).alias("clock_stop"),
        format_duration(null_to_zero(elapsed_seconds("started", valid_stop))).alias(
            "working_hours"
        ),
        int_flag(F.coalesce("started", valid_stop).isNotNull()).alias("is_attend"),
    )


def compare_feeds(punches: DataFrame, staff: DataFrame) -> DataFrame:
    """Count employee-days per unit and month with app-only, clock-only, agreeing or conflicting start punches."""
    app_start = _null_if_midnight("app_start_at")
    clock_start = _null_if_midnight("clock_start_at")
    diff_seconds = elapsed_seconds(app_start, clock_start) + elapsed_seconds(
        clock_start, app_start
    )
    return (
        get_earliest_punches(punches, staff)
        .groupBy(
            null_to_zero("org_id").alias("org_id"),
            month_start("work_date").alias("month_start"),
        )
        .agg(
            F.count_if(app_start.isNotNull() & clock_start.isNull()).alias("app_only"),
            F.count_if(app_start.isNull() & clock_start.isNotNull()).alias(
                "clock_only"
            ),
            F.count_if(diff_seconds <= MATCH_TOLERANCE_SECONDS).alias("agreeing"),
            F.count_if(diff_seconds > MATCH_TOLERANCE_SECONDS).alias("conflicting"),
        )
    )


@incremental(ATTENDANCE)
def fact_attendance(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the app and time-clock feeds into one attendance row per employee and day."""
    source, warehouse = settings.open(spark, source_dir)
    punches = source.recent(ATTENDANCE_PUNCHES, whole_groups=["work_date"])
    warehouse.merge(ATTENDANCE, reconcile_attendance(punches, source.current(STAFF)))
    return warehouse.rows(ATTENDANCE)


def attendance_feed_agreement(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report agreement between the app and time-clock feeds per unit and month, to help detect faulty clocks."""
    source = settings.source(spark, source_dir)
    return compare_feeds(source.current(ATTENDANCE_PUNCHES), source.current(STAFF))
