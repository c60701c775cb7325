"""Daily reconciliation of source unit records with the unit dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import DayRange
from wardhouse.functions.values import int_flag
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.audits.completeness import OVERALL_BUCKET, append_mismatch_alerts
from wardhouse.marts.facilities.unit_history import get_unit_polls, read_unit_versions
from wardhouse.operators.daily_levels import (
    END_DAY,
    FIRST_DAY,
    build_calendar,
    compute_daily_totals,
    compute_period_totals,
    with_effective_dates,
)
from wardhouse.operators.polls import SCD_END, SCD_START
from wardhouse.operators.sets import union_all
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import AUDIT, Table
from wardhouse.sources.schemas import UNIT_RECORDS

UNIT_COUNTS = Table(
    "unit_counts",
    """extract_date date, source_total bigint, warehouse_total bigint, missing_units bigint, surplus_units bigint,
    mismatch boolean""",
    key=("extract_date",),
    layer=AUDIT,
)

# ID of the dimension's unknown member, which is excluded from the counts.
PLACEHOLDER_UNIT = 99999


def compare_daily_unit_counts(
    unit_records: DataFrame, unit_versions: DataFrame, days: DayRange
) -> DataFrame:
    """Compare each day's active source units with the dimension rows active at the end of the previous day."""
    source_df = with_effective_dates(
        get_unit_polls(unit_records), UNIT_RECORDS.key
    ).filter("is_live")
    warehouse_df = unit_versions.filter(F.col("org_id") != PLACEHOLDER_UNIT).select(
        "org_id",
        F.date_add(SCD_START, 1).alias(FIRST_DAY),
        F.date_add(SCD_END, 1).alias(END_DAY),
    )
    combined = union_all(
        [
            source_df.withColumn("source", F.lit(1)),
            warehouse_df.withColumn("warehouse", F.lit(1)),
        ]
    )
    source_count = F.col("source")
    warehouse_count = F.col("warehouse")
    counts = compute_daily_totals(
        compute_period_totals(
            combined,
            days,
            UNIT_RECORDS.key,
            source=source_count,
            warehouse=warehouse_count,
        ),
        days,
        key=[],
        day="extract_date",
        source_total=source_count,
        warehouse_total=warehouse_count,
        missing_units=int_flag(source_count > warehouse_count),
        surplus_units=int_flag(warehouse_count > source_count),
    )
    daily_counts = (
        build_calendar(unit_records.sparkSession, days, "extract_date")
        .join(counts, "extract_date", "left")
        .fillna(0)
    )
    return daily_counts.withColumn(
        "mismatch", F.col("source_total") != F.col("warehouse_total")
    )


@incremental(UNIT_COUNTS)
def audit_unit_counts(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: DayRange | None = None,
) -> DataFrame:
    """Reconcile daily source unit counts with the stored dimension, and raise an alert per mismatch.

    `days` defaults to the reporting window up to the run date. Returns the full audit log.
    """
    source, warehouse = settings.open(spark, source_dir)
    days = days or settings.report_days(settings.run_day)
    warehouse.merge(
        UNIT_COUNTS,
        compare_daily_unit_counts(
            source.rows(UNIT_RECORDS), read_unit_versions(warehouse), days
        ),
    )
    audit_log = warehouse.rows(UNIT_COUNTS)
    append_mismatch_alerts(
        warehouse, UNIT_COUNTS, audit_log.withColumn("bucket", F.lit(OVERALL_BUCKET))
    )
    return audit_log
