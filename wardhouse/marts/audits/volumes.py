"""Source volume metrics, used to detect broken feeds from drops in row counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import timestamp_ntz_lit
from wardhouse.functions.values import fill_null
from wardhouse.hospital import order_system
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.facilities.units import with_unit_system
from wardhouse.marts.patients.screening import exclude_test_patients
from wardhouse.marts.stays.entries import explode_stay_entries
from wardhouse.operators.polls import POLLED_AT, compute_poll_metrics
from wardhouse.operators.sets import union_all
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import AUDIT, Table
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import (
    ADMISSIONS,
    ORG_UNITS,
    PATIENT_RECORDS,
    POLLED_TABLES,
    SERVICE_ORDERS,
    SourceTable,
)

STAY_VOLUME = Table(
    "stay_volume",
    "start_date date, source_system int, census string, row_total bigint",
    key=("start_date", "source_system", "census"),
    null_in_key=True,
    layer=AUDIT,
)
ORDER_VOLUME = Table(
    "order_volume",
    "created_date date, source_system int, extract_date date, row_total bigint",
    layer=AUDIT,
)
LOAD_METRICS = Table(
    "load_metrics",
    """table_name string, polled_at timestamp_ntz, source_rows bigint, repeated_rows bigint, inserted bigint,
    modified bigint, unchanged bigint""",
    key=("table_name", POLLED_AT),
    layer=AUDIT,
)

# Sentinel location ID for stay entries without a location.
NO_LOCATION = "0"


def compute_stay_volume(admissions: DataFrame, units: DataFrame) -> DataFrame:
    """Count stay entries that have a location by start date, source system of the entry's unit, and census flag."""
    stays_with_location = explode_stay_entries(admissions, units).filter(
        F.col("stay.location_id") != NO_LOCATION
    )
    return (
        with_unit_system(
            stays_with_location.withColumn("org_id", F.col("stay.org_id")), units
        )
        .groupBy(
            F.to_date("stay.start_at").alias("start_date"),
            "source_system",
            fill_null("census", "null").alias("census"),
        )
        .agg(F.count("*").alias("row_total"))
    )


def compute_order_volume(orders: DataFrame) -> DataFrame:
    """Count orders by creation date and source system."""
    grouped = orders.groupBy(
        F.to_date("created_at").alias("created_date"),
        order_system().alias("source_system"),
    )
    return grouped.agg(F.count("*").alias("row_total"))


def compute_load_metrics(source: Extracts, table: SourceTable) -> DataFrame:
    """Run `compute_poll_metrics` on a table's recent polls, comparing their rows with earlier polls of any age."""
    source = source.in_whole_days(table)
    metrics = compute_poll_metrics(
        source.recent_rows(table, whole_groups=table.key), table.key
    )
    recent_metrics = (
        metrics.filter(F.col(POLLED_AT) >= timestamp_ntz_lit(source.since))
        if source.since
        else metrics
    )
    return recent_metrics.withColumn("table_name", F.lit(table.name))


@incremental()
def audit_stay_volume(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Log daily stay entry counts by source system and census flag, excluding test patients."""
    source, warehouse = settings.open(spark, source_dir)
    admissions = exclude_test_patients(
        source.current(ADMISSIONS), source.current(PATIENT_RECORDS)
    )
    warehouse.merge(
        STAY_VOLUME, compute_stay_volume(admissions, source.current(ORG_UNITS))
    )
    return warehouse.rows(STAY_VOLUME)


@incremental()
def audit_order_volume(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Log daily order counts by source system once per run date, and return the run date's rows."""
    source, warehouse = settings.open(spark, source_dir)
    run_date = F.lit(settings.run_day)
    counts = compute_order_volume(source.current(SERVICE_ORDERS)).withColumn(
        "extract_date", run_date
    )
    warehouse.append(ORDER_VOLUME, counts, once_per=["extract_date"])
    return warehouse.rows(ORDER_VOLUME).filter(F.col("extract_date") == run_date)


@incremental(LOAD_METRICS)
def audit_load_metrics(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    tables: Sequence[SourceTable] = POLLED_TABLES,
) -> DataFrame:
    """Log the inserted, modified, unchanged and duplicate row counts for each poll."""
    source, warehouse = settings.open(spark, source_dir)
    warehouse.merge(
        LOAD_METRICS, union_all(compute_load_metrics(source, table) for table in tables)
    )
    return warehouse.rows(LOAD_METRICS)
