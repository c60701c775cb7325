"""Daily counts of services provided."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.values import case_when, holds, null_to_dash
from wardhouse.hospital import is_active_order
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.facilities.units import filter_by_unit_kind
from wardhouse.marts.fees.services import WARD_VISIT, categorize_by_name
from wardhouse.marts.indicators.feeds import DailyFeed, FeedPair
from wardhouse.marts.pharmacy.lines import is_final
from wardhouse.operators.joins import having_key, lookup
from wardhouse.operators.nested import inline_fields
from wardhouse.operators.polls import UPDATE_STAMP
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import IS_SENT
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import (
    CATALOG_OBJECTS,
    ENCOUNTER_KEY,
    ORG_UNITS,
    PRESCRIPTIONS,
    SERVICE_ORDERS,
)

LAB_LOOKBACK_DAYS = 10

LAB_SERVICES = DailyFeed("lab_services", "ordered_at", LAB_LOOKBACK_DAYS)
LAB_FEEDS = FeedPair(
    replace(LAB_SERVICES, name="lab_services_by_name", split_by="service_name"),
    LAB_SERVICES,
)
RADIOLOGY_SERVICES = DailyFeed("radiology_services", "ordered_at", horizon_days=10)
PROCEDURE_SERVICES = DailyFeed(
    "procedure_services",
    "ordered_at",
    horizon_days={"surgery": 5, "forensic": 15},
    split_by="service_kind",
)
PHARMACY_SERVICES = DailyFeed("pharmacy_services", "dispensed_at", horizon_days=5)
WARD_VISITS_BY_TIME = DailyFeed(
    "ward_visits_by_time", "ordered_at", horizon_days=10, split_by="time_band"
)
FIRST_WARD_VISITS = DailyFeed("first_ward_visits", "first_at", horizon_days=15)


def read_unit_orders(
    source: Extracts, predicate: Column | None, *unit_kinds: str
) -> DataFrame:
    """Read active orders performed by units of the given kinds, optionally filtered by `predicate`."""
    orders = source.current_where(SERVICE_ORDERS, predicate).filter(is_active_order())
    return filter_by_unit_kind(orders, source.current(ORG_UNITS), *unit_kinds)


def read_ward_visits(source: Extracts, predicate: Column | None = None) -> DataFrame:
    """Read active orders for doctors' ward visits, optionally filtered by `predicate`."""
    services = categorize_by_name(source.current(CATALOG_OBJECTS)).filter(
        F.col("named_category") == WARD_VISIT
    )
    return having_key(
        source.current_where(SERVICE_ORDERS, predicate).filter(is_active_order()),
        services,
        ["obj_id"],
    )


@incremental()
def kpi_lab_services(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish daily counts of laboratory services, in total and per service name."""
    source, warehouse = settings.open(spark, source_dir)
    orders = read_unit_orders(source, LAB_FEEDS.needed_events(warehouse), "lab")
    service_names = source.current(CATALOG_OBJECTS).select("obj_id", "obj_name")
    enriched = lookup(orders, service_names, ["obj_id"]).withColumn(
        "service_name", null_to_dash("obj_name")
    )
    return LAB_FEEDS.refresh(warehouse, enriched)


@incremental()
def indicator_outbox_refresh(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    horizon_days: int = LAB_LOOKBACK_DAYS,
) -> DataFrame:
    """Refresh the daily laboratory feed over a lookback window, marking only new or corrected days as unsent.

    A day with no remaining orders keeps its previously sent count. Returns the feed with each day's
    sent flag and last update timestamp.
    """
    source, warehouse = settings.open(spark, source_dir)
    feed = replace(LAB_SERVICES, horizon_days=horizon_days, keeps_vanished=True)
    feed.refresh(
        warehouse, read_unit_orders(source, feed.needed_events(warehouse), "lab")
    )
    return warehouse.rows(feed.table, IS_SENT, UPDATE_STAMP)


@incremental()
def kpi_radiology_services(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish daily counts of radiology services."""
    source, warehouse = settings.open(spark, source_dir)
    orders = read_unit_orders(
        source, RADIOLOGY_SERVICES.needed_events(warehouse), "radiology"
    )
    return RADIOLOGY_SERVICES.refresh(warehouse, orders)


@incremental()
def kpi_procedure_services(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish daily counts of surgical procedures and of forensic services."""
    source, warehouse = settings.open(spark, source_dir)
    orders = read_unit_orders(
        source, PROCEDURE_SERVICES.needed_events(warehouse), "surgery", "forensic"
    )
    return PROCEDURE_SERVICES.refresh(
        warehouse, orders.withColumnRenamed("kind", "service_kind")
    )


@incremental()
def kpi_pharmacy_services(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish daily counts of dispenses on final prescriptions, excluding returns."""
    source, warehouse = settings.open(spark, source_dir)
    prescriptions = source.current(PRESCRIPTIONS).filter(is_final())
    dispenses = prescriptions.select(
        inline_fields("dispenses", "dispensed_at", "status", "return_ind")
    )
    services = dispenses.filter(
        (F.col("status") == "normal") & ~holds(F.col("return_ind") == "1")
    )
    return PHARMACY_SERVICES.refresh(warehouse, services)


@incremental()
def kpi_ward_rounds_by_time(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish daily counts of doctors' ward visits by time band: before 10:00, 10:00 to 11:59, and 12:00 onwards."""
    source, warehouse = settings.open(spark, source_dir)
    hour = F.hour("ordered_at")
    time_band = case_when(
        [(hour < 10, "before_10"), (hour < 12, "10_to_12")], default="after_12"
    )
    visits = read_ward_visits(source, WARD_VISITS_BY_TIME.needed_events(warehouse))
    return WARD_VISITS_BY_TIME.refresh(
        warehouse, visits.withColumn("time_band", time_band)
    )


@incremental()
def kpi_first_ward_rounds(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish daily counts of encounters that had their first ward visit by a doctor.

    Visits before the lookback window are also read, as they are needed to identify each encounter's first visit.
    """
    source, warehouse = settings.open(spark, source_dir)
    by_encounter = (
        read_ward_visits(source).dropna(subset=ENCOUNTER_KEY).groupBy(*ENCOUNTER_KEY)
    )
    return FIRST_WARD_VISITS.refresh(
        warehouse, by_encounter.agg(F.min("ordered_at").alias("first_at"))
    )
