"""Daily counts of visits and patients. Distinct counts are exact."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import DayRange
from wardhouse.functions.values import null_to_dash
from wardhouse.hospital import insurer_payer_class, has_active_status
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.facilities.units import filter_by_unit_kind
from wardhouse.marts.indicators.feeds import DailyFeed, FeedPair
from wardhouse.marts.stays.entries import (
    in_census_location,
    explode_stay_entries,
    is_actual_placement,
)
from wardhouse.operators.nested import days_within, explode_entries
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import ADMISSIONS, ORG_UNITS

# Lookback window, in days, within which each payer class's counts are recomputed.
PAYER_LOOKBACK_DAYS = {"BPJS": 3, "Non BPJS": 5}
INPATIENT_LOOKBACK_DAYS = 15

OUTPATIENT_VISITS = DailyFeed("outpatient_visits", "admitted_at", horizon_days=5)
OUTPATIENT_FEEDS = FeedPair(
    replace(OUTPATIENT_VISITS, name="clinic_visits", split_by="clinic_name"),
    OUTPATIENT_VISITS,
)
PATIENTS_BY_PAYER = DailyFeed(
    "patients_by_payer",
    "admitted_at",
    PAYER_LOOKBACK_DAYS,
    split_by="payer_class",
    distinct="patient_id",
)
EMERGENCY_PATIENTS = DailyFeed(
    "emergency_patients", "admitted_at", horizon_days=5, distinct="patient_id"
)
INPATIENTS_BY_CLASS = DailyFeed(
    "inpatients_by_class",
    "day",
    INPATIENT_LOOKBACK_DAYS,
    split_by="ward_class",
    distinct="patient_id",
)


def _read_active_admissions(
    source: Extracts, predicate: Column | None = None
) -> DataFrame:
    return source.current_where(ADMISSIONS, predicate).filter(has_active_status())


def explode_ward_days(
    admissions: DataFrame, units: DataFrame, days: DayRange
) -> DataFrame:
    """Explode each inpatient placement in a census location into one row per overlapping `day`, with `ward_class`."""
    placements = explode_stay_entries(
        admissions.filter(F.col("admission_type") == "inpatient"), units
    )
    stay_days = days_within(F.to_date("stay.start_at"), F.to_date("stay.stop_at"), days)
    census_placements = placements.filter(
        is_actual_placement() & in_census_location()
    ).withColumn("ward_class", null_to_dash("ward_class"))
    return explode_entries(census_placements, stay_days, "day")


@incremental()
def kpi_outpatient_visits(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish daily counts of outpatient visits, in total and per clinic."""
    source, warehouse = settings.open(spark, source_dir)
    admissions = _read_active_admissions(
        source, OUTPATIENT_FEEDS.needed_events(warehouse)
    )
    clinic_admissions = filter_by_unit_kind(
        admissions, source.current(ORG_UNITS), "clinic"
    )
    visits = clinic_admissions.filter(
        F.col("admission_type") == "outpatient"
    ).withColumn("clinic_name", null_to_dash("org_name"))
    return OUTPATIENT_FEEDS.refresh(warehouse, visits)


@incremental()
def kpi_patients_by_payer(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish daily counts of distinct patients with and without national insurance."""
    source, warehouse = settings.open(spark, source_dir)
    visits = _read_active_admissions(source, PATIENTS_BY_PAYER.needed_events(warehouse))
    return PATIENTS_BY_PAYER.refresh(
        warehouse, visits.withColumn("payer_class", insurer_payer_class())
    )


@incremental()
def kpi_emergency_patients(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish daily counts of emergency patients; a patient with multiple visits on the same day counts once."""
    source, warehouse = settings.open(spark, source_dir)
    visits = _read_active_admissions(
        source, EMERGENCY_PATIENTS.needed_events(warehouse)
    )
    return EMERGENCY_PATIENTS.refresh(
        warehouse, filter_by_unit_kind(visits, source.current(ORG_UNITS), "emergency")
    )


@incremental()
def kpi_inpatients_by_class(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: DayRange | None = None,
) -> DataFrame:
    """Publish daily counts of inpatients per ward class; a patient who changes class counts in both that day.

    `days` defaults to the full reporting range on the initial load and to the lookback window afterwards.
    """
    source, warehouse = settings.open(spark, source_dir)
    if days is None:
        lookback_range = DayRange.looking_back(
            settings.run_day, INPATIENT_LOOKBACK_DAYS + warehouse.missed_nights, 1
        )
        full_range = settings.unwindowed().report_days(settings.yesterday)
        days = (
            lookback_range if warehouse.has(INPATIENTS_BY_CLASS.table) else full_range
        )
    ward_days = explode_ward_days(
        _read_active_admissions(source), source.current(ORG_UNITS), days
    )
    return INPATIENTS_BY_CLASS.refresh(warehouse, ward_days, days)
