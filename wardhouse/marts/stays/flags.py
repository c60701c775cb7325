"""Inpatient stay flags derived from each encounter's placements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import elapsed_seconds, format_duration
from wardhouse.functions.values import code_label, null_to_zero, yes_no_flag
from wardhouse.hospital import EHR, has_active_status
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.facilities.units import filter_by_system, with_unit_system
from wardhouse.marts.patients.screening import TEST_LIST_CHANGES, screen_patients
from wardhouse.marts.stays.entries import (
    in_census_location,
    is_ward_stay,
    explode_stay_entries,
    is_actual_placement,
)
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import (
    ADMISSIONS,
    ENCOUNTER_KEY,
    ORG_UNITS,
    PATIENT_RECORDS,
)

STAYS = Table(
    "fact_stay",
    """patient_id bigint, admission_id bigint, source_system int, medical_no string, admitted_at timestamp_ntz,
    stay_ind string, admission_stay_ind string""",
    key=ENCOUNTER_KEY,
)
STAYS_BY_DURATION = Table(
    "fact_stay_by_duration",
    "patient_id bigint, admission_id bigint, stay_seconds bigint, stay_hours string, stay_ind string",
    key=ENCOUNTER_KEY,
)

# Minimum duration for emergency observation to count as a stay.
LONG_OBSERVATION_SECONDS = 8 * 3600

# Unit corrections that can change an encounter's source system or which of its placements qualify.
_UNIT_CORRECTIONS = (
    ORG_UNITS.corrections("parent_id"),
    ORG_UNITS.corrections("locations", named_in="stays.org_id"),
)


def flag_stays(admissions: DataFrame, units: DataFrame) -> DataFrame:
    """Flag each encounter in a known unit by placements (`stay_ind`) and admission type (`admission_stay_ind`)."""
    # In HIS, reserved placements and those in the observation unit count too.
    is_his_stay = in_census_location() & (F.col("stay.status") != "nullified")
    stay_condition = F.when(F.col("source_system") == EHR, is_ward_stay()).otherwise(
        is_his_stay
    )
    return (
        explode_stay_entries(
            with_unit_system(admissions, units), units, keep_empty=True
        )
        .groupBy(
            *ENCOUNTER_KEY,
            "source_system",
            "medical_no",
            "admitted_at",
            "admission_type"
        )
        .agg(yes_no_flag(F.bool_or(stay_condition)).alias("stay_ind"))
        .withColumn(
            "admission_stay_ind",
            code_label("admission_type", {"inpatient": "y", "outpatient": "n"}),
        )
    )


def compute_stay_durations(admissions: DataFrame, units: DataFrame) -> DataFrame:
    """Compute the time spent in census locations per active EHR encounter. Open placements contribute zero."""
    seconds = F.when(
        is_actual_placement() & in_census_location(),
        elapsed_seconds("stay.start_at", "stay.stop_at"),
    )
    durations = (
        explode_stay_entries(
            filter_by_system(admissions.filter(has_active_status()), units, EHR),
            units,
            keep_empty=True,
        )
        .groupBy(*ENCOUNTER_KEY)
        .agg(
            null_to_zero(F.sum(seconds)).alias("stay_seconds"),
            F.bool_or(is_ward_stay()).alias("was_on_ward"),
        )
    )
    is_stay = F.col("was_on_ward") | (F.col("stay_seconds") >= LONG_OBSERVATION_SECONDS)
    return durations.withColumns(
        {
            "stay_hours": format_duration("stay_seconds"),
            "stay_ind": yes_no_flag(is_stay),
        }
    )


@incremental(STAYS)
def fact_stay(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag encounters from both systems in which the patient occupied an inpatient location.

    The admission type alone is unreliable, so both the placement-based and admission-based flags are stored.
    """
    source, warehouse = settings.open(spark, source_dir)
    admissions = source.recent(
        ADMISSIONS, following=[TEST_LIST_CHANGES, *_UNIT_CORRECTIONS]
    )
    stays = flag_stays(admissions, source.current(ORG_UNITS))
    warehouse.stage_and_publish(
        STAYS, screen_patients(stays, source.current(PATIENT_RECORDS, near=admissions))
    )
    return warehouse.rows(STAYS)


@incremental(STAYS_BY_DURATION)
def fact_stay_by_duration(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag EHR encounters as stays, including emergency observation of eight hours or more."""
    source, warehouse = settings.open(spark, source_dir)
    admissions = source.recent(ADMISSIONS, following=_UNIT_CORRECTIONS)
    warehouse.merge(
        STAYS_BY_DURATION, compute_stay_durations(admissions, source.current(ORG_UNITS))
    )
    return warehouse.rows(STAYS_BY_DURATION)
