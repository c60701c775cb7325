"""Clinic queue ticket fact table and waiting time report."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.times import elapsed_seconds
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.patients.history import (
    get_patient_version_dependencies,
    read_patient_versions,
    update_patient_dimension,
)
from wardhouse.marts.patients.screening import screen_patients, exclude_test_patients
from wardhouse.operators.joins import lookup
from wardhouse.operators.nested import inline_fields
from wardhouse.operators.polls import SCD_ACTIVE
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import (
    ADMISSIONS,
    ENCOUNTER_KEY,
    ORG_UNITS,
    PATIENT_RECORDS,
)

CLINIC_QUEUE = Table(
    "fact_clinic_queue",
    """patient_id bigint, admission_id bigint, queue_id bigint, patient_sk bigint, medical_no string, org_id bigint,
    org_name string, parent_id bigint, queue_no int, status string, queued_at timestamp_ntz,
    called_at timestamp_ntz, nurse_start_at timestamp_ntz, nurse_stop_at timestamp_ntz,
    analyst_start_at timestamp_ntz, analyst_stop_at timestamp_ntz""",
    key=(*ENCOUNTER_KEY, "queue_id"),
)


def build_clinic_tickets(
    admissions: DataFrame, active_patients: DataFrame, units: DataFrame
) -> DataFrame:
    """Return one row per ticket, joined to its unit and to the patient's active dimension version."""
    tickets = admissions.select(*ENCOUNTER_KEY, F.inline("tickets"))
    tickets_with_unit = lookup(
        tickets, units.select("org_id", "org_name", "parent_id"), ["org_id"]
    )
    return screen_patients(
        tickets_with_unit, active_patients, "patient_sk", "medical_no", numbered=True
    )


def summarize_waiting_times(tickets: DataFrame) -> DataFrame:
    """Return the called ticket count and the median, p90 and maximum wait in whole minutes, per day and unit.

    Percentiles are exact and use the nearest-rank method. They are computed from a per-minute histogram,
    so the cost after the first aggregation does not depend on a unit's ticket volume.
    """
    group_cols = ("queue_date", "org_id")
    wait_minutes = F.floor(elapsed_seconds("queued_at", "called_at") / 60)
    histogram = (
        tickets.dropna(subset=["queued_at", "called_at"])
        .groupBy(
            F.to_date("queued_at").alias("queue_date"),
            "org_id",
            wait_minutes.alias("minutes"),
        )
        .agg(F.count("*").alias("tickets"))
    )
    window = Window.partitionBy(*group_cols)
    ranked = histogram.withColumns(
        {
            "rank": F.sum("tickets").over(window.orderBy("minutes")),
            "called": F.sum("tickets").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("rank") * 100 >= F.col("called") * percent, F.col("minutes"))
        )

    return ranked.groupBy(*group_cols, "called").agg(
        percentile(50).alias("median_minutes"),
        percentile(90).alias("p90_minutes"),
        F.max("minutes").alias("longest_minutes"),
    )


@incremental(CLINIC_QUEUE)
def fact_clinic_queue(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the fact table with the call, nurse and analyst timestamps of each queue ticket.

    The patient dimension is updated first because it assigns the surrogate keys.
    """
    source, warehouse = settings.open(spark, source_dir)
    update_patient_dimension(source, warehouse)
    unit_changes = ORG_UNITS.corrections(
        "org_name", "parent_id", named_in="tickets.org_id"
    )
    admissions = source.recent(
        ADMISSIONS,
        following=[*get_patient_version_dependencies(source, warehouse), unit_changes],
    )
    active_patients = read_patient_versions(source, warehouse, admissions).filter(
        F.col(SCD_ACTIVE) == 1
    )
    tickets = build_clinic_tickets(
        admissions, active_patients, source.current(ORG_UNITS)
    )
    warehouse.stage_and_publish(CLINIC_QUEUE, tickets)
    return warehouse.rows(CLINIC_QUEUE)


def clinic_waiting_times(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how long patients waited to be called, per day and clinic, excluding test patients."""
    source = settings.source(spark, source_dir)
    visits = exclude_test_patients(
        source.current(ADMISSIONS), source.current(PATIENT_RECORDS)
    )
    return summarize_waiting_times(
        visits.select(inline_fields("tickets", "org_id", "queued_at", "called_at"))
    )
