"""Audit of the deduplication applied to the insurer's queue feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.values import null_to_zero
from wardhouse.hospital import EHR, has_active_status, scheme_payer_class
from wardhouse.marts.appointments.bookings import (
    VISIT_KEY,
    with_visit_day,
    get_active_bookings,
)
from wardhouse.marts.facilities.units import filter_by_system
from wardhouse.operators.joins import lookup
from wardhouse.operators.nested import explode_entries
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.sources.schemas import ADMISSIONS, APPOINTMENTS, ENCOUNTER_KEY, ORG_UNITS

_REGISTRATION_KEY = ("patient_id", "admitted_at")


def build_queue_candidates(visits: DataFrame, appointments: DataFrame) -> DataFrame:
    """Return one row per visit, same-day booking and same-unit ticket, with nulls for a missing booking or ticket."""
    bookings = get_active_bookings(appointments).select(
        *VISIT_KEY, "appointment_id", "created_at"
    )
    unit_tickets = F.filter(
        "tickets", lambda ticket: ticket["org_id"] == F.col("org_id")
    )
    visits_with_bookings = lookup(
        with_visit_day(visits, "admitted_at"), bookings, VISIT_KEY
    )
    return explode_entries(
        visits_with_bookings, unit_tickets, "ticket", keep_empty=True
    )


def rank_duplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Return candidates that share a patient and admission time, with three independent dense ranks.

    No rows are filtered between ranks, and every window is partitioned by the registration key, so they share a shuffle.
    """
    by_registration = Window.partitionBy(*_REGISTRATION_KEY)
    by_encounter = Window.partitionBy(*_REGISTRATION_KEY, "admission_id")
    ranks = {
        "ticket_rank": F.dense_rank().over(by_encounter.orderBy("ticket.queue_no")),
        "booking_rank": F.dense_rank().over(by_encounter.orderBy("created_at")),
        "admission_rank": F.dense_rank().over(
            by_registration.orderBy(F.desc("admission_id"))
        ),
    }
    duplicates = candidates.withColumn(
        "rivals", F.count("*").over(by_registration)
    ).filter(F.col("rivals") > 1)
    return duplicates.withColumns(ranks).select(
        *ENCOUNTER_KEY,
        null_to_zero("appointment_id").alias("appointment_id"),
        "ticket.queue_id",
        "patient_type",
        *ranks,
        (F.greatest(*ranks) == 1).alias("is_chosen"),
    )


def audit_queue_candidates(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    his_roots: Sequence[int] | None = None,
    insured_plans: Sequence[int] | None = None,
) -> DataFrame:
    """List EHR visits with multiple tickets, bookings or registrations, and flag the selected candidate."""
    source = settings.source(spark, source_dir)
    active_admissions = source.current(ADMISSIONS).filter(
        has_active_status() & F.isnotnull("admitted_at")
    )
    visits = filter_by_system(
        active_admissions, source.current(ORG_UNITS), EHR, his_roots=his_roots
    )
    classified_visits = visits.withColumn(
        "patient_type", scheme_payer_class(insured_plans)
    )
    return rank_duplicate_candidates(
        build_queue_candidates(classified_visits, source.current(APPOINTMENTS))
    )
