"""Appointments for today and tomorrow, with patient identifiers and contact details."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.text import extract_phone
from wardhouse.functions.times import DayRange
from wardhouse.functions.values import holds, null_if, null_to_dash, null_to_zero
from wardhouse.hospital import EHR, is_insured, has_active_status
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.facilities.units import with_unit_system
from wardhouse.operators.joins import lookup
from wardhouse.operators.ranking import get_first_per_key
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import (
    ADMISSIONS,
    APPOINTMENTS,
    ORG_UNITS,
    PATIENT_RECORDS,
)

UPCOMING = Table(
    "fact_upcoming_appointments",
    """appointment_id bigint, source_system int, appointment_at timestamp_ntz, patient_id bigint,
    national_id string, card_no string, phone string""",
    key=("appointment_id",),
)

INSURANCE_CARD_LENGTH = 13


def get_valid_cards(admissions: DataFrame) -> DataFrame:
    """Return each patient's highest valid-length card number from insured admissions as `known_card_no`."""
    card_no = F.rtrim("card_no")
    return (
        admissions.filter(is_insured() & (F.length(card_no) == INSURANCE_CARD_LENGTH))
        .groupBy("patient_id")
        .agg(F.max(card_no).alias("known_card_no"))
    )


def get_due_appointments(appointments: DataFrame, run_date: date) -> DataFrame:
    """Return active appointments on `run_date` or the next day that have a medical record number."""
    is_due = DayRange.looking_back(run_date, 0, -1).covers("appointment_at")
    return appointments.filter(
        is_due & has_active_status() & (F.col("medical_no") != "")
    )


def build_upcoming_appointments(
    appointments: DataFrame,
    units: DataFrame,
    patients: DataFrame,
    admissions: DataFrame,
) -> DataFrame:
    """Enrich appointments with patient details, excluding test patients and uninsured EHR appointments.

    EHR bookings often lack the national ID and card number, so these are filled from the patient's record
    and earlier admissions. A duplicate medical record number resolves to the lowest patient ID.
    """
    is_ehr = F.col("source_system") == EHR
    upcoming = with_unit_system(appointments, units)
    patient_lookup = get_first_per_key(patients, ["medical_no"], ["patient_id"]).select(
        "medical_no",
        "patient_id",
        "is_test",
        "telecom",
        F.col("national_id").alias("known_national_id"),
    )
    eligible = lookup(
        upcoming.filter(~is_ehr | is_insured()), patient_lookup, ["medical_no"]
    ).filter(~holds("is_test"))
    return lookup(eligible, get_valid_cards(admissions), ["patient_id"]).withColumns(
        {
            "patient_id": null_to_zero("patient_id"),
            "national_id": null_to_dash(
                F.coalesce("national_id", F.when(is_ehr, F.col("known_national_id")))
            ),
            "card_no": null_to_dash(
                F.coalesce(
                    null_if("card_no", ""), F.when(is_ehr, F.col("known_card_no"))
                )
            ),
            "phone": null_to_dash(extract_phone("telecom")),
        }
    )


@incremental()
def fact_upcoming_appointments(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert active appointments for the run date and the next day, with national ID, card and phone numbers."""
    source, warehouse = settings.open(spark, source_dir)
    upcoming = get_due_appointments(source.current(APPOINTMENTS), settings.run_day)
    patients = source.current(PATIENT_RECORDS, near=upcoming, by=["medical_no"])
    admissions = source.current(ADMISSIONS, near=patients, by=["patient_id"])
    warehouse.merge(
        UPCOMING,
        build_upcoming_appointments(
            upcoming, source.current(ORG_UNITS), patients, admissions
        ),
    )
    return warehouse.rows(UPCOMING)
