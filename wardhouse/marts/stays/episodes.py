"""Inpatient episodes, which merge admissions so that transfers between wards or systems are not readmissions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.values import holds, null_to_zero
from wardhouse.hospital import has_site_code
from wardhouse.marts.billing.transactions import is_revenue
from wardhouse.marts.patients.screening import exclude_test_patients
from wardhouse.operators.intervals import merge_intervals
from wardhouse.operators.joins import join_records
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.sources.schemas import (
    ADMISSIONS,
    BILLING_TRANSACTIONS,
    ENCOUNTER_KEY,
    PATIENT_RECORDS,
)

READMISSION_DAYS = 30


def build_episodes(
    admissions: DataFrame,
    transactions: DataFrame,
    readmission_days: int = READMISSION_DAYS,
) -> DataFrame:
    """Merge each patient's overlapping or adjacent valid inpatient admissions into one row per episode.

    An open admission is merged with all later ones. Admissions with a discharge before the admission time
    are excluded. Lengths of stay and gaps are measured in calendar days.
    """
    is_valid = (F.col("status") == "normal") & ~holds(
        F.col("discharged_at") < F.col("admitted_at")
    )
    inpatient = admissions.filter(
        (F.col("admission_type") == "inpatient") & F.isnotnull("admitted_at") & is_valid
    )
    bills = (
        transactions.filter(is_revenue())
        .groupBy(*ENCOUNTER_KEY)
        .agg(F.sum("amount").alias("billed_amount"))
    )
    stays = join_records(inpatient, bills, ENCOUNTER_KEY, "left").select(
        "patient_id",
        F.col("admitted_at").alias("started_at"),
        F.col("discharged_at").alias("ended_at"),
        F.lit(1).alias("admission_count"),
        "billed_amount",
    )
    episodes = merge_intervals(
        stays,
        ["patient_id"],
        "started_at",
        "ended_at",
        ["admission_count", "billed_amount"],
    )
    gap_days = F.datediff(
        "started_at",
        F.lag("ended_at").over(Window.partitionBy("patient_id").orderBy("started_at")),
    )
    return episodes.select(
        "patient_id",
        "started_at",
        "ended_at",
        "admission_count",
        F.datediff("ended_at", "started_at").alias("stay_days"),
        null_to_zero("billed_amount").cast("decimal(30,2)").alias("billed_amount"),
        gap_days.alias("days_since_previous"),
        holds(gap_days <= readmission_days).alias("is_readmission"),
    )


def inpatient_episodes(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    readmission_days: int = READMISSION_DAYS,
    shared_patients: Sequence[int] | None = None,
) -> DataFrame:
    """Report inpatient episodes across both systems, with length of stay, billed amount and readmission flag.

    Excludes test patients and `shared_patients` (ids used for multiple people; defaults to the site's list).
    """
    source = settings.source(spark, source_dir)
    admissions = source.current(ADMISSIONS).filter(
        ~has_site_code("patient_id", "sharedPatients", shared_patients)
    )
    episodes = build_episodes(
        admissions, source.current(BILLING_TRANSACTIONS), readmission_days
    )
    return exclude_test_patients(episodes, source.current(PATIENT_RECORDS))
