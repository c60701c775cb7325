"""Reports on source data quality issues that the loads must tolerate."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.values import DASH, blank_to_null, null_to_zero
from wardhouse.marts.patients.demographics import CLEANSING_RULES
from wardhouse.operators.joins import flag_key_exists, lookup
from wardhouse.operators.polls import POLLED_AT
from wardhouse.operators.sets import union_all
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.sources.schemas import (
    ADMISSIONS,
    APPOINTMENTS,
    BILLING_TRANSACTIONS,
    CATALOG_OBJECTS,
    ENCOUNTER_KEY,
    LAB_REQUESTS,
    ORG_UNITS,
    PATIENT_RECORDS,
    PRESCRIPTIONS,
    SERVICE_ORDERS,
    SourceTable,
)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key relationship from a child table to its parent."""

    child: SourceTable
    parent: SourceTable
    on: tuple[str, ...]


# Sentinel values the source systems use for a null foreign key. Values are trimmed before comparison.
NULL_SENTINELS = {"admission_id": "0", "medical_no": "", "obj_id": ""}

FOREIGN_KEYS = (
    ForeignKey(ADMISSIONS, PATIENT_RECORDS, ("patient_id",)),
    ForeignKey(ADMISSIONS, ORG_UNITS, ("org_id",)),
    ForeignKey(APPOINTMENTS, PATIENT_RECORDS, ("medical_no",)),
    ForeignKey(SERVICE_ORDERS, ADMISSIONS, ENCOUNTER_KEY),
    ForeignKey(SERVICE_ORDERS, CATALOG_OBJECTS, ("obj_id",)),
    ForeignKey(PRESCRIPTIONS, ADMISSIONS, ENCOUNTER_KEY),
    ForeignKey(LAB_REQUESTS, ADMISSIONS, ENCOUNTER_KEY),
    ForeignKey(BILLING_TRANSACTIONS, ADMISSIONS, ENCOUNTER_KEY),
)

# Creation timestamp column of each polled table.
CREATED_AT_COLUMNS = {
    ADMISSIONS: "admitted_at",
    SERVICE_ORDERS: "created_at",
    LAB_REQUESTS: "created_at",
}


def check_referential_integrity(
    child_df: DataFrame, parent_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return one row counting child records with a foreign key, orphaned records and distinct missing parent keys."""
    for name in NULL_SENTINELS.keys() & join_keys:
        child_df = child_df.filter(F.trim(name) != NULL_SENTINELS[name])
    key_counts = (
        child_df.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("records"))
    )
    is_orphaned = ~F.col("is_found")
    return flag_key_exists(key_counts, parent_df, join_keys, "is_found").agg(
        null_to_zero(F.sum("records")).alias("linked_records"),
        null_to_zero(F.sum(F.when(is_orphaned, F.col("records")))).alias(
            "broken_records"
        ),
        F.count_if(is_orphaned).alias("missing_parents"),
    )


def measure_ingestion_lag(
    polls: DataFrame, key: Sequence[str], created_at_col: str
) -> DataFrame:
    """Count `records` by the number of days between their creation and their first poll."""
    record_lags = polls.groupBy(*key).agg(
        F.min_by(F.datediff(POLLED_AT, created_at_col), POLLED_AT).alias("days_late")
    )
    return (
        record_lags.filter(F.isnotnull("days_late"))
        .groupBy("days_late")
        .agg(F.count("*").alias("records"))
    )


def profile_field_quality(patients: DataFrame) -> DataFrame:
    """Count values per manually entered field that are null or blank, invalid, normalized by cleansing, or unchanged."""
    fields = [name for name in CLEANSING_RULES if name in patients.columns]
    field_structs = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(name).alias("typed"),
            CLEANSING_RULES[name].cleanse(name).alias("clean"),
        )
        for name in fields
    ]
    is_missing = blank_to_null("typed").isNull()
    is_invalid = F.when(~is_missing, F.col("clean") == DASH)
    is_changed = F.col("clean") != F.col("typed")
    return (
        patients.select(F.inline(F.array(*field_structs)))
        .groupBy("field")
        .agg(
            F.count_if(is_missing).alias("missing"),
            F.count_if(is_invalid).alias("junk"),
            F.count_if(~is_invalid & is_changed).alias("respelled"),
            F.count_if(~is_invalid & ~is_changed).alias("fine"),
        )
    )


def find_shared_record_numbers(
    patients: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Return medical record numbers shared by multiple patients, with their patient ID range and appointment count."""
    patient_counts = (
        patients.filter(F.col("medical_no") != "")
        .groupBy("medical_no")
        .agg(
            F.count("*").alias("patients"),
            F.min("patient_id").alias("lowest_patient_id"),
            F.max("patient_id").alias("highest_patient_id"),
        )
    )
    appointment_counts = appointments.groupBy("medical_no").agg(
        F.count("*").alias("appointments")
    )
    duplicates = lookup(
        patient_counts.filter(F.col("patients") > 1), appointment_counts, ["medical_no"]
    )
    return duplicates.withColumn("appointments", null_to_zero("appointments"))


def audit_broken_links(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    links: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Count orphaned records that reference a patient, encounter, unit or service missing from the extracts."""
    source = settings.source(spark, source_dir)
    return union_all(
        check_referential_integrity(
            source.current(fk.child), source.rows(fk.parent), fk.on
        ).select(
            F.lit(fk.child.name).alias("child_table"),
            F.lit(fk.parent.name).alias("parent_table"),
            "*",
        )
        for fk in links
    )


def audit_delivery_delays(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    creation_times: Mapping[SourceTable, str] = CREATED_AT_COLUMNS,
) -> DataFrame:
    """Report ingestion lag and how many late-arriving records a lookback window of each length would miss."""
    source = settings.source(spark, source_dir)
    lag_counts = union_all(
        measure_ingestion_lag(source.rows(table), table.key, created_at_col).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, created_at_col in creation_times.items()
    )
    # Each partition has one row per `days_late` value.
    by_lag_desc = Window.partitionBy("table_name").orderBy(F.desc("days_late"))
    return lag_counts.withColumn(
        "later_records", F.sum("records").over(by_lag_desc) - F.col("records")
    )


def audit_patient_fields(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the values that are missing or changed by cleansing in each manually entered patient field."""
    return profile_field_quality(
        settings.source(spark, source_dir).current(PATIENT_RECORDS)
    )


def audit_shared_record_numbers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List medical record numbers shared by multiple patients, which may link appointments to the wrong person."""
    source = settings.source(spark, source_dir)
    return find_shared_record_numbers(
        source.current(PATIENT_RECORDS), source.current(APPOINTMENTS)
    )
