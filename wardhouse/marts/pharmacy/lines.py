"""Helpers for exploding prescriptions into prescribed and dispensed lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.values import holds, int_flag
from wardhouse.operators.joins import lookup
from wardhouse.operators.nested import explode_entries
from wardhouse.plans.tables import columns
from wardhouse.sources.schemas import CATALOG_OBJECTS

_HEADER_COLUMNS = columns(
    "prescription_id, patient_id, admission_id, doctor_id, created_at, status, dispense_method"
)

# Catalog corrections that affect a prescription's lines.
_DRUG_COLUMNS = ("obj_name", "formulary_name")
PRESCRIBED_DRUG_CORRECTIONS = CATALOG_OBJECTS.corrections(
    *_DRUG_COLUMNS, named_in="transform(prescribed.drug_id, id -> trim(id))"
)
DISPENSED_DRUG_CORRECTIONS = CATALOG_OBJECTS.corrections(
    *_DRUG_COLUMNS,
    named_in="transform(flatten(array_compact(dispenses.drug_lines)), line -> trim(line.drug_id))",
)


def is_final() -> Column:
    """Return a predicate for prescriptions that the doctor has signed off."""
    return F.col("status") == "final"


def has_admission() -> Column:
    """Return a predicate for prescriptions linked to an encounter. An `admission_id` of 0 means no encounter."""
    return F.col("admission_id") != 0


def with_drug(lines: DataFrame, catalog: DataFrame, *, required: bool) -> DataFrame:
    """Join lines to the drug catalog to add `drug_name` and the `is_formulary` flag."""
    drugs = catalog.select(
        "obj_id", F.col("obj_name").alias("drug_name"), "formulary_name"
    )
    enriched_lines = lookup(lines, drugs, {"obj_id": "drug_id"}, required=required)
    return enriched_lines.withColumn(
        "is_formulary", int_flag(F.isnotnull("formulary_name"))
    ).drop("formulary_name")


def explode_prescribed_lines(prescriptions: DataFrame) -> DataFrame:
    """Return one row per prescribed drug, with its raw values and the prescription header columns."""
    return explode_entries(prescriptions, "prescribed", "line").select(
        *_HEADER_COLUMNS, "line.seq_no", "line.drug_id", "line.quantity", "line.freq_cd"
    )


def explode_dispensed_lines(prescriptions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per dispensed or returned catalog drug, trimmed, with its dispense and prescription columns."""
    dispenses = explode_entries(prescriptions, "dispenses", "dispense")
    lines = explode_entries(dispenses, "dispense.drug_lines", "line").select(
        *_HEADER_COLUMNS,
        "dispense.order_id",
        "dispense.dispensed_at",
        "dispense.billing_id",
        F.when(F.col("dispense.status") == "normal", "final")
        .otherwise("cancel")
        .alias("dispense_status"),
        holds(F.col("dispense.return_ind") == "1").alias("is_return"),
        "line.seq_no",
        F.trim("line.drug_id").alias("drug_id"),
        F.trim("line.quantity").alias("quantity"),
        "line.unit_price",
        "line.total_price",
    )
    return with_drug(lines, catalog, required=True)
