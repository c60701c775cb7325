"""Reconciliation of prescribed and dispensed drug quantities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.numbers import parse_decimal
from wardhouse.functions.values import case_when, null_to_zero
from wardhouse.marts.pharmacy.lines import is_final
from wardhouse.operators.nested import inline_fields
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.sources.schemas import PRESCRIPTIONS

PRESCRIBED, DISPENSED, RETURNED = LINE_KINDS = ("prescribed", "dispensed", "returned")


def extract_drug_movements(prescriptions: DataFrame) -> DataFrame:
    """Union the active prescription and dispense lines, keeping raw values and tagging each with its `kind`."""
    is_active = F.col("status") == "normal"
    prescribed_lines = prescriptions.select(
        "prescription_id",
        F.lit(PRESCRIBED).alias("kind"),
        inline_fields("prescribed", "drug_id", "quantity", "status"),
    )
    dispense_fields = inline_fields("dispenses", "status", "return_ind", "drug_lines")
    dispenses = prescriptions.select("prescription_id", dispense_fields)
    kind = (
        F.when(F.col("return_ind") == "1", RETURNED).otherwise(DISPENSED).alias("kind")
    )
    dispensed_lines = dispenses.filter(is_active).select(
        "prescription_id", kind, inline_fields("drug_lines", "drug_id", "quantity")
    )
    return (
        prescribed_lines.filter(is_active).drop("status").unionByName(dispensed_lines)
    )


def compute_fulfilment(movements: DataFrame) -> DataFrame:
    """Sum quantities by kind and classify fulfilment per prescription and drug, in a single aggregation."""
    quantity = parse_decimal(F.trim("quantity"), 20, 4)

    def sum_quantity(kind: str) -> Column:
        return null_to_zero(F.sum(F.when(F.col("kind") == kind, quantity)))

    net_dispensed = sum_quantity(DISPENSED) - sum_quantity(RETURNED)
    fulfilment_rules = [
        (F.count_if(F.col("kind") == PRESCRIBED) == 0, "not_prescribed"),
        (F.count_if(F.col("kind") == DISPENSED) == 0, "not_dispensed"),
        (F.bool_or(quantity.isNull()), "unreadable"),
        (net_dispensed < sum_quantity(PRESCRIBED), "short"),
        (net_dispensed > sum_quantity(PRESCRIBED), "over"),
    ]
    valid_movements = movements.withColumn("drug_id", F.trim("drug_id")).filter(
        F.col("drug_id") != ""
    )
    return valid_movements.groupBy("prescription_id", "drug_id").agg(
        *(sum_quantity(kind).alias(f"{kind}_qty") for kind in LINE_KINDS),
        case_when(fulfilment_rules, "filled").alias("finding"),
    )


def prescription_fulfilment(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile prescribed, dispensed and returned quantities per final prescription and drug, keeping unmatched drugs."""
    return compute_fulfilment(
        extract_drug_movements(
            settings.source(spark, source_dir).current(PRESCRIPTIONS).filter(is_final())
        )
    )
