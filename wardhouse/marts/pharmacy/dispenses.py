"""Fact tables for pharmacy dispenses and returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.numbers import parse_decimal
from wardhouse.functions.values import null_to_zero
from wardhouse.hospital import is_self_pay
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.patients.screening import SCREENING_CHANGES, screen_patients
from wardhouse.marts.pharmacy.lines import (
    DISPENSED_DRUG_CORRECTIONS,
    explode_dispensed_lines,
    has_admission,
    is_final,
)
from wardhouse.operators.joins import having_key, lookup
from wardhouse.operators.nested import inline_fields
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import STAGING, Table
from wardhouse.sources.schemas import (
    CATALOG_OBJECTS,
    ENCOUNTER_KEY,
    PATIENT_RECORDS,
    PRESCRIPTIONS,
)

DISPENSED_LINE_KEY = ("prescription_id", "order_id", "seq_no")

DISPENSED = Table(
    "fact_dispense",
    """prescription_id string, order_id string, seq_no int, patient_id bigint, admission_id bigint,
    medical_no string, drug_id string, drug_name string, quantity string, unit_price decimal(30,4),
    total_price decimal(30,4), dispense_status string, is_formulary int, dispensed_at timestamp_ntz""",
    key=DISPENSED_LINE_KEY,
)
SIGNED_DISPENSES = Table(
    "dispenses_with_returns",
    """prescription_id string, order_id string, seq_no int, drug_id string, quantity string,
    unit_price decimal(30,4), total_price decimal(30,4), doctor_id bigint, dispense_method string,
    dispense_status string""",
    key=DISPENSED_LINE_KEY,
    layer=STAGING,
)
DISPENSE_HEADERS = Table(
    "fact_dispense_header",
    """prescription_id string, order_id string, patient_id bigint, admission_id bigint, medical_no string,
    payplan_id int, org_id bigint, dispensed_at timestamp_ntz, status string, billing_id string,
    billed_amount decimal(30,2)""",
    key=("prescription_id", "order_id"),
)

RETURN_METHOD = "retur"


def get_returned_lines(lines: DataFrame) -> DataFrame:
    """Select return lines and negate their prices. `doctor_id` is 0 because returns have no ordering doctor."""
    return lines.filter("is_return").withColumns(
        {
            "unit_price": F.negative("unit_price"),
            "total_price": F.negative("total_price"),
            "doctor_id": F.lit(0),
            "dispense_method": F.lit(RETURN_METHOD),
        }
    )


def build_dispense_headers(prescriptions: DataFrame, patients: DataFrame) -> DataFrame:
    """Build one row per dispense, using the patient's billed amount for self-pay and the payer's otherwise.

    Non-numeric amounts become 0; null amounts stay null.
    """
    raw_amount = F.when(is_self_pay(), F.col("patient_pay")).otherwise(
        F.col("payor_pay")
    )
    billed_amount = F.when(
        raw_amount.isNotNull(), null_to_zero(parse_decimal(F.trim(raw_amount), 30, 2))
    )
    header_fields = inline_fields(
        "dispenses",
        "order_id",
        "dispensed_at",
        "status",
        "billing_id",
        "patient_pay",
        "payor_pay",
    )
    dispenses = prescriptions.select(
        "prescription_id", *ENCOUNTER_KEY, "payplan_id", "org_id", header_fields
    )
    record_numbers = patients.select("patient_id", "medical_no")
    return lookup(
        dispenses.withColumn("billed_amount", billed_amount),
        record_numbers,
        ["patient_id"],
    )


@incremental(DISPENSED)
def fact_dispense(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the drug lines dispensed on final prescriptions. Rows for test patients are staged but not published."""
    source, warehouse = settings.open(spark, source_dir)
    recent_prescriptions = source.recent(
        PRESCRIPTIONS, following=[SCREENING_CHANGES, DISPENSED_DRUG_CORRECTIONS]
    )
    prescriptions = recent_prescriptions.filter(is_final() & has_admission())
    patients = source.current(PATIENT_RECORDS, near=prescriptions)
    lines = explode_dispensed_lines(prescriptions, source.current(CATALOG_OBJECTS))
    warehouse.stage_and_publish(
        DISPENSED, screen_patients(lines, patients, "medical_no", known=True)
    )
    return warehouse.rows(DISPENSED)


@incremental(DISPENSE_HEADERS)
def fact_dispense_header(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load one row per pharmacy order with its billed amount."""
    source, warehouse = settings.open(spark, source_dir)
    prescriptions = source.recent(PRESCRIPTIONS, following=[SCREENING_CHANGES])
    headers = build_dispense_headers(
        prescriptions, source.current(PATIENT_RECORDS, near=prescriptions)
    )
    warehouse.stage_and_publish(DISPENSE_HEADERS, headers)
    return warehouse.rows(DISPENSE_HEADERS)


@incremental(SIGNED_DISPENSES)
def fact_dispense_returns(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stage dispensed lines and upsert returns with negated prices, so that totals are net of returns.

    Return lines are included regardless of prescription status or admission. Their sign is derived from
    the source rather than the stored row, so the merge is idempotent.
    """
    source, warehouse = settings.open(spark, source_dir)
    recent_prescriptions = source.recent(
        PRESCRIPTIONS, following=[PATIENT_RECORDS.changes(), DISPENSED_DRUG_CORRECTIONS]
    )
    prescriptions = having_key(
        recent_prescriptions,
        source.history(PATIENT_RECORDS, near=recent_prescriptions),
        ["patient_id"],
    )
    lines = explode_dispensed_lines(prescriptions, source.current(CATALOG_OBJECTS))
    sales = lines.filter(is_final() & has_admission())
    returns = get_returned_lines(lines)
    if warehouse.has(SIGNED_DISPENSES):
        warehouse.merge(
            SIGNED_DISPENSES, sales.filter("NOT is_return").unionByName(returns)
        )
    else:
        warehouse.merge(SIGNED_DISPENSES, sales)
        warehouse.merge(SIGNED_DISPENSES, returns)
    return warehouse.rows(SIGNED_DISPENSES)
