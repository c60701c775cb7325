"""Loading and validation of prescription lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.numbers import parse_decimal
from wardhouse.functions.values import blank_to_null, code_label, case_when, null_if
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.patients.screening import TEST_LIST_CHANGES, screen_patients
from wardhouse.marts.pharmacy.lines import (
    PRESCRIBED_DRUG_CORRECTIONS,
    has_admission,
    is_final,
    explode_prescribed_lines,
    with_drug,
)
from wardhouse.operators.conform import conform_to_schema
from wardhouse.operators.sets import union_all
from wardhouse.plans.fanout import fan_out
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import QUARANTINE, STAGING, Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.schemas import CATALOG_OBJECTS, PATIENT_RECORDS, PRESCRIPTIONS
from wardhouse.storage.folders import spooled

_LINE_KEY = ("prescription_id", "seq_no")

PRESCRIBED = Table(
    "fact_prescription",
    """prescription_id string, seq_no int, patient_id bigint, admission_id bigint, doctor_id bigint, drug_id string,
    drug_name string, quantity string, frequency string, is_formulary int, created_at timestamp_ntz, status string""",
    key=_LINE_KEY,
)
FINAL_LINES = Table(
    "final_prescription_lines",
    """prescription_id string, seq_no int, patient_id bigint, admission_id bigint, drug_id string, quantity string,
    freq_cd string, created_at timestamp_ntz""",
    key=_LINE_KEY,
)
VALID_LINES = Table(
    "prescription_lines",
    """prescription_id string, seq_no int, patient_id bigint, admission_id bigint, drug_id string,
    quantity decimal(15,2), freq_cd string, unit_cd string""",
    key=_LINE_KEY,
    layer=STAGING,
    restated=True,
)
REJECTED_LINES = Table(
    "prescription_lines",
    f"""{VALID_LINES.columns}, verdict string,
    raw struct<admission_id: bigint, drug_id: string, quantity: string, freq_cd: string>""",
    key=_LINE_KEY,
    layer=QUARANTINE,
    restated=True,
)

# Dose frequency codes mapped to their label text.
DOSE_FREQUENCIES = {
    "1": "1 kali per hari",
    "2": "2 kali per hari",
    "3": "3 kali per hari",
    "4": "4 kali per hari",
    "5": "tiap jam",
    "6": "tiap 2 jam",
    "7": "tiap 3 jam",
    "8": "tiap 4 jam",
    "9": "tiap 6 jam",
    "10": "tiap 8 jam",
    "11": "tiap 12 jam",
    "12": "tiap 24 jam",
    "13": "selang sehari",
    "14": "1 kali per minggu",
    "15": "setiap 2 minggu",
    "16": "setiap 28 hari",
    "17": "setiap 30 hari",
    "18": "bila perlu",
    "19": "1 kali",
    "20": "5 kali per hari",
    "21": "6 kali per hari",
    "23": "tiap 72 jam",
}

# Required columns in validation order, mapped to the rejection reason used when the value is null.
REQUIRED_VALUES = {
    "patient_id": "no_patient",
    "admission_id": "no_admission",
    "drug_id": "no_drug",
    "quantity": "no_quantity",
}
ACCEPTED = "ok"

DEFAULT_TARGETS = ("primary", "secondary")


def enrich_prescribed_lines(prescriptions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the lines prescribed during an encounter, with drug name, formulary flag and dose frequency label."""
    frequency_code = F.trim("freq_cd")
    lines = explode_prescribed_lines(prescriptions.filter(has_admission())).withColumns(
        {
            "drug_id": F.trim("drug_id"),
            "quantity": F.trim("quantity"),
            "frequency": F.coalesce(
                code_label(frequency_code, DOSE_FREQUENCIES), frequency_code
            ),
        }
    )
    return with_drug(lines, catalog, required=False)


def validate_lines(prescriptions: DataFrame) -> DataFrame:
    """Cast and validate prescribed lines, recording the result in `verdict` and rejected lines' inputs in `raw`."""
    typed_lines = explode_prescribed_lines(prescriptions).withColumns(
        {
            "raw": F.struct("admission_id", "drug_id", "quantity", "freq_cd"),
            "admission_id": null_if("admission_id", 0),
            "drug_id": blank_to_null("drug_id"),
            "quantity": parse_decimal(F.trim("quantity"), 15, 2, half_even=True),
            "freq_cd": blank_to_null("freq_cd"),
        }
    )
    validation_status = case_when(
        [(F.isnull(name), reason) for name, reason in REQUIRED_VALUES.items()],
        default=ACCEPTED,
    )
    validated_lines = typed_lines.withColumns(
        {
            "verdict": validation_status,
            "raw": F.when(validation_status != ACCEPTED, F.col("raw")),
        }
    )
    return conform_to_schema(validated_lines, REJECTED_LINES.schema, lenient=True)


@incremental(PRESCRIBED)
def fact_prescription(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load prescribed drug lines with dose frequency label and formulary flag, excluding test patients."""
    source, warehouse = settings.open(spark, source_dir)
    prescriptions = source.recent(
        PRESCRIPTIONS, following=[TEST_LIST_CHANGES, PRESCRIBED_DRUG_CORRECTIONS]
    )
    lines = enrich_prescribed_lines(prescriptions, source.current(CATALOG_OBJECTS))
    warehouse.stage_and_publish(
        PRESCRIBED,
        screen_patients(lines, source.current(PATIENT_RECORDS, near=prescriptions)),
    )
    return warehouse.rows(PRESCRIBED)


@incremental(VALID_LINES)
def prescription_line_validation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cast raw prescription lines to the target schema and quarantine those missing a required value.

    Accepted lines are written to staging and rejected lines to quarantine; a corrected line moves between
    the two. Returns the union of both tables, with each line appearing once.
    """
    source, warehouse = settings.open(spark, source_dir)
    prescriptions = source.recent(PRESCRIPTIONS)
    with spooled(validate_lines(prescriptions)) as lines, spooled(
        prescriptions.select(*PRESCRIPTIONS.key)
    ) as batch_keys:
        is_accepted = F.col("verdict") == ACCEPTED
        for table, predicate in (
            (VALID_LINES, is_accepted),
            (REJECTED_LINES, ~is_accepted),
        ):
            warehouse.restate(
                table,
                lines.filter(predicate),
                warehouse.read_for(table, batch_keys, PRESCRIPTIONS.key),
            )
    accepted_lines = warehouse.rows(VALID_LINES, F.lit(ACCEPTED).alias("verdict"))
    return accepted_lines.unionByName(warehouse.rows(REJECTED_LINES).drop("raw"))


@incremental()
def prescription_fanout_load(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    targets: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract the lines of final prescriptions once and append them to multiple warehouses.

    `targets` maps target names to directories and defaults to two targets inside the run's warehouse.
    Returns the contents of every target after the load, tagged with `target_name`.
    """
    source, warehouse = settings.open(spark, source_dir)
    target_dirs = targets or {
        name: f"{warehouse.folder}/targets/{name}" for name in DEFAULT_TARGETS
    }
    sinks = {
        name: Warehouse(spark, target_dir, settings.run_time)
        for name, target_dir in target_dirs.items()
    }
    if not all(sink.has(FINAL_LINES) for sink in sinks.values()):
        source = source.starting(None)
    fan_out(
        explode_prescribed_lines(source.recent(PRESCRIPTIONS).filter(is_final())),
        FINAL_LINES,
        sinks,
    )
    return union_all(
        sink.rows(FINAL_LINES).select(F.lit(name).alias("target_name"), "*")
        for name, sink in sinks.items()
    )
