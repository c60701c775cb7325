"""SCD Type 2 patient dimension, maintained in staging and published to the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import parse_date_strict
from wardhouse.functions.values import int_flag, null_to_dash, fill_null, null_to_zero
from wardhouse.incremental.jobs import incremental
from wardhouse.plans.dimensions import VERSION_COLUMNS, Dimension
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import STAGING, Table, columns
from wardhouse.plans.warehouse import LoadCounts, Warehouse
from wardhouse.sources.extracts import Extracts, ChangeDependency
from wardhouse.sources.schemas import PATIENT_RECORDS

_PATIENT_VERSION_COLUMNS = f"""patient_sk bigint, patient_id bigint, medical_no string, patient_name string, gender string,
    birthplace string, nationality string, national_id string, passport_no string, phone string, telecom string,
    email string, address string, postcode string, father_name string, mother_name string, spouse_name string,
    occupation string, employee_id bigint, is_employee int, status string, is_test boolean,
    created_at timestamp_ntz, {VERSION_COLUMNS}"""

STAGED_PATIENTS = Dimension(
    Table(
        "dim_patient",
        f"{_PATIENT_VERSION_COLUMNS}, birth_date string",
        key=("patient_sk",),
        layer=STAGING,
        clustered_by=PATIENT_RECORDS.key,
        counter="patient_sk",
    ),
    record_key=PATIENT_RECORDS.key,
    surrogate="patient_sk",
)
PUBLISHED_PATIENTS = Table(
    "dim_patient", f"{_PATIENT_VERSION_COLUMNS}, birth_date date", key=("patient_sk",)
)

_HISTORY_REPORT_COLUMNS = columns(
    """patient_sk, patient_id, medical_no, patient_name, gender, national_id, phone, address, postcode, occupation,
    employee_id, is_employee, status, scd_start, scd_end, scd_active"""
)
_PUBLISH_REPORT_COLUMNS = columns(
    "patient_id, scd_start, patient_sk, medical_no, birth_date, scd_end, scd_active"
)


def conform_patients(snapshots: DataFrame) -> DataFrame:
    """Fill in defaults so that different representations of a missing value do not create a new SCD version."""
    return snapshots.withColumns(
        {
            "gender": fill_null("gender", ""),
            "occupation": null_to_dash("occupation"),
            "postcode": F.trim("postcode"),
            "is_employee": int_flag(F.isnotnull("employee_id")),
            "employee_id": null_to_zero("employee_id"),
        }
    )


def stage_patient_versions(source: Extracts, warehouse: Warehouse) -> LoadCounts:
    """Merge recent patient snapshots into the staged dimension."""
    return STAGED_PATIENTS.load(
        warehouse, conform_patients(source.recent_rows(PATIENT_RECORDS))
    )


def update_patient_dimension(source: Extracts, warehouse: Warehouse) -> LoadCounts:
    """Update the staged dimension in a single load, for jobs that need its surrogate keys."""
    return stage_patient_versions(
        source if warehouse.has(STAGED_PATIENTS.table) else source.starting(None),
        warehouse,
    )


def get_patient_version_dependencies(
    source: Extracts, warehouse: Warehouse
) -> list[ChangeDependency]:
    """Return change dependencies for facts with surrogate keys: patients with a new version in the load window."""
    return (
        [STAGED_PATIENTS.changed_by(warehouse, source.recent_rows(PATIENT_RECORDS))]
        if source.is_windowed
        else []
    )


def read_patient_versions(
    source: Extracts, warehouse: Warehouse, patient_keys: DataFrame
) -> DataFrame:
    """Read the staged versions, restricted to the patients in `patient_keys` for a windowed run."""
    return STAGED_PATIENTS.versions(
        warehouse, patient_keys if source.is_windowed else None
    )


def publish_patient_versions(warehouse: Warehouse) -> LoadCounts:
    """Upsert the versions opened or closed since the last publish, matching on surrogate key."""
    with warehouse.carrying(STAGED_PATIENTS.table, PUBLISHED_PATIENTS) as versions:
        return warehouse.publish(
            PUBLISHED_PATIENTS,
            versions.withColumn("birth_date", parse_date_strict("birth_date")),
        )


@incremental(STAGED_PATIENTS.table)
def dim_patient_history(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain the SCD Type 2 patient dimension, with consecutive surrogate keys.

    Any change to a patient's record closes the active version and opens a new one. Late-arriving snapshots
    are inserted at their effective time. Returns every version with the patient's identity and contact details.
    """
    source, warehouse = settings.open(spark, source_dir)
    for batch_source, batch_warehouse in settings.instalments(
        source, warehouse, STAGED_PATIENTS.table
    ):
        stage_patient_versions(batch_source, batch_warehouse)
    return STAGED_PATIENTS.versions(warehouse).select(*_HISTORY_REPORT_COLUMNS)


@incremental(STAGED_PATIENTS.table)
def dim_patient_publish(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update the staged patient dimension and publish its changes to the warehouse.

    Returns the published versions, with parsed birth dates and each version's change type for this run.
    """
    source, warehouse = settings.open(spark, source_dir)
    for batch_source, batch_warehouse in settings.instalments(
        source, warehouse, STAGED_PATIENTS.table
    ):
        stage_patient_versions(batch_source, batch_warehouse)
        publish_patient_versions(batch_warehouse)
    return warehouse.read(PUBLISHED_PATIENTS).select(
        *_PUBLISH_REPORT_COLUMNS, warehouse.change_type()
    )
