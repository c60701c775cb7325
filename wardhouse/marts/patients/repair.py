"""Backfill of patient identity and contact history from late-arriving snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.incremental.extracts import taking_news
from wardhouse.operators.changes import CHANGE_TYPE
from wardhouse.operators.polls import SCD_END, SCD_START
from wardhouse.operators.splicing import REPLACEMENT_START
from wardhouse.plans.dimensions import VERSION_COLUMNS, Dimension
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table, columns
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.schemas import PATIENT_RECORDS

CONTACT_DETAILS = columns(
    "medical_no, patient_name, national_id, phone, address, status"
)
CONTACT_COLUMNS = ", ".join(f"{name} string" for name in CONTACT_DETAILS)

CONTACT_VERSIONS = Dimension(
    Table(
        "dim_patient_contact",
        f"patient_id bigint, patient_sk bigint, {CONTACT_COLUMNS}, {VERSION_COLUMNS}",
        key=("patient_id", SCD_START),
        counter="patient_sk",
    ),
    record_key=PATIENT_RECORDS.key,
    tracked=CONTACT_DETAILS,
    surrogate="patient_sk",
)

SUPERSEDED = "superseded"


def backfill_patient_history(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Merge snapshots of any date into the stored history and return all versions with this run's change type.

    The change type is 'inserted', 'modified' (end time changed) or 'unchanged'. A version that now duplicates
    its predecessor is 'superseded': it keeps its surrogate key, has zero duration and has `replacement_start` set.
    """
    CONTACT_VERSIONS.load(warehouse, snapshots)
    change_type = (
        F.when(F.isnotnull(REPLACEMENT_START), SUPERSEDED)
        .otherwise(warehouse.change_type())
        .alias(CHANGE_TYPE)
    )
    versions = warehouse.read(CONTACT_VERSIONS.table)
    return versions.select(
        "patient_id",
        SCD_START,
        "patient_sk",
        *CONTACT_DETAILS,
        SCD_END,
        change_type,
        REPLACEMENT_START,
    )


def repair_patient_history(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge unprocessed patient snapshots of any age into the contact history, preserving all surrogate keys.

    After an outage, add the recovered files to the extract and run this job. Only patients in those files are updated.
    """
    source, warehouse = settings.open(spark, source_dir)
    with taking_news(source, warehouse, CONTACT_VERSIONS.table) as unprocessed_extracts:
        return backfill_patient_history(
            warehouse, unprocessed_extracts.recent_rows(PATIENT_RECORDS)
        )
