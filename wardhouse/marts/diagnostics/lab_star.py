"""Star schema for lab request lines. Each line references the patient and unit versions active at load time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.values import null_to_zero
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.facilities.unit_history import (
    read_unit_versions,
    update_unit_dimension,
)
from wardhouse.marts.patients.history import (
    STAGED_PATIENTS,
    get_patient_version_dependencies,
    read_patient_versions,
    update_patient_dimension,
)
from wardhouse.marts.patients.screening import screen_patients
from wardhouse.operators.joins import lookup, lookup_roles
from wardhouse.operators.polls import SCD_ACTIVE
from wardhouse.plans.parallel import run_in_parallel
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import EXCLUSION_REASON, Table, columns
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import LAB_REQUESTS

_LINE_SCHEMA = """form_number bigint, obj_id string, order_no int, status string, order_id string, patient_id bigint,
    org_id bigint, dest_org_id bigint, approval_org_id bigint"""
_COMPARED_COLUMNS = columns(
    "status, order_id, patient_id, org_id, dest_org_id, approval_org_id"
)
_UNIT_ROLES = ("org", "dest_org", "approval_org")

STAGED_LINES = Table("lab_order_lines", _LINE_SCHEMA, LAB_REQUESTS.key).staged
LAB_ORDER_STAR = Table(
    "fact_lab_order_line",
    f"{_LINE_SCHEMA}, patient_sk bigint, org_sk bigint, dest_org_sk bigint, approval_org_sk bigint",
    key=LAB_REQUESTS.key,
)


def with_surrogate_keys(
    lines: DataFrame, patients: DataFrame, units: DataFrame
) -> DataFrame:
    """Add surrogate keys from the given patient and unit versions. A missing approving unit gets key 0."""
    with_patient_sk = lookup(
        lines, patients.select("patient_id", "patient_sk"), ["patient_id"]
    )
    with_unit_sks = lookup_roles(
        with_patient_sk,
        units,
        "org_id",
        "unit_sk",
        {f"{role}_sk": f"{role}_id" for role in _UNIT_ROLES},
    )
    return with_unit_sks.withColumn("approval_org_sk", null_to_zero("approval_org_sk"))


def load_lab_order_star(source: Extracts, warehouse: Warehouse) -> None:
    """Update both dimensions before loading the fact table, so that no line references a missing version."""
    dimension_updates = [update_patient_dimension, update_unit_dimension]
    run_in_parallel(
        warehouse.spark, lambda update: update(source, warehouse), dimension_updates
    )
    is_active = F.col(SCD_ACTIVE) == 1
    lines = source.recent(
        LAB_REQUESTS, following=get_patient_version_dependencies(source, warehouse)
    )
    patients = read_patient_versions(source, warehouse, lines).filter(is_active)
    reason = F.when(F.col("form_kind") == "lab", F.col(EXCLUSION_REASON)).otherwise(
        "other_form"
    )
    warehouse.merge(
        STAGED_LINES,
        screen_patients(lines, patients, numbered=True).withColumn(
            EXCLUSION_REASON, reason
        ),
    )
    with warehouse.carrying(STAGED_LINES, LAB_ORDER_STAR) as staged:
        valid_lines = staged.filter(F.isnull(EXCLUSION_REASON)).select(
            *LAB_REQUESTS.key, *_COMPARED_COLUMNS
        )
        patients = read_patient_versions(source, warehouse, valid_lines).filter(
            is_active
        )
        units = read_unit_versions(warehouse).filter(is_active)
        warehouse.apply(
            LAB_ORDER_STAR,
            with_surrogate_keys(
                warehouse.changes(LAB_ORDER_STAR, valid_lines), patients, units
            ),
        )


@incremental(LAB_ORDER_STAR)
def lab_order_star_load(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the patient and unit dimensions, then lab request lines with their surrogate keys.

    A line stays in staging until it matches a non-test patient with a medical record number. Its surrogate
    keys are refreshed only when the line itself changes. Returns every line with the patient and unit
    names from the referenced versions, and its change type for this run.
    """
    source, warehouse = settings.open(spark, source_dir)
    for extracts, target in settings.instalments(source, warehouse, LAB_ORDER_STAR):
        load_lab_order_star(extracts, target)
    patients = warehouse.read(STAGED_PATIENTS.table).select(
        "patient_sk", "patient_name"
    )
    name_to_sk_column = {f"{role}_name": f"{role}_sk" for role in _UNIT_ROLES}
    lines = lookup(warehouse.read(LAB_ORDER_STAR), patients, ["patient_sk"])
    with_unit_names = lookup_roles(
        lines, read_unit_versions(warehouse), "unit_sk", "org_name", name_to_sk_column
    )
    output_columns = [
        "status",
        "order_id",
        "patient_sk",
        *name_to_sk_column.values(),
        "patient_name",
        *name_to_sk_column,
    ]
    return with_unit_names.select(
        *LAB_REQUESTS.key, *output_columns, warehouse.change_type()
    )
