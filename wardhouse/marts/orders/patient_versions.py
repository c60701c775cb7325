"""Point-in-time join of orders to the SCD Type 2 patient dimension."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.incremental.jobs import incremental
from wardhouse.marts.patients.history import (
    get_patient_version_dependencies,
    read_patient_versions,
    update_patient_dimension,
)
from wardhouse.operators.asof import asof_join
from wardhouse.operators.polls import SCD_ACTIVE, SCD_START
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import SERVICE_ORDERS

ORDER_PATIENTS = Table(
    "fact_order_patient_version",
    """order_id string, patient_id bigint, ordered_at timestamp_ntz, patient_sk bigint, medical_no string,
    scd_active int""",
    key=SERVICE_ORDERS.key,
)

# Patients change rarely and at most once per poll, so a wide bucket still holds few versions.
VERSION_BUCKET_DAYS = 90


def with_patient_at_order_time(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join orders to the patient version effective at `ordered_at`, with nulls if no version existed yet."""
    history = versions.select(
        "patient_id", SCD_START, "patient_sk", "medical_no", SCD_ACTIVE
    )
    return asof_join(
        orders, history, ["patient_id"], "ordered_at", SCD_START, VERSION_BUCKET_DAYS
    )


@incremental(ORDER_PATIENTS)
def fact_order_patient_version(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Link each order to the patient version that was effective when the order was placed.

    Other fact tables store the patient's current medical record number; this one stores the number as of order time.
    """
    source, warehouse = settings.open(spark, source_dir)
    update_patient_dimension(source, warehouse)
    orders = source.recent(
        SERVICE_ORDERS, following=get_patient_version_dependencies(source, warehouse)
    )
    warehouse.merge(
        ORDER_PATIENTS,
        with_patient_at_order_time(
            orders, read_patient_versions(source, warehouse, orders)
        ),
    )
    return warehouse.rows(ORDER_PATIENTS)
