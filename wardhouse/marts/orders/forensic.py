"""Fact table of the forensic unit's service orders."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.hospital import has_site_code
from wardhouse.incremental.jobs import incremental
from wardhouse.operators.joins import lookup
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table, columns
from wardhouse.sources.schemas import (
    ADMISSIONS,
    CATALOG_OBJECTS,
    ENCOUNTER_KEY,
    ORG_UNITS,
    PATIENT_RECORDS,
    SERVICE_ORDERS,
)
from wardhouse.storage.folders import spooled

FORENSIC_ORDERS = Table(
    "fact_forensic_order",
    """order_id string, patient_id bigint, admission_id bigint, medical_no string, admitted_at timestamp_ntz,
    ordered_at timestamp_ntz, org_name string, obj_id string, obj_name string, status string, paid string""",
    key=SERVICE_ORDERS.key,
)

RELOAD_WINDOW_DAYS = 14

_ORDER_COLUMNS = columns(
    "order_id, patient_id, admission_id, ordered_at, org_id, obj_id, status, paid"
)


def enrich_orders(
    orders: DataFrame,
    catalog: DataFrame,
    units: DataFrame,
    patients: DataFrame,
    admissions: DataFrame,
) -> DataFrame:
    """Enrich orders with admission, patient, service and unit attributes where available."""
    enriched = lookup(
        orders, admissions.select(*ENCOUNTER_KEY, "admitted_at"), ENCOUNTER_KEY
    )
    enriched = lookup(
        enriched, patients.select("patient_id", "medical_no"), ["patient_id"]
    )
    enriched = lookup(enriched, catalog.select("obj_id", "obj_name"), ["obj_id"])
    return lookup(enriched, units.select("org_id", "org_name"), ["org_id"])


@incremental(FORENSIC_ORDERS)
def fact_forensic_order(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the forensic unit's orders: the full history on the initial load, and the last 14 days on later runs."""
    source, warehouse = settings.open(spark, source_dir)
    predicate = has_site_code("org_id", "forensicUnits")
    if warehouse.has(FORENSIC_ORDERS):
        predicate &= warehouse.last_days(RELOAD_WINDOW_DAYS).covers("ordered_at")
    with spooled(
        source.current_where(SERVICE_ORDERS, predicate).select(*_ORDER_COLUMNS)
    ) as orders:
        master_dfs = map(source.current, (CATALOG_OBJECTS, ORG_UNITS))
        linked_dfs = (
            source.linked_to(table, orders) for table in (PATIENT_RECORDS, ADMISSIONS)
        )
        warehouse.merge(
            FORENSIC_ORDERS, enrich_orders(orders, *master_dfs, *linked_dfs)
        )
    return warehouse.rows(FORENSIC_ORDERS)
