"""Order staging tables. Audit timestamps advance only when data changes, and drive downstream incremental loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import timestamp_ntz_lit
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.patients.screening import screen_patients
from wardhouse.operators.polls import (
    INSERT_STAMP,
    POLLED_AT,
    UPDATE_STAMP,
    upsert_polls,
)
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import (
    AUDIT,
    EXCLUSION_REASON,
    SMALL_FILE_ROWS,
    STAGING,
    Table,
    columns,
)
from wardhouse.plans.warehouse import LoadCounts, Warehouse
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import PATIENT_RECORDS, SERVICE_ORDERS
from wardhouse.storage.folders import spooled

ORDER_KEY = SERVICE_ORDERS.key

# Audit timestamps in these tables record the poll time rather than the load time.
_AUDIT_TIMESTAMP_COLUMNS = f"{INSERT_STAMP} timestamp_ntz, {UPDATE_STAMP} timestamp_ntz"

STAGED_ORDERS = Table(
    "orders",
    f"{SERVICE_ORDERS.record_columns}, {_AUDIT_TIMESTAMP_COLUMNS}",
    key=ORDER_KEY,
    layer=STAGING,
    stamped=False,
    least_file_rows=SMALL_FILE_ROWS,
)
STAGED_PAYMENTS = Table(
    "order_payments",
    f"order_id string, patient_id bigint, tariff decimal(15,2), status string, paid string, {_AUDIT_TIMESTAMP_COLUMNS}",
    key=ORDER_KEY,
    layer=STAGING,
    stamped=False,
)
ORDER_PAYMENTS = Table(
    "order_payments",
    "order_id string, patient_id bigint, medical_no string, tariff decimal(15,2), status string, paid string",
    key=ORDER_KEY,
)
LAST_PAYMENT_BATCH = Table(
    "carried_order_payments",
    f"{ORDER_PAYMENTS.columns}, staged_at timestamp_ntz, change_type string",
    layer=AUDIT,
)

_UPSERT_REPORT_COLUMNS = columns(
    "order_id, payplan_id, tariff, ordered_at, status, paid, billing_id, insert_stamp, update_stamp"
)
_PAYMENT_STATE_COLUMNS = columns("patient_id, tariff, status, paid")


def stage_order_polls(
    source: Extracts, warehouse: Warehouse, table: Table
) -> LoadCounts:
    """Upsert recent order polls into a staging table chronologically, comparing only that table's columns."""
    data_columns = [
        name for name in table.schema.names if name not in (INSERT_STAMP, UPDATE_STAMP)
    ]
    polls = source.recent_rows(SERVICE_ORDERS).select(*data_columns, POLLED_AT)
    existing = warehouse.read_for_polls(
        table, polls, F.coalesce(UPDATE_STAMP, INSERT_STAMP)
    )
    return warehouse.apply(table, upsert_polls(existing, polls, table.key))


@incremental(STAGED_ORDERS)
def order_upsert(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert orders into staging, recording the times of the polls that inserted and last updated each one.

    Conflicting rows for the same order within a poll fail the load and leave the table unchanged.
    """
    source, warehouse = settings.open(spark, source_dir)
    for batch_source, batch_warehouse in settings.instalments(
        source, warehouse, STAGED_ORDERS
    ):
        stage_order_polls(batch_source, batch_warehouse, STAGED_ORDERS)
    return warehouse.read(STAGED_ORDERS).select(*_UPSERT_REPORT_COLUMNS)


@incremental(STAGED_PAYMENTS)
def order_staging_to_warehouse(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stage order payment state, then load new and changed rows for non-test patients into the warehouse.

    The load starts at the earliest unprocessed staging timestamp, however old, or at `settings.since`
    if that is earlier. Returns the most recently loaded batch, with each order's medical record number,
    staging timestamp and change type.
    """
    source, warehouse = settings.open(spark, source_dir)
    stage_order_polls(source, warehouse, STAGED_PAYMENTS)
    staged_at = F.greatest(INSERT_STAMP, UPDATE_STAMP)
    with warehouse.carrying(STAGED_PAYMENTS, ORDER_PAYMENTS) as pending:
        window_start = (
            timestamp_ntz_lit(settings.since) if settings.since else F.lit(None)
        )
        if start := pending.agg(F.least(F.min(staged_at), window_start)).first()[0]:
            staged = warehouse.read(STAGED_PAYMENTS).filter(
                staged_at >= timestamp_ntz_lit(start)
            )
            batch = (
                screen_patients(
                    staged, source.current(PATIENT_RECORDS, near=staged), "medical_no"
                )
                .filter(F.isnull(EXCLUSION_REASON))
                .select(*ORDER_PAYMENTS.schema.names, staged_at.alias("staged_at"))
            )
            with spooled(
                warehouse.changes(ORDER_PAYMENTS, batch, compare=_PAYMENT_STATE_COLUMNS)
            ) as changes:
                warehouse.apply(ORDER_PAYMENTS, changes)
                warehouse.replace(LAST_PAYMENT_BATCH, changes)
    return warehouse.rows(LAST_PAYMENT_BATCH)
