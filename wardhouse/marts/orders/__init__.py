"""Jobs that load service orders from the nightly polls into the warehouse."""

from wardhouse.marts.orders.forensic import fact_forensic_order
from wardhouse.marts.orders.patient_versions import fact_order_patient_version
from wardhouse.marts.orders.staging import order_staging_to_warehouse, order_upsert
from wardhouse.marts.orders.windows import (
    order_backfill_month,
    order_incremental_extract,
)

__all__ = [
    "fact_forensic_order",
    "fact_order_patient_version",
    "order_backfill_month",
    "order_incremental_extract",
    "order_staging_to_warehouse",
    "order_upsert",
]
