"""Order extraction by date window: the daily lookback extract, and backfills for the changes it misses."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from wardhouse.functions.times import DayRange
from wardhouse.functions.values import holds
from wardhouse.incremental.jobs import incremental
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.extracts import get_latest_polls_where
from wardhouse.sources.schemas import SERVICE_ORDERS

ORDER_BILLING = Table(
    "order_billing",
    "order_id string, created_at timestamp_ntz, tariff decimal(15,2), status string, paid string, billing_id string",
    key=SERVICE_ORDERS.key,
)

# Lookback window per order lifecycle event, as (start, end) in days before the run date.
LOOKBACK_DAYS = {"created": (2, 1), "updated": (2, 1), "nullified": (1, 0)}


def get_changed_orders(
    polls: DataFrame, run_day: date, look_back: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Return orders with any `<event>_at` timestamp in its lookback window, with a `by_<event>` flag per event."""
    window_filters = {
        event: DayRange.looking_back(run_day, *offsets).covers(f"{event}_at")
        for event, offsets in look_back.items()
    }
    return get_latest_polls_where(
        polls, SERVICE_ORDERS, reduce(or_, window_filters.values())
    ).select(
        "order_id",
        "status",
        *(f"{event}_at" for event in window_filters),
        *(
            holds(condition).alias(f"by_{event}")
            for event, condition in window_filters.items()
        ),
    )


def order_incremental_extract(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    look_back: Mapping[str, tuple[int, int]] = LOOKBACK_DAYS,
) -> DataFrame:
    """Extract the orders that were created, updated or nullified within the lookback windows."""
    return get_changed_orders(
        settings.source(spark, source_dir).recent_rows(SERVICE_ORDERS),
        settings.run_day,
        look_back,
    )


@incremental()
def order_backfill_month(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: DayRange | None = None,
    slice_days: int | None = None,
) -> DataFrame:
    """Backfill the orders created during `days` (default: last month) to capture late-arriving rows and updates.

    With `slice_days`, the range is merged in independently committed batches. An interrupted backfill
    is safe to rerun either way. Returns the full table with each order's change type for this run.
    """
    source, warehouse = settings.open(spark, source_dir)
    days = days or DayRange.month_before(settings.run_day)
    for batch_range in days.slices(slice_days) if slice_days else [days]:
        warehouse.merge(
            ORDER_BILLING,
            source.current_where(SERVICE_ORDERS, batch_range.covers("created_at")),
        )
    return warehouse.rows(ORDER_BILLING, warehouse.change_type())
