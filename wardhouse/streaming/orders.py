"""Streaming jobs for order polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.marts.fees.roles import ROLE_KEY
from wardhouse.marts.fees.splits import has_employee, compute_residual_fees
from wardhouse.operators.polls import POLLED_AT
from wardhouse.operators.ranking import get_first_per_key
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import SMALL_FILE_ROWS, Table
from wardhouse.sources.schemas import CATALOG_OBJECTS, SERVICE_ORDERS
from wardhouse.streaming.arrivals import CATCH_UP, Arrivals

LIVE_FEES = Table(
    "live_his_fees",
    """order_id string, role_no int, employee_id bigint, list_tariff decimal(15,2), clinician_fee decimal(30,2),
    facility_fee decimal(30,2), paid string, polled_at timestamp_ntz""",
    key=ROLE_KEY,
    least_file_rows=SMALL_FILE_ROWS,
)
ORDER_VERSIONS = Table(
    "order_change_log",
    """order_id string, updated_at timestamp_ntz, polled_at timestamp_ntz, status string, paid string,
    tariff decimal(15,2)""",
    key=("order_id", "updated_at"),
    null_in_key=True,
    least_file_rows=SMALL_FILE_ROWS,
)


def stream_fee_upsert(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    arrivals: Arrivals = CATCH_UP,
) -> DataFrame:
    """Upsert fees for valid HIS orders as polls arrive.

    A fee row is only replaced by one from a later poll, so arrival order does not matter.
    Each batch is priced using the catalog as of processing time.
    """
    source, warehouse = settings.open(spark, source_dir)

    def merge_fees(batch_df: DataFrame) -> None:
        fees_df = compute_residual_fees(
            batch_df, source.current(CATALOG_OBJECTS), earns_fee=has_employee
        )
        warehouse.merge(
            LIVE_FEES,
            get_first_per_key(fees_df, ROLE_KEY, [F.desc(POLLED_AT)]),
            newer_by=POLLED_AT,
        )

    valid_df = arrivals.read(source, SERVICE_ORDERS).filter(F.col("status") == "normal")
    # Select columns here because column pruning inside foreachBatch is not pushed down to the streaming scan.
    polls_df = valid_df.select(
        "order_id", POLLED_AT, "obj_id", "payplan_id", "paid", "order_roles"
    )
    arrivals.follow(polls_df, warehouse, LIVE_FEES, merge_fees)
    return warehouse.rows(LIVE_FEES)


def stream_poll_dedup(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    arrivals: Arrivals = CATCH_UP,
) -> DataFrame:
    """Deduplicate overlapping order polls into a change log, keeping the first delivery of each version.

    A version can be redelivered after an unbounded delay, which no watermark can cover. The stream
    is therefore stateless and deduplicates against the change log itself. Each batch reads only
    the log files whose order ID range contains one of its orders.
    """
    source, warehouse = settings.open(spark, source_dir)

    def append_new_versions(batch_df: DataFrame) -> None:
        deduplicated_df = get_first_per_key(batch_df, ORDER_VERSIONS.key, [POLLED_AT])
        warehouse.append(ORDER_VERSIONS, deduplicated_df, once_per=ORDER_VERSIONS.key)

    polls_df = arrivals.read(source, SERVICE_ORDERS).select(
        *ORDER_VERSIONS.schema.names
    )
    arrivals.follow(polls_df, warehouse, ORDER_VERSIONS, append_new_versions)
    return warehouse.rows(ORDER_VERSIONS)
