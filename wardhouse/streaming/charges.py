"""Running charges per encounter, from the streams of order and admission polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.values import holds, null_to_zero
from wardhouse.hospital import is_active_order
from wardhouse.incremental.state import RecordStore
from wardhouse.operators.joins import join_records
from wardhouse.operators.polls import POLLED_AT
from wardhouse.operators.sets import union_all
from wardhouse.plans.parallel import run_in_parallel
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.schemas import (
    ADMISSIONS,
    ENCOUNTER_KEY,
    SERVICE_ORDERS,
    SourceTable,
)
from wardhouse.storage.folders import materialized, spooled
from wardhouse.streaming.arrivals import CATCH_UP, Arrivals

# The subset of each extract's columns that the stream stores as state.
CHARGED_ORDERS = SourceTable(
    "charged_orders",
    "order_id string, patient_id bigint, admission_id bigint, status string, paid string, tariff decimal(15,2)",
    key=SERVICE_ORDERS.key,
    active_at=POLLED_AT,
    watched=ENCOUNTER_KEY,
    found_by=(ENCOUNTER_KEY,),
)
CHARGED_ADMISSIONS = SourceTable(
    "charged_admissions",
    "patient_id bigint, admission_id bigint, payplan_id int, discharged_at timestamp_ntz",
    key=ENCOUNTER_KEY,
    active_at=POLLED_AT,
)
ENCOUNTER_CHARGES = Table(
    "live_encounter_charges",
    """patient_id bigint, admission_id bigint, has_admission boolean, payplan_id int, discharged_at timestamp_ntz,
    order_count bigint, charged decimal(30,2), unpaid decimal(30,2)""",
    key=ENCOUNTER_KEY,
    restated=True,
)


def aggregate_encounter_charges(
    orders_df: DataFrame, admissions_df: DataFrame
) -> DataFrame:
    """Return active order totals, with one row per encounter that has an admission or an active order."""
    unpaid_tariff = F.when(~holds(F.col("paid") == "1"), F.col("tariff"))
    totals = {
        "order_count": F.count("*"),
        "charged": F.sum("tariff"),
        "unpaid": F.sum(unpaid_tariff),
    }
    grouped_orders = (
        orders_df.filter(is_active_order())
        .dropna(subset=ENCOUNTER_KEY)
        .groupBy(*ENCOUNTER_KEY)
    )
    charges_df = grouped_orders.agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return join_records(admissions_df, charges_df, ENCOUNTER_KEY, "full").withColumns(
        {
            "has_admission": F.isnotnull(POLLED_AT),
            **{name: null_to_zero(name) for name in totals},
        }
    )


def update_encounter_charges(
    warehouse: Warehouse, order_polls: DataFrame, admission_polls: DataFrame
) -> None:
    """Merge a batch of polls, in any order, and recompute charges for the affected encounters.

    The order store tracks every encounter an order previously belonged to, so replaying a batch after a failure
    at any point gives the same result. Out-of-order polls are reported.
    """

    def merge_polls(extract: SourceTable) -> RecordStore:
        store = RecordStore(warehouse, extract)
        polls_df = (
            order_polls if extract == CHARGED_ORDERS else admission_polls
        ).select(*extract.schema.names)
        warehouse.read_for_polls(store.table, polls_df, F.col(POLLED_AT))
        store.merge(polls_df)
        return store

    order_store, admission_store = run_in_parallel(
        warehouse.spark, merge_polls, [CHARGED_ORDERS, CHARGED_ADMISSIONS]
    )
    if not warehouse.has(ENCOUNTER_CHARGES):
        # Initial load: no charges are stored yet, so every encounter with charges belongs to this batch.
        charges_df = aggregate_encounter_charges(
            order_store.records(), admission_store.records()
        )
        warehouse.restate(
            ENCOUNTER_CHARGES, charges_df, warehouse.read(ENCOUNTER_CHARGES)
        )
        return
    with spooled(
        union_all([order_store.history(order_polls), admission_polls])
        .select(*ENCOUNTER_KEY)
        .distinct()
    ) as affected_keys:
        lookups = [
            lambda: order_store.fetch(affected_keys, ENCOUNTER_KEY),
            lambda: admission_store.fetch(affected_keys),
            # Materialize because `restate` reads the superseded rows twice.
            lambda: materialized(warehouse.read_for(ENCOUNTER_CHARGES, affected_keys)),
        ]
        orders_df, admissions_df, superseded_df = run_in_parallel(
            warehouse.spark, lambda lookup: lookup(), lookups
        )
        warehouse.restate(
            ENCOUNTER_CHARGES,
            aggregate_encounter_charges(orders_df, admissions_df),
            superseded_df,
        )


def stream_encounter_charges(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    arrivals: Arrivals = CATCH_UP,
) -> DataFrame:
    """Maintain running charges per encounter, adjusting for orders that later polls void, reprice or reassign.

    Both extracts are streamed from the source directory. Either may lag the other, and polls may arrive out of order.
    """
    if arrivals.landing_dir:
        raise ValueError(
            "two extracts cannot share a landing folder; deliver them to the source folder"
        )
    source, warehouse = settings.open(spark, source_dir)

    def process_batch(batch_df: DataFrame) -> None:
        with spooled(batch_df, read_in=spark) as polls_df:
            update_encounter_charges(
                warehouse, polls_df.filter("is_order"), polls_df.filter("NOT is_order")
            )

    orders = arrivals.read(source, SERVICE_ORDERS).select(*CHARGED_ORDERS.schema.names)
    admissions = arrivals.read(source, ADMISSIONS).select(
        *CHARGED_ADMISSIONS.schema.names
    )
    stream_df = union_all(
        [
            orders.withColumn("is_order", F.lit(True)),
            admissions.withColumn("is_order", F.lit(False)),
        ]
    )
    arrivals.follow(stream_df, warehouse, ENCOUNTER_CHARGES, process_batch)
    return warehouse.rows(ENCOUNTER_CHARGES)
