"""Accumulating snapshot of approval, result and billing milestones per request line, built from four sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import elapsed_seconds
from wardhouse.functions.values import null_to_zero
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.billing.transactions import is_revenue
from wardhouse.operators.joins import join_records, lookup
from wardhouse.operators.polls import POLLED_AT
from wardhouse.operators.ranking import get_first_per_key
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.plans.warehouse import LoadCounts, Warehouse
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import (
    BILLING_TRANSACTIONS,
    ENCOUNTER_KEY,
    LAB_REQUESTS,
    OBSERVATIONS,
    SERVICE_ORDERS,
)

LAB_MILESTONES = Table(
    "fact_lab_milestones",
    """form_number bigint, obj_id string, order_no int, form_kind string, status string, requested_at timestamp_ntz,
    approved_at timestamp_ntz, result_count bigint, resulted_at timestamp_ntz, turnaround_seconds bigint,
    billed_at timestamp_ntz""",
    key=LAB_REQUESTS.key,
)

_RESULT_JOIN_KEY = (*ENCOUNTER_KEY, "lab_ref")


def _lab_observations(observations: DataFrame) -> DataFrame:
    return observations.filter(F.col("feed") == "lab").withColumn(
        "lab_ref", F.substring_index("order_ref", "^", 2)
    )


def summarize_current_results(observations: DataFrame) -> DataFrame:
    """Return the count and latest time of current, non-nullified results per encounter and lab reference."""
    latest_results = get_first_per_key(
        _lab_observations(observations),
        [*_RESULT_JOIN_KEY, "obj_id"],
        [F.desc("obs_id")],
    )
    grouped_results = latest_results.filter(F.col("status") != "nullified").groupBy(
        *_RESULT_JOIN_KEY
    )
    return grouped_results.agg(
        F.count("*").alias("result_count"), F.max("observed_at").alias("resulted_at")
    )


def get_billing_times(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """For each billed order, return the earliest `final_at` among the revenue transactions on its bill."""
    revenue = transactions.filter(is_revenue() & (F.col("billing_id") != ""))
    bills = revenue.groupBy("billing_id").agg(F.min("final_at").alias("billed_at"))
    return lookup(orders, bills, ["billing_id"], required=True).select(
        "order_id", "billed_at"
    )


def build_milestones(
    requests: DataFrame,
    polls: DataFrame,
    result_summary: DataFrame,
    billing_times: DataFrame,
) -> DataFrame:
    """Build one row per request line from `polls`, `summarize_current_results` and `get_billing_times`."""
    grouped_approvals = polls.filter(F.col("status") == "approved").groupBy(
        *LAB_REQUESTS.key
    )
    approval_times = grouped_approvals.agg(F.min(POLLED_AT).alias("approved_at"))
    lines = join_records(requests, approval_times, LAB_REQUESTS.key, "left")
    return lookup(
        lookup(lines, result_summary, _RESULT_JOIN_KEY), billing_times, ["order_id"]
    ).withColumns(
        {
            "requested_at": F.col("created_at"),
            "result_count": null_to_zero("result_count"),
            "turnaround_seconds": elapsed_seconds("created_at", "resulted_at"),
        }
    )


def load_lab_milestones(source: Extracts, warehouse: Warehouse) -> LoadCounts:
    """Recompute and upsert request lines that have a poll, result, order or bill in the lookback window."""
    result_changes = _lab_observations(source.recent_rows(OBSERVATIONS)).select(
        *_RESULT_JOIN_KEY
    )
    billing_changes = source.touched(
        SERVICE_ORDERS,
        ["order_id"],
        [source.touched(BILLING_TRANSACTIONS, ["billing_id"])],
    )
    requests = source.recent(LAB_REQUESTS, following=[result_changes, billing_changes])
    orders = source.current(SERVICE_ORDERS, near=requests)
    billing_times = get_billing_times(
        orders, source.current(BILLING_TRANSACTIONS, near=orders, by=["billing_id"])
    )
    result_summary = summarize_current_results(
        source.current(OBSERVATIONS, near=requests, by=ENCOUNTER_KEY)
    )
    polls = source.history(LAB_REQUESTS, near=requests)
    return warehouse.merge(
        LAB_MILESTONES, build_milestones(requests, polls, result_summary, billing_times)
    )


@incremental(LAB_MILESTONES)
def fact_lab_milestones(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load approval, result and billing milestones per request line, updating them for late-arriving data."""
    source, warehouse = settings.open(spark, source_dir)
    load_lab_milestones(source, warehouse)
    return warehouse.rows(LAB_MILESTONES)
