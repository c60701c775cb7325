"""Monthly clinician fee totals across EHR and HIS."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import month_start
from wardhouse.functions.values import holds, null_to_zero
from wardhouse.hospital import is_ehr_order, is_active_order
from wardhouse.marts.fees.roles import FEE_TYPE, clinician_fee, performer_id
from wardhouse.operators.joins import having_key
from wardhouse.operators.nested import explode_entries
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.sources.schemas import SERVICE_ORDERS, STAFF


def summarize_monthly_fees(orders: DataFrame, staff: DataFrame) -> DataFrame:
    """Aggregate orders by month for each clinician in `staff`.

    Returns the order count, fees by source system, paid fees, and paid fees missing from the incentive mart.
    """
    role = F.col("role")
    is_paid = F.col("paid") == "1"
    in_mart = holds(F.array_contains("mart_lines.role_no", role["role_no"]))
    fee_conditions = {
        "ehr_fee": is_ehr_order(),
        "his_fee": ~is_ehr_order(),
        "paid_fee": is_paid,
        "unlisted_fee": is_paid & ~in_mart,
    }
    clinician_id = F.when(is_ehr_order(), performer_id(role)).otherwise(
        role["employee_id"]
    )
    # Rows are already partitioned by order, so this pre-aggregation needs no shuffle and avoids a distinct count.
    order_totals = (
        explode_entries(
            orders.filter(is_active_order() & F.isnotnull("ordered_at")),
            "order_roles",
            "role",
        )
        .groupBy(
            "order_id",
            clinician_id.alias("employee_id"),
            month_start("ordered_at").alias("month_start"),
        )
        .agg(
            *(
                F.sum(F.when(condition, clinician_fee(role))).alias(name)
                for name, condition in fee_conditions.items()
            )
        )
    )
    monthly_totals = order_totals.groupBy("employee_id", "month_start").agg(
        F.count("*").alias("order_count"),
        *(
            null_to_zero(F.sum(name)).cast(FEE_TYPE).alias(name)
            for name in fee_conditions
        )
    )
    return having_key(monthly_totals, staff, ["employee_id"])


def clinician_fees_monthly(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each clinician's monthly fees, including paid fees and those missing from the incentive mart."""
    source = settings.source(spark, source_dir)
    return summarize_monthly_fees(source.current(SERVICE_ORDERS), source.current(STAFF))
