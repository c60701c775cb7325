"""Cost of dispensed drugs, based on the purchase price as of the dispense time."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.numbers import rounded_sum, split_decimal
from wardhouse.functions.times import month_start
from wardhouse.functions.values import null_to_zero
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.pharmacy.dispenses import DISPENSED_LINE_KEY
from wardhouse.marts.pharmacy.lines import explode_dispensed_lines, is_final
from wardhouse.operators.asof import asof_join
from wardhouse.operators.joins import having_key
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import (
    BILLING_TRANSACTIONS,
    CATALOG_OBJECTS,
    ENCOUNTER_KEY,
    PRESCRIPTIONS,
)

DRUG_COSTS = Table(
    "fact_drug_cost",
    """prescription_id string, order_id string, seq_no int, billing_id string, drug_id string,
    dispensed_at timestamp_ntz, unit_price decimal(30,4), total_price decimal(30,4), purchase_id string,
    delivered_at timestamp_ntz, unit_cost decimal(15,4)""",
)

_TOTAL_TYPE = "decimal(38,4)"


def extract_purchases(catalog: DataFrame) -> DataFrame:
    """Explode catalog purchases into one row per drug and distinct delivery."""
    return catalog.select(
        F.col("obj_id").alias("drug_id"), F.inline("purchases")
    ).distinct()


def with_last_purchase(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Join each line to the latest deliveries of its drug as of the dispense time, keeping ties."""
    return asof_join(
        lines, deliveries, ["drug_id"], time="dispensed_at", known_at="delivered_at"
    )


def compute_monthly_margins(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Aggregate sales, cost and margin per drug and month, net of returns.

    For deliveries with the same timestamp, the highest unit cost is used. The margin includes only
    lines with a known price, quantity and cost, so that missing data cannot inflate it.
    """
    unit_costs = deliveries.groupBy("drug_id", "delivered_at").agg(
        F.max("unit_cost").alias("unit_cost")
    )
    sign = F.when(F.col("is_return"), -1).otherwise(1)
    signed_lines = lines.filter(
        (F.col("dispense_status") == "final") & F.isnotnull("dispensed_at")
    ).select(
        "drug_id",
        "dispensed_at",
        (sign * F.col("total_price")).alias("sales"),
        sign.alias("sign"),
        "quantity",
    )
    # Quantity times unit cost can exceed the maximum decimal precision, so the integer and fractional parts
    # of the quantity are costed separately, scaled by 10,000, and only their total is rounded.
    integer_qty, fractional_qty = split_decimal("quantity")
    scaled_unit_cost = F.when(
        F.isnotnull("sales"), F.col("sign") * F.col("unit_cost") * 10_000
    ).cast("decimal(15,0)")
    integer_cost = F.try_multiply(integer_qty, scaled_unit_cost)
    scaled_net_cost = rounded_sum(
        null_to_zero(F.sum("cost")), null_to_zero(F.sum("fraction_cost"))
    )
    net_cost = (scaled_net_cost * Decimal("0.0001")).cast(_TOTAL_TYPE)
    costed_sales = null_to_zero(F.sum(F.when(F.isnotnull("cost"), F.col("sales"))))
    return (
        with_last_purchase(signed_lines, unit_costs)
        .withColumns(
            {
                "cost": integer_cost,
                "fraction_cost": F.when(
                    integer_cost.isNotNull(), fractional_qty * scaled_unit_cost
                ),
            }
        )
        .groupBy("drug_id", month_start("dispensed_at").alias("month_start"))
        .agg(
            F.count("*").alias("line_count"),
            F.count("cost").alias("costed_lines"),
            null_to_zero(F.sum("sales")).cast(_TOTAL_TYPE).alias("net_sales"),
            net_cost.alias("net_cost"),
            (costed_sales - net_cost).cast(_TOTAL_TYPE).alias("margin"),
        )
    )


@incremental(DRUG_COSTS)
def fact_drug_cost(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append newly billed drug lines with the latest purchase as of their dispense time.

    Deliveries with the same timestamp produce one row each. Lines dispensed before any purchase have a null cost.
    """
    source, warehouse = settings.open(spark, source_dir)
    catalog = source.current(CATALOG_OBJECTS)
    prescriptions = source.recent(
        PRESCRIPTIONS, following=[source.touched(BILLING_TRANSACTIONS, ENCOUNTER_KEY)]
    )
    lines = explode_dispensed_lines(prescriptions.filter(is_final()), catalog)
    billing_key = ["billing_id", *ENCOUNTER_KEY]
    billed_lines = having_key(
        lines,
        source.history(BILLING_TRANSACTIONS, near=lines, by=billing_key),
        billing_key,
    )
    warehouse.append(
        DRUG_COSTS,
        with_last_purchase(billed_lines, extract_purchases(catalog)),
        once_per=DISPENSED_LINE_KEY,
    )
    return warehouse.rows(DRUG_COSTS)


def drug_margin_monthly(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report monthly sales, cost and margin per drug from dispenses, returns and purchase prices."""
    source = settings.source(spark, source_dir)
    catalog = source.current(CATALOG_OBJECTS)
    lines = explode_dispensed_lines(
        source.current(PRESCRIPTIONS).filter(is_final()), catalog
    )
    return compute_monthly_margins(lines, extract_purchases(catalog))
