"""Reconciliation of billed amounts with charges, and change detection for billing transactions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.values import case_when, null_to_zero
from wardhouse.hospital import is_active_order
from wardhouse.marts.billing.transactions import is_revenue
from wardhouse.marts.pharmacy.lines import has_admission, is_final
from wardhouse.operators.changes import detect_changes
from wardhouse.operators.polls import POLLED_AT
from wardhouse.operators.sets import union_all
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import columns
from wardhouse.sources.schemas import (
    BILLING_TRANSACTIONS,
    ENCOUNTER_KEY,
    PRESCRIPTIONS,
    SERVICE_ORDERS,
)

# Differences of less than one currency unit are treated as balanced.
TOLERANCE = 1

_AMOUNT_TYPES = {
    "service_amount": "decimal(30,2)",
    "drug_amount": "decimal(38,4)",
    "billed_amount": "decimal(30,2)",
}
_CHANGE_REPORT_COLUMNS = columns(
    "transaction_id, change_type, status, bill_status, invoice_id, payment_id, old_status, old_bill_status"
)


def _select_ledger_amounts(df: DataFrame, amount: Column, alias: str) -> DataFrame:
    """Select a ledger's amounts with nulls as zero, so a null sum means the encounter has no rows in that ledger."""
    return df.filter(F.isnotnull("patient_id") & has_admission()).select(
        *ENCOUNTER_KEY, null_to_zero(amount).alias(alias)
    )


def reconcile_encounters(
    orders: DataFrame, prescriptions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return service and drug charges, the billed amount, their difference and a `finding` for each encounter.

    The three ledgers are unioned and summed in a single aggregation to avoid joins.
    """
    drug_lines = (
        prescriptions.filter(is_final())
        .select(*ENCOUNTER_KEY, F.inline("dispenses"))
        .filter(F.col("status") == "normal")
        .withColumn("price", F.explode("drug_lines.total_price"))
    )
    net_price = F.when(F.col("return_ind") == "1", F.negative("price")).otherwise(
        F.col("price")
    )
    ledgers = [
        _select_ledger_amounts(
            orders.filter(is_active_order()), F.col("tariff"), "service_amount"
        ),
        _select_ledger_amounts(drug_lines, net_price, "drug_amount"),
        _select_ledger_amounts(
            transactions.filter(is_revenue()), F.col("amount"), "billed_amount"
        ),
    ]
    totals = (
        union_all(ledgers)
        .groupBy(*ENCOUNTER_KEY)
        .agg(*(F.sum(name).alias(name) for name in _AMOUNT_TYPES))
    )
    services, drugs, billed = (
        null_to_zero(name).cast(amount_type).alias(name)
        for name, amount_type in _AMOUNT_TYPES.items()
    )
    difference = (billed - services - drugs).cast("decimal(38,4)")
    rules = [
        (F.isnull("billed_amount"), "unbilled"),
        (F.isnull("service_amount") & F.isnull("drug_amount"), "no_charges"),
        (F.abs(difference) < TOLERANCE, "balanced"),
    ]
    finding = case_when(rules, default="differs")
    return totals.select(
        *ENCOUNTER_KEY,
        services,
        drugs,
        billed,
        difference.alias("difference"),
        finding.alias("finding")
    )


def encounter_billing_reconcile(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile each encounter's service and drug charges with the billed amount to detect under- or overbilling."""
    source = settings.source(spark, source_dir)
    return reconcile_encounters(
        *map(source.current, (SERVICE_ORDERS, PRESCRIPTIONS, BILLING_TRANSACTIONS))
    )


def billing_change_detection(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each recently polled transaction as inserted, modified or unchanged relative to its previous state."""
    source = settings.source(spark, source_dir)
    recent_df = (
        source.starting(settings.recent_from)
        .recent(BILLING_TRANSACTIONS)
        .drop(POLLED_AT)
    )
    previous_df = source.before(settings.recent_from).current(BILLING_TRANSACTIONS)
    return detect_changes(
        recent_df,
        previous_df,
        BILLING_TRANSACTIONS.key,
        keep_old=["status", "bill_status"],
        null_in_key=False,
    ).select(*_CHANGE_REPORT_COLUMNS)
