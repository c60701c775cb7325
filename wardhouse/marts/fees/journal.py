"""Append-only payroll journal of the clinician fees posted at each monthly close. Earlier closes are never reopened."""

import logging
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import DayRange, timestamp_ntz_lit, month_start, start_of
from wardhouse.functions.values import case_when, null_to_zero
from wardhouse.operators.nested import inline_fields
from wardhouse.operators.sets import union_all
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import AUDIT, Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import SERVICE_ORDERS

log = logging.getLogger(__name__)

# Balances are tracked per line, clinician and month, so a reassigned line is reversed under its original key.
ITEM_KEY = ("order_id", "role_no", "employee_id", "pay_month")

# Both tables are loaded as of the close date, regardless of when the job runs.
JOURNAL = Table(
    "payroll_journal",
    """close_date date, order_id string, role_no int, employee_id bigint, pay_month date, entry_type string,
    amount decimal(30,2), balance decimal(15,2)""",
    partition_by=("close_date",),
    stamped=False,
)
CLOSES = Table(
    "payroll_closes",
    "close_date date, entries bigint, amount decimal(38,2)",
    layer=AUDIT,
    stamped=False,
)


def get_due_fees(orders: DataFrame, close_date: date) -> DataFrame:
    """Return the item key and `fee` of each valid incentive line verified before `close_date`."""
    fields = inline_fields(
        "mart_lines", "role_no", "employee_id", "verified_at", "fee", "status"
    )
    lines = orders.filter(F.col("status").isin("new", "normal")).select(
        "order_id", fields
    )
    is_due = (
        (F.col("status") != "nullified")
        & F.isnotnull("employee_id")
        & (F.col("verified_at") < timestamp_ntz_lit(close_date))
    )
    return (
        lines.filter(is_due)
        .withColumn("pay_month", month_start("verified_at"))
        .select(*ITEM_KEY, "fee")
    )


def build_journal_entries(
    due_fees: DataFrame, posted_entries: DataFrame, close_date: date
) -> DataFrame:
    """Build a journal entry for each item whose total in `due_fees` differs from its total in `posted_entries`.

    Entries for the month just ended are 'regular'. For earlier months, an entry is 'late' if the previous balance
    is zero, a 'reversal' if the new balance is zero, and otherwise a 'correction'.
    """
    balance = F.col("balance")
    previous_balance = F.col("previous")
    entry_type_rules = [
        (F.col("pay_month") == DayRange.month_before(close_date).first, "regular"),
        (previous_balance == 0, "late"),
        (balance == 0, "reversal"),
    ]
    return (
        union_all([due_fees, posted_entries.select(*ITEM_KEY, "amount")])
        .groupBy(*ITEM_KEY)
        .agg(
            null_to_zero(F.sum("fee")).alias("balance"),
            null_to_zero(F.sum("amount")).alias("previous"),
        )
        .filter(balance != previous_balance)
        .withColumns(
            {"close_date": F.lit(close_date), "amount": balance - previous_balance}
        )
        .withColumn("entry_type", case_when(entry_type_rules, default="correction"))
    )


def get_last_close_date(warehouse: Warehouse, table: Table = CLOSES) -> date:
    """Return the latest close date loaded into `table`, or `date.min` if there is none."""
    return max(
        (load.run_time.date() for load in warehouse.stored(table).loads()),
        default=date.min,
    )


def close_payroll(source: Extracts, warehouse: Warehouse, close_date: date) -> None:
    """Post a payroll close in a single journal write, using extracts up to and including `close_date`.

    Does nothing if this close or a later one is already posted.
    """
    warehouse_at_close = warehouse.at(start_of(close_date))
    if close_date <= get_last_close_date(warehouse) or close_date < get_last_close_date(
        warehouse, JOURNAL
    ):
        log.info("%s: nothing more can be booked on %s", JOURNAL.location, close_date)
        return
    if close_date > get_last_close_date(warehouse, JOURNAL):
        orders = source.before(close_date + timedelta(days=1)).current(SERVICE_ORDERS)
        warehouse_at_close.append(
            JOURNAL,
            build_journal_entries(
                get_due_fees(orders, close_date), warehouse.read(JOURNAL), close_date
            ),
        )
    entries = warehouse.read(JOURNAL).filter(F.col("close_date") == close_date)
    totals = entries.agg(
        F.count("*").alias("entries"), null_to_zero(F.sum("amount")).alias("amount")
    )
    warehouse_at_close.append(
        CLOSES, totals.withColumn("close_date", F.lit(close_date))
    )


def payroll_adjustment_journal(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    close_dates: Collection[date] | None = None,
) -> DataFrame:
    """Post clinicians' incentive fees at each close, with adjustments for late, voided, repriced and reassigned lines.

    `close_dates` defaults to every month start after the first report day, up to and including the run day.
    Returns the full journal, in which each item's amounts sum to its latest balance.
    """
    source, warehouse = settings.open(spark, source_dir)
    if close_dates is None:
        elapsed_days = (settings.run_day - settings.first_report_day).days
        days = (
            settings.run_day - timedelta(days=offset) for offset in range(elapsed_days)
        )
        close_dates = [day for day in days if day.day == 1]
    for close_date in sorted(close_dates):
        close_payroll(source, warehouse, close_date)
    return warehouse.rows(JOURNAL)
