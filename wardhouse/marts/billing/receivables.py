"""Daily point-in-time snapshots of corporate accounts receivable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import DayRange
from wardhouse.functions.values import null_to_zero
from wardhouse.hospital import is_corporate
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.billing.transactions import is_revenue
from wardhouse.operators.daily_levels import (
    END_DAY,
    FIRST_DAY,
    compute_daily_totals,
    with_effective_dates,
)
from wardhouse.operators.nested import explode_entries
from wardhouse.operators.polls import POLLED_AT
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.extracts import get_histories_where
from wardhouse.sources.schemas import BILLING_TRANSACTIONS

RECEIVABLES = Table(
    "receivables_ageing",
    """report_date date, company_id bigint, age_band string, open_count bigint, open_amount decimal(30,2),
    uninvoiced_amount decimal(30,2)""",
    key=("report_date", "company_id", "age_band"),
    restated=True,
)

# Age range of each band in days, as (inclusive start, exclusive end). None means unbounded.
AGE_BANDS = {"0-30": (None, 31), "31-60": (31, 61), "over 60": (61, None)}
UNKNOWN_AGE = "unknown"


def _age_band_interval(
    name: str, start_age: int | None = None, end_age: int | None = None
) -> Column:
    """Return a struct of the band name and the row's effective date range, clipped to the age band."""
    band_start, band_end = (
        F.date_add(F.to_date("final_at"), F.lit(age).cast("int"))
        for age in (start_age, end_age)
    )
    start = F.greatest(FIRST_DAY, band_start).alias(FIRST_DAY)
    end = F.least(END_DAY, band_end).alias(END_DAY)
    return F.struct(F.lit(name).alias("age_band"), start, end)


def compute_daily_receivables(
    polls: DataFrame, days: DayRange, corporate_plans: Sequence[int] | None = None
) -> DataFrame:
    """Aggregate unpaid corporate HIS transactions on final bills by company and age band, as of each day's polls."""
    is_open = (
        (F.col("ledger") == "his")
        & is_corporate(corporate_plans)
        & is_revenue()
        & F.isnull("payment_id")
    )
    history = get_histories_where(polls, BILLING_TRANSACTIONS, is_open).select(
        "transaction_id",
        POLLED_AT,
        "company_id",
        "final_at",
        "amount",
        "invoice_id",
        is_open.alias("is_open"),
    )
    known_age_bands = F.array(
        *(_age_band_interval(name, *bounds) for name, bounds in AGE_BANDS.items())
    )
    bands = F.when(
        F.isnull("final_at"), F.array(_age_band_interval(UNKNOWN_AGE))
    ).otherwise(known_age_bands)
    intervals = explode_entries(
        with_effective_dates(history, BILLING_TRANSACTIONS.key).filter("is_open"),
        bands,
        "band",
    )
    return compute_daily_totals(
        intervals.select(
            "band.*",
            null_to_zero("company_id").alias("company_id"),
            "amount",
            "invoice_id",
        ),
        days,
        key=["company_id", "age_band"],
        day="report_date",
        open_count=F.lit(1),
        open_amount=F.col("amount"),
        uninvoiced_amount=F.when(F.isnull("invoice_id"), F.col("amount")),
    ).filter(F.col("open_count") > 0)


@incremental(RECEIVABLES)
def receivables_ageing(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: DayRange | None = None,
    corporate_plans: Sequence[int] | None = None,
) -> DataFrame:
    """Maintain daily point-in-time snapshots of unpaid corporate transactions by company and age band.

    Restates `days`, which defaults to the reporting window up to the run date. Other dates are left unchanged.
    """
    source, warehouse = settings.open(spark, source_dir)
    days = days or settings.report_days(settings.run_day)
    snapshots = compute_daily_receivables(
        source.rows(BILLING_TRANSACTIONS), days, corporate_plans
    )
    warehouse.restate(
        RECEIVABLES,
        snapshots,
        warehouse.read(RECEIVABLES).filter(days.covers("report_date")),
    )
    return warehouse.rows(RECEIVABLES)
