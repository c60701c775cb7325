"""Daily patient counts from the stream of admission polls.

Structured Streaming has no exact distinct count, and its `dropDuplicates` shuffles every row, which would
send all rows for a hot patient ID to one task. Patients are counted per fixed ID range instead: this allows
partial aggregation before the shuffle, bounds state by the range size, and the ranges sum to the daily total.
"""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from wardhouse.functions.values import code_label
from wardhouse.hospital import insurer_payer_class, has_active_status
from wardhouse.marts.indicators.feeds import DAY, TOTAL
from wardhouse.marts.indicators.patients import PATIENTS_BY_PAYER, PAYER_LOOKBACK_DAYS
from wardhouse.operators.polls import POLLED_AT
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import STAGING, Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.schemas import ADMISSIONS
from wardhouse.storage.folders import spooled
from wardhouse.streaming.arrivals import CATCH_UP, Arrivals

log = logging.getLogger(__name__)

LIVE_PATIENT_COUNTS = replace(PATIENTS_BY_PAYER.table, name="live_patients_by_payer")
RANGE_COUNTS = Table(
    "live_patients_by_id_range",
    f"{LIVE_PATIENT_COUNTS.columns}, id_range bigint",
    key=(*LIVE_PATIENT_COUNTS.key, "id_range"),
    layer=STAGING,
    stamped=False,
)

# Each range covers the 16,384 patient IDs that differ only in this many low-order bits.
ID_RANGE_BITS = 14

# Name of the observed metric that counts late rows in each batch's progress.
LATENESS = "lateness"

_SECONDS_PER_DAY = 86_400


def count_patients_by_id_range(polls_df: DataFrame) -> DataFrame:
    """Count distinct patients per admission day, payer class and ID range, for rows polled within the lookback window.

    Lateness depends only on the row itself, not on micro-batch boundaries. The watermark only
    evicts state for days that in-order polls can no longer update.
    """
    days_late = F.datediff(POLLED_AT, "admitted_at")
    is_too_late = days_late > code_label("payer_class", PAYER_LOOKBACK_DAYS)
    # Event time must be time zone aware. Derive it from epoch days to avoid depending on the session time zone.
    event_day = F.timestamp_seconds(
        F.unix_date(F.to_date("admitted_at")).cast("bigint") * _SECONDS_PER_DAY
    )
    return (
        polls_df.filter(has_active_status() & (days_late >= 0))
        .select(
            "patient_id",
            POLLED_AT,
            "admitted_at",
            insurer_payer_class().alias("payer_class"),
        )
        .observe(LATENESS, F.count_if(is_too_late).alias("rows"))
        .filter(~is_too_late)
        .select(event_day.alias("day"), "payer_class", "patient_id")
        .withWatermark("day", f"{max(PAYER_LOOKBACK_DAYS.values()) + 1} days")
        .groupBy(
            "day",
            "payer_class",
            F.shiftright("patient_id", ID_RANGE_BITS).alias("id_range"),
        )
        .agg(F.size(F.collect_set("patient_id")).alias(TOTAL))
        .withColumn(
            DAY,
            F.date_from_unix_date(
                (F.unix_seconds("day") / _SECONDS_PER_DAY).cast("int")
            ),
        )
        .drop("day")
    )


def revise_feed(warehouse: Warehouse, revised_ranges: DataFrame) -> None:
    """Upsert a batch's updated range counts and recompute totals for the days it may have affected."""
    # Evaluating a stateful batch updates the state store, so it is read exactly once. The streaming
    # session has adaptive query execution disabled, so the remaining steps use the warehouse's session.
    with spooled(revised_ranges, read_in=warehouse.spark) as counts_df:
        first_day = counts_df.agg(F.min(DAY)).first()[0]
        if first_day is None:
            return
        warehouse.stored(RANGE_COUNTS).upsert(counts_df, warehouse.run_time)
    affected_df = warehouse.read(RANGE_COUNTS).filter(F.col(DAY) >= first_day)
    warehouse.publish(
        LIVE_PATIENT_COUNTS,
        affected_df.groupBy(*LIVE_PATIENT_COUNTS.key).agg(F.sum(TOTAL).alias(TOTAL)),
    )


def _warn_on_late_data(progress: StreamingQueryProgress) -> None:
    batch_label = f"{LIVE_PATIENT_COUNTS.location}, batch {progress.batchId}"
    num_late = progress.observedMetrics[LATENESS]["rows"]
    log.log(
        logging.WARNING if num_late else logging.INFO,
        "%s: %d rows came too late to count",
        batch_label,
        num_late,
    )
    if any(operator.numRowsDroppedByWatermark for operator in progress.stateOperators):
        log.warning(
            "%s: some polls arrived out of order, after their days were closed",
            batch_label,
        )


def stream_daily_counts(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    arrivals: Arrivals = CATCH_UP,
) -> DataFrame:
    """Maintain the feed of daily patient counts per payer class as admission polls arrive in order.

    A day is updated and marked unsent only within its lookback window. Later rows are dropped and their count logged.
    """
    source, warehouse = settings.open(spark, source_dir)
    counts_df = count_patients_by_id_range(arrivals.read(source, ADMISSIONS))
    arrivals.follow(
        counts_df,
        warehouse,
        LIVE_PATIENT_COUNTS,
        partial(revise_feed, warehouse),
        report=_warn_on_late_data,
    )
    return warehouse.rows(LIVE_PATIENT_COUNTS)
