"""Change detection for request lines across polls."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.incremental.jobs import incremental
from wardhouse.operators.conform import conform_to_schema
from wardhouse.operators.joins import flag_key_exists, lacking_key
from wardhouse.operators.polls import (
    LAST_POLLED_AT,
    NEWLY_REFUSED,
    POLLED_AT,
    REFUSED_POLLS,
    upsert_lifecycle_polls,
)
from wardhouse.operators.sets import apply_to_distinct_rows, anti_join_rows
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import POLL_OUTCOME_COLUMNS, STAGING, Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import LAB_REQUESTS
from wardhouse.sources.text_files import read_csv, write_csv
from wardhouse.storage.folders import UniqueFolder

log = logging.getLogger(__name__)

LINE_KEY = LAB_REQUESTS.key

REQUEST_STATES = Table(
    "request_states",
    f"form_number bigint, obj_id string, order_no int, status string, order_id string, {POLL_OUTCOME_COLUMNS}",
    key=LINE_KEY,
    layer=STAGING,
    stamped=False,
)

EXPORTED_COLUMNS = """form_number bigint, obj_id string, order_no int, form_kind string, patient_id bigint,
    status string, order_id string, created_at timestamp_ntz, diagnosis string"""
PREVIEW_ROWS = 2


def load_request_states(source: Extracts, warehouse: Warehouse) -> int:
    """Upsert recent request polls in chronological order and return the number of skipped rows."""
    polls = source.recent_rows(LAB_REQUESTS).select(
        *LINE_KEY, POLLED_AT, "status", "order_id"
    )
    existing = warehouse.read_for_polls(REQUEST_STATES, polls, F.col(LAST_POLLED_AT))
    changes = upsert_lifecycle_polls(
        existing, polls, LINE_KEY, "order_id", F.col("status") == "new"
    )
    metrics = Observation()
    warehouse.apply(
        REQUEST_STATES, changes.observe(metrics, F.sum(NEWLY_REFUSED).alias("rows"))
    )
    skipped_count = metrics.get["rows"] or 0
    if skipped_count:
        log.warning(
            "%s: skipped %d rows that name another order than the stored one",
            REQUEST_STATES.location,
            skipped_count,
        )
    return skipped_count


@incremental(REQUEST_STATES)
def lab_order_lifecycle_load(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert request lines, whose order id is only assigned on approval.

    A line with status `new` accepts any poll. After that, polls with a conflicting order id are skipped
    and counted, so that a request is never silently reassigned to a different order.
    """
    source, warehouse = settings.open(spark, source_dir)
    for extracts, target in settings.instalments(source, warehouse, REQUEST_STATES):
        load_request_states(extracts, target)
    return (
        warehouse.rows(REQUEST_STATES)
        .withColumnRenamed(REFUSED_POLLS, "skipped_polls")
        .drop(LAST_POLLED_AT)
    )


def find_new_or_changed_rows(incoming: DataFrame, previous: DataFrame) -> DataFrame:
    """Return incoming request states absent from `previous`, with `key_known` set if their line and order exist there."""
    key = [*LINE_KEY, "order_id"]
    previous_states = previous.select(*key, "status")

    def compare_with_previous(states: DataFrame) -> DataFrame:
        return flag_key_exists(
            anti_join_rows(states, previous_states),
            previous_states,
            key,
            "key_known",
            null_safe=True,
        )

    return apply_to_distinct_rows(
        incoming.select(*key, "status"), compare_with_previous
    )


def extract_row_difference(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return recently extracted request rows that match no earlier row, preserving duplicates."""
    source = settings.source(spark, source_dir)
    incoming = source.starting(settings.recent_from).recent_rows(LAB_REQUESTS)
    return find_new_or_changed_rows(
        incoming, source.before(settings.recent_from).rows(LAB_REQUESTS)
    )


def lines_first_polled_since(source: Extracts, start_date: date) -> DataFrame:
    """Return the latest state of request lines first polled on or after `start_date`."""
    return lacking_key(
        source.starting(start_date).recent(LAB_REQUESTS),
        source.before(start_date).rows(LAB_REQUESTS),
        LINE_KEY,
    )


def changeset_export(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export newly inserted request lines as CSV files for manual review.

    The files are written to a new folder under the warehouse's `exports`. Returns the data read back
    from them, so callers can verify that the free-text diagnoses round-trip without loss.
    """
    source, warehouse = settings.open(spark, source_dir)
    schema = StructType.fromDDL(EXPORTED_COLUMNS)
    export_dir = UniqueFolder(
        spark, f"{warehouse.folder}/exports", f"new-request-lines-{settings.run_day}"
    ).path
    metrics = Observation()
    new_lines = conform_to_schema(
        lines_first_polled_since(source, settings.recent_from), schema
    )
    write_csv(
        new_lines.observe(metrics, F.count("*").alias("rows")),
        export_dir,
        order=LINE_KEY,
    )
    exported = read_csv(spark, export_dir, schema)
    preview_keys = [
        tuple(key)
        for key in exported.select(*LINE_KEY).orderBy(*LINE_KEY).take(PREVIEW_ROWS)
    ]
    log.info(
        "exported %d new request lines to %s, starting with %s",
        metrics.get["rows"],
        export_dir,
        preview_keys,
    )
    return exported
