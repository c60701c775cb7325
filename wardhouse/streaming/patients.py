"""Streaming job for patient polls."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardhouse.marts.patients.repair import CONTACT_COLUMNS, CONTACT_DETAILS
from wardhouse.operators.polls import POLLED_AT, SCD_ACTIVE, SCD_END, SCD_START
from wardhouse.plans.dimensions import VERSION_COLUMNS, Dimension
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import PATIENT_RECORDS
from wardhouse.streaming.arrivals import CATCH_UP, Arrivals

CONTACT_HISTORY = Dimension(
    Table(
        "patient_contact_history",
        f"patient_id bigint, {CONTACT_COLUMNS}, {VERSION_COLUMNS}",
        key=("patient_id", SCD_START),
    ),
    record_key=PATIENT_RECORDS.key,
    tracked=CONTACT_DETAILS,
)


def stream_patient_history(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    arrivals: Arrivals = CATCH_UP,
) -> DataFrame:
    """Maintain an SCD Type 2 history of patient identity and contact details. Polls may arrive in any order.

    A batch may contain several changes for one patient; each becomes a version, and all are stored in a single write.
    """
    source, warehouse = settings.open(spark, source_dir)
    polls_df = arrivals.read(source, PATIENT_RECORDS).select(
        "patient_id", POLLED_AT, *CONTACT_HISTORY.tracked
    )
    arrivals.follow(
        polls_df,
        warehouse,
        CONTACT_HISTORY.table,
        partial(CONTACT_HISTORY.load, warehouse),
    )
    return CONTACT_HISTORY.versions(warehouse).select(
        *CONTACT_HISTORY.table.key, *CONTACT_DETAILS, SCD_END, SCD_ACTIVE
    )
