"""Fetch all source records for a set of encounters from the record stores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.incremental.extracts import taking_news
from wardhouse.incremental.progress import run_number
from wardhouse.incremental.state import VERSIONS, RecordStore
from wardhouse.operators.joins import join_records
from wardhouse.operators.polls import POLLED_AT
from wardhouse.operators.sets import union_all
from wardhouse.plans.parallel import run_in_parallel
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.schemas import (
    ADMISSIONS,
    BILLING_TRANSACTIONS,
    ENCOUNTER_KEY,
    LAB_REQUESTS,
    SERVICE_ORDERS,
    SourceTable,
)
from wardhouse.storage.folders import materialized

ENCOUNTER_SOURCES = (ADMISSIONS, SERVICE_ORDERS, LAB_REQUESTS, BILLING_TRANSACTIONS)

DISCHARGE_RECORDS = Table(
    "discharge_records",
    """run_no int, table_name string, record_key string, patient_id bigint, admission_id bigint,
    polled_at timestamp_ntz, status string""",
    clustered_by=ENCOUNTER_KEY,
)


def fetch_encounters(
    warehouse: Warehouse,
    encounters: DataFrame,
    tables: Sequence[SourceTable] = ENCOUNTER_SOURCES,
) -> dict[SourceTable, DataFrame]:
    """Return the stored records for `encounters`, keyed by table, with all source columns.

    A record is matched only on the encounter key of its latest poll. No extracts are read, and store
    files that cannot contain matching records are skipped.
    """

    def fetch(table: SourceTable) -> DataFrame:
        return (
            RecordStore(warehouse, table)
            .fetch(encounters, ENCOUNTER_KEY)
            .drop(VERSIONS)
        )

    return dict(zip(tables, run_in_parallel(warehouse.spark, fetch, tables)))


def _exclude_already_fetched(
    warehouse: Warehouse, discharges: DataFrame, run_no: int
) -> DataFrame:
    """Exclude discharges that were redelivered, or written by a run that failed before advancing its watermarks."""
    fetched = warehouse.read_for(DISCHARGE_RECORDS, discharges, ENCOUNTER_KEY).filter(
        F.col("table_name") == ADMISSIONS.name
    )
    new_discharges = join_records(
        discharges, fetched, [*ENCOUNTER_KEY, POLLED_AT], "left_anti"
    )
    return join_records(
        new_discharges,
        fetched.filter(F.col("run_no") == run_no),
        ENCOUNTER_KEY,
        "left_anti",
    )


def encounter_record_fetch(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the admission, orders, lab requests and transactions for each discharge reported since the last run.

    The output is used by medical coders and claims clerks. New polls are merged into the record stores first.
    A discharged encounter is fetched whenever its admission has a newer poll, even if unchanged and regardless
    of status. The table is append-only, and the records of all runs are returned.
    """
    source, warehouse = settings.open(spark, source_dir)
    run_no = run_number(warehouse, encounter_record_fetch.__name__)
    with taking_news(source, warehouse, DISCHARGE_RECORDS) as incremental_source:
        incremental_source.stores(*ENCOUNTER_SOURCES)
        admissions = incremental_source.recent(
            ADMISSIONS, columns=[POLLED_AT, "discharged_at"]
        )
        discharges = admissions.filter(F.isnotnull("discharged_at")).select(
            *ENCOUNTER_KEY, POLLED_AT
        )
        if warehouse.has(DISCHARGE_RECORDS):
            discharges = _exclude_already_fetched(warehouse, discharges, run_no)
        record_dfs = (
            records.withColumns(
                {
                    "run_no": F.lit(run_no),
                    "table_name": F.lit(table.name),
                    "record_key": F.concat_ws("|", *table.key),
                }
            ).select(*DISCHARGE_RECORDS.schema.names)
            for table, records in fetch_encounters(
                warehouse, materialized(discharges)
            ).items()
        )
        warehouse.append(DISCHARGE_RECORDS, union_all(record_dfs))
    return warehouse.rows(DISCHARGE_RECORDS)
