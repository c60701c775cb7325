"""Ingesting nightly source files into the stored state, ahead of the jobs that share it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.incremental.state import RecordStore
from wardhouse.operators.sets import union_all
from wardhouse.plans.parallel import run_in_parallel
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.sources.schemas import SOURCE_TABLES, SourceTable

STORED_SOURCES = tuple(table for table in SOURCE_TABLES if table.is_stored)


def update_source_state(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    tables: Sequence[SourceTable] = STORED_SOURCES,
) -> DataFrame:
    """Merge unprocessed files into the stored current state of each source.

    Windowed jobs do this automatically for the sources they need. When jobs run concurrently in separate
    applications, run this first so that they only read the state. Returns each source's record count and
    last activity timestamp.
    """
    source, warehouse = settings.open(spark, source_dir)

    def ingest_table(table: SourceTable) -> DataFrame:
        store = RecordStore(warehouse, table)
        store.catch_up(source)
        metrics = (
            F.count("*").alias("records"),
            F.max(F.expr(table.active_at)).alias("last_active_at"),
        )
        return store.records().agg(F.lit(table.name).alias("table_name"), *metrics)

    return union_all(run_in_parallel(spark, ingest_table, tables))
