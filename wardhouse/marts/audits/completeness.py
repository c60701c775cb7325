"""Audits that find records missing downstream."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.values import holds, fill_null
from wardhouse.hospital import is_ehr_order
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.patients.history import STAGED_PATIENTS
from wardhouse.operators.joins import lookup
from wardhouse.operators.sets import union_with_source_index, union_all
from wardhouse.plans.parallel import run_in_parallel
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import AUDIT, Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import (
    PATIENT_RECORDS,
    POLLED_TABLES,
    SERVICE_ORDERS,
    SourceTable,
)

log = logging.getLogger(__name__)

PRIMARY_COUNTS, REPLICA_COUNTS = (
    Table(
        f"{role}_table_counts",
        "table_no int, table_name string, records bigint",
        key=("table_no",),
        layer=AUDIT,
    )
    for role in ("primary", "replica")
)
PATIENT_COUNTS = Table(
    "patient_counts",
    "bucket string, source_total bigint, warehouse_total bigint, mismatch boolean, extract_date date",
    key=("extract_date", "bucket"),
    layer=AUDIT,
)
COUNT_ALERTS = Table(
    "count_alerts",
    "audit_name string, extract_date date, bucket string, source_total bigint, warehouse_total bigint",
    layer=AUDIT,
)
MISSING_INCENTIVES = Table(
    "missing_incentives",
    "order_id string, patient_id bigint, billing_id string, ordered_at timestamp_ntz",
    key=SERVICE_ORDERS.key,
    layer=AUDIT,
)

# Bucket labels for the grand total and for records with a null creation timestamp.
OVERALL_BUCKET = "all"
UNDATED_BUCKET = "unknown"


def count_distinct_records(
    source: Extracts, tables: Sequence[SourceTable]
) -> DataFrame:
    """Count the distinct `records` in each table, with its position in `tables` as `table_no`."""

    def count_records(table: SourceTable) -> DataFrame:
        records = source.rows(table).dropDuplicates(list(table.key) or None)
        return records.agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("records")
        )

    return union_with_source_index(map(count_records, tables), "table_no")


def compare_record_counts(
    warehouse: Warehouse,
    primary: Extracts,
    replica: Extracts,
    tables: Sequence[SourceTable] = POLLED_TABLES,
) -> DataFrame:
    """Upsert the primary and replica record counts and return them with their difference."""
    sources = {PRIMARY_COUNTS: primary, REPLICA_COUNTS: replica}
    run_in_parallel(
        warehouse.spark,
        lambda target: warehouse.merge(
            target, count_distinct_records(sources[target], tables)
        ),
        sources,
    )
    primary_counts = warehouse.rows(PRIMARY_COUNTS).filter(
        F.col("table_no") <= len(tables)
    )
    replica_counts = warehouse.read(REPLICA_COUNTS).select(
        "table_no", F.col("records").alias("replica_rows")
    )
    joined = lookup(
        primary_counts.withColumnRenamed("records", "primary_rows"),
        replica_counts,
        ["table_no"],
    )
    return joined.withColumn(
        "difference", F.col("primary_rows") - F.col("replica_rows")
    )


def reconcile_counts(
    source_df: DataFrame, warehouse_df: DataFrame, created_at_col: str
) -> DataFrame:
    """Compare source and warehouse row counts, overall and per creation date, and flag each `mismatch`."""
    buckets = [
        F.lit(OVERALL_BUCKET),
        fill_null(F.to_date(created_at_col).cast("string"), UNDATED_BUCKET),
    ]
    inputs = {"source_total": source_df, "warehouse_total": warehouse_df}
    bucket = F.explode(F.array(*buckets)).alias("bucket")
    tagged_dfs = [
        df.select(bucket, F.lit(1).alias(name)) for name, df in inputs.items()
    ]
    # This placeholder row affects neither count; it ensures the overall bucket exists when both inputs are empty.
    placeholder = source_df.sparkSession.range(1).select(
        F.lit(OVERALL_BUCKET).alias("bucket")
    )
    counts = (
        union_all([*tagged_dfs, placeholder])
        .groupBy("bucket")
        .agg(*(F.count(name).alias(name) for name in inputs))
    )
    return counts.withColumn(
        "mismatch", F.col("source_total") != F.col("warehouse_total")
    )


def log_reconciliation(
    warehouse: Warehouse, table: Table, counts: DataFrame
) -> DataFrame:
    """Upsert the run date's `reconcile_counts` output into an audit log, append mismatch alerts and return the counts."""
    run_date = F.lit(warehouse.run_time.date())
    warehouse.merge(table, counts.withColumn("extract_date", run_date))
    audit_log = warehouse.rows(table).filter(F.col("extract_date") == run_date)
    append_mismatch_alerts(warehouse, table, audit_log)
    return audit_log.drop("extract_date")


def append_mismatch_alerts(
    warehouse: Warehouse, table: Table, audit_log: DataFrame
) -> None:
    """Append an alert for each mismatch in the audit log, skipping alerts that already exist."""
    mismatches = audit_log.filter("mismatch").withColumn(
        "audit_name", F.lit(table.name)
    )
    if alert_count := warehouse.append(
        COUNT_ALERTS, mismatches, once_per=COUNT_ALERTS.schema.names
    ):
        log.warning(
            "%s: %d new mismatches, listed in %s",
            table.location,
            alert_count,
            COUNT_ALERTS.location,
        )


def audit_replica_table_counts(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    replica_dir: str,
    tables: Sequence[SourceTable] = POLLED_TABLES,
) -> DataFrame:
    """Compare record counts between the source tables and a replica to measure replication lag."""
    source, warehouse = settings.open(spark, source_dir)
    return compare_record_counts(
        warehouse, source, settings.source(spark, replica_dir), tables
    )


def audit_patient_counts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile source patient counts with the stored dimension's active rows, and raise an alert per mismatch."""
    source, warehouse = settings.open(spark, source_dir)
    counts = reconcile_counts(
        source.current(PATIENT_RECORDS), STAGED_PATIENTS.active(warehouse), "created_at"
    )
    return log_reconciliation(warehouse, PATIENT_COUNTS, counts)


@incremental()
def audit_missing_incentives(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List paid HIS orders missing from the incentive mart to catch missed clinician payments."""
    source, warehouse = settings.open(spark, source_dir)
    is_in_mart = holds(F.array_size("mart_lines.role_no") > 0)
    missing_orders = source.current(SERVICE_ORDERS).filter(
        ~is_ehr_order() & (F.col("paid") == "1") & ~is_in_mart
    )
    if missing_count := warehouse.replace(MISSING_INCENTIVES, missing_orders):
        log.warning("%d paid orders are missing from the incentive mart", missing_count)
    return warehouse.rows(MISSING_INCENTIVES)
