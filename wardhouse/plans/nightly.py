"""Nightly pipeline that loads every polled table from the source through staging into the warehouse.

Each load is a single atomic write and is recorded in the run log on completion. A run restarted
with the same run time skips the completed loads. Loads are idempotent, so an interruption between
a load and its log entry is also safe.
"""

import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import timestamp_ntz_lit
from wardhouse.functions.values import holds
from wardhouse.incremental.jobs import incremental
from wardhouse.operators.joins import flag_key_exists, lacking_key
from wardhouse.operators.polls import INSERT_STAMP, POLLED_AT
from wardhouse.operators.sets import union_all
from wardhouse.plans.parallel import run_in_parallel
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import AUDIT, STAGING, WAREHOUSE, Table
from wardhouse.plans.warehouse import LoadCounts, Warehouse
from wardhouse.sources.checks import check_poll_key, check_schema
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import PATIENT_RECORDS, POLLED_TABLES, SourceTable

log = logging.getLogger(__name__)

STAGED_TABLES = {
    table: Table(table.name, table.columns, table.key, STAGING)
    for table in POLLED_TABLES
}
PUBLISHED_TABLES = {
    table: Table(table.name, table.columns, table.key, WAREHOUSE)
    for table in POLLED_TABLES
}

# All current and former test patients.
TEST_PATIENTS = Table(
    "test_patients", "patient_id bigint, is_test boolean", PATIENT_RECORDS.key, STAGING
)

RUN_LOG = Table(
    "run_log",
    """run_time timestamp_ntz, target string, outcome string, inserted bigint, modified bigint, unchanged bigint,
    error string""",
    layer=AUDIT,
    stamped=False,
)

FINISHED = "finished"
FAILED = "failed"

# Loads run concurrently, but a table supports only one writer at a time.
_RUN_LOG_LOCK = threading.Lock()


@dataclass(frozen=True)
class NightlyRun:
    """A nightly run that loads the patient table and the `dependent_tables`.

    The `after_load` callback is invoked after each completed load and can abort the run by raising.
    """

    source: Extracts
    warehouse: Warehouse
    dependent_tables: Sequence[SourceTable] = tuple(
        table for table in POLLED_TABLES if table != PATIENT_RECORDS
    )
    after_load: Callable[[Table], None] | None = None

    def run(self) -> None:
        """Run the pending loads: patients first, then the other tables in parallel."""
        finished_targets = self._finished_targets()

        def load_table(table: SourceTable) -> None:
            for target, step in (
                (STAGED_TABLES[table], self._stage),
                (PUBLISHED_TABLES[table], self._publish),
            ):
                if target.location in finished_targets:
                    log.info("%s: already loaded in this run", target.location)
                else:
                    self._logged(target, step, table)

        load_table(PATIENT_RECORDS)
        run_in_parallel(self.warehouse.spark, load_table, self.dependent_tables)

    def summary(self) -> DataFrame:
        """Return each table's row count per layer, count of rows added by this run, and latest poll time."""
        tables = [PATIENT_RECORDS, *self.dependent_tables]
        stored_df = union_all(
            self.warehouse.read(target).select(
                F.lit(table.name).alias("table_name"),
                F.lit(target.layer).alias("layer"),
                INSERT_STAMP,
                POLLED_AT,
            )
            for table in tables
            for target in (STAGED_TABLES[table], PUBLISHED_TABLES[table])
        )
        # Placeholder rows with a null layer ensure that empty tables appear in the summary.
        table_name_col = F.explode(F.lit([table.name for table in tables])).alias(
            "table_name"
        )
        table_names_df = self.warehouse.spark.range(1).select(table_name_col)
        is_staged = F.col("layer") == STAGING
        return (
            union_all([stored_df, table_names_df])
            .groupBy("table_name")
            .agg(
                F.count_if(is_staged).alias("staging_rows"),
                F.count_if(~is_staged).alias("warehouse_rows"),
                F.count_if(
                    is_staged
                    & (
                        F.col(INSERT_STAMP)
                        == timestamp_ntz_lit(self.warehouse.run_time)
                    )
                ).alias("new_rows"),
                F.max(POLLED_AT).alias("last_polled_at"),
            )
        )

    def _stage(self, table: SourceTable) -> LoadCounts:
        check_schema(self.source, table)
        check_poll_key(self.source, table)
        counts = self.warehouse.merge_latest(
            STAGED_TABLES[table], self.source.recent_rows(table), newer_by=POLLED_AT
        )
        if table == PATIENT_RECORDS:
            self._update_test_list()
        return counts

    def _update_test_list(self) -> None:
        warehouse = self.warehouse
        with warehouse.carrying(
            STAGED_TABLES[PATIENT_RECORDS], TEST_PATIENTS
        ) as patients_df:
            flagged_df = flag_key_exists(
                patients_df,
                warehouse.read(TEST_PATIENTS),
                TEST_PATIENTS.key,
                "is_listed",
            )
            warehouse.publish(
                TEST_PATIENTS,
                flagged_df.filter("is_test OR is_listed").withColumn(
                    "is_test", holds("is_test")
                ),
            )

    def _publish(self, table: SourceTable) -> LoadCounts:
        """Publish staged rows to the warehouse, excluding test patients.

        Only newly inserted or updated rows need publishing, unless a patient's test flag was cleared.
        """
        warehouse = self.warehouse
        staged = STAGED_TABLES[table]
        published = PUBLISHED_TABLES[table]
        with warehouse.carrying(
            TEST_PATIENTS, published
        ) as flag_changes_df, warehouse.carrying(staged, published) as df:
            if (
                warehouse.has(published)
                and not flag_changes_df.filter("NOT is_test").isEmpty()
            ):
                df = warehouse.read(staged)
            non_test_df = lacking_key(
                df, warehouse.read(TEST_PATIENTS).filter("is_test"), TEST_PATIENTS.key
            )
            return warehouse.publish(published, non_test_df, newer_by=POLLED_AT)

    def _finished_targets(self) -> set[str]:
        run_log_df = self.warehouse.read(RUN_LOG).filter(
            F.col("run_time") == timestamp_ntz_lit(self.warehouse.run_time)
        )
        # Collects at most two rows per table, because finished loads are not rerun.
        return {
            entry.target
            for entry in run_log_df.filter(F.col("outcome") == FINISHED)
            .select("target")
            .collect()
        }

    def _logged(
        self,
        target: Table,
        step: Callable[[SourceTable], LoadCounts],
        table: SourceTable,
    ) -> None:
        try:
            counts = step(table)
        except Exception as error:
            self._record(
                target=target.location,
                outcome=FAILED,
                error=f"{type(error).__name__}: {error}",
            )
            raise
        self._record(target=target.location, outcome=FINISHED, **counts._asdict())
        if self.after_load:
            self.after_load(target)

    def _record(self, **entry: str | int) -> None:
        entry["run_time"] = self.warehouse.run_time.isoformat()
        values = [F.lit(entry.get(name)).alias(name) for name in RUN_LOG.schema.names]
        with _RUN_LOG_LOCK:
            self.warehouse.append(
                RUN_LOG, self.warehouse.spark.range(1, numPartitions=1).select(*values)
            )


@incremental()
def nightly_warehouse_run(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate and stage every polled table, then publish it to the warehouse without test patients.

    To resume an interrupted or failed run, call again with the same settings. Returns a per-table summary.
    """
    nightly_run = NightlyRun(*settings.open(spark, source_dir))
    nightly_run.run()
    return nightly_run.summary()
