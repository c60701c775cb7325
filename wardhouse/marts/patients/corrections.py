"""Propagate patient identity corrections to fact tables with denormalized patient attributes."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.values import holds
from wardhouse.incremental.extracts import taking_news
from wardhouse.incremental.progress import run_number
from wardhouse.operators.changes import CHANGE_TYPE, MODIFIED, detect_changes
from wardhouse.operators.joins import lookup
from wardhouse.operators.sets import union_all
from wardhouse.plans.parallel import run_in_parallel
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import AUDIT, Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import (
    OBSERVATIONS,
    PATIENT_RECORDS,
    SERVICE_ORDERS,
    SourceTable,
)
from wardhouse.storage.folders import spooled

# Fact columns taken from the source record, and those denormalized from the patient record.
RECORD_COLUMNS = ("patient_id", "status")
PATIENT_DETAIL_CHANGES = PATIENT_RECORDS.changes(
    "medical_no", "patient_name", "is_test"
)

_KEY = ("record_key",)


def detect_revisions(
    records: DataFrame, patients: DataFrame, existing: DataFrame, run_no: int
) -> DataFrame:
    """Enrich records with patient attributes, detect changes against existing rows and label each update's cause."""
    enriched = lookup(
        records,
        patients.select("patient_id", *PATIENT_DETAIL_CHANGES.columns),
        ["patient_id"],
    )
    enriched = enriched.withColumn("is_test", holds("is_test"))
    changes = detect_changes(
        enriched,
        existing,
        _KEY,
        keep_old=[*RECORD_COLUMNS, "inserted_run"],
        null_in_key=False,
    )

    def build_record_struct(prefix: str) -> Column:
        return F.struct(*(F.col(prefix + name).alias(name) for name in RECORD_COLUMNS))

    is_modified = F.col(CHANGE_TYPE) == MODIFIED
    return changes.withColumns(
        {
            "inserted_run": F.coalesce("old_inserted_run", F.lit(run_no)),
            "updated_run": F.when(is_modified, run_no),
            "update_cause": F.when(
                is_modified,
                F.when(
                    build_record_struct("") == build_record_struct("old_"), "patient"
                ).otherwise("record"),
            ),
        }
    )


@dataclass(frozen=True)
class PatientEnrichedFact:
    """A fact table of source records enriched with the patient's medical record number, name and test flag."""

    extract: SourceTable

    @cached_property
    def table(self) -> Table:
        """The target fact table. Its key keeps the source data type so that its files stay in arrival order."""
        schema_ddl = f"""record_key {self.extract.type_of(*self.extract.key)}, patient_id bigint, status string,
            medical_no string, patient_name string, is_test boolean, inserted_run int, updated_run int,
            update_cause string"""
        return Table(
            f"identified_{self.extract.name}", schema_ddl, key=_KEY, stamped=False
        )

    @cached_property
    def run_log(self) -> Table:
        """The audit table with per-run counts of source rows read and of fact rows derived, inserted and updated."""
        schema_ddl = "run_no int, rows_read bigint, derived bigint, inserted bigint, rewritten bigint"
        return Table(f"{self.table.name}_runs", schema_ddl, layer=AUDIT)

    def load(self, source: Extracts, warehouse: Warehouse, run_no: int) -> None:
        """Enrich and upsert newly delivered records, plus records whose denormalized patient attributes changed."""
        with taking_news(source, warehouse, self.table) as increment:
            records = increment.recent(
                self.extract, following=[PATIENT_DETAIL_CHANGES], columns=RECORD_COLUMNS
            )
            with spooled(
                records.select(F.col(*self.extract.key).alias(*_KEY), *RECORD_COLUMNS)
            ) as batch:
                patients = increment.linked_to(PATIENT_RECORDS, batch)
                existing = warehouse.read_for(self.table, batch)
                counts = warehouse.apply(
                    self.table, detect_revisions(batch, patients, existing, run_no)
                )
            metrics = {
                "run_no": run_no,
                "derived": sum(counts),
                "inserted": counts.inserted,
                "rewritten": counts.modified,
            }
            log_entry = increment.recent_rows(self.extract).agg(
                F.count("*").alias("rows_read")
            )
            is_logged = any(
                load.run_time == warehouse.run_time
                for load in warehouse.stored(self.run_log).loads()
            )
            if counts.inserted or counts.modified or not is_logged:
                warehouse.append(
                    self.run_log,
                    log_entry.withColumns(
                        {name: F.lit(value) for name, value in metrics.items()}
                    ),
                )


PATIENT_ENRICHED_FACTS = (
    PatientEnrichedFact(SERVICE_ORDERS),
    PatientEnrichedFact(OBSERVATIONS),
)


def nightly_patient_corrections(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally update the order and observation facts with current patient attributes.

    Each fact has its own watermarks, so the initial run loads all history and later runs catch up regardless of
    skipped nightly runs. A row is updated only if a value has changed. Returns the union of both facts, with the
    runs that inserted and last updated each row, and whether the 'record' or only the 'patient' changed.
    """
    source, warehouse = settings.open(spark, source_dir)
    run_no = run_number(warehouse, nightly_patient_corrections.__name__)
    run_in_parallel(
        spark, lambda fact: fact.load(source, warehouse, run_no), PATIENT_ENRICHED_FACTS
    )
    return union_all(
        warehouse.rows(fact.table)
        .withColumn("record_key", F.col("record_key").cast("string"))
        .select(F.lit(fact.extract.name).alias("table_name"), "*")
        for fact in PATIENT_ENRICHED_FACTS
    )
