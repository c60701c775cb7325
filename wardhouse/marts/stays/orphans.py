"""Detect and backfill encounters missing from the stay table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.values import yes_no_flag
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.patients.screening import screen_patients
from wardhouse.marts.stays.entries import (
    is_ward_stay,
    explode_stay_entries,
    is_actual_placement,
)
from wardhouse.marts.stays.flags import STAYS, flag_stays
from wardhouse.operators.joins import having_key, lacking_key, lookup
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import AUDIT, Table
from wardhouse.sources.schemas import (
    ADMISSIONS,
    ENCOUNTER_KEY,
    ORG_UNITS,
    PATIENT_RECORDS,
    SERVICE_ORDERS,
)
from wardhouse.storage.folders import spooled

LAST_REPAIR = Table(
    "orphan_stays",
    """patient_id bigint, admission_id bigint, order_count bigint, outcome string, medical_no string,
    admitted_at timestamp_ntz, stay_marks string, stay_ind string""",
    key=ENCOUNTER_KEY,
    layer=AUDIT,
)

REPAIRED = "repaired"
UNRESOLVED = "unresolved"


def find_orphan_encounters(orders: DataFrame, stays: DataFrame) -> DataFrame:
    """Return encounters that have orders but no stay row, with their `order_count`."""
    order_counts = (
        orders.dropna(subset=ENCOUNTER_KEY)
        .groupBy(*ENCOUNTER_KEY)
        .agg(F.count("*").alias("order_count"))
    )
    return lacking_key(order_counts, stays, ENCOUNTER_KEY)


def mark_stays(admissions: DataFrame, units: DataFrame) -> DataFrame:
    """Return one row per encounter with `stay_ind` and its sorted per-placement y/n flags in `stay_marks`."""
    placement_counts = (
        explode_stay_entries(admissions, units, keep_empty=True)
        .groupBy(*ENCOUNTER_KEY, "medical_no", "admitted_at")
        .agg(
            F.count_if(is_actual_placement()).cast("int").alias("placed"),
            F.count_if(is_ward_stay()).cast("int").alias("on_ward"),
        )
    )
    ward_stay_count = F.col("on_ward")
    stay_marks = F.concat_ws(
        ",",
        F.array_repeat(F.lit("n"), F.col("placed") - ward_stay_count),
        F.array_repeat(F.lit("y"), ward_stay_count),
    )
    return placement_counts.withColumns(
        {"stay_marks": stay_marks, "stay_ind": yes_no_flag(ward_stay_count > 0)}
    ).drop("placed", "on_ward")


@incremental()
def repair_orphan_stays(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    stays: Table = STAYS,
) -> DataFrame:
    """Find encounters that have orders but no stay row and backfill them from the source.

    `stays` is either the stay fact table, whose rows are derived and screened as in its regular load, or a
    table of plain stay flags. Returns the orphans found in this run with an outcome of 'repaired', or
    'unresolved' if no row could be derived from the source.
    """
    source, warehouse = settings.open(spark, source_dir)
    is_fact = stays == STAYS
    units = source.current(ORG_UNITS)
    orders = source.recent(
        SERVICE_ORDERS, following=[source.touched(ADMISSIONS, ENCOUNTER_KEY)]
    )
    with spooled(
        find_orphan_encounters(
            orders, warehouse.read(stays.staged if is_fact else stays)
        )
    ) as orphans:
        admissions = source.linked_to(ADMISSIONS, orphans)
        stay_flags = mark_stays(admissions, units)
        derived_stays = flag_stays(admissions, units) if is_fact else stay_flags
        audit_rows = lookup(
            orphans,
            (
                having_key(stay_flags, derived_stays, ENCOUNTER_KEY)
                if is_fact
                else stay_flags
            ),
            ENCOUNTER_KEY,
        )
        outcome = F.when(F.isnull("stay_ind"), UNRESOLVED).otherwise(REPAIRED)
        warehouse.replace(LAST_REPAIR, audit_rows.withColumn("outcome", outcome))
        report = warehouse.rows(LAST_REPAIR)
        if is_fact:
            warehouse.stage_and_publish(
                stays,
                screen_patients(
                    derived_stays, source.linked_to(PATIENT_RECORDS, orphans)
                ),
            )
        else:
            warehouse.publish(stays, report.filter(F.col("outcome") == REPAIRED))
    return report.drop("medical_no")
