"""Staff headcounts for the outbound feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.values import code_label, fill_null, null_to_zero
from wardhouse.marts.workforce.staff import is_active
from wardhouse.operators.sets import union_with_source_index
from wardhouse.plans.parallel import run_in_parallel
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import FEEDS, IS_SENT, STAGING, Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.schemas import STAFF
from wardhouse.storage.folders import spooled

HEADCOUNT = Table(
    "headcount",
    "report_date date, staff_type string, total bigint",
    key=("report_date", "staff_type"),
    null_in_key=True,
    layer=FEEDS,
    outbound=True,
)
STAFF_BY_PROFESSION = Table(
    "staff_by_profession",
    "txn_date date, profession_no int, profession string, total bigint",
    key=("txn_date", "profession_no"),
    layer=FEEDS,
    outbound=True,
)

# Headcount feed labels by job group, with a fallback for unmapped groups.
STAFF_TYPES = {
    "MEDIS": "JumlahDokter",
    "PERAWAT": "JumlahPerawat",
    "KES LAIN": "JumlahPenunjang",
    "NON KES": "JumlahStaffAdministrasi",
}
UNKNOWN_STAFF_TYPE = "Tidak Diketahui"

# Professions supported by the downstream consumer. The order must match its numbering.
PROFESSIONS = (
    "lab_technologist",
    "pharmacist",
    "midwife",
    "nutritionist",
    "general_doctor",
    "dentist",
    "specialist",
    "physiotherapist",
    "nurse",
    "radiographer",
    "other_professional",
    "non_medical",
    "sanitarian",
)
PROFESSION_TABLES = {
    profession: Table(
        f"staff_{profession}",
        "txn_date date, profession string, total bigint",
        layer=STAGING,
        stamped=False,
    )
    for profession in PROFESSIONS
}


def compute_headcount(staff: DataFrame) -> DataFrame:
    """Count active staff per `staff_type`, as `total`."""
    staff_type = fill_null(code_label("job_group", STAFF_TYPES), UNKNOWN_STAFF_TYPE)
    return (
        staff.filter(is_active())
        .groupBy(staff_type.alias("staff_type"))
        .agg(F.count("*").alias("total"))
    )


def count_professions(staff: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite each profession's table with the run date's active headcount, even if 0. Scans `staff` once."""
    txn_date = F.lit(warehouse.run_time.date()).alias("txn_date")
    with spooled(staff.filter(is_active()).groupBy("profession").count()) as counts:

        def write_total(profession: str) -> None:
            total = counts.filter(F.col("profession") == profession).agg(
                txn_date,
                F.lit(profession).alias("profession"),
                null_to_zero(F.sum("count")).alias("total"),
            )
            warehouse.replace(PROFESSION_TABLES[profession], total)

        run_in_parallel(warehouse.spark, write_total, PROFESSIONS)


def fact_headcount(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the run date's active headcount per job group into the outbound feed."""
    source, warehouse = settings.open(spark, source_dir)
    warehouse.merge(
        HEADCOUNT,
        compute_headcount(source.current(STAFF)).withColumn(
            "report_date", F.lit(settings.run_day)
        ),
    )
    return warehouse.rows(HEADCOUNT, IS_SENT)


def kpi_staff_by_profession(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stage active headcounts in one table per profession, then append their numbered union to the feed once a day."""
    source, warehouse = settings.open(spark, source_dir)
    count_professions(source.current(STAFF), warehouse)
    profession_totals = union_with_source_index(
        map(warehouse.read, PROFESSION_TABLES.values()), "profession_no"
    )
    warehouse.append(
        STAFF_BY_PROFESSION, profession_totals, once_per=STAFF_BY_PROFESSION.key
    )
    return warehouse.rows(STAFF_BY_PROFESSION, IS_SENT)
