"""SCD Type 2 dimension for hospital beds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import timestamp_ntz_lit
from wardhouse.operators.polls import POLLED_AT
from wardhouse.plans.dimensions import VERSION_COLUMNS, Dimension
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import ORG_UNITS

BEDS = Dimension(
    Table(
        "dim_bed",
        f"""bed_sk bigint, bed_id string, source_system int, bed_name string, location_id string,
        condition_cd string, status string, {VERSION_COLUMNS}""",
        key=("bed_sk",),
        clustered_by=("bed_id",),
        counter="bed_sk",
    ),
    record_key=("bed_id",),
    tracked=("bed_name", "location_id", "condition_cd", "status"),
    surrogate="bed_sk",
    surrogate_order=("source_system", "bed_id"),
)


def get_bed_polls(units: DataFrame) -> DataFrame:
    """Explode `beds` into one row per bed poll, trimming the bed and location ids."""
    return units.select(F.inline("beds")).withColumns(
        {name: F.trim(name) for name in ("bed_id", "location_id")}
    )


def dim_bed_history(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain a single SCD Type 2 bed dimension for both source systems.

    A poll creates a new version when the bed's name, location, condition or status changes. The initial
    load backfills history before the cutover, and later polls are merged into it.
    """
    source, warehouse = settings.open(spark, source_dir)
    polls = get_bed_polls(source.current(ORG_UNITS))
    if not warehouse.has(BEDS.table):
        BEDS.load(
            warehouse,
            polls.filter(F.col(POLLED_AT) < timestamp_ntz_lit(settings.cutover)),
        )
    BEDS.load(warehouse, polls)
    return BEDS.versions(warehouse)
