"""SCD Type 2 dimension for hospital units."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.values import holds
from wardhouse.hospital import unit_system
from wardhouse.incremental.jobs import incremental
from wardhouse.operators.joins import flag_key_exists, having_key, lookup
from wardhouse.operators.polls import POLLED_AT, SCD_END, SCD_START
from wardhouse.operators.sets import union_all
from wardhouse.plans.dimensions import VERSION_COLUMNS, Dimension
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import STAGING, Table, columns
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import UNIT_RECORDS
from wardhouse.storage.folders import spooled

_UNIT_STATE_SCHEMA = (
    "org_id bigint, org_name string, kind string, parent_id bigint, is_live boolean"
)
_ATTRIBUTES = columns("org_name, kind, parent_id, parent_name, source_system")

# History of each unit's own source attributes, used to derive the versions that include parent attributes.
UNIT_STATES = Dimension(
    Table(
        "unit_states",
        f"{_UNIT_STATE_SCHEMA}, {VERSION_COLUMNS}",
        key=("org_id", SCD_START),
        layer=STAGING,
    ),
    record_key=UNIT_RECORDS.key,
)
# A deletion is stored as a tombstone version (`is_live` is false), which `read_unit_versions` filters out.
UNITS = Dimension(
    Table(
        "dim_unit",
        f"unit_sk bigint, {_UNIT_STATE_SCHEMA}, parent_name string, source_system int, {VERSION_COLUMNS}",
        key=("unit_sk",),
        clustered_by=UNIT_RECORDS.key,
        counter="unit_sk",
    ),
    record_key=UNIT_RECORDS.key,
    surrogate="unit_sk",
)


def get_unit_polls(records: DataFrame) -> DataFrame:
    """Return unit polls with an `is_live` flag that is true unless the unit is deleted."""
    is_live = ~holds(F.col("status") == "deleted")
    return records.select(
        "org_id", POLLED_AT, "org_name", "kind", "parent_id", is_live.alias("is_live")
    )


def build_effective_polls(
    units: DataFrame, states: DataFrame, his_roots: Sequence[int] | None
) -> DataFrame:
    """Return the attributes of `units` as of each change to their own state or their parent's."""
    parents = states.select(
        F.col("org_id").alias("parent_id"),
        F.when(F.col("is_live"), F.col("org_name")).alias("parent_name"),
        F.col(SCD_START).alias("parent_start"),
        F.col(SCD_END).alias("parent_end"),
    )
    overlaps = (
        lookup(units, parents, ["parent_id"], required=True)
        .withColumn(SCD_START, F.greatest(SCD_START, "parent_start"))
        .filter(~holds(F.col(SCD_START) >= F.least(SCD_END, "parent_end")))
    )
    return (
        union_all([units, overlaps])
        .groupBy(
            "org_id",
            F.col(SCD_START).alias(POLLED_AT),
            "org_name",
            "kind",
            "parent_id",
            "is_live",
        )
        .agg(F.max("parent_name").alias("parent_name"))
        .withColumn("source_system", unit_system(his_roots))
        .withColumns(
            {name: F.when(F.col("is_live"), F.col(name)) for name in _ATTRIBUTES}
        )
    )


def update_unit_dimension(
    source: Extracts, warehouse: Warehouse, his_roots: Sequence[int] | None = None
) -> None:
    """Merge recent polls into the dimension, recomputing only the polled units and their children."""
    polls = get_unit_polls(
        (source if warehouse.has(UNITS.table) else source.starting(None)).recent_rows(
            UNIT_RECORDS
        )
    )
    UNIT_STATES.load(warehouse, polls)
    states = UNIT_STATES.versions(warehouse)
    flagged = flag_key_exists(
        flag_key_exists(states, polls, ["org_id"], "polled"),
        polls,
        {"org_id": "parent_id"},
        "parent_polled",
    )
    affected = having_key(states, flagged.filter("polled OR parent_polled"), ["org_id"])
    with spooled(build_effective_polls(affected, states, his_roots)) as effective_polls:
        UNITS.restate(warehouse, effective_polls)


def read_unit_versions(warehouse: Warehouse) -> DataFrame:
    """Read the unit dimension's versions, excluding tombstones. A deleted unit has no active version."""
    return UNITS.versions(warehouse).filter("is_live").drop("is_live")


@incremental(UNITS.table)
def dim_unit_history(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    his_roots: Sequence[int] | None = None,
) -> DataFrame:
    """Maintain the SCD Type 2 unit dimension.

    Renaming a parent creates new versions of its children, and deleting a unit closes its active version.
    `his_roots` lists the units that, along with their direct children, run on HIS. It defaults to the site's list.
    """
    source, warehouse = settings.open(spark, source_dir)
    for extracts, target in settings.instalments(source, warehouse, UNITS.table):
        update_unit_dimension(extracts, target, his_roots)
    return read_unit_versions(warehouse).select(
        "org_id", SCD_START, "unit_sk", *_ATTRIBUTES, SCD_END, "scd_active"
    )
