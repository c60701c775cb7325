"""Lookups on hospital units."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.hospital import unit_system
from wardhouse.operators.joins import lookup


def with_unit_system(
    df: DataFrame,
    units: DataFrame,
    *unit_columns: str,
    his_roots: Sequence[int] | None = None
) -> DataFrame:
    """Add the unit's `source_system` and any `unit_columns`, dropping rows with no matching unit."""
    unit_systems = units.select(
        "org_id", unit_system(his_roots).alias("source_system"), *unit_columns
    )
    return lookup(df, unit_systems, ["org_id"], required=True)


def filter_by_system(
    df: DataFrame,
    units: DataFrame,
    system: int,
    *unit_columns: str,
    his_roots: Sequence[int] | None = None
) -> DataFrame:
    """Keep rows whose unit runs on the given source system."""
    with_system = with_unit_system(df, units, *unit_columns, his_roots=his_roots)
    return with_system.filter(F.col("source_system") == system).drop("source_system")


def filter_by_unit_kind(df: DataFrame, units: DataFrame, *kinds: str) -> DataFrame:
    """Keep rows whose unit kind is in `kinds`, adding the unit's `kind` and `org_name`."""
    matching_units = units.filter(F.col("kind").isin(*kinds)).select(
        "org_id", "kind", "org_name"
    )
    return lookup(df, matching_units, ["org_id"], required=True)


def get_unit_locations(units: DataFrame) -> DataFrame:
    """Explode `locations` into one row per `org_id` and `location_id`, with its `census` flag and `ward_class`."""
    return units.select("org_id", F.inline("locations"))
