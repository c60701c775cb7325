"""Helpers for an admission's `stays` array, which has one entry per patient placement in a location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.hospital import has_site_code
from wardhouse.marts.facilities.units import get_unit_locations
from wardhouse.operators.joins import lookup
from wardhouse.operators.nested import explode_entries


def explode_stay_entries(
    admissions: DataFrame, units: DataFrame, *, keep_empty: bool = False
) -> DataFrame:
    """Explode `stays` into `stay` and look up `census` and `ward_class` by each entry's own unit and location."""
    entries = explode_entries(admissions, "stays", "stay", keep_empty=keep_empty)
    return lookup(
        entries,
        get_unit_locations(units),
        {"org_id": "stay.org_id", "location_id": "stay.location_id"},
    )


def is_actual_placement() -> Column:
    """Whether the placement took place, i.e. is neither a reservation nor nullified as an entry error."""
    return ~F.col("stay.status").isin("nullified", "reserved")


def in_census_location() -> Column:
    """Whether the location is included in the inpatient census."""
    return F.col("census") == "1"


def is_ward_stay() -> Column:
    """Whether the entry qualifies an EHR encounter as an inpatient stay. Excludes emergency observation."""
    return (
        is_actual_placement()
        & in_census_location()
        & ~has_site_code("stay.org_id", "emergencyObservationUnits")
    )
