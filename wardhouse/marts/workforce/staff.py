"""Staff filters and lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.joins import lookup


def is_active() -> Column:
    """Whether the employee still works for the hospital."""
    return F.col("status") == "active"


def staff_with_units(staff: DataFrame, units: DataFrame) -> DataFrame:
    """Return each `employee_id` and `employee_name` with the `org_name` of the employee's unit."""
    enriched_staff = lookup(staff, units.select("org_id", "org_name"), ["org_id"])
    return enriched_staff.select("employee_id", "employee_name", "org_name")
