"""Hospital units, their locations and beds."""

from wardhouse.marts.facilities.beds import dim_bed_history
from wardhouse.marts.facilities.unit_history import dim_unit_history

__all__ = ["dim_bed_history", "dim_unit_history"]
