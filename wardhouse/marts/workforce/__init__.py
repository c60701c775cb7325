"""Workforce mart: staff attendance and headcount."""

from wardhouse.marts.workforce.attendance import (
    attendance_feed_agreement,
    fact_attendance,
)
from wardhouse.marts.workforce.headcount import fact_headcount, kpi_staff_by_profession

__all__ = [
    "attendance_feed_agreement",
    "fact_attendance",
    "fact_headcount",
    "kpi_staff_by_profession",
]
