"""Join visits to bookings on medical record number, unit and date, since they have no shared id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.values import ColumnOrName
from wardhouse.operators.joins import lookup
from wardhouse.operators.ranking import get_first_per_key
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import APPOINTMENTS

VISIT_KEY = ("medical_no", "org_id", "visit_day")


def with_visit_day(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the `visit_day` date column required by `VISIT_KEY` to visits or appointments."""
    return df.withColumn("visit_day", F.to_date(timestamp_col))


def get_active_bookings(appointments: DataFrame) -> DataFrame:
    """Return the appointments that were not cancelled, with `visit_day` added."""
    return with_visit_day(
        appointments.filter(F.col("status") == "normal"), "appointment_at"
    )


def get_recent_booking_keys(source: Extracts) -> DataFrame:
    """Return the record numbers and units of appointments in the lookback window, to select visits to reprocess."""
    return source.touched(APPOINTMENTS, ["medical_no", "org_id"])


def with_booking(visits: DataFrame, bookings: DataFrame) -> DataFrame:
    """Left join visits to bookings on `VISIT_KEY`, one row per match. The `booking` struct is null for walk-ins."""
    details = F.struct(
        "appointment_id",
        "appointment_at",
        "doctor_id",
        "queue_no",
        "booking_method",
        "slot",
    )
    return lookup(
        with_visit_day(visits, "admitted_at"),
        bookings.select(*VISIT_KEY, details.alias("booking")),
        VISIT_KEY,
    )


def with_first_booking(
    visits: DataFrame, bookings: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Apply `with_booking` using only the first booking per key, sorted by `order_by`, to avoid join fan-out."""
    return with_booking(visits, get_first_per_key(bookings, VISIT_KEY, order_by))


def is_walk_in() -> Column:
    """Return whether `with_booking` found no booking for the visit."""
    return F.isnull("booking.appointment_id")
