"""Date, time and duration helpers. Timestamps are TIMESTAMP_NTZ, and nothing depends on the session time zone."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.values import ColumnOrName, as_column

_DATE_TEXT = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_TEXT = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_COMPACT_TIMESTAMP = r"\A([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})\z"


def start_of(day: date) -> datetime:
    """Return midnight at the start of the given day."""
    return datetime(day.year, day.month, day.day)


def timestamp_ntz_lit(value: date) -> Column:
    """Create a TIMESTAMP_NTZ literal; a date without a time is treated as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of calendar days."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"day range ends on {self.last}, before its start {self.first}"
            )

    @classmethod
    def looking_back(
        cls, day: date, start_days_ago: int, end_days_ago: int = 0
    ) -> Self:
        """Create a lookback window relative to `day`; negative offsets refer to later dates."""
        return cls(
            day - timedelta(days=start_days_ago), day - timedelta(days=end_days_ago)
        )

    @classmethod
    def month_before(cls, day: date) -> Self:
        """Return the calendar month before the one containing `day`."""
        month_end = day.replace(day=1) - timedelta(days=1)
        return cls(month_end.replace(day=1), month_end)

    def slices(self, slice_days: int) -> Iterator[Self]:
        """Split this range into consecutive ranges of at most `slice_days` days."""
        if slice_days < 1:
            raise ValueError("a slice needs at least one day")
        for offset in range(0, (self.last - self.first).days + 1, slice_days):
            slice_start = self.first + timedelta(days=offset)
            yield type(self)(
                slice_start,
                min(slice_start + timedelta(days=slice_days - 1), self.last),
            )

    def covers(self, ts: ColumnOrName) -> Column:
        """Check whether a date or timestamp is in range. The column is compared as is to allow predicate pushdown."""
        ts = as_column(ts)
        return (ts >= timestamp_ntz_lit(self.first)) & (
            ts < timestamp_ntz_lit(self.last + timedelta(days=1))
        )


def month_start(ts: ColumnOrName) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(F.to_date(ts), "month")


def truncate_to_day(ts: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the start of its day."""
    return F.to_date(ts).cast("timestamp_ntz")


def parse_date_strict(text: ColumnOrName) -> Column:
    """Parse yyyy-MM-dd; return null for other formats or invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_DATE_TEXT}\z"), text.try_cast("date"))


def parse_timestamp_strict(text: ColumnOrName) -> Column:
    """Parse yyyyMMddHHmmss or yyyy-MM-dd HH:mm:ss; return null for other formats or invalid timestamps."""
    normalized = F.regexp_replace(text, _COMPACT_TIMESTAMP, "$1-$2-$3 $4:$5:$6")
    return F.regexp_substr(
        normalized, F.lit(rf"\A{_DATE_TEXT} {_TIME_TEXT}\z")
    ).try_cast("timestamp_ntz")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole seconds from `start` to `end`: 0 if `end` is earlier, null if either is null."""
    start, end = as_column(start), as_column(end)
    return F.when(end < start, 0).otherwise((end - start).cast("bigint"))


def format_duration(seconds: ColumnOrName) -> Column:
    """Format seconds as HH:MM:SS; hours do not wrap at 24."""
    seconds = as_column(seconds)
    parts = F.floor(seconds / 3600), F.floor(seconds % 3600 / 60), seconds % 60
    return F.when(seconds.isNotNull(), F.format_string("%02d:%02d:%02d", *parts))


def time_of_day(ts: ColumnOrName) -> Column:
    """Format the time component of a timestamp as HH:mm:ss."""
    return F.substring(F.substring_index(as_column(ts).cast("string"), " ", -1), 1, 8)


def hour_slot(ts: ColumnOrName, offset_minutes: int) -> Column:
    """Add `offset_minutes` to a timestamp, truncate it to the hour and format it as HH:00:00."""
    hour = F.hour(as_column(ts) + F.expr(f"INTERVAL {offset_minutes:d} MINUTES"))
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":00:00"))
