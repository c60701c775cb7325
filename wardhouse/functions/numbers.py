"""Parse numbers from string columns. Malformed input returns null instead of raising an error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wardhouse.functions.values import ColumnOrName, as_column

_PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DIGITS = r"\A[0-9]+\z"


def parse_decimal(
    text: ColumnOrName, precision: int, scale: int, *, half_even: bool = False
) -> Column:
    """Parse a decimal string (optional minus, digits, optional fraction); return null if invalid or on overflow.

    Ties round away from zero, or to the nearest even digit with `half_even`. Both rounding modes are
    exact for any number of fractional digits.
    """
    text = as_column(text)
    cast_input = _truncate_half_even_tie(text, scale) if half_even else text
    return F.when(
        text.rlike(_PLAIN_DECIMAL), cast_input.try_cast(DecimalType(precision, scale))
    )


def _truncate_half_even_tie(text: Column, scale: int) -> Column:
    """Truncate an exact tie after an even digit, the only case where a half-up cast differs from half-even."""
    prefix_pattern = rf"(\.[0-9]{{{scale - 1}}}[02468])" if scale else r"([02468])\."
    return F.regexp_replace(text, prefix_pattern + r"50*\z", "$1")


def split_decimal(text: ColumnOrName) -> tuple[Column, Column]:
    """Split a decimal string into signed integer (up to 38 digits) and fractional (first 18 digits) parts."""
    text = as_column(text)
    int_part = F.substring_index(text, ".", 1).try_cast(DecimalType(38, 0))
    frac_part = F.regexp_replace(text, r"[0-9]+(\.[0-9]{1,18})?[0-9]*", "0$1").try_cast(
        DecimalType(18, 18)
    )
    return F.when(text.rlike(_PLAIN_DECIMAL), int_part), F.when(
        text.rlike(_PLAIN_DECIMAL), frac_part
    )


def rounded_sum(int_part: Column, frac_part: Column) -> Column:
    """Add integer and fractional parts and round half up, for sums whose exact value exceeds decimal precision."""
    floor_sum = int_part + F.floor(frac_part)
    remainder = F.pmod(frac_part, F.lit(1))
    half = F.lit(Decimal("0.5"))
    return floor_sum + F.when(
        (remainder > half) | ((remainder == half) & (floor_sum >= 0)), 1
    ).otherwise(0)


def whole_number(text: ColumnOrName) -> Column:
    """Parse a digits-only string as a bigint."""
    text = as_column(text)
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def parse_canonical_id(text: ColumnOrName) -> Column:
    """Parse a bigint ID, returning null for non-canonical forms such as '07' and ' 7'."""
    text = as_column(text)
    parsed_id = text.try_cast("bigint")
    return F.when(parsed_id.cast("string") == text, parsed_id)
