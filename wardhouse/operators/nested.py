"""Helpers for exploding and summing array columns, and for building them from intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.times import DayRange
from wardhouse.functions.values import ColumnOrName


def explode_entries(
    df: DataFrame, array_col: ColumnOrName, output_col: str, *, keep_empty: bool = False
) -> DataFrame:
    """Explode an array into one row per element, adding the element as `output_col`.

    A null or empty array produces no rows, or one row with a null element if `keep_empty` is set.
    """
    return df.withColumn(
        output_col, F.explode_outer(array_col) if keep_empty else F.explode(array_col)
    )


def inline_fields(array_col: str, *fields: str) -> Column:
    """Inline selected fields of an array of structs. Unlike plain `inline`, this avoids reading the other fields."""
    return F.inline(
        F.arrays_zip(*(F.col(f"{array_col}.{field}").alias(field) for field in fields))
    )


def days_within(first_day: Column, last_day: Column, days: DayRange) -> Column:
    """Return an array of the interval's dates that fall within `days`, or null if there are none.

    A null `last_day` means the interval is open-ended; a null `first_day` means there is no interval.
    """
    start = F.greatest(first_day, F.lit(days.first))
    stop = F.least(last_day, F.lit(days.last))
    return F.when(first_day.isNotNull() & (start <= stop), F.sequence(start, stop))


def sum_array(amounts: Column, result_type: str) -> Column:
    """Sum an array's non-null elements without a shuffle. Return null if there are none."""

    def add(total: Column, amount: Column) -> Column:
        return F.coalesce(total + amount, total, amount).cast(result_type)

    return F.aggregate(amounts, F.lit(None).cast(result_type), add)
