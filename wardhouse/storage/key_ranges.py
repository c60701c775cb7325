"""Range-partition files by key, so that Spark can skip most of them when looking up a few keys.

Ranges are used instead of hash buckets because ids are assigned in time order: a nightly load's keys are clustered,
and new keys sort after every stored file. A skewed value in the leading column simply spans several files.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

FILE_NAME_COLUMN = "_metadata.file_name"

# File size scales with the square root of a load's row count, so file count and per-file read cost both grow slowly.
_ROWS_PER_ROOT = 8


class KeyRange(NamedTuple):
    """The minimum and maximum sort key of one file, or of an entire load if `file` is None."""

    file: str | None
    low: Sequence[int | str]
    high: Sequence[int | str]


def compute_file_count(row_count: int, min_rows_per_file: int) -> int:
    """Return the number of output files for a load, targeting at least `min_rows_per_file` rows in each."""
    return max(
        row_count // max(min_rows_per_file, _ROWS_PER_ROOT * math.isqrt(row_count)), 1
    )


@dataclass(frozen=True)
class KeyOrder:
    """A sort order over key columns: integers sort numerically, other types as strings, and nulls first."""

    fields: tuple[StructField, ...]

    def within(self, columns: Collection[str]) -> Self:
        """Return the longest prefix of this sort order that uses only the given columns."""
        return type(self)(
            tuple(takewhile(lambda field: field.name in columns, self.fields))
        )

    def position(self) -> Column:
        """Build a sort key struct whose values compare consistently in Spark, JSON and Python."""
        field_exprs = []
        for field in self.fields:
            cast_expr = f"TRY_CAST(`{field.name}` AS {field.dataType.simpleString()})"
            if isinstance(field.dataType, IntegralType):
                field_exprs.append(
                    f"coalesce(CAST({cast_expr} AS bigint), {-(2**63)}L) AS `{field.name}`"
                )
            else:
                field_exprs.append(
                    f"coalesce(hex(CAST({cast_expr} AS string)), '') AS `{field.name}`"
                )
        return F.expr(f"struct({', '.join(field_exprs)})")

    def arrange(
        self, df: DataFrame, num_files: int, key: Sequence[str] = ()
    ) -> DataFrame:
        """Range-partition `df` into sorted, near-equal partitions, spreading ties by a hash of `key` or the row."""
        # Sort by plain columns: sorting by `position` would re-evaluate it for both rows of every comparison.
        order = [
            (
                F.col(field.name)
                if isinstance(field.dataType, IntegralType)
                else F.col(field.name).cast("string")
            )
            for field in self.fields
        ]
        return df.repartitionByRange(
            num_files, *order, F.xxhash64(*(key or df.columns))
        ).sortWithinPartitions(*order)

    def ranges(self, stored_df: DataFrame) -> list[KeyRange]:
        """Return the key range of each file backing `stored_df`, collecting one row per file."""
        file_stats = stored_df.groupBy(FILE_NAME_COLUMN).agg(
            F.min(self.position()), F.max(self.position())
        )
        return [
            KeyRange(file, list(low), list(high))
            for file, low, high in file_stats.collect()
        ]

    def reached(self, ranges: Sequence[KeyRange], keys_df: DataFrame) -> list[bool]:
        """Return whether each range contains the sort key of any row in `keys_df`.

        Executors bucket the keys by binary search over the range boundaries. Only the minimum key of each
        bucket is collected, so the result is bounded by the number of files regardless of the size of `keys_df`.
        """
        columns = [field.name for field in self.fields]
        intervals = [
            (tuple(low[: len(columns)]), tuple(high[: len(columns)]))
            for _, low, high in ranges
        ]
        bounds = sorted({bound for interval in intervals for bound in interval})
        sort_keys = keys_df.select(self.position().alias("position"))
        bounds_schema = f"array<{sort_keys.schema[0].dataType.simpleString()}>"
        bounds_array = F.from_json(
            F.lit(json.dumps([dict(zip(columns, bound)) for bound in bounds])),
            bounds_schema,
        )

        def bisect_step(offset: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds_array, offset + step - 1) <= F.col("position"),
                offset + step,
            ).otherwise(offset)

        steps = F.lit(
            [1 << power for power in reversed(range(len(bounds).bit_length()))]
        )
        buckets = sort_keys.withColumn(
            "gap", F.aggregate(steps, F.lit(0), bisect_step)
        ).groupBy("gap")
        min_keys = sorted(
            tuple(min_key) for _, min_key in buckets.agg(F.min("position")).collect()
        )
        return [
            (i := bisect_left(min_keys, low)) < len(min_keys) and min_keys[i] <= high
            for low, high in intervals
        ]
