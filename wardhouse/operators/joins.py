"""Joins between a large, possibly skewed table and a table with one or a few rows per key.

No broadcast hints are used: Spark broadcasts a side that is below its size threshold and shuffles
otherwise. The lookups join on a struct of the key columns. This forces dedicated shuffles for the
join, the only plan shape in which adaptive query execution (AQE) splits a skewed partition.
`join_records` is for keys that cannot be skewed. It joins on the plain columns, so a side that was
just grouped by the key is not reshuffled.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.values import ColumnOrName, as_column, holds

# Key column names shared by both sides, or a mapping from right-side key columns to left-side expressions.
JoinKey = Sequence[str] | Mapping[str, ColumnOrName]

_KEY = "_join_key"


def _join(
    rows: DataFrame, other: DataFrame, on: JoinKey, how: str, null_safe: bool
) -> DataFrame:
    key_names = list(on)
    left_keys = (
        [as_column(on[name]).alias(name) for name in key_names]
        if isinstance(on, Mapping)
        else key_names
    )
    if not null_safe:
        # Struct equality treats null fields as equal, so filter out rows with a null in the key.
        other = other.filter(reduce(and_, map(F.isnotnull, key_names)))
    right_df = other.withColumn(_KEY, F.struct(*key_names)).drop(*key_names)
    return (
        rows.withColumn(_KEY, F.struct(*left_keys)).join(right_df, _KEY, how).drop(_KEY)
    )


def _join_null_safe(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    # Compare columns individually, since Spark sorts plain values much faster than structs.
    aliases = {name: f"{_KEY}_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_records(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join two tables with one or a few rows per key. Existing key partitioning is reused unless `null_safe`."""
    joined_df = (
        _join_null_safe(rows, other, key, how)
        if null_safe
        else rows.join(other, list(key), how)
    )
    return joined_df.select(
        *rows.columns, *(name for name in joined_df.columns if name not in rows.columns)
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKey,
    *,
    required: bool = False,
    null_safe: bool = False,
) -> DataFrame:
    """Enrich `rows` with the non-key columns of `table`, matching on the join key.

    Each match produces one row. Unmatched rows get nulls, or are dropped if a match is `required`.
    Keys containing nulls never match unless `null_safe` is set.
    """
    return _join(rows, table, on, "inner" if required else "left", null_safe)


def having_key(
    rows: DataFrame, other: DataFrame, on: JoinKey, *, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose full join key exists in `other` (left semi join)."""
    return _join(rows, other.select(*on).distinct(), on, "left_semi", null_safe)


def lacking_key(
    rows: DataFrame, other: DataFrame, on: JoinKey, *, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose full join key does not exist in `other` (left anti join)."""
    return _join(rows, other.select(*on).distinct(), on, "left_anti", null_safe)


def flag_key_exists(
    rows: DataFrame,
    other: DataFrame,
    on: JoinKey,
    flag_col: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Add a boolean column indicating whether the row's full join key exists in `other`."""
    keys_df = other.select(*on).distinct().withColumn(flag_col, F.lit(True))
    return lookup(rows, keys_df, on, null_safe=null_safe).withColumn(
        flag_col, holds(flag_col)
    )


def lookup_roles(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    value_col: str,
    roles: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Join a role-playing lookup table once per role; `roles` maps each output column to its foreign key."""
    for output_col, foreign_key in roles.items():
        rows = lookup(
            rows,
            table.select(key, F.col(value_col).alias(output_col)),
            {key: foreign_key},
        )
    return rows
