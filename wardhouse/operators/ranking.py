"""Selecting rows and values within groups, without shuffling an entire group to one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.values import ColumnOrName
from wardhouse.operators.joins import lookup

_RANK = "_rank"


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by `order`. Ties are broken arbitrarily, so tied rows must be interchangeable.

    Spark also applies the rank filter before the shuffle, so a hot key shuffles only one row per input task.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(_RANK, rank).filter(f"{_RANK} = 1").drop(_RANK)


@dataclass(frozen=True)
class Ranking:
    """A single-column sort order within each `key`, with null treated as the lowest value."""

    key: Sequence[str]
    by: str
    descending: bool = False

    def best_values(self, df: DataFrame) -> DataFrame:
        """Return the top-ranked value for each key."""
        min_value = F.when(F.count(self.by) == F.count("*"), F.min(self.by))
        return df.groupBy(*self.key).agg(
            (F.max(self.by) if self.descending else min_value).alias(self.by)
        )


def filter_top_ranked(df: DataFrame, *rankings: Ranking) -> DataFrame:
    """Keep the rows that rank first in every ranking, including ties. Each ranking is computed on the full input.

    Aggregates and joins back, because a rank window would send all tied rows for a key to one task.
    """
    filtered_df = df
    for ranking in rankings:
        join_key = [*ranking.key, ranking.by]
        filtered_df = lookup(
            filtered_df,
            ranking.best_values(df),
            join_key,
            required=True,
            null_safe=True,
        )
    return filtered_df


def max_at_latest_time(value: Column, time_col: str) -> Column:
    """Return an aggregate for the maximum non-null value among the rows with the group's latest `time_col`."""
    return F.max(F.struct(time_col, value.alias("value")))["value"]


def fill_within_group(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], order: str
) -> DataFrame:
    """Fill nulls in each of `columns` with the group's first non-null value by `order`."""
    fill_aliases = {name: f"_{name}_filler" for name in columns}
    first_values_df = df.groupBy(*key).agg(
        *(
            F.min_by(name, F.when(F.isnotnull(name), F.col(order))).alias(alias)
            for name, alias in fill_aliases.items()
        )
    )
    filled_cols = {
        name: F.coalesce(name, alias) for name, alias in fill_aliases.items()
    }
    return (
        lookup(df, first_values_df, key, null_safe=True)
        .withColumns(filled_cols)
        .drop(*fill_aliases.values())
    )
