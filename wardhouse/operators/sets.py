"""Unions and set differences of DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.joins import lacking_key
from wardhouse.operators.ranking import get_first_per_key

# Maximum number of duplicates of a row that a task restores in a single chunk.
COPIES_PER_CHUNK = 1000

_PRIORITY = "_priority"
_COPIES = "_copies"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_index(dfs: Iterable[DataFrame], index_col: str) -> DataFrame:
    """Union DataFrames, adding the 1-based index of each row's source as `index_col`."""
    return union_all(
        df.withColumn(index_col, F.lit(index)) for index, df in enumerate(dfs, start=1)
    )


def union_by_priority(dfs: Iterable[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return one row per key, from the first DataFrame that contains it. Keys must be unique within each input."""
    return get_first_per_key(
        union_with_source_index(dfs, _PRIORITY), key, [_PRIORITY]
    ).drop(_PRIORITY)


def anti_join_rows(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the rows with no match in `other_df`, using a null-safe anti join on all of its columns.

    Unlike `subtract`, this keeps duplicates. Unlike `exceptAll`, a single match removes every duplicate.
    """
    return lacking_key(df, other_df, other_df.columns, null_safe=True)


def apply_to_distinct_rows(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate rows, apply a transform that filters rows or adds columns, then restore the duplicates.

    Duplicates compress so well that adaptive query execution can miss a skewed partition full of them. Here
    they pass through the transform as a count and are restored in chunks distributed across all tasks.
    """
    transformed_df = transform(df.groupBy(*df.columns).agg(F.count("*").alias(_COPIES)))
    remaining_copies = F.explode(
        F.sequence(_COPIES, F.lit(1), F.lit(-COPIES_PER_CHUNK))
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks_df = transformed_df.withColumn(_COPIES, remaining_copies).repartition(
        num_partitions
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least(_COPIES, F.lit(COPIES_PER_CHUNK)))
    )
    return chunks_df.withColumn(_COPIES, copy_index).drop(_COPIES)
