"""Globally ordered, consecutive row numbers, computed in parallel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.values import ColumnOrName
from wardhouse.storage.folders import checkpoint

_PARTITION_ID = "_slice"
_MONOTONIC_ID = "_sparse_number"


def add_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Add a bigint column of consecutive row numbers, sorted by `order` and beginning at `start`.

    A global `row_number` would run in a single task. Instead, the sort range-partitions the rows, each
    task numbers its own partition, and each partition is offset by the row count of those before it.
    Range boundaries are sampled, so the partitions are checkpointed to keep them stable across task retries.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumns(
            {
                _PARTITION_ID: F.spark_partition_id(),
                _MONOTONIC_ID: F.monotonically_increasing_id(),
            }
        )
    )
    # Collects only one row per shuffle partition, regardless of input size.
    partition_stats = sorted(
        sorted_df.groupBy(_PARTITION_ID)
        .agg(F.min(_MONOTONIC_ID), F.count("*"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][_PARTITION_ID] + 1 if partition_stats else 1)
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = start - min_id
        start += row_count
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col(_PARTITION_ID)]
    return sorted_df.withColumn(output_col, F.col(_MONOTONIC_ID) + offset).drop(
        _PARTITION_ID, _MONOTONIC_ID
    )
