"""Size-balanced sharding with a k-d tree over metadata, using only native Spark expressions."""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardhouse.llm.frames import (
    join_results,
    utf8_bytes,
    materialize,
    unique_column_name,
    working_tables,
)

ROW_OVERHEAD_BYTES = 8
MAX_SHARDS = 2**17

# A row's key in each dimension is its coordinate followed by tie-breaking hash bits, so equal values can be split.
_COORDINATES = 2**20
_TIE_BITS = 40
_HISTOGRAM_BINS = 2**15
_ROWS_PER_SUBPARTITION = 500_000
# Allowed split error, as a fraction of one shard's bytes.
_CUT_TOLERANCE = 0.002


@dataclass
class _SplitSearch:
    """State of the search for a node's split key. A node is identified by its first shard."""

    shards: int
    dimension: int
    low: int
    high: int
    missing_bytes: float
    key: int | None = None

    def narrow(self, bins: list[Row], tolerance: float) -> None:
        """Narrow the range to the weighted median's bin, and split at its nearer edge if the bin is small enough."""
        for bin_row in sorted(bins, key=lambda row: row.low):
            self.low, self.high = bin_row.low, bin_row.high
            if bin_row.size >= self.missing_bytes:
                break
            self.missing_bytes -= bin_row.size
        if bin_row.size <= tolerance or self.low == self.high:
            self.key = (
                self.low if self.missing_bytes < bin_row.size / 2 else self.high + 1
            )


def assign_shards(
    docs_df: DataFrame,
    dimensions: Sequence[str] = ("lang", "source", "size"),
    target_bytes: int = 2**30,
    shards: int | None = None,
) -> DataFrame:
    """Add `size`, `shard` and `slot` columns to documents (`doc_id`, `text` and the metadata `dimensions`).

    `size` is the text's UTF-8 byte length plus 8. The corpus is split recursively at the size-weighted median
    of its widest dimension, until each leaf holds about `target_bytes` or there are `shards` leaves;
    an odd leaf count shifts the split proportionally. This co-locates similar documents. Hot keys are
    split by hash, and slots are numbered from 0 in pseudorandom order. The result is deterministic.

    Duplicate texts go to the same shard. Only groups too large for one shard are spread by ID; rows with the
    same ID and text always stay together. Null text counts as zero bytes, and null metadata is its own value.
    A very long text or a large group skews its shard, and small inputs leave shards empty. Other columns pass
    through unless an added column has the same name. Empty input returns an empty result.
    """
    sized_df = docs_df.withColumn(
        "size", F.length(utf8_bytes("text")).cast("long") + ROW_OVERHEAD_BYTES
    )
    record_col = unique_column_name(sized_df, "record")
    annotated_df = sized_df.withColumn(record_col, _record(sized_df, dimensions))
    with working_tables() as write_table:
        records_df = write_table(annotated_df.select(f"{record_col}.*"))
        positions = [
            F.col("point.positions")[index] for index in range(len(dimensions))
        ]
        n_rows, total_bytes, mins, maxs = records_df.agg(
            F.count("*"),
            F.sum("size"),
            F.array(*map(F.min, positions)),
            F.array(*map(F.max, positions)),
        ).first()
        if not n_rows:
            return sized_df.withColumns(
                {"shard": F.lit(0), "slot": F.lit(0).cast("long")}
            )
        shards = math.ceil(total_bytes / target_bytes) if shards is None else shards
        if not 1 <= shards <= MAX_SHARDS:
            raise ValueError(
                f"the number of shards must lie between 1 and {MAX_SHARDS}"
            )
        duplicates_df = materialize(
            _find_duplicate_groups(records_df, total_bytes / shards)
        )
        keys_col = unique_column_name(sized_df, "keys")

        def add_split_keys(df: DataFrame, record: Column) -> DataFrame:
            joined_df = join_results(
                df,
                duplicates_df.withColumnRenamed("point", keys_col),
                {"content": record["content"]},
            )
            return joined_df.withColumn(
                keys_col, _keys(F.coalesce(keys_col, record["point"]), mins, maxs)
            )

        # Compute the tree and subpartition offsets on a narrow projection, then apply them to the full rows.
        narrow_df = write_table(
            add_split_keys(records_df, F.struct("content", "point")).select(
                "size", "identity", keys_col
            )
        )
        shard = _build_split_tree(
            narrow_df,
            F.col(keys_col),
            len(dimensions),
            shards,
            _CUT_TOLERANCE * total_bytes / shards,
        )
        n_subpartitions = max(16, math.ceil(n_rows / shards / _ROWS_PER_SUBPARTITION))
        offsets_df = materialize(
            _subpartition_offsets(
                narrow_df.select(shard, F.pmod("identity", n_subpartitions)).toDF(
                    "shard", "lane"
                )
            )
        )
    subpartition = F.pmod(F.col(record_col)["identity"], n_subpartitions)
    sharded_df = add_split_keys(annotated_df, F.col(record_col)).withColumn(
        "shard", shard
    )
    with_offsets_df = join_results(
        sharded_df, offsets_df, {"shard": F.col("shard"), "lane": subpartition}
    )
    local_index = (
        F.row_number().over(
            Window.partitionBy("shard", subpartition).orderBy(record_col)
        )
        - 1
    )
    return with_offsets_df.withColumn("slot", F.col("slot") + local_index).drop(
        record_col, keys_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory, as one Parquet file per shard sorted by slot.

    Nulls, duplicate rows and extra columns are written unchanged. Empty shards produce no file.
    """
    sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _record(df: DataFrame, dimensions: Sequence[str]) -> Column:
    """Build the struct that determines a row's shard and slot: row hash, text hash, size and metadata coordinates."""
    row_hash = F.xxhash64(utf8_bytes("text"), "doc_id")
    point = F.struct(
        F.shiftrightunsigned(row_hash, 64 - _TIE_BITS).alias("tie"),
        F.array(*(_to_coordinate(df, col_name) for col_name in dimensions)).alias(
            "positions"
        ),
    )
    content_hash = F.xxhash64(utf8_bytes("text"))
    return F.struct(
        row_hash.alias("identity"),
        content_hash.alias("content"),
        "size",
        point.alias("point"),
    )


def _find_duplicate_groups(records_df: DataFrame, max_bytes: float) -> DataFrame:
    """Return one shared point for each group of duplicate texts that fits in a single shard."""
    return (
        records_df.groupBy("content")
        .agg(
            F.min("point").alias("point"),
            F.count("*").alias("copies"),
            F.sum("size").alias("size"),
        )
        .filter((F.col("copies") > 1) & (F.col("size") <= max_bytes))
        .select("content", "point")
    )


def _subpartition_offsets(df: DataFrame) -> DataFrame:
    """Return the first `slot` of each subpartition (`lane`) of each shard.

    Slots are numbered per subpartition so that no task has to process an entire shard.
    """
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - F.col(
        "count"
    )
    return (
        df.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", offset.alias("slot"))
    )


def _to_coordinate(df: DataFrame, col_name: str) -> Column:
    """Map a metadata value to a finite number. Numbers are log-scaled, preserving order; other values are hashed."""
    if not isinstance(df.schema[col_name].dataType, NumericType):
        return F.xxhash64(col_name).cast("double")
    value = F.col(col_name).cast("double")
    return F.when(
        F.abs(value) < math.inf, F.signum(value) * F.log1p(F.abs(value))
    ).otherwise(0.0)


def _keys(point: Column, mins: list[float], maxs: list[float]) -> Column:
    keys = []
    for index, (low, high) in enumerate(zip(mins, maxs)):
        coordinate = F.floor(
            (point["positions"][index] - low)
            / ((high - low) or 1.0)
            * (_COORDINATES - 1)
        )
        keys.append(F.shiftleft(coordinate, _TIE_BITS) + point["tie"])
    return F.array(*keys)


def _node_lookup(*tables: dict[int, list[int]]) -> Column:
    """Encode lookup tables keyed by node as one literal, bounded in size by the shard count. Missing nodes are null."""
    dense_tables = [
        [table.get(node) for node in range(max(table, default=0) + 1)]
        for table in tables
    ]
    return F.from_json(F.lit(json.dumps(dense_tables)), "array<array<array<long>>>")


def _build_split_tree(
    df: DataFrame, keys: Column, dimensions: int, shards: int, tolerance: float
) -> Column:
    """Build the k-d tree level by level and return an expression that traverses it to find a row's shard."""

    def descend(node: Column, level: Column) -> Column:
        split = F.get(level, node)
        return node + F.when(
            keys[split[0].cast("int")] >= split[1], split[2]
        ).otherwise(0).cast("int")

    levels, leaf_counts, shard = [], {0: shards}, F.lit(0)
    while leaf_counts := {
        node: n_leaves for node, n_leaves in leaf_counts.items() if n_leaves > 1
    }:
        splits = _find_median_splits(
            df.withColumn("shard", shard), keys, dimensions, leaf_counts, tolerance
        )
        levels.append(
            {
                node: [split.dimension, split.key, split.shards // 2]
                for node, split in splits.items()
            }
        )
        leaf_counts, shard = {}, F.aggregate(_node_lookup(*levels), F.lit(0), descend)
        for node, split in splits.items():
            n_left = split.shards // 2
            leaf_counts |= {node: n_left, node + n_left: split.shards - n_left}
    return shard


def _find_median_splits(
    df: DataFrame,
    keys: Column,
    dimensions: int,
    leaf_counts: dict[int, int],
    tolerance: float,
) -> dict[int, _SplitSearch]:
    """Find all splits for one tree level at once by refining histograms around each weighted median."""
    dim_keys = [keys[index] for index in range(dimensions)]
    bounds_df = df.groupBy("shard").agg(
        F.sum("size"), F.array(*map(F.min, dim_keys)), F.array(*map(F.max, dim_keys))
    )
    splits = {}
    for node, size, mins, maxs in bounds_df.collect():
        if node in leaf_counts:
            widest_dim = max(
                range(dimensions), key=lambda index: maxs[index] - mins[index]
            )
            n_leaves = leaf_counts[node]
            splits[node] = _SplitSearch(
                n_leaves,
                widest_dim,
                mins[widest_dim],
                maxs[widest_dim],
                size * (n_leaves // 2) // n_leaves,
            )
    while pending := {
        node: split for node, split in splits.items() if split.key is None
    }:
        n_bins = max(4, _HISTOGRAM_BINS // len(pending))
        ranges = _node_lookup(
            {
                node: [split.dimension, split.low, split.high]
                for node, split in pending.items()
            }
        )[0]
        search_range = F.get(ranges, F.col("shard"))
        key = keys[search_range[0].cast("int")]
        low = search_range[1]
        high = search_range[2]
        bin_no = F.when(
            key.between(low, high), F.floor((key - low) / (high - low + 1) * n_bins)
        )
        histogram_df = df.groupBy("shard", bin_no.alias("bin_no")).agg(
            F.sum("size").alias("size"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
        bins_by_node = defaultdict(list)
        for bin_row in histogram_df.collect():
            if bin_row.bin_no is not None:
                bins_by_node[bin_row.shard].append(bin_row)
        for node, split in pending.items():
            split.narrow(bins_by_node[node], tolerance)
    return splits
