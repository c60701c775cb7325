"""Pairwise comparison within hash buckets, using bounded-size tiles instead of materializing the pairs.

A bucket that is too large for one task is split into blocks, and each pair of blocks forms a tile.
No members are dropped, and skewed buckets are distributed across the cluster.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.tasks import limit_arrow_batch_size
from wardhouse.operators.joins import lookup

_TILE_KEY = ("bucket", "low_block", "high_block")
_OUTPUT_ROWS = 20_000

Member = dict
Comparison = Callable[[list[Member], list[Member]], Iterable[tuple[int, ...]]]


def replicate_to_tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Replicate each member (`bucket`, `node`, `load`) to every tile in which it is compared.

    Each block has a total load of about `block_load`. Buckets with nothing to compare produce no tiles.
    If a `team` column is present, members of the same team need not be compared: when the largest team
    exceeds one block, it is paired only with the rest of the bucket, so its cost is linear in its size.
    """
    if "team" in members.columns:
        team_loads = members.groupBy("bucket", "team").agg(F.sum("load").alias("load"))
    else:
        team_loads = members = members.withColumn("team", F.col("node"))
    bucket_stats = (
        team_loads.groupBy("bucket")
        .agg(
            F.count("*").alias("teams"),
            F.sum("load").alias("total_load"),
            F.max(F.when(F.col("load") > block_load, F.struct("load", "team"))).alias(
                "crowd"
            ),
        )
        .filter(F.col("teams") > 1)
    )
    hot_team_load = F.coalesce("crowd.load", F.lit(0))
    n_mixed_blocks = F.ceil((F.col("total_load") - hot_team_load) / block_load)
    n_hot_blocks = F.ceil(hot_team_load / block_load)
    in_hot_team = F.col("team") == F.col("crowd.team")
    salt = F.xxhash64("node")
    block = F.when(in_hot_team, n_mixed_blocks + F.pmod(salt, n_hot_blocks)).otherwise(
        F.pmod(salt, n_mixed_blocks)
    )
    n_replicas = F.when(in_hot_team, n_mixed_blocks).otherwise(
        n_mixed_blocks + n_hot_blocks
    )
    return (
        lookup(members, bucket_stats, ["bucket"], required=True)
        .select(
            *members.columns,
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias("met"),
        )
        .withColumns(
            {
                "low_block": F.least("block", "met"),
                "high_block": F.greatest("block", "met"),
            }
        )
        .drop("met", "load")
    )


def find_skewed_buckets(members: DataFrame, block_load: int) -> DataFrame:
    """Return buckets with over one block of load outside their largest `team`; their tile count grows quadratically."""
    team_loads = members.groupBy("bucket", "team").agg(F.sum("load").alias("load"))
    remaining_loads = team_loads.groupBy("bucket").agg(
        (F.sum("load") - F.max("load")).alias("load")
    )
    return remaining_loads.filter(F.col("load") > block_load).select("bucket")


def compare_tiles(
    tiles: DataFrame, compare: Comparison, columns: list[str]
) -> DataFrame:
    """Apply `compare(left, right)` to the two blocks of each tile and return the results as bigint `columns`.

    Each block is sorted by node. When a block is compared with itself, `left is right`.
    """
    limit_arrow_batch_size(tiles.sparkSession)

    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, ...]]:
        members = (member for batch in batches for member in batch.to_pylist())
        for (_, low, high), tile in groupby(members, itemgetter(*_TILE_KEY)):
            blocks = {
                block: list(rows) for block, rows in groupby(tile, itemgetter("block"))
            }
            if low in blocks and high in blocks:
                yield from compare(blocks[low], blocks[high])

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter_results(batches)
        while rows := list(islice(results, _OUTPUT_ROWS)):
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in zip(*rows)], names=columns
            )

    return (
        tiles.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block", "node")
        .mapInArrow(
            compare_partition, ", ".join(f"{column} long" for column in columns)
        )
    )
