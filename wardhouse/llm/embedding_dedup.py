"""Near-duplicate embedding detection using random-hyperplane LSH, exact cosine similarity and connected components."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.components import (
    connected_components,
    local_connected_components,
    with_component_id,
)
from wardhouse.llm.frames import (
    join_results,
    materialize,
    with_struct_fields,
    working_tables,
)
from wardhouse.llm.sign_tables import HyperplaneLSH
from wardhouse.llm.tasks import make_batch_udf, make_row_udf
from wardhouse.llm.tiles import Member, compare_tiles, replicate_to_tiles
from wardhouse.operators.joins import lookup

# A bucket is hot when its size exceeds this fraction of the block size.
_HOT_BUCKET_FRACTION = 1 / 8
# Safety margin, well above the rounding error of a double-precision cosine.
_ROUNDING_MARGIN = 1e-9
# Only vectors that match on these columns are compared.
_BLOCKING_KEYS = ["label", "length"]


def link_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    false_negative_rate: float = 1e-6,
    block_vectors: int = 1024,
) -> DataFrame:
    """Cluster vectors (`vec_id`, `embedding`, `label`) with the same label and cosine similarity >= `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (number of other rows linked directly), `component_id`
    (the smallest id in the connected component) and `kept` (whether `vec_id` equals `component_id`).
    Every link is verified in double precision. A pair exactly at the threshold is missed with probability
    `false_negative_rate` regardless of input size; more similar pairs are missed less often. A large group
    of near-duplicates is compared once rather than in every hash table, and its dense core is linked in
    linear time. If a label's vectors share a direction, its hyperplanes are shifted towards their mean.

    A vector gets no links if it is null, empty or zero, contains a null or non-finite value, or has no label.
    Vectors of different lengths are never linked. Exact duplicates, including duplicate rows, link to each
    other and are compared once. A null id is never the `component_id` of a component with a non-null id.
    Other columns are ignored. Empty input produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    embedding = F.col("embedding").cast("array<double>")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(embedding, lambda value: F.abs(value) < math.inf)
        & F.exists(embedding, lambda value: value != 0)
    )
    df = vectors.select(
        "vec_id",
        "label",
        embedding.alias("embedding"),
        is_valid.eqNullSafe(True).alias("usable"),
    )
    tables = HyperplaneLSH.sized_for(df.count(), threshold, false_negative_rate)
    distinct = (
        df.filter("usable")
        .groupBy("label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = _hashed(distinct, tables)
    links = _find_verified_links(nodes, threshold, block_vectors)

    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_results = with_component_id(
        nodes.join(degrees, "node", "left"), connected_components(links)
    ).select(
        "label",
        "embedding",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id",
    )
    valid_df = join_results(
        df.filter("usable"),
        node_results,
        {"label": F.col("label"), "embedding": F.col("embedding")},
    )
    invalid_df = df.filter(~F.col("usable")).withColumns(
        {"n_links": F.lit(0), "component_id": F.col("vec_id")}
    )
    return valid_df.unionByName(invalid_df).select(
        "vec_id",
        "n_links",
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _hashed(distinct: DataFrame, tables: HyperplaneLSH) -> DataFrame:
    """Add each vector's dimension (`length`), normalized vector (`unit`) and LSH `keys`.

    Each label's mean uses one vector per cell, so a large group of near-duplicates does not bias it.
    """
    with working_tables() as write_temp:
        with_length = distinct.withColumn("length", F.size("embedding"))
        normalized = write_temp(
            with_struct_fields(
                with_length,
                make_batch_udf(tables.place, "unit binary, cell long")("embedding"),
            )
        )
        cells = normalized.groupBy(*_BLOCKING_KEYS, "cell").agg(
            F.min("unit").alias("unit"), F.count("*").alias("rows")
        )
        means = _mean_vectors(
            cells.withColumn("unit", _entries("unit")), _BLOCKING_KEYS, F.sum("rows")
        )
        centres = write_temp(
            means.select(
                *_BLOCKING_KEYS,
                make_row_udf(tables.centre, "array<double>")("mean", "rows").alias(
                    "centre"
                )
            )
        )
        keys = make_batch_udf(tables.hash, "array<long>")("unit", "centre")
        return materialize(
            lookup(normalized, centres, _BLOCKING_KEYS)
            .withColumn("keys", keys)
            .drop("cell", "centre")
        )


def _entries(unit: str) -> Column:
    return make_row_udf(np.frombuffer, "array<double>")(unit)


def _mean_vectors(vectors: DataFrame, by: list[str], row_count: Column) -> DataFrame:
    """Return each group's `mean` unit vector and row count (`rows`), pre-aggregating per dimension before the shuffle."""
    return (
        vectors.select("*", F.posexplode("unit").alias("axis", "value"))
        .groupBy(*by, "axis")
        .agg(F.avg("value").alias("mean"), row_count.alias("rows"))
        .groupBy(*by, "rows")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias("mean")
        )
    )


def _find_verified_links(
    nodes: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Return edges from `node` to a connected node (`other`), each with a partial link count (`n_links`).

    Nodes in the same hot-bucket cluster (`home`) share a `team` in every hash table, so pairs among them are
    skipped there. They are compared only in a dedicated extra bucket, where just the core nodes share a `team`.
    """
    with working_tables() as write_temp:
        members = write_temp(_bucket_members(nodes))
        hot_members = members.filter(
            F.col("size") > _HOT_BUCKET_FRACTION * block_vectors
        )
        cluster_members = write_temp(
            _assign_hot_bucket_clusters(hot_members, nodes, threshold)
        )
        lsh_buckets = members.join(cluster_members, "node", "left").select(
            "bucket", "node", F.coalesce("home", "node")
        )
        cluster_buckets = cluster_members.select(
            F.struct(F.lit(0).alias("table"), F.col("home").alias("lowest")),
            "node",
            F.when(F.col("in_core"), F.col("home")).otherwise(F.col("node")),
        )
        assignments = (
            lsh_buckets.union(cluster_buckets)
            .toDF("bucket", "node", "team")
            .withColumn("load", F.lit(1))
        )
        tiles = (
            replicate_to_tiles(assignments, block_vectors)
            .join(nodes.select("node", "copies", "unit", "keys"), "node")
            .withColumn("keys", F.slice("keys", 1, F.col("bucket.table")))
        )
        tile_links = compare_tiles(
            tiles, partial(_link_tile, threshold), ["node", "other", "n_links"]
        )
        return materialize(tile_links.union(_core_links(cluster_members)))


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return (`bucket`, `node`, `size`) for buckets with 2+ nodes. The bucket id is its hash table and minimum node id."""
    hashed = nodes.select(
        "node", *_BLOCKING_KEYS, F.posexplode("keys").alias("table", "key")
    )
    bucket_keys = ["key", "table", *_BLOCKING_KEYS]
    buckets = hashed.groupBy(*bucket_keys).agg(
        F.struct("table", F.min("node").alias("lowest")), F.count("*")
    )
    candidate_buckets = buckets.toDF(*bucket_keys, "bucket", "size").filter(
        F.col("size") > 1
    )
    return lookup(hashed, candidate_buckets, bucket_keys, required=True).select(
        "bucket", "node", "size"
    )


def _assign_hot_bucket_clusters(
    hot_members: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Assign each hot-bucket node a negative cluster id (`home`) derived from the minimum node id in its hot buckets.

    A node is `in_core` if it lies within half the threshold angle of the cluster centroid. By the
    triangle inequality, all pairs within a core are linked.
    """
    cluster_members = (
        hot_members.groupBy("node")
        .agg((-1 - F.min("bucket.lowest")).alias("home"))
        .join(nodes.select("node", "copies", "unit"), "node")
        .withColumn("unit", _entries("unit"))
    )
    centroids = _mean_vectors(cluster_members, ["home"], F.count("*"))
    core_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    in_core = (_dot("unit", "mean") > core_cosine * F.sqrt(_dot("mean", "mean"))).alias(
        "in_core"
    )
    return lookup(cluster_members, centroids, ["home"], required=True).select(
        "node", "copies", "home", in_core
    )


def _dot(first: str, second: str) -> Column:
    return F.aggregate(
        F.zip_with(first, second, lambda x, y: x * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _core_links(cluster_members: DataFrame) -> DataFrame:
    """Return the links within each cluster core, counted without pairwise comparisons."""
    core_members = cluster_members.filter("in_core")
    cores = core_members.groupBy("home").agg(
        F.min("node").alias("other"), F.sum("copies").alias("rows")
    )
    n_links = (F.col("rows") - F.col("copies")).alias("n_links")
    return lookup(core_members, cores, ["home"], required=True).select(
        "node", "other", n_links
    )


def _link_tile(
    threshold: float, left: list[Member], right: list[Member]
) -> Iterator[tuple[int, int, int]]:
    """Yield (node, minimum node of its local component, linked row count) for each linked node in a tile."""
    members = left if left is right else left + right
    unit_vectors = np.frombuffer(
        b"".join(member["unit"] for member in members)
    ).reshape(len(members), -1)
    right_start = len(members) - len(right)
    is_similar = unit_vectors[: len(left)] @ unit_vectors[right_start:].T >= threshold
    left_idx, right_idx = np.nonzero(
        np.triu(is_similar, 1) if left is right else is_similar
    )
    if not len(left_idx):
        return
    right_idx = right_idx + right_start
    # Skip pairs that share a `team` or already collided in an earlier hash table; `keys` covers only earlier tables.
    for values in np.array([[member["team"], *member["keys"]] for member in members]).T:
        is_new = values[left_idx] != values[right_idx]
        left_idx = left_idx[is_new]
        right_idx = right_idx[is_new]
        if not len(left_idx):
            return
    copies = np.array([member["copies"] for member in members])
    link_counts = np.bincount(left_idx, copies[right_idx], len(members)) + np.bincount(
        right_idx, copies[left_idx], len(members)
    )
    roots = local_connected_components(len(members), left_idx, right_idx)
    for index in np.flatnonzero(link_counts):
        yield members[index]["node"], members[roots[index]]["node"], int(
            link_counts[index]
        )
