"""Connected components by randomised contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.frames import materialize, working_tables
from wardhouse.operators.joins import lookup

MAX_TASK_EDGES = 200_000


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node (0 to `num_nodes` - 1) of an in-memory graph with the smallest node id in its component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def connected_components(
    edges_df: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label each node in an edge list (`node`, `other`) with a `component`, identified by a representative node.

    Each iteration merges every node into its best-ranked neighbour, which shrinks any graph by a constant
    factor in expectation (Bögeholz, Brand and Todor, 2020). High-degree nodes are pre-aggregated before each
    shuffle. Once at most `max_task_edges` edges remain, a single task labels the remaining graph. Node ids are
    bigints; nodes with no edge to another node are omitted. `edges_df` is read more than once.
    """
    edges_df = edges_df.select("node", "other").filter(F.col("node") != F.col("other"))
    with working_tables() as write_table:
        mappings = []
        while not mappings or edges_df.count() > max_task_edges:
            mappings.append(write_table(_best_neighbours(edges_df, len(mappings))))
            edges_df = write_table(_contract_edges(edges_df, mappings[-1]))
        labels_df = edges_df.coalesce(1).mapInArrow(
            _label_remaining_nodes, "node long, component long"
        )
        for mapping_df in reversed(mappings):
            labels_df = mapping_df.join(
                labels_df.withColumnRenamed("node", "merged"), "merged", "left"
            ).select("node", F.coalesce("component", "merged").alias("component"))
        return materialize(labels_df)


def _best_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to its best-ranked neighbour or itself. Seed 0 ranks by id to collapse star graphs in one pass."""
    endpoints_df = edges_df.select(
        F.explode(F.array("node", "other")).alias("end"), "node", "other"
    )
    ranked = [
        F.struct(
            (F.xxhash64(F.lit(seed), column) if seed else F.col(column)).alias("rank"),
            F.col(column).alias("id"),
        )
        for column in ("node", "other")
    ]
    best = F.least(*ranked)
    return (
        endpoints_df.groupBy("end")
        .agg(F.min_by(best["id"], best["rank"]))
        .toDF("node", "merged")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    return (
        edges_df.join(mapping_df, "node")
        .join(mapping_df.toDF("other", "other_merged"), "other")
        .filter(F.col("merged") != F.col("other_merged"))
        .select(
            F.greatest("merged", "other_merged").alias("node"),
            F.least("merged", "other_merged").alias("other"),
        )
        .distinct()
    )


def _label_remaining_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack(batch.columns) for batch in batches]
    if edge_arrays:
        nodes, endpoints = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        roots = local_connected_components(len(nodes), endpoints[::2], endpoints[1::2])
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def with_component(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each `node`'s `component`, defaulting to the node itself for isolated nodes."""
    return nodes_df.join(components_df, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def with_component_id(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each node's component."""
    labelled_df = with_component(nodes_df, components_df)
    min_ids_df = (
        nodes_df.join(components_df, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    return lookup(labelled_df, min_ids_df, ["component"]).withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )
