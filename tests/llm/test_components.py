"""Tests for connected components and tiling against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.made_up import create_df
from wardhouse.llm.components import connected_components
from wardhouse.llm.tiles import replicate_to_tiles


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


@pytest.mark.parametrize("task_edges", [3, 10_000])
def test_components_match_reference_for_paths_stars_and_self_loops(spark, task_edges):
    rng = random.Random(1)
    edges = (
        [(node, node + 1) for node in range(40)]
        + [(500, leaf) for leaf in range(450, 550)]
        + [(900, 900)]
    )
    edges += [(rng.randrange(100, 200), rng.randrange(200, 300)) for _ in range(90)]
    components = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, edges * 2, "node long, other long"), task_edges
    ).collect():
        components[component].add(node)
    expected = reference_components(
        {node for edge in edges for node in edge} - {900}, edges[:140] + edges[141:]
    )
    assert {
        node: min(members) for members in components.values() for node in members
    } == expected


def test_tiles_cover_each_required_pair_once_and_scale_linearly_under_skew(spark):
    members = [(0, node, max(node, 299), 1) for node in range(325)] + [
        (1, 1000, 7, 1),
        (1, 1001, 7, 1),
    ]
    tiles = defaultdict(list)
    for row in replicate_to_tiles(
        create_df(spark, members, "bucket long, node long, team long, load long"), 10
    ).collect():
        tiles[row.bucket, row.low_block, row.high_block].append(row)
    pair_counts = Counter(
        frozenset((left.node, right.node))
        for (_, low_block, high_block), rows in tiles.items()
        for left, right in combinations(rows, 2)
        if {left.block, right.block} == {low_block, high_block}
        and left.team != right.team
    )
    assert pair_counts == Counter(
        frozenset(pair) for pair in combinations(range(325), 2) if pair[1] >= 300
    )
    assert max(map(len, tiles.values())) < 40
    assert len(tiles) <= 3 * 33
