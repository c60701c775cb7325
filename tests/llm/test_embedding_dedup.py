"""Tests for embedding deduplication against a brute-force all-pairs comparison. All vectors are synthetic."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.made_up import to_multiset, create_df, with_conflicting_columns
from tests.llm.test_components import reference_components
from wardhouse.llm import embedding_dedup
from wardhouse.llm.embedding_dedup import link_similar_vectors
from wardhouse.llm.sign_tables import HyperplaneLSH

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_groups(vectors, labels):
    """Compare all pairs and return the expected rows and the number of links."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = range(len(vectors))
    links = [
        (a, b)
        for a, b in combinations(ids, 2)
        if labels[a] == labels[b] and unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    degrees = Counter(node for link in links for node in link)
    component_ids = reference_components(ids, links)
    return Counter(
        (index, degrees[index], component_ids[index], component_ids[index] == index)
        for index in ids
    ), len(links)


def create_vectors_df(spark, vectors, labels):
    return create_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels), VECTORS_SCHEMA
    )


@pytest.mark.parametrize("block_vectors", [8, 1024])
def test_links_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    # The noise puts many pairs near the similarity threshold; the first cluster is oversized to create skew.
    vectors = centres[[0] * 60 + list(range(40)) * 3] + 0.13 * rng.standard_normal(
        (180, 16)
    )
    vectors = np.vstack([vectors, vectors[:5], vectors[:5] * 3])
    labels = rng.integers(0, 2, len(vectors)).tolist()
    expected, n_links = brute_force_groups(vectors, labels)
    assert n_links > 200
    assert (
        to_multiset(
            link_similar_vectors(
                create_vectors_df(spark, vectors, labels), block_vectors=block_vectors
            )
        )
        == expected
    )


def test_dense_cluster_with_outliers_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal(16) + rng.uniform(
        0, 0.25, (400, 1)
    ) * rng.standard_normal((400, 16))
    vectors = np.vstack([vectors, vectors[:40]])
    labels = [0] * len(vectors)
    result_df = link_similar_vectors(
        create_vectors_df(spark, vectors, labels), block_vectors=64
    )
    assert to_multiset(result_df) == brute_force_groups(vectors, labels)[0]


def test_tight_cluster_skips_tile_comparisons(spark, tile_rows):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal(32) + 0.01 * rng.standard_normal((2000, 32))
    tile_row_counts = tile_rows(embedding_dedup)
    result_df = link_similar_vectors(
        create_vectors_df(spark, vectors, [0] * 2000), block_vectors=64
    )
    assert to_multiset(result_df, "n_links", "component_id") == {(1999, 0): 2000}
    assert tile_row_counts == [0]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [(100 + index, vector, 1) for index, vector in enumerate(invalid_vectors)]
    rows += [
        (200, [1.0, 2.0], None),
        (201, [1.0, 2.0], None),
        (202, [1.0, 2.0, 0.0], 1),
        (203, [1.0, 2.0], 2),
    ]
    linked_rows = [
        (5, [1.0, 2.0], 1),
        (5, [1.0, 2.0], 1),
        (None, [1e300, 2e300], 1),
        (7, [1e-300, 2e-300], 1),
    ]
    result_df = link_similar_vectors(
        with_conflicting_columns(
            create_df(spark, rows + linked_rows, VECTORS_SCHEMA),
            "node",
            "kept",
            "usable",
            "keys",
        )
    )
    assert to_multiset(result_df) == Counter(
        [(row[0], 0, row[0], True) for row in rows]
        + [(5, 3, 5, True)] * 2
        + [(None, 3, 5, False), (7, 3, 5, False)]
    )


def test_handles_empty_input(spark):
    result_df = link_similar_vectors(create_df(spark, [], VECTORS_SCHEMA))
    assert dict(result_df.dtypes) == {
        "vec_id": "bigint",
        "n_links": "bigint",
        "component_id": "bigint",
        "kept": "boolean",
    }
    assert result_df.isEmpty()


@pytest.mark.parametrize("vectors", [10, 10**6, 10**11])
def test_false_negative_rate_is_bounded_for_any_dataset_size(vectors):
    lsh = HyperplaneLSH.sized_for(vectors, 0.98, 1e-6)
    assert (1 - (1 - math.acos(0.98) / math.pi) ** lsh.bits) ** lsh.tables <= 1e-6


def random_anisotropic_vectors(rng, count, mean_cosine, dimensions=128):
    """Generate independent random unit vectors biased towards a common direction."""
    vectors = rng.standard_normal((count, dimensions)) * math.sqrt(
        (1 - mean_cosine) / dimensions
    )
    vectors[:, 0] += math.sqrt(mean_cosine)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(rng, unit_vectors, cosine):
    """Generate a neighbour for each unit vector with exactly the given cosine similarity."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def compute_bucket_keys(lsh, unit_vectors, centre):
    return lsh.hash(map(np.ndarray.tobytes, unit_vectors), [centre] * len(unit_vectors))


def mean_bucket_collisions(keys):
    """Return the mean number of other vectors that a vector collides with per hash table."""
    bucket_ids = np.concatenate(
        [vector_keys + (np.arange(len(vector_keys)) << 40) for vector_keys in keys]
    )
    bucket_sizes = np.unique(bucket_ids, return_counts=True)[1]
    return (bucket_sizes * (bucket_sizes - 1)).sum() / len(bucket_ids)


@pytest.mark.parametrize("count", [10_000, 40_000])
def test_centring_keeps_buckets_small_for_anisotropic_vectors(count):
    unit_vectors = random_anisotropic_vectors(np.random.default_rng(6), count, 0.75)
    lsh = HyperplaneLSH.sized_for(count, 0.98, 1e-6)
    assert (
        mean_bucket_collisions(compute_bucket_keys(lsh, unit_vectors, np.zeros(128)))
        > 100
    )
    assert (
        mean_bucket_collisions(
            compute_bucket_keys(
                lsh, unit_vectors, lsh.centre(unit_vectors.mean(axis=0), count)
            )
        )
        < 2
    )


@pytest.mark.parametrize("mean_cosine", [0.0, 0.75, 0.95, 1.0])
def test_false_negative_rate_is_bounded_at_any_distance_from_centre(mean_cosine):
    rng = np.random.default_rng(7)
    lsh = HyperplaneLSH(16, 0.98, 1e-6)
    centre = lsh.centre(random_anisotropic_vectors(rng, 1000, 0.75).mean(axis=0), 10**6)
    unit_vectors = random_anisotropic_vectors(rng, 300, mean_cosine)
    neighbours = vectors_at_cosine(rng, unit_vectors, 0.98)
    for left, right, left_keys, right_keys in zip(
        unit_vectors - centre,
        neighbours - centre,
        compute_bucket_keys(lsh, unit_vectors, centre),
        compute_bucket_keys(lsh, neighbours, centre),
    ):
        n_shared_tables = min(len(left_keys), len(right_keys))
        angle = math.acos(left @ right / np.linalg.norm(left) / np.linalg.norm(right))
        assert (1 - (1 - angle / math.pi) ** lsh.bits) ** n_shared_tables <= 1e-6
        assert (left_keys[:n_shared_tables] == right_keys[:n_shared_tables]).any()


def test_anisotropic_vectors_match_brute_force_with_few_comparisons(spark, tile_rows):
    rng = np.random.default_rng(8)
    unit_vectors = np.vstack(
        [
            random_anisotropic_vectors(rng, 5, 0.99),
            random_anisotropic_vectors(rng, 1200, 0.75),
        ]
    )
    vectors = np.vstack(
        [
            unit_vectors,
            vectors_at_cosine(rng, unit_vectors[:60], 0.9801),
            vectors_at_cosine(rng, unit_vectors[60:90], 0.9799),
        ]
    )
    labels = [0] * len(vectors)
    tile_row_counts = tile_rows(embedding_dedup)
    assert (
        to_multiset(link_similar_vectors(create_vectors_df(spark, vectors, labels)))
        == brute_force_groups(vectors, labels)[0]
    )
    assert tile_row_counts[0] < 25 * len(vectors)
