"""Test SetSketch and check near-duplicate detection against an all-pairs comparison. The texts are synthetic."""

import hashlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.made_up import (
    to_multiset,
    replace_random_words,
    create_df,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_components import reference_components
from wardhouse.llm import near_dedup, setsketch
from wardhouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_dissimilar_clusters,
)


def shingles(text):
    words = text.encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def all_pairs(texts):
    """Return the expected rows by comparing all pairs at a Jaccard similarity threshold of 85%."""
    sets = list(map(shingles, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    components = reference_components(ids, edges)
    return Counter(
        (index, len(sets[index]), components[index], components[index] == index)
        for index in ids
    )


def random_set(seed, size):
    return np.random.default_rng(seed).integers(0, 2**64, size, np.uint64)


@pytest.mark.parametrize(
    "sizes", [(0, 5), (1, 1), (3, 4000), (700, 900), (100_000, 150_000)]
)
def test_merged_sketch_equals_sketch_of_union(sizes):
    first = random_set(1, sizes[0])
    second = random_set(2, sizes[1])
    merged = setsketch.merge(setsketch.sketch(first), setsketch.sketch(second))
    assert np.array_equal(
        merged, setsketch.sketch(np.concatenate([second, first, first]))
    )


@pytest.mark.parametrize(
    "shared, own, other",
    [(17, 0, 3), (850, 75, 75), (500, 400, 100), (0, 50, 50), (40, 0, 0)],
)
def test_estimates_approximate_jaccard_similarity(shared, own, other):
    estimates = []
    for seed in range(40):
        union = random_set(seed, own + shared + other)
        first = setsketch.sketch(union[: own + shared])
        second = setsketch.sketch(union[own:])
        estimates += [
            *setsketch.estimate_similarity(
                first, own + shared, second[None], np.array([shared + other])
            )
        ]
    errors = np.array(estimates) - shared / (own + shared + other)
    assert abs(errors.mean()) < 0.015 and np.abs(errors).max() < 0.1


@pytest.mark.parametrize("block_shingles", [8_000, 1_000_000])
def test_groups_match_brute_force(spark, block_shingles):
    texts = [
        replace_random_words(random_text(0, 200), seed, seed % 4) for seed in range(80)
    ]
    texts += [
        replace_random_words(random_text(1 + seed // 4, 150), seed, seed % 4)
        for seed in range(60)
    ]
    # Add a chain in which only adjacent texts are similar, and texts that share a passage but stay below the threshold.
    texts += [
        " ".join(random_text(99, 400).split()[start : start + 100])
        for start in range(0, 210, 7)
    ]
    texts += [
        f"{random_text(98, 100)} {random_text(200 + seed, 12)}" for seed in range(20)
    ]
    texts = np.random.default_rng(0).permutation(texts).tolist()
    result = group_near_duplicates(
        create_df(spark, enumerate(texts)), SimilarityConfig(percent=85), block_shingles
    )
    assert to_multiset(result) == all_pairs(texts)


def test_skips_pairwise_comparison_of_texts_sharing_only_boilerplate(spark, tile_rows):
    texts = [
        f"{random_text(98, 100)} {random_text(200 + seed, 15)}" for seed in range(300)
    ]
    tile_row_counts = tile_rows(near_dedup)
    result = group_near_duplicates(
        create_df(spark, enumerate(texts)),
        SimilarityConfig(percent=85),
        block_shingles=8_000,
    )
    assert to_multiset(result) == all_pairs(texts)
    # Only small buckets remain; tiling the large ones would replicate each text over 200 times.
    assert tile_row_counts[-1] < 5 * len(texts)


def test_finds_near_duplicates_among_texts_sharing_boilerplate(spark):
    # Only texts with the shortest suffixes meet the threshold; some with long suffixes get their own near duplicate.
    texts = [
        f"{random_text(98, 100)} {random_text(200 + seed, 25 - seed % 20)}"
        for seed in range(200)
    ]
    texts += [f"{text} more" for text in texts[:10]]
    expected = all_pairs(texts)
    assert 20 < sum(not kept for *_, kept in expected) < 100
    assert (
        to_multiset(
            group_near_duplicates(
                create_df(spark, enumerate(texts)), SimilarityConfig(percent=85), 8_000
            )
        )
        == expected
    )


def test_cluster_is_dissimilar_only_if_all_its_sets_are_below_threshold(spark):
    def build_shingles(seed, num_extra):
        return np.concatenate(
            [random_set(0, 34), random_set(seed, num_extra)]
        ).tobytes()

    # Sets with 34 common and 3 unique shingles are exactly 85% similar. Both sets in cluster 4 have the same 4 extras.
    rows = [
        (1, 1, build_shingles(1, 3)),
        (2, 2, build_shingles(2, 3)),
        (3, 2, build_shingles(3, 9)),
        (4, 3, build_shingles(4, 4)),
    ]
    rows += [
        (5, 4, build_shingles(5, 4)),
        (6, 4, build_shingles(5, 4)),
        (7, 5, random_set(7, 10).tobytes()),
    ]
    result = find_dissimilar_clusters(
        create_df(spark, rows, "node long, team long, shingles binary"),
        SimilarityConfig(percent=85),
    )
    assert to_multiset(result) == Counter([(3,), (4,), (5,)])


def test_edge_case_rows(spark):
    long_text = random_text(5, 60_000)
    words = [f"w{index}" for index in range(24)]
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n\t"),
        (5, "Two WORDS"),
        (6, "two\x0bwords "),
        (None, "two words"),
    ]
    rows += [
        (7, "É"),
        (8, "é"),
        (9, "same id"),
        (9, "same id"),
        (9, "another text"),
        (10, long_text),
        (11, f"{long_text} more"),
    ]
    # Sharing 17 of 20 shingles is exactly 85%; the long text and its first half are well below the threshold.
    rows += [
        (12, " ".join(words)),
        (13, " ".join(words[:21])),
        (14, long_text[: len(long_text) // 2]),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows), "digest", "_key", "node", "kept", "component"
    )
    duplicate_of = {6: 5, None: 5, 11: 10, 13: 12}
    expected = [
        (
            doc_id,
            len(shingles(text or "")),
            duplicate_of.get(doc_id, doc_id),
            doc_id not in duplicate_of,
        )
        for doc_id, text in rows
    ]
    assert to_multiset(
        group_near_duplicates(docs, SimilarityConfig(percent=85))
    ) == Counter(expected)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert to_multiset(deduped, "doc_id", "text", "digest") == Counter(
        {(*row, "extra") for row in rows if row[0] not in duplicate_of}
    )


def test_keeps_one_row_when_near_duplicates_share_an_id(spark):
    rows = [
        (doc_id, replace_random_words(random_text(doc_id or 0, 200), seed, 1))
        for doc_id in (None, 1)
        for seed in range(3)
    ]
    assert to_multiset(
        drop_near_duplicates(create_df(spark, rows)), "doc_id"
    ) == Counter([(None,), (1,)])


def test_empty_input(spark):
    assert group_near_duplicates(create_df(spark, [])).isEmpty()


def test_md5_collision_does_not_merge_distinct_texts(spark):
    # A published pair of colliding strings.
    first = "TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
    second = first.replace("4hAc", "4hEc")
    assert hashlib.md5(first.encode()).digest() == hashlib.md5(second.encode()).digest()
    grouped = group_near_duplicates(create_df(spark, [(1, first), (2, second)]))
    assert sorted(map(tuple, grouped.collect())) == [(1, 1, 1, True), (2, 1, 2, True)]
