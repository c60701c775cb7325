"""Test source mixing against targets from an iterative reference implementation. The documents are synthetic."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    to_multiset,
    create_df,
    uses_python_worker,
    with_conflicting_columns,
)
from wardhouse.llm.mixing import MixConfig, mix_sources, permute_index

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
MIX_CONFIG = MixConfig(
    weights=(5, 2, 1), budget=1.5, max_epochs=2, block_words=16, shard_blocks=50
)


def reference_targets(sizes, config):
    """Allocate the budget by weight, repeatedly capping sources at `max_epochs` and redistributing the remainder."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: config.weights[index % len(config.weights)]
        for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining = config.budget * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source
            for source, share in shares.items()
            if share > config.max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | shares
        capped |= {source: config.max_epochs * sizes[source] for source in over_cap}


def numbered_words(doc_id, count):
    return " ".join(f"{doc_id}.{index}" for index in range(count))


def assert_meets_targets(docs, rows, config):
    sizes = Counter()
    sampled_sizes = Counter()
    output_sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = reference_targets(sizes, config)
    mix = mix_sources(docs, config)
    usage = mix.usage().collect()
    assert Counter(row.doc_id for row in usage) == Counter(row[0] for row in rows)
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= config.max_epochs * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )
    mixed = mix.documents(docs)
    assert mixed.columns == docs.columns and not uses_python_worker(mixed)
    output_words = Counter(
        (row.source, word) for row in mixed.collect() for word in row.text.split()
    )
    input_words = Counter(
        (source, word) for _, text, source in rows for word in (text or "").split()
    )
    for (source, word), count in output_words.items():
        assert count <= config.max_epochs * input_words[source, word]
        output_sizes[source] += count
    assert output_sizes == +sampled_sizes
    return mix


def test_mix_meets_source_targets_and_fills_shards(spark):
    sources = ["hot"] * 4500 + ["Z", "a", "é", "b", "c", None] * 300
    rows = [
        (doc_id, numbered_words(doc_id, 1 + doc_id % 11), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA)
    mix = assert_meets_targets(docs, rows, MIX_CONFIG)
    slots = defaultdict(dict)
    for shard, slot, *block in to_multiset(
        mix.placements, "shard", "slot", "source_no", "epoch", "block"
    ):
        assert slots[shard].setdefault(slot, block) == block
    full_shards = [slots[shard] for shard in range(len(slots) - 1)]
    assert all(sorted(shard) == list(range(50)) for shard in full_shards)
    # The hot source's block count varies across shards, but every full shard mixes it with other sources.
    hot_counts = [
        sum(block[0] == 4 for block in shard.values()) for shard in full_shards
    ]
    assert 15 < min(hot_counts) < max(hot_counts) - 5 < 45
    assert to_multiset(
        mix_sources(docs.repartition(5), MIX_CONFIG).placements
    ) == to_multiset(mix.placements)


@pytest.mark.parametrize(
    "recipe",
    [
        MIX_CONFIG,
        MixConfig(budget=3.0, max_epochs=2),
        MixConfig(budget=0.3, block_words=100),
    ],
)
def test_edge_case_rows(spark, recipe):
    rows = [
        (1, None, "empty"),
        (2, " \n", "empty"),
        (None, "a\tb", None),
        (None, "c", None),
        (3, "", "x"),
    ]
    rows += [
        (4, " d e ", "x"),
        (4, " d e ", "x"),
        (4, "f", "x"),
        (5, numbered_words(5, 30_000), "y"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        "size",
        "fingerprint",
        "_key",
        "_runs",
        "offset",
    )
    assert_meets_targets(docs, rows, recipe)


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permutations_are_one_to_one_and_differ_by_key(spark, size):
    indices = (
        spark.range(size)
        .select(
            *(permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2))
        )
        .collect()
    )
    first, second = zip(*indices)
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 10 or first != second


def test_empty_input(spark):
    docs = create_df(spark, [], DOCUMENTS_SCHEMA)
    mix = mix_sources(docs, MIX_CONFIG)
    assert mix.usage().isEmpty() and mix.documents(docs).isEmpty()
