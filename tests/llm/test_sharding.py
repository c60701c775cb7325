"""Test k-d tree sharding. The documents are synthetic."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    to_multiset,
    create_df,
    random_text,
    uses_python_worker,
    with_conflicting_columns,
)
from wardhouse.llm.frames import read_corpus_table
from wardhouse.llm.queries import document_shards
from wardhouse.llm.sharding import assign_shards, write_shards

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def collect_by_shard(sharded):
    shards = defaultdict(list)
    for row in sharded.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus with a hot source, one text in a third of the rows, and many duplicate pairs with varied metadata."""
    rng = random.Random(5)
    texts = [random_text(0, 10)] * 2000 + [
        random_text(1 + index // 2, 1 + index // 2 % 30) for index in range(4000)
    ]
    rows = [
        (index, text, rng.choice("aab"), rng.choice("xxxxyzvw"))
        for index, text in enumerate(texts)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def test_sharding_is_balanced_deterministic_and_preserves_locality(docs):
    sharded = assign_shards(docs, shards=7)
    shards = collect_by_shard(sharded)
    sizes = [sum(row.size for row in shards[shard]) for shard in range(7)]
    assert sum(map(len, shards.values())) == 6000 and max(sizes) < 1.02 * min(sizes)
    shards_per_text = Counter(
        text
        for text, _ in {
            (row.text, shard) for shard, rows in shards.items() for row in rows
        }
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        random_text(0, 10)
    ]
    hot_rows = [
        row
        for rows in shards.values()
        for row in rows
        if row.text == random_text(0, 10)
    ]
    assert len({(row.shard, row.lang, row.source) for row in hot_rows}) < 25
    assert to_multiset(assign_shards(docs.repartition(3), shards=7)) == to_multiset(
        sharded
    )
    assert not uses_python_worker(sharded)


def test_target_bytes_determines_output_file_count(spark, docs, tmp_path):
    sharded = assign_shards(docs, target_bytes=200_000)
    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert len(files) == math.ceil(sharded.agg(F.sum("size")).first()[0] / 200_000) > 1
    slots = [row.slot for row in spark.read.parquet(str(files[0])).collect()]
    assert slots == list(range(len(slots)))


def test_deep_tree_produces_balanced_shards(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "string(id + 1000) AS text", "id % 7 AS topic"
    )
    shards = collect_by_shard(
        assign_shards(docs, dimensions=["topic", "doc_id"], shards=1_000)
    )
    assert set(shards) == set(range(1_000)) and set(map(len, shards.values())) == {3}


def test_kd_tree_matches_recursive_reference(spark):
    rng = random.Random(2)
    rows = [
        (key, f"{key:0{rng.randint(3, 30)}}", rng.random(), rng.random())
        for key in range(150)
    ]
    coords = [[math.log1p(row[axis]) for row in rows] for axis in (2, 3)]

    def split_recursively(keys, first_shard, num_shards):
        if num_shards == 1:
            return [(key, first_shard) for key in keys]
        widths = [
            (max(values := [axis[key] for key in keys]) - min(values))
            / (max(axis) - min(axis))
            for axis in coords
        ]
        keys = sorted(keys, key=coords[widths.index(max(widths))].__getitem__)
        sizes = [len(rows[key][1]) + 8 for key in keys]
        half = num_shards // 2
        split = min(
            range(len(keys), 0, -1),
            key=lambda index: abs(sum(sizes[:index]) - sum(sizes) * half // num_shards),
        )
        return split_recursively(keys[:split], first_shard, half) + split_recursively(
            keys[split:], first_shard + half, num_shards - half
        )

    docs = create_df(spark, rows, "doc_id long, text string, x double, y double")
    # Both dimensions span their full range at the root, so either may be split first.
    x_first = Counter(split_recursively(range(150), 0, 7))
    coords.reverse()
    y_first = Counter(split_recursively(range(150), 0, 7))
    assert to_multiset(
        assign_shards(docs, ["x", "y"], shards=7), "doc_id", "shard"
    ) in (x_first, y_first)


def test_colocates_duplicate_texts_in_sample_corpus(spark, data_dir):
    texts = dict(
        read_corpus_table(spark, str(data_dir / "sf0.01"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    shards = collect_by_shard(document_shards(spark, str(data_dir / "sf0.01")))
    sharded_rows = [row for rows in shards.values() for row in rows]
    assert Counter((*row[:4], row.grown_shard) for row in sharded_rows) == Counter(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts.items()
    )
    assert (
        len({(texts[row.doc_id], row.shard) for row in sharded_rows})
        == len(set(texts.values()))
        < len(texts)
    )
    sizes = [sum(row.size for row in shards[shard]) for shard in range(24)]
    assert max(sizes) - min(sizes) < 2 * max(row.size for row in sharded_rows)


def test_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (1, "", "a", None),
        (2, "é", None, "x"),
        (2, "é", None, "x"),
    ]
    rows += [(2, "other", "a", "x"), (3, "x" * 1_000_000, "a", "x")]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        "size",
        "shard",
        "slot",
        "lane",
        "_lane",
        "_keys",
        "content",
    )
    shards = collect_by_shard(assign_shards(docs, shards=12))
    assert set(shards) <= set(range(12))
    sharded_rows = [row for rows in shards.values() for row in rows]
    assert Counter(
        (row.doc_id, row.size, row.lane, row["_lane"]) for row in sharded_rows
    ) == Counter(
        (doc_id, len((text or "").encode()) + 8, "extra", "extra")
        for doc_id, text, _, _ in rows
    )


def test_empty_input(spark, tmp_path):
    sharded = assign_shards(create_df(spark, [], DOCUMENTS_SCHEMA))
    write_shards(sharded, str(tmp_path / "shards"))
    assert not list(tmp_path.rglob("*.parquet"))
    assert (
        sharded.dtypes[-3:]
        == [("size", "bigint"), ("shard", "int"), ("slot", "bigint")]
        and sharded.isEmpty()
    )
