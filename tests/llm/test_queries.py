"""Test each column of the corpus query summaries against plain Python references on the smallest sample."""

import html
import re
from collections import Counter
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import test_embedding_dedup, test_near_dedup
from tests.llm.made_up import to_multiset
from tests.llm.test_mixing import reference_targets
from tests.llm.test_passage_dedup import brute_force_dedup
from wardhouse.llm import chat, queries
from wardhouse.llm.frames import read_corpus_table


@pytest.fixture(scope="module")
def corpus(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def docs(corpus):
    return pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id").to_pydict()


def test_similar_vectors(spark, tmp_path):
    # Cluster synthetic vectors around 20 centroids so that many pairs lie near the similarity threshold.
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 32)).repeat(6, axis=0) + rng.normal(
        0, 0.14, (120, 32)
    )
    labels = rng.integers(2, size=120).tolist()
    test_embedding_dedup.create_vectors_df(spark, vectors, labels).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected, num_edges = test_embedding_dedup.brute_force_groups(vectors, labels)
    assert (
        to_multiset(queries.similar_vectors(spark, str(tmp_path))) == expected
        and num_edges > 20
    )


def test_page_texts(spark, corpus):
    expected = Counter()
    for page in pq.read_table(f"{corpus}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert to_multiset(queries.page_texts(spark, corpus)) == expected


def test_formatted_chat_digests(spark, corpus):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    turns = read_corpus_table(spark, corpus, "conversations")
    expected = Counter()
    formatted = dict(
        chat.format_conversations(turns).select("conv_id", "text").collect()
    )
    for conv_id, conv_turns in groupby(
        sorted(turns.select("conv_id", "turn", "role", "text").collect()), itemgetter(0)
    ):
        messages = [(row.role, row.text or "") for row in conv_turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        expected[
            conv_id,
            len(messages),
            hash_text(transcript),
            len(assistant_text),
            hash_text(assistant_text),
            len(formatted[conv_id]),
        ] += 1
    assert to_multiset(queries.formatted_chat_digests(turns)) == expected


def test_near_duplicates(spark, corpus, docs):
    ids = docs["doc_id"]
    expected = test_near_dedup.all_pairs(docs["text"])
    assert to_multiset(queries.near_duplicates(spark, corpus)) == Counter(
        (ids[index], size, ids[component], kept)
        for index, size, component, kept in expected
    )


def test_repeated_passages(spark, corpus, docs):
    assert to_multiset(queries.repeated_passages(spark, corpus)) == Counter(
        (doc_id, size, num_removed, len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, (size, num_removed, spans, kept_bytes) in zip(
            docs["doc_id"], brute_force_dedup(docs["text"], 100)
        )
    )


def test_source_mix(spark, corpus, docs):
    doc_metadata = dict(
        zip(
            docs["doc_id"],
            zip(docs["source"], (len(text.split()) for text in docs["text"])),
        )
    )
    sizes, sampled_sizes = Counter(), Counter()
    for source, size in doc_metadata.values():
        sizes[source] += size
    targets = reference_targets(sizes, queries.TRAINING_MIX)
    usage = queries.source_mix(spark, corpus).collect()
    assert sorted(row.doc_id for row in usage) == docs["doc_id"]
    for row in usage:
        source, size = doc_metadata[row.doc_id]
        assert (row.size, row.source_size, row.target) == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 2 * size
        sampled_sizes[source] += row.taken
    assert sampled_sizes == pytest.approx(targets, abs=0.5)
