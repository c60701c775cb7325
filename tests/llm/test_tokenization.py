"""Test byte-level BPE against tiktoken and check the encode/decode round trip. Texts generated here are synthetic."""

import hashlib
import os
import random
import struct
from collections import Counter
from itertools import product

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.made_up import (
    to_multiset,
    create_df,
    random_text,
    with_conflicting_columns,
)
from wardhouse.llm import bpe, hashing
from wardhouse.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    PrefixEncoder,
    Vocabulary,
    read_ranks,
)
from wardhouse.llm.frames import read_corpus_table
from wardhouse.llm.queries import token_round_trip
from wardhouse.llm.tokenization import MULTILINGUAL_VOCABULARY, Tokenizer

EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(
        [
            " ",
            "  ",
            "\n",
            "\t",
            "\x1c",
            "\x85",
            " ",
            "'",
            "s",
            "ll",
            "the",
            "é",
            "漢",
            "😀",
            "7",
            "!",
        ]
    )
).map("".join)


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_VOCABULARY)
    )


@pytest.fixture(scope="module")
def codec(ranks):
    return BytePairCodec(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return build_tiktoken_encoder(ranks)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(text=EDGE_CASE_TEXTS | st.text(st.characters(exclude_categories=["Cs", "Cn"])))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, text):
    ids = codec.encode(text.encode())
    assert ids.tolist() == expected_ids(text)
    assert codec.decode(ids) == text.encode()


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    before=EDGE_CASE_TEXTS,
    old=EDGE_CASE_TEXTS,
    new=EDGE_CASE_TEXTS,
    after=EDGE_CASE_TEXTS,
)
def test_incremental_reencoding_matches_full_encoding(
    codec, expected_ids, before, old, new, after
):
    ids = codec.encode((before + old + after).encode())
    assert codec.reencode(
        ids, (before + new + after).encode()
    ).tolist() == expected_ids(before + new + after)


def test_prefix_table_supports_incremental_append(ranks, expected_ids):
    encoder = PrefixEncoder(Vocabulary(ranks))
    word = "internationalisierungsbestreben"
    table = encoder.append(0, word.encode())
    assert encoder.last_tokens(table).tolist() == [
        expected_ids(word[: end + 1])[-1] for end in range(len(word))
    ]
    for split in range(1, len(word)):
        assert (
            encoder.append(table[split - 1], word[split:].encode()).tolist()
            == table[split:].tolist()
        )


def test_small_chunk_and_cache_limits_do_not_change_token_ids(
    ranks, expected_ids, monkeypatch
):
    monkeypatch.setattr(hashing, "_PORTION_BYTES", 20)
    monkeypatch.setattr(bpe, "_MAX_ROWS", 7)
    monkeypatch.setattr(bpe, "_BYTES_AT_ONCE", 300)
    assert BytePairCodec(ranks).encode(
        random_text(1, 500).encode()
    ).tolist() == expected_ids(random_text(1, 500))


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_for_arbitrary_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = rng.sample(
        [bytes(token) for size in range(2, 7) for token in product(b"ab", repeat=size)],
        70,
    )
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([value]) for value in range(256)] + tokens)
    }
    text = " ".join("".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(100))
    assert BytePairCodec(ranks).encode(
        text.encode()
    ).tolist() == build_tiktoken_encoder(ranks)(text)


def test_edge_case_rows(spark, expected_ids):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "same",
        "same",
        random_text(1, 50_000),
        "x" * 20_000,
        " " * 3_000,
    ]
    docs = with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    tokenizer = Tokenizer(spark)
    rows = tokenizer.decode(tokenizer.encode(docs)).collect()
    assert [(row.token_ids, row.decoded) for row in rows] == [
        (expected_ids(text or ""), (text or "").encode()) for text in texts
    ]
    appended = tokenizer.reencode(
        tokenizer.encode(docs).withColumn(
            "text", F.concat_ws("", "text", F.lit("ly so"))
        )
    )
    assert all(row.token_ids == expected_ids(row.text) for row in appended.collect())
    assert tokenizer.decode(tokenizer.encode(create_df(spark, []))).isEmpty()


def test_sample_corpus_digests(spark, data_dir, expected_ids):
    corpus = str(data_dir / "sf0.001")
    expected = Counter()
    for row in read_corpus_table(spark, corpus, "documents").collect():
        ids = expected_ids(row.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        )
        expected[row.doc_id, len(ids), *digests] += 1
    assert to_multiset(token_round_trip(spark, corpus)) == expected
