"""Tests for token alignment against a full-text, byte-by-byte reference. Texts built here are synthetic."""

import hashlib
import os
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    to_multiset,
    create_df,
    random_text,
    with_conflicting_columns,
)
from wardhouse.llm.alignment import (
    BYTE_LEVEL_VOCABULARY,
    OUTPUTS,
    PIECE_VOCABULARY,
    TokenAligner,
    align_texts,
    count_pairs,
    score_links,
)
from wardhouse.llm.queries import token_alignment
from wardhouse.llm.token_groups import Alignment, Tokens
from wardhouse.llm.vocabularies import read_vocabulary

FRAGMENTS = [
    *"  \t\n\r\x00\x1c\x85\xa0\u180e\u2003\u3000ae1.é語😀\u0301",
    "'s",
    " the",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]


@cache
def tokenizer_files():
    paths = [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in (BYTE_LEVEL_VOCABULARY, PIECE_VOCABULARY)
    ]
    byte_tokenizer = tokenizers.Tokenizer.from_file(paths[0])
    byte_tokenizer.encode_special_tokens = True
    return (
        byte_tokenizer,
        sentencepiece.SentencePieceProcessor(model_file=paths[1]),
        list(map(read_vocabulary, paths)),
    )


def plainly_aligned(text):
    """Compute the reference alignment outputs by encoding the full text with each tokenizer library."""
    byte_tokenizer, sp_tokenizer, vocabularies = tokenizer_files()
    ids = (
        [
            byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids,
            sp_tokenizer.encode(text),
        ]
        if text
        else [[], []]
    )
    token_bytes = [
        [vocab.token_bytes[token_id] for token_id in side_ids]
        for vocab, side_ids in zip(vocabularies, ids)
    ]
    if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
        ids, token_bytes = [[], []], [[], []]
    ends = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
    shared_boundaries = sorted(set(ends[0]) & set(ends[1]))
    groups = [
        np.searchsorted(shared_boundaries, side_ends).tolist() for side_ends in ends
    ]
    links = sorted(
        set(
            zip(
                *(
                    [index for index, token in enumerate(tokens) for _ in token]
                    for tokens in token_bytes
                )
            )
        )
    )
    members = [([], []) for _ in shared_boundaries]
    for side in (0, 1):
        for token_id, group in zip(ids[side], groups[side]):
            members[group][side].append(str(token_id))
    tokens = [
        [dict(zip(("id", "end", "group"), entry)) for entry in zip(*side)]
        for side in zip(ids, ends, groups)
    ]
    pair_counts = Counter((ids[0][a], ids[1][b]) for a, b in links)
    return {
        **dict(
            zip(
                ("n_a", "n_b", "n_groups", "n_links"),
                map(len, (*ids, shared_boundaries, links)),
            )
        ),
        "a_tokens": tokens[0],
        "b_tokens": tokens[1],
        "links": [{"a": a, "b": b} for a, b in links],
        "id_pairs": [
            {"a_id": a, "b_id": b, "links": count}
            for (a, b), count in sorted(pair_counts.items())
        ],
        "groups": ";".join("|".join(map(",".join, group)) for group in members),
    }


def reference_link_scores(alignments):
    """Return the expected `(n_best, count_sum)` for each text."""
    counts, max_counts = Counter(), defaultdict(int)
    doc_pairs = [
        [
            ((pair["a_id"], pair["b_id"]), pair["links"])
            for pair in alignment["id_pairs"]
        ]
        for alignment in alignments
    ]
    for pairs in doc_pairs:
        counts.update(dict(pairs))
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    return [
        (
            sum(n for pair, n in pairs if counts[pair] == max_counts[pair[1]]),
            sum(n * counts[pair] for pair, n in pairs),
        )
        for pairs in doc_pairs
    ]


def test_token_bytes_reconstruct_encoded_text():
    text = "naïve 語😀\n\x00 end"
    assert plainly_aligned(text)["a_tokens"][-1]["end"] == len(text.encode()) + 1


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        | st.text()
        | st.just("a▁b c")
    )
)
def test_batch_alignment_matches_per_text_reference(texts):
    alignment = align_texts([text.encode() for text in texts], *tokenizer_files()[2])
    expected = list(map(plainly_aligned, texts))
    for name in OUTPUTS:
        assert getattr(alignment, name)().to_pylist() == [
            outputs[name] for outputs in expected
        ], name


def test_tokens_without_shared_boundaries_form_one_group():
    a_ends = np.arange(2, 200_001, 2)
    b_ends = np.append(np.arange(1, 200_000, 2), 200_000)
    alignment = Alignment(
        *(Tokens(ends % 7, ends, np.array([0, len(ends)])) for ends in (a_ends, b_ends))
    )
    assert (alignment.n_groups().to_pylist(), alignment.n_links().to_pylist()) == (
        [1],
        [200_000],
    )


def test_sample_corpus_matches_reference(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pydict()
    alignments = list(map(plainly_aligned, docs["text"]))
    result_df = token_alignment(spark, str(data_dir / "sf0.001"))
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 7 + ["string"]
    assert to_multiset(result_df) == Counter(
        (
            doc_id,
            *list(alignment.values())[:4],
            *scores,
            hashlib.sha256(alignment["groups"].encode()).hexdigest(),
        )
        for doc_id, alignment, scores in zip(
            docs["doc_id"], alignments, reference_link_scores(alignments)
        )
    )


@pytest.mark.parametrize("max_broadcast_pairs", [50, 1_000_000])
def test_handles_edge_case_rows(spark, max_broadcast_pairs):
    texts = [
        None,
        "",
        " ",
        "a▁b",
        random_text(1, 30),
        random_text(1, 30),
        random_text(2, 20_000),
        "語" * 30_000,
        "one\n two ",
    ]
    rows = [
        (None if index % 3 == 0 else index % 2, text)
        for index, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows), "n_a", "n_best", "_row", "row", "count", "a_id"
    )
    scored_df = score_links(TokenAligner(spark).align(docs), max_broadcast_pairs)
    alignments = list(map(plainly_aligned, texts))
    assert to_multiset(
        scored_df,
        "doc_id",
        "n_a",
        "groups",
        "n_best",
        "count_sum",
        "_row",
        "row",
        "count",
    ) == Counter(
        (
            doc_id,
            alignment["n_a"],
            alignment["groups"],
            *scores,
            "extra",
            "extra",
            "extra",
        )
        for (doc_id, _), alignment, scores in zip(
            rows, alignments, reference_link_scores(alignments)
        )
    )


def test_texts_without_tokens_have_empty_digest(spark, tmp_path):
    # The last text is deliberately invalid UTF-8.
    docs = spark.sql(
        "VALUES (1L, NULL), (2, ''), (3, 'a▁b'), (4, string(X'61FF')) AS docs(doc_id, text)"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(token_alignment(spark, str(tmp_path))) == Counter(
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2, 3, 4)
    )


def test_tied_pairs_are_both_marked_best(spark):
    pairs = [([(1, 9, 2), (2, 9, 1), (3, 9, 1)],), ([(2, 9, 1)],), (None,)]
    counts_df = count_pairs(create_df(spark, pairs, f"id_pairs {OUTPUTS['id_pairs']}"))
    assert to_multiset(counts_df) == Counter(
        [(1, 9, 2, True), (2, 9, 2, True), (3, 9, 1, False)]
    )


def test_handles_empty_input(spark):
    assert score_links(TokenAligner(spark).align(create_df(spark, []))).isEmpty()
