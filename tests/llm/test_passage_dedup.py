"""Test passage deduplication against a brute-force sliding-window scan. The texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import (
    to_multiset,
    replace_random_words,
    create_df,
    random_text,
    with_conflicting_columns,
)
from wardhouse.llm.passage_dedup import (
    SortLimits,
    remove_repeated_passages,
    deduplicate_passages,
)
from wardhouse.llm.suffixes import multikey_quicksort


def brute_force_dedup(texts, length):
    """Yield (size in bytes, removed byte count, removed spans, remaining bytes) for each text, in order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield len(data), sum(removal_mask), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_results(result):
    return Counter(
        (
            row.doc_id,
            (
                row.n_bytes,
                row.n_removed,
                tuple(map(tuple, row.removed_spans)),
                bytes(row.kept_bytes),
            ),
        )
        for row in result.collect()
    )


@pytest.mark.parametrize("count, alphabet", [(1, 2), (2, 1), (500, 2), (3000, 2**64)])
def test_multikey_quicksort_sorts_lexicographically(count, alphabet):
    words = np.random.default_rng(count).integers(0, alphabet, (6, count), np.uint64)
    order = multikey_quicksort(words)
    assert sorted(order) == list(range(count))
    assert words[:, order].T.tolist() == sorted(words.T.tolist())


@pytest.mark.parametrize(
    "length, limits",
    [
        (100, SortLimits()),
        (100, SortLimits(48, 16, 100)),
        (13, SortLimits(1024)),
        (64, SortLimits(64)),
    ],
    ids=[
        "one bucket",
        "hot leads, two shuffles and waves",
        "short windows",
        "windows of whole words",
    ],
)
def test_passage_removal_matches_brute_force(spark, length, limits):
    rng = random.Random(4)
    passage = random_text(1, 40)
    texts = [
        replace_random_words(random_text(2, 300), seed, seed % 9) for seed in range(20)
    ]
    for seed in range(300):
        start = rng.randrange(60)
        texts.append(
            random_text(seed + 10, 3)
            + passage[start : start + rng.randrange(90, 160)]
            + random_text(seed + 900, 3)
        )
    texts += [
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "ab" * 300,
        "\0" * 250,
        "xyz " * 9000,
        random_text(3, 5000) * 2,
    ]
    texts += [
        "".join(rng.choices(["\0" * 30, "\0", "b", "é" * 9], k=60)) for _ in range(30)
    ]
    rng.shuffle(texts)
    result = remove_repeated_passages(
        create_df(spark, enumerate(texts)).repartition(3), length, limits
    )
    assert collect_results(result) == Counter(
        enumerate(brute_force_dedup(texts, length))
    )


def test_edge_case_rows(spark):
    first = random_text(1, 50)
    second = random_text(2, 50)
    # Documents 3 and 4 would form a repeated passage only if a match could cross document boundaries.
    ordered_rows = [
        (-5, first),
        (1, None),
        (2, ""),
        (3, first[:70]),
        (4, first[70:140]),
        (6, second),
        (None, second),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*ordered_rows, ordered_rows[0]]),
        "doc",
        "tie",
        "start",
        "_spans",
        "n_removed",
    )
    expected = list(
        zip(
            (doc_id for doc_id, _ in ordered_rows),
            brute_force_dedup((text for _, text in ordered_rows), 100),
        )
    )
    assert collect_results(remove_repeated_passages(docs)) == Counter(
        [*expected, expected[0]]
    )


def test_keeps_passage_once_when_distinct_texts_share_an_id(spark):
    passage = random_text(1, 50)
    result = remove_repeated_passages(
        create_df(spark, [(1, f"A{passage}"), (1, f"B{passage}")])
    )
    assert to_multiset(result, "n_removed") == Counter([(0,), (len(passage.encode()),)])


def test_deduplication_preserves_columns_and_valid_utf8(spark):
    passage = random_text(1, 50)
    # "é" and "è" share a UTF-8 leading byte, which is removed with the passage.
    rows = [
        (1, f"{passage}é"),
        (2, f"left {passage}è right"),
        (3, f" {passage}"),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows), "n_removed", "kept_bytes", "_spans"
    )
    deduped = deduplicate_passages(docs)
    assert deduped.columns == docs.columns
    assert to_multiset(deduped, "doc_id", "text", "n_removed") == Counter(
        (*row, "extra") for row in [rows[0], (2, "left  right"), (4, None), (5, "")]
    )


def test_empty_input(spark):
    assert remove_repeated_passages(create_df(spark, [])).isEmpty()
