"""Test the CRF against brute-force enumeration and language ID on held-out text. The test languages are synthetic."""

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import to_multiset, create_df, with_conflicting_columns
from wardhouse.llm import crf
from wardhouse.llm.crf import (
    Alphabet,
    Crf,
    FeatureExtractor,
    forward_backward,
    split_words,
)
from wardhouse.llm.frames import read_corpus_table
from wardhouse.llm.language_id import LanguageModel, fit_languages, identify_languages
from wardhouse.llm.queries import document_languages, is_held_out

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi ne su ra ta",
    "bb": "ka lo chi ön ul ex ta",
    "cc": "да ни кот мир ta",
}


def random_language_text(language, seed, num_words):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def path_weights(scores, transitions):
    """Return the unnormalised probability of every label path for one sequence."""
    paths = product(range(len(transitions)), repeat=len(scores))
    return {
        path: np.exp(
            scores[range(len(path)), path].sum()
            + sum(transitions[pair] for pair in zip(path, path[1:]))
        )
        for path in paths
    }


@pytest.fixture(scope="module")
def alphabet():
    return Alphabet()


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (seed, random_language_text(language, seed, 200), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    edge_cases = [
        rows[0],
        (None, None, "aa"),
        (1, "", "empty"),
        (2, "12 34", "digits"),
        (3, "unlabelled words", None),
    ]
    return with_conflicting_columns(
        create_df(spark, rows + edge_cases, DOCUMENTS_SCHEMA), "chars", "word", "start"
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_languages(training, sample_passages=50)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(0, 2, (11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in zip(offsets, offsets[1:]):
        weights = path_weights(scores[start:stop], transitions) if stop > start else {}
        for path, weight in weights.items():
            marginals[range(start, stop), path] += weight / sum(weights.values())
            for pair in zip(path, path[1:]):
                transition_counts[pair] += weight / sum(weights.values())
    posterior = forward_backward(scores, offsets, transitions)
    assert np.allclose(posterior.marginals, marginals) and np.allclose(
        posterior.transitions, transition_counts
    )


def test_gradient_matches_finite_difference(alphabet):
    words, offsets, _ = split_words(["ab ba abc ab"], alphabet)
    features = FeatureExtractor(words[:1].hashes(), np.array([1]), 6)
    labels = (0, 1, 1, 0)
    rng = np.random.default_rng(1)

    def log_likelihood(weights, transitions):
        paths = path_weights(
            Crf(features, weights, transitions).scores(*features.of(words)), transitions
        )
        return np.log(paths[labels] / sum(paths.values()))

    weights, weight_delta = rng.normal(0, [[[0.1]], [[1e-7]]], (2, 2, len(features)))
    transitions, transition_delta = rng.normal(0, [[[1.0]], [[1e-7]]], (2, 2, 2))
    columns, weight_grad, transition_grad = Crf(
        features, weights, transitions
    ).gradient(words, offsets, np.array(labels))
    assert 2 in columns and 1 not in columns
    assert log_likelihood(
        weights + weight_delta, transitions + transition_delta
    ) - log_likelihood(weights, transitions) == pytest.approx(
        (weight_grad * weight_delta[:, columns]).sum()
        + (transition_grad * transition_delta).sum(),
        rel=1e-4,
    )


def test_split_words_keeps_letters_and_combining_marks(alphabet):
    words, offsets, _ = split_words(["Éa1b_ \u0301 e\u0301!", "", "语" * 70], alphabet)
    decoded = [
        "".join(map(chr, words.letters[start:][:length]))
        for start, length in zip(words.starts, words.lengths)
    ]
    assert decoded == [
        "éa",
        "b",
        "e\u0301",
        "语" * 32,
        "语" * 32,
        "语" * 6,
    ] and offsets.tolist() == [0, 3, 3, 6]


def test_detects_language_switches_and_disambiguates_shared_words_by_context(model):
    segments = [
        (language, random_language_text(language, 1000 + index, 12))
        for index, language in enumerate(["aa", "bb", "cc"] * 30)
    ]
    text = " ".join(segment for _, segment in segments)
    [(_, score, spans)] = model.label([text])
    predicted = [
        language for start, end, language, _ in spans for _ in text[start:end].split()
    ]
    assert (
        np.mean(
            np.array(predicted) == np.repeat([language for language, _ in segments], 12)
        )
        > 0.96
    )
    assert score == pytest.approx(1 / 3, abs=0.03)
    for language, word in (("aa", "sumi"), ("bb", "exön")):
        assert [
            span[2]
            for span in model.label([f"{word} {word} ta kalo {word} {word}"])[0][2]
        ] == [language]


def test_model_is_unchanged_by_repartitioning_and_save_load(
    spark, training, model, tmp_path
):
    fit_languages(training.repartition(5), sample_passages=50).save(
        spark, str(tmp_path / "model")
    )
    texts = [
        random_language_text("aa", 500, 5) + " " + random_language_text("bb", 501, 9)
    ]
    assert LanguageModel.load(spark, str(tmp_path / "model")).label(
        texts
    ) == model.label(texts)


def test_predictions_do_not_depend_on_batch_size(model, monkeypatch):
    texts = [random_language_text("aa", 1, 40), random_language_text("bb", 2, 9)]
    expected = model.label(texts)
    monkeypatch.setattr(crf, "_WORDS_AT_ONCE", 7)
    assert model.label(texts) == expected


def test_learns_language_with_only_duplicate_documents(spark):
    rows = [
        (doc_id, random_language_text("cc", 0, 20), "cc") for doc_id in range(3000)
    ] + [(-1, random_language_text("aa", 0, 50), "aa")]
    assert fit_languages(
        create_df(spark, rows, DOCUMENTS_SCHEMA), sample_passages=2
    ).languages == ("aa", "cc")


def test_edge_case_rows(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    long_text = f"{random_language_text('aa', 1, 20_000)} {random_language_text('cc', 2, 30_000)}"
    rows = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 _ ½ \u0301", "und"),
        (None, "КОТ", "cc"),
        (4, long_text, "cc"),
    ]
    rows += [(5, "exön", "bb"), (5, "exön", "bb"), (6, "ön" * 100_000, "bb")]
    docs = with_conflicting_columns(
        create_df(spark, [row[:2] for row in rows]), "lang", "lang_pred", "score"
    )
    predictions = identify_languages(docs, model)
    assert to_multiset(predictions, "doc_id", "lang_pred", "lang") == Counter(
        (doc_id, lang, "extra") for doc_id, _, lang in rows
    )
    for row in predictions.collect():
        assert (
            (row.score, row.lang_spans) == (0, [])
            if row.lang_pred == "und"
            else 0.5 < row.score <= 1
        )


def test_empty_input(spark, tmp_path):
    fit_languages(create_df(spark, [], DOCUMENTS_SCHEMA)).save(
        spark, str(tmp_path / "model")
    )
    untrained = LanguageModel.load(spark, str(tmp_path / "model"))
    assert untrained.label(["some words"]) == [("und", 0.0, [])]
    assert identify_languages(create_df(spark, []), untrained).isEmpty()


def test_held_out_rows_are_predicted_without_label_leakage(spark, data_dir, tmp_path):
    docs = read_corpus_table(spark, str(data_dir / "sf0.01"), "documents")
    # Deliberately mislabel the held-out rows in the model's input to expose any leakage into training.
    mislabelled = docs.withColumn(
        "lang", F.when(is_held_out(3, 1), "wrong").otherwise(F.col("lang"))
    )
    mislabelled.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        document_languages(spark, str(tmp_path))
        .join(docs.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert len(rows) == docs.count() and all(
        0 <= row.score <= 1 and row.lang_pred != "wrong" for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
