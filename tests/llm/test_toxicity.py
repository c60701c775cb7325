"""Tests for the toxicity classifier on held-out data. All texts and "toxic" words are synthetic."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    to_multiset,
    create_df,
    random_text,
    with_conflicting_columns,
)
from wardhouse.llm.frames import read_corpus_table
from wardhouse.llm.queries import is_held_out, toxicity_scores
from wardhouse.llm.toxicity import (
    THRESHOLD,
    Ftrl,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_labeled_example(seed):
    """Return a (text, label) pair. "grr" and "pff" are toxic only in that order, with one word between them."""
    rng = random.Random(seed)
    filler = random_text(-seed - 1, 1)
    phrase, toxic = rng.choice(
        [("", 0), (f"pff {filler} grr", 0), (f"grr {filler} pff", 1), ("Blorf!", 1)]
    )
    return f"{random_text(seed, 15)} {phrase} {random_text(seed + 10**6, 15)}", toxic


@pytest.fixture(scope="module")
def training(spark):
    examples = [(seed, *make_labeled_example(seed)) for seed in range(1500)]
    edge_case_docs = [(None, "blorf"), (2000, None), examples[0][:2]]
    edge_case_labels = [(None, 1), (2000, 0), (1, None), (9999, 1)]
    docs = create_df(spark, [row[:2] for row in examples] + edge_case_docs)
    labels = create_df(
        spark,
        [(doc_id, toxic) for doc_id, _, toxic in examples] * 2 + edge_case_labels,
        LABELS_SCHEMA,
    )
    return with_conflicting_columns(docs, "label", "toxic", "order"), labels


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training, max_rows=1200)


def test_learns_sparse_model_from_unigrams_and_skip_grams(model):
    held_out = [make_labeled_example(seed) for seed in range(5000, 5400)]
    assert (
        np.mean(
            [
                (model.score(text.encode()) >= THRESHOLD) == toxic
                for text, toxic in held_out
            ]
        )
        > 0.98
    )
    assert len(model.weights) < 300


def test_model_is_independent_of_partitioning(spark, training, model):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        refitted = fit_toxicity(
            training[0].repartition(5), training[1].repartition(3), max_rows=1200
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert dict(zip(refitted.positions, refitted.weights)) == dict(
        zip(model.positions, model.weights)
    )


def test_ftrl_matches_published_per_coordinate_updates():
    learner = Ftrl(alpha=0.5, l1=1.5, epochs=3, bits=5)
    rng = np.random.default_rng(1)
    examples = [np.flatnonzero(rng.random(32) < 0.2) for _ in range(200)]
    labels = np.array([float(3 in features or 7 in features) for features in examples])
    z = defaultdict(float)
    n = defaultdict(float)
    shuffle_rng = np.random.default_rng(0)

    def get_weight(i):
        denominator = (learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2
        return (
            0.0
            if abs(z[i]) <= learner.l1
            else -(z[i] - math.copysign(learner.l1, z[i])) / denominator
        )

    for index in np.concatenate([shuffle_rng.permutation(200) for _ in range(3)]):
        weights = {i: get_weight(i) for i in examples[index]}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - labels[index]
        for i, weight in weights.items():
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i]))
                / learner.alpha
                * weight
            )
            n[i] += gradient**2
    expected = {i: get_weight(i) for i in range(32) if get_weight(i)}
    assert (
        dict(zip(*learner.fit(examples, labels))) == pytest.approx(expected, abs=1e-4)
        and len(expected) < 32
    )


def test_handles_edge_case_rows(spark, model):
    long_text = " ".join(f"w{i}" for i in range(100_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "ka lo"),
        (3, long_text),
        (4, f"{long_text} BLORF"),
        (5, "blorf"),
        (5, "blorf"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows), "score", "_score")
    assert all(
        0 <= row.score <= 1
        for row in score_toxicity(docs, model).select("score").collect()
    )
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns
    assert set(to_multiset(non_toxic_df, "doc_id", "score")) == {
        (1, "extra"),
        (2, "extra"),
        (None, "extra"),
        (3, "extra"),
    }


def test_handles_empty_input(spark):
    untrained = fit_toxicity(create_df(spark, []), create_df(spark, [], LABELS_SCHEMA))
    assert untrained.score(b"blorf") < 0.01
    assert score_toxicity(create_df(spark, []), untrained).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    corpus_dir = str(data_dir / "sf0.1")
    labels = read_corpus_table(spark, corpus_dir, "labels")
    # Invert the held-out labels in the model's input so that any leakage into training hurts the metrics.
    inverted = labels.withColumn(
        "toxic", F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    inverted.write.parquet(str(tmp_path / "labels.parquet"))
    read_corpus_table(spark, corpus_dir, "documents").join(
        labels, "doc_id", "semi"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    confusion = to_multiset(
        toxicity_scores(spark, str(tmp_path)).filter("held_out").join(labels, "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion[1, 1] > 0.93 * (confusion[1, 1] + confusion[0, 1])
    # About 1 in 16 texts labeled toxic contains no toxic word, so no model can reach perfect recall.
    assert confusion[1, 1] > 0.85 * (confusion[1, 1] + confusion[1, 0])
