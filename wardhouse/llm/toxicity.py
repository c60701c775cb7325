"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.frames import utf8_bytes, unique_column_name, working_tables
from wardhouse.llm.hashing import hash_ngrams, hash_words, sorted_distinct
from wardhouse.llm.tasks import (
    limit_arrow_batch_size,
    make_row_udf,
    release_memory,
    broadcast_model,
)

THRESHOLD = 0.3

# Word offsets for unigrams, bigrams and 1-skip bigrams.
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Word prefixes are also used as features, so that unseen inflections still match.
_STEM_BYTES = 5
_BIAS = np.zeros(1, np.uint64)
_UNTRAINED_MARGIN = -10.0


def features(text: bytes, bits: int) -> np.ndarray:
    """Return the distinct feature indices of the full text, including the bias. Ignores case and punctuation.

    Features are binary and not normalized by length, so a long text cannot dilute a toxic phrase.
    """
    normalized = (
        text.decode(errors="replace").lower().encode().translate(_PUNCTUATION_TO_SPACE)
    )
    words = hash_words(normalized)
    stems = hash_words(normalized, _STEM_BYTES)
    hashes = np.concatenate(
        [_BIAS, stems, *(hash_ngrams(words, offsets) for offsets in _NGRAM_OFFSETS)]
    )
    return sorted_distinct((hashes >> (64 - bits)).astype(np.int32))


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal learner (McMahan et al., 2013) with L1 and L2 regularization.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.

    Feature selection keeps features whose gradient under a bias-only model exceeds the L1 penalty and is
    more than `screen_errors` standard errors from zero. They are taken in descending order of effect per
    text, up to a total of `max_occurrences` occurrences.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.01
    epochs: int = 8
    bits: int = 22
    screen_errors: float = 3.0
    max_occurrences: int = 500_000

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on the examples and return the indices and values of the nonzero weights."""
        # As in the paper, z accumulates adjusted gradients and n accumulates squared gradients.
        z = np.zeros(1 << self.bits, np.float32)
        n = np.zeros(1 << self.bits, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_idx in rng.permutation(len(examples)):
                indices = examples[example_idx]
                active_z, active_n = z[indices], n[indices]
                weights = self._weights(active_z, active_n)
                gradient = _sigmoid(float(weights.sum())) - float(labels[example_idx])
                updated_n = active_n + gradient**2
                z[indices] = (
                    active_z
                    + gradient
                    - (np.sqrt(updated_n) - np.sqrt(active_n)) / self.alpha * weights
                )
                n[indices] = updated_n
        nonzero_indices = np.flatnonzero(np.abs(z) > self.l1)
        return nonzero_indices, self._weights(
            z[nonzero_indices], n[nonzero_indices]
        ).astype(float)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model with at most `2**bits` nonzero weights."""

    positions: np.ndarray
    weights: np.ndarray
    bits: int

    @cached_property
    def _dense(self) -> np.ndarray:
        dense = np.zeros(1 << self.bits, np.float32)
        dense[self.positions] = self.weights
        return dense

    def score(self, text: bytes) -> float:
        """Return the probability that a text is toxic."""
        return _sigmoid(self._dense[features(text, self.bits)].sum(dtype=float))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, learner: Ftrl = Ftrl(), max_rows: int = 40_000
) -> ToxicityModel:
    """Train a model on the documents (`doc_id`, `text`) that have `labels` (`doc_id`, `toxic` 0 or 1).

    If more than `max_rows` ids are labelled, about that many are sampled by hash at scan time. Executors
    count features and reduce each text to the selected ones. Training then runs on the driver, so the model
    is deterministic and independent of partitioning.

    Null ids and labels are ignored. Examples are deduplicated by id: labels are averaged, and the text with
    the lowest hash is kept. With no training examples, every text scores near zero.
    """
    mean_label = F.avg(F.col("toxic").cast("double")).alias("label")
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(mean_label)
    )
    id_hash = F.xxhash64(F.col("doc_id").cast("string"))
    in_sample = F.pmod(id_hash, 2**40) < 2**40 * max_rows / max(doc_labels.count(), 1)
    examples = (
        docs.filter(in_sample)
        .select("doc_id", utf8_bytes("text").alias("text"))
        .join(doc_labels.filter(in_sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min_by("text", F.xxhash64("text")).alias("text"))
        .select(F.xxhash64(id_hash).alias("order"), "text", "label")
    )
    with working_tables() as materialize:
        examples = materialize(examples)
        toxic_rate = examples.agg(F.avg("label")).first()[0]
        if toxic_rate is None:
            return ToxicityModel(
                _BIAS.astype(int), np.array([_UNTRAINED_MARGIN]), learner.bits
            )
        feature_mask_bc = broadcast_model(
            docs.sparkSession, _select_features(examples, toxic_rate, learner)
        )

        def featurize(text: bytes) -> np.ndarray:
            indices = features(text, learner.bits)
            return indices[feature_mask_bc.value[indices]]

        train = examples.select(
            "order",
            "label",
            make_row_udf(featurize, "array<int>")("text").alias("present"),
        ).toArrow()
    train = train.sort_by("order")
    return ToxicityModel(
        *learner.fit(list(train["present"].to_numpy()), train["label"].to_numpy()),
        learner.bits,
    )


def _select_features(
    examples: DataFrame, toxic_rate: float, learner: Ftrl
) -> np.ndarray:
    """Return a boolean mask of the features selected for training. The bias is always selected."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(1 << learner.bits, np.int32)
        toxic_freq = np.zeros(1 << learner.bits)
        for batch in batches:
            for text, label in zip(
                batch["text"].to_pylist(), batch["label"].to_pylist()
            ):
                indices = features(text, learner.bits)
                doc_freq[indices] += 1
                toxic_freq[indices] += label
        seen = np.flatnonzero(doc_freq)
        yield from pa.table(
            {"position": seen, "texts": doc_freq[seen], "toxic": toxic_freq[seen]}
        ).to_batches(100_000)
        release_memory()

    limit_arrow_batch_size(examples.sparkSession)
    counts = examples.select("text", "label").mapInArrow(
        count_features, "position long, texts int, toxic double"
    )
    gradient = F.round(F.abs(F.sum("toxic") - toxic_rate * F.sum("texts")), 6)
    noise_threshold = learner.screen_errors * math.sqrt(toxic_rate * (1 - toxic_rate))
    candidates = (
        counts.groupBy("position")
        .agg(F.sum("texts").alias("texts"), gradient.alias("gradient"))
        .filter(
            F.col("gradient")
            > F.greatest(
                F.lit(learner.l1 / learner.epochs), noise_threshold * F.sqrt("texts")
            )
        )
        .select(
            "position", "texts", (F.col("gradient") / F.col("texts")).alias("effect")
        )
        .toArrow()
        .sort_by([("effect", "descending"), ("position", "ascending")])
    )
    mask = np.zeros(1 << learner.bits, bool)
    mask[
        candidates["position"].to_numpy()[
            candidates["texts"].to_numpy().cumsum() <= learner.max_occurrences
        ]
    ] = True
    mask[_BIAS] = True
    return mask


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each row's full `text` is toxic. Uses no other column and does not shuffle.

    Null and empty texts get the bias-only score, and identical texts get identical scores. Other columns
    are preserved, but an existing `output_col` is overwritten. Empty input produces empty output.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    # Marked nondeterministic only to stop the optimizer from inlining the UDF into a later filter and running it twice.
    score_udf = make_row_udf(
        lambda text: model_bc.value.score(text), "double"
    ).asNondeterministic()
    return docs.withColumn(output_col, score_udf(utf8_bytes("text")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, preserving the input schema."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )
