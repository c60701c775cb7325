"""Word-level language identification with support for code-switched text."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.crf import (
    MAX_LANGUAGES,
    Alphabet,
    Crf,
    FeatureExtractor,
    CrfTrainer,
    split_words,
)
from wardhouse.llm.frames import utf8_bytes, text_or_empty, with_struct_fields
from wardhouse.llm.tasks import make_batch_udf, broadcast_model

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: int, end: int, lang: string, score: double>>"
_PASSAGE_CHARS = 500
_MIN_LEXICON_COUNT = 3


@dataclass(frozen=True)
class LanguageModel:
    """A conditional random field (CRF) with `languages` as labels. It has no labels if there was no training data."""

    languages: tuple[str, ...]
    field: Crf

    @cached_property
    def _alphabet(self) -> Alphabet:
        return Alphabet()

    def label(
        self, texts: Sequence[str]
    ) -> list[tuple[str, float, list[tuple[int, int, str, float]]]]:
        """Return each text's dominant language, the expected fraction of words in it, and the monolingual spans."""
        words, offsets, text_starts = split_words(texts, self._alphabet)
        results = [(UNDETERMINED, 0.0, []) for _ in texts]
        if not (self.languages and len(words)):
            return results
        marginals = self.field.marginals(words, offsets)
        for text_idx in np.flatnonzero(np.diff(offsets)):
            lang_scores = marginals[offsets[text_idx] : offsets[text_idx + 1]].mean(
                axis=0
            )
            results[text_idx] = (
                self.languages[lang_scores.argmax()],
                min(float(lang_scores.max()), 1.0),
                [],
            )
        labels = marginals.argmax(axis=1)
        bounds = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
        first_words = bounds[:-1]
        last_words = bounds[1:] - 1
        text_indices = np.searchsorted(offsets, first_words, "right") - 1
        starts = words.starts[first_words]
        ends = words.starts[last_words] + words.lengths[last_words]
        confidence = np.minimum(
            np.add.reduceat(marginals.max(axis=1), first_words) / np.diff(bounds), 1.0
        )
        spans = (
            text_indices,
            starts - text_starts[text_indices],
            ends - text_starts[text_indices],
            labels[first_words],
            confidence,
        )
        for text_idx, start, end, label, score in zip(*map(np.ndarray.tolist, spans)):
            results[text_idx][2].append((start, end, self.languages[label], score))
        return results

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory as a Parquet table with one row per language."""
        crf, features = self.field, self.field.features
        lexicons = (
            features.lexicon[features.lexicon_labels == label]
            for label in range(len(self.languages))
        )
        columns = {
            "lang": pa.array(self.languages, pa.string()),
            "bits": pa.array([features.bits] * len(self.languages), pa.int32()),
            "lexicon": pa.array(
                [words.view(np.int64) for words in lexicons], pa.list_(pa.int64())
            ),
            "weights": pa.array(list(crf.weights), pa.list_(pa.float32())),
            "transitions": pa.array(list(crf.transitions), pa.list_(pa.float64())),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        table = spark.read.parquet(path).toArrow().sort_by("lang")
        if not table.num_rows:
            return _empty_model()
        lexicons, weights, transitions = (
            table[name].to_numpy() for name in ("lexicon", "weights", "transitions")
        )
        labels = np.repeat(np.arange(table.num_rows), list(map(len, lexicons)))
        features = _build_feature_extractor(
            np.concatenate(lexicons).view(np.uint64), labels, table["bits"][0].as_py()
        )
        return cls(
            tuple(table["lang"].to_pylist()),
            Crf(features, np.stack(weights), np.stack(transitions)),
        )


def fit_languages(
    docs: DataFrame,
    sample_passages: int = 2_000,
    max_lexicon_size: int = 50_000,
    hash_bits: int = 18,
    trainer: CrfTrainer = CrfTrainer(),
) -> LanguageModel:
    """Train a language identification model on documents (`text`, `lang`), each assumed to be monolingual.

    Lexicons are built from all documents. A word must occur at least (the language's character count /
    `max_lexicon_size`) times, which caps each lexicon at `max_lexicon_size` words. The weights, `2**hash_bits`
    per language, are fitted on the driver using about `sample_passages` passages per language. Passages have
    up to 500 characters and are sampled by hash from anywhere in the language's distinct texts.
    Training is deterministic and scans the input three times.

    Rows with a null language or no letters are skipped, and duplicate rows each count. Other columns are
    ignored. Without usable training data, the model labels every text as undetermined. Raises ValueError
    if there are more than `MAX_LANGUAGES` languages.
    """
    labelled = docs.select(
        F.col("lang").cast("string"),
        F.make_valid_utf8(text_or_empty("text")).alias("text"),
    )
    labelled = labelled.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    agg_exprs = (
        F.sum("size").alias("chars"),
        F.approx_count_distinct("lot").alias("passages"),
    )
    lang_stats = (
        _split_passages(labelled)
        .groupBy("lang")
        .agg(*agg_exprs)
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if lang_stats.num_rows > MAX_LANGUAGES:
        raise ValueError(f"at most {MAX_LANGUAGES} languages can be learnt")
    docs_with_stats = labelled.join(
        F.broadcast(docs.sparkSession.createDataFrame(lang_stats)), "lang"
    )

    alphabet = Alphabet()
    passages = (
        _sample_passages(docs_with_stats, sample_passages)
        .toArrow()
        .sort_by([("lang", "ascending"), ("text", "ascending")])
    )
    words, offsets, _ = split_words(passages["text"].to_pylist(), alphabet)
    if not len(words):
        return _empty_model()
    encoded_langs = (
        passages["lang"]
        .filter(np.diff(offsets) > 0)
        .combine_chunks()
        .dictionary_encode()
    )
    labels = np.repeat(encoded_langs.indices.to_numpy(), np.diff(np.unique(offsets)))
    languages = tuple(encoded_langs.dictionary.to_pylist())

    frequent_words = _frequent_words(
        docs_with_stats.filter(F.col("lang").isin(*languages)), max_lexicon_size
    ).toArrow()
    lexicon, offsets, _ = split_words(frequent_words["word"].to_pylist(), alphabet)
    lang_to_label = {language: label for label, language in enumerate(languages)}
    lexicon_labels = np.fromiter(
        map(lang_to_label.get, frequent_words["lang"].to_pylist()), np.int64
    ).repeat(np.diff(offsets))
    return LanguageModel(
        languages,
        trainer.fit(
            _build_feature_extractor(lexicon.hashes(), lexicon_labels, hash_bits),
            words,
            labels,
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its `score` (0 to 1) and `lang_spans`, predicted solely from each document's full `text`.

    The score is the expected fraction of words in the predicted language; ties go to the first language in
    code point order. Spans are half-open ranges [`start`, `end`) of zero-based code point offsets. Text that
    is null or has no letters gets 'und', score 0 and no spans. Rows are processed independently without a
    shuffle, so duplicate rows get identical results and empty input produces empty output. Each text must fit
    in task memory along with a few values per word and language. Other columns pass through unless
    overwritten by an output column.
    """
    model_broadcast = broadcast_model(
        docs.sparkSession, LanguageModel(model.languages, model.field)
    )
    predict_udf = make_batch_udf(
        lambda texts: model_broadcast.value.label(
            [text.decode(errors="replace") for text in texts]
        ),
        _RESULT_SCHEMA,
    )
    return with_struct_fields(docs, predict_udf(utf8_bytes("text")))


def _split_passages(docs: DataFrame) -> DataFrame:
    """Explode each text into one row per passage, with its `start`, `size` and sampling hash (`lot`)."""
    hashed_docs = docs.withColumns(
        {"size": F.length("text"), "lot": F.xxhash64("text")}
    )
    passages = hashed_docs.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "size", F.lit(_PASSAGE_CHARS)))
    )
    size = F.least(F.col("size") - F.col("start") + 1, F.lit(_PASSAGE_CHARS))
    return passages.withColumns({"size": size, "lot": F.xxhash64("lot", "start")})


def _sample_passages(docs_with_stats: DataFrame, sample_size: int) -> DataFrame:
    sampled = _split_passages(docs_with_stats).filter(
        F.pmod("lot", 2**53) < 2**53 * (sample_size / F.col("passages"))
    )
    return sampled.select(
        "lang", F.substring("text", "start", _PASSAGE_CHARS).alias("text")
    ).distinct()


def _frequent_words(docs_with_stats: DataFrame, max_lexicon_size: int) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), 0)
    counts = (
        docs_with_stats.select("lang", "chars", F.explode(words).alias("word"))
        .groupBy("lang", "chars", "word")
        .count()
    )
    min_count = F.greatest(F.col("chars") / max_lexicon_size, F.lit(_MIN_LEXICON_COUNT))
    return counts.filter(F.col("count") >= min_count).select("lang", "word")


def _build_feature_extractor(
    lexicon: np.ndarray, labels: np.ndarray, hash_bits: int
) -> FeatureExtractor:
    order = np.lexsort((labels, lexicon))
    return FeatureExtractor(lexicon[order], labels[order], hash_bits)


def _empty_model() -> LanguageModel:
    features = FeatureExtractor(np.zeros(0, np.uint64), np.zeros(0, np.int64), 1)
    return LanguageModel(
        (), Crf(features, np.zeros((0, len(features)), np.float32), np.zeros((0, 0)))
    )
