"""Token alignment between two tokenizers, and corpus-wide co-occurrence counts of their token ids.

Distilling one model into another with a different vocabulary needs both: the groups of tokens that cover
the same bytes, and the teacher ids that each student id most often aligns with.
"""

import os
import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.llm.frames import (
    join_results,
    utf8_bytes,
    materialize,
    unique_column_name,
    with_struct_fields,
)
from wardhouse.llm.ragged import lengths_to_offsets, ranges
from wardhouse.llm.tasks import limit_arrow_batch_size, broadcast_model
from wardhouse.llm.token_groups import Alignment, Tokens
from wardhouse.llm.vocabularies import Vocabulary, read_vocabulary

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

_TOKENS = "array<struct<id: int, end: int, group: int>>"
# Available output columns. Each is documented on the `Alignment` method of the same name.
OUTPUTS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "a_tokens": _TOKENS,
    "b_tokens": _TOKENS,
    "links": "array<struct<a: int, b: int>>",
    "id_pairs": "array<struct<a_id: int, b_id: int, links: int>>",
    "groups": "string",
}
_PAIR_KEYS = ["a_id", "b_id"]
# Matches from a space up to the next space that follows a non-whitespace character.
_WORD = re.compile(r" ++[^ ]*+(?:(?<=[\s\u180e]) ++[^ ]*+)*+")


class TokenAligner:
    """Aligns two tokenizers, A and B, which are loaded on the driver and broadcast to the executors.

    The paths default to the byte-level and SentencePiece vocabularies in the `TOKENIZER_DIR` directory.
    """

    def __init__(
        self, spark: SparkSession, a_path: str | None = None, b_path: str | None = None
    ) -> None:
        a_path = a_path or os.path.join(
            os.environ["TOKENIZER_DIR"], BYTE_LEVEL_VOCABULARY
        )
        b_path = b_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY)
        self._vocabularies = broadcast_model(
            spark, (read_vocabulary(a_path), read_vocabulary(b_path))
        )

    def align(
        self, docs_df: DataFrame, outputs: Sequence[str] = tuple(OUTPUTS)
    ) -> DataFrame:
        """Encode each full `text`, prefixed with a space, with both tokenizers and add the requested `OUTPUTS`.

        Special token strings are treated as plain text. A text yields no tokens (zero counts and empty lists) if
        it is null, empty or invalid UTF-8, or if either tokenizer cannot encode it losslessly. Rows are processed
        independently without a shuffle, so ties, duplicate rows and nulls in other columns have no effect. Empty
        input gives empty output. Each text and its tokens must fit in a task's memory. Other columns pass through
        unless an output column has the same name.
        """
        vocabularies, outputs = self._vocabularies, list(outputs)

        def align_batch(texts: pa.Array) -> pa.Array:
            alignment = align_texts(texts.to_pylist(), *vocabularies.value)
            return pa.StructArray.from_arrays(
                [getattr(alignment, name)() for name in outputs], outputs
            )

        limit_arrow_batch_size(docs_df.sparkSession)
        fields_ddl = ", ".join(f"{name}: {OUTPUTS[name]}" for name in outputs)
        return with_struct_fields(
            docs_df,
            F.arrow_udf(align_batch, f"struct<{fields_ddl}>")(utf8_bytes("text")),
        )


def align_texts(
    texts: Sequence[bytes], a_vocab: Vocabulary, b_vocab: Vocabulary
) -> Alignment:
    """Align a batch of texts. Tokens never cross word boundaries, so each distinct word is encoded only once."""
    words_per_text = [_words(text) for text in texts]
    dict_array = pa.array(
        chain.from_iterable(words_per_text), pa.large_string()
    ).dictionary_encode()
    text_indices = np.repeat(
        np.arange(len(texts)), [len(words) for words in words_per_text]
    )
    del words_per_text
    word_ids, distinct_words = (
        dict_array.indices.to_numpy(),
        dict_array.dictionary.to_pylist(),
    )
    encodings = [
        (vocab, *vocab.encode_words(distinct_words)) for vocab in (a_vocab, b_vocab)
    ]
    is_unencodable = np.logical_or(
        *(np.diff(offsets) == 0 for _, _, offsets in encodings)
    )
    valid_mask = ~np.isin(text_indices, text_indices[is_unencodable[word_ids]])
    word_ids, text_offsets = word_ids[valid_mask], np.searchsorted(
        text_indices[valid_mask], np.arange(len(texts) + 1)
    )

    def gather_tokens(
        vocab: Vocabulary, word_token_ids: np.ndarray, offsets: np.ndarray
    ) -> Tokens:
        token_counts = np.diff(offsets)[word_ids]
        token_ids = word_token_ids[ranges(offsets[word_ids], token_counts)]
        return Tokens(
            token_ids,
            np.cumsum(vocab.token_sizes[token_ids]),
            lengths_to_offsets(token_counts)[text_offsets],
        )

    return Alignment(*(gather_tokens(*encoding) for encoding in encodings))


def _words(text: bytes) -> list[str]:
    try:
        return _WORD.findall(f" {text.decode()}") if text else []
    except UnicodeDecodeError:
        return []


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Aggregate the corpus's `id_pairs` into one row per `a_id` and `b_id`, with their link `count`.

    `is_best` flags the highest count for each B id, including ties. Duplicate rows are each counted, null lists
    are ignored, and empty input gives empty output. Counts are partially aggregated before the shuffle, and each
    B id has at most one row per A id.
    """
    counts_df = (
        aligned_df.select(F.inline("id_pairs"))
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("links").alias("count"))
    )
    return counts_df.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(
    aligned_df: DataFrame, max_broadcast_pairs: int = 1_000_000
) -> DataFrame:
    """Score each row's `id_pairs` against the corpus-wide pair counts.

    Adds `n_best`, the number of links whose pair `is_best`, and `count_sum`, the sum of the links' corpus counts.

    The input is materialized once, so select only the columns needed. At most `max_broadcast_pairs` of the most
    frequent pairs are broadcast. Only links of the remaining pairs are shuffled, so that join has no hot keys.
    Rows without links get zeros, and rows with null or duplicate ids are each scored. Other columns pass through
    unless an output column has the same name. Empty input gives empty output.
    """
    row_id_col = unique_column_name(aligned_df, "row")
    docs_df = materialize(
        aligned_df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    pairs_df = materialize(count_pairs(docs_df))
    n_pairs, n_links = pairs_df.agg(F.count("*"), F.sum("count")).first()
    links_df = docs_df.select(F.col(row_id_col).alias("row"), F.inline("id_pairs"))
    if n_pairs <= max_broadcast_pairs:
        joined_df = links_df.join(F.broadcast(pairs_df), _PAIR_KEYS)
    else:
        is_frequent = F.col("count") > n_links // max_broadcast_pairs
        frequent_df = F.broadcast(pairs_df.filter(is_frequent))
        rare_df = pairs_df.filter(~is_frequent).hint("merge")
        joined_df = links_df.join(frequent_df, _PAIR_KEYS).unionByName(
            links_df.join(frequent_df, _PAIR_KEYS, "left_anti").join(
                rare_df, _PAIR_KEYS
            )
        )
    scores_df = joined_df.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("links"))).alias("n_best"),
        F.sum(F.col("links") * F.col("count")).alias("count_sum"),
    )
    result_df = join_results(
        docs_df, scores_df.hint("merge"), {"row": F.col(row_id_col)}
    ).drop(row_id_col)
    return result_df.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in ("n_best", "count_sum")}
    )
