"""Encode and decode text columns with a byte-level BPE vocabulary."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.bpe import BytePairCodec, read_ranks
from wardhouse.llm.frames import utf8_bytes, with_struct_fields
from wardhouse.llm.tasks import make_batch_udf, make_row_udf, broadcast_model

MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


class Tokenizer:
    """BPE tokenizer whose vocabulary is read once on the driver and broadcast to the executors.

    `path` defaults to the multilingual vocabulary in the `TOKENIZER_DIR` directory. No method triggers a
    shuffle. Each row is processed independently and in full, so ties, duplicates and nulls in other columns
    have no effect, and empty input produces empty output. Null texts and id lists are treated as empty, and
    invalid UTF-8 is encoded as the replacement character. Output columns overwrite columns of the same name.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        ranks = read_ranks(
            path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_VOCABULARY)
        )
        self._codec = broadcast_model(spark, BytePairCodec(ranks))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode `text` into a `token_ids` column."""
        codec = self._codec
        encode_udf = make_batch_udf(
            lambda texts: codec.value.encode_all(texts), "array<int>"
        )
        return docs.withColumn("token_ids", encode_udf(utf8_bytes("text")))

    def reencode(self, docs: DataFrame) -> DataFrame:
        """Update `token_ids` after `text` was edited or appended to, re-encoding only around the change."""
        codec = self._codec
        reencode_udf = make_row_udf(
            lambda ids, text: codec.value.reencode(ids, text), "array<int>"
        )
        return docs.withColumn(
            "token_ids", reencode_udf(_token_ids(), utf8_bytes("text"))
        )

    def decode(self, docs: DataFrame) -> DataFrame:
        """Decode `token_ids` into a binary `decoded` column. The ids must belong to this vocabulary."""
        codec = self._codec
        return docs.withColumn(
            "decoded",
            make_row_udf(lambda ids: codec.value.decode(ids), "binary")(_token_ids()),
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Add each text's `packed_ids`, as little-endian unsigned 32-bit integers, and their `decoded` bytes."""
        codec = self._codec

        def round_trip(texts: Sequence[bytes]) -> list[tuple[bytes, bytes]]:
            return [
                (ids.astype("<u4").tobytes(), codec.value.decode(ids))
                for ids in codec.value.encode_all(texts)
            ]

        return with_struct_fields(
            docs,
            make_batch_udf(round_trip, "packed_ids binary, decoded binary")(
                utf8_bytes("text")
            ),
        )


def _token_ids() -> Column:
    return F.coalesce(
        F.col("token_ids").cast("array<int>"), F.array().cast("array<int>")
    )
