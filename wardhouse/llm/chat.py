"""Chat formatting using only native Spark expressions.

Consecutive turns with the same role are merged into one message:

    <|im_start|>user<|im_sep|>first turn<|im_next|>second turn<|im_end|><|im_start|>assistant<|im_sep|>...

Roles and texts are escaped by adding a backslash after any `<` that is followed by zero or more backslashes
and a `|`. This prevents marker injection and leaves all other text unchanged.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.frames import text_or_empty, evaluate_once

START_MARKER = "<|im_start|>"
BODY_MARKER = "<|im_sep|>"
NEXT_MARKER = "<|im_next|>"
END_MARKER = "<|im_end|>"

_CUMSUM_CHUNK_SIZE = 128


def escape(text: Column) -> Column:
    """Escape text so that it cannot contain a chat marker."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_conversations(
    turns_df: DataFrame,
    trained_role: str = "assistant",
    window_turns: int | None = None,
) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, `text`) as one row per conversation.

    Returns `conv_id`, the formatted `text`, and the loss mask `loss_spans`: the `start` and `length`,
    in UTF-8 bytes, of each text from `trained_role`. Each conversation is a single string and must fit in one
    task. For very long conversations, set `window_turns` to get one row per `window` of that many turn numbers.

    Turns are sorted by turn number, nulls last, with ties broken by role and text. Null roles and texts become
    empty strings. Duplicate rows are kept as separate turns, and rows with a null `conv_id` form one
    conversation. Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    window_cols = (
        [F.floor(F.col("turn") / window_turns).alias("window")] if window_turns else []
    )
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    grouped_df = turns_df.groupBy("conv_id", *window_cols).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    segments = F.col("segments")
    byte_lengths = F.transform(
        segments, lambda segment: F.octet_length(segment["text"])
    )

    def build_loss_span(segment: Column, stop: Column) -> Column:
        length = F.octet_length(segment["text"])
        return F.when(
            segment["trained"],
            F.struct((stop - length).alias("start"), length.alias("length")),
        )

    rendered = F.transform(
        _merge_turns(F.col("turns")),
        lambda message: _build_segments(message, trained_role),
    )
    return (
        grouped_df.withColumn("segments", F.flatten(rendered))
        .withColumn("text", F.array_join(segments["text"], ""))
        .withColumn(
            "loss_spans",
            F.array_compact(
                F.zip_with(segments, _running_totals(byte_lengths), build_loss_span)
            ),
        )
        .drop("turns", "segments")
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation back into its turns (`role`, `text`)."""

    def parse_message(message: Column) -> Column:
        return evaluate_once(
            unescape(
                F.substring_index(
                    F.substring_index(message, BODY_MARKER, 1), START_MARKER, -1
                )
            ),
            lambda role: F.transform(
                F.split(
                    F.substring_index(message, BODY_MARKER, -1), re.escape(NEXT_MARKER)
                ),
                lambda turn_text: F.struct(
                    role.alias("role"), unescape(turn_text).alias("text")
                ),
            ),
        )

    return F.flatten(
        F.transform(
            F.array_remove(F.split(text, re.escape(END_MARKER)), ""), parse_message
        )
    )


def extract_loss_texts(text: Column, spans: Column) -> Column:
    """Extract the unescaped text of each loss span in a formatted conversation."""
    return evaluate_once(
        text.cast("binary"),
        lambda data: F.transform(
            spans,
            lambda span: unescape(
                F.substring(data, span["start"] + 1, span["length"]).cast("string")
            ),
        ),
    )


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into message structs (`role`, `texts`)."""
    num_turns = F.size(turns)
    starts = F.filter(
        F.sequence(F.lit(0), num_turns - 1),
        lambda index: ~F.get(turns, index)["role"].eqNullSafe(
            F.get(turns, index - 1)["role"]
        ),
    )

    def build_message(start: Column, next_start: Column) -> Column:
        message_turns = F.slice(
            turns, start + 1, F.coalesce(next_start, num_turns) - start
        )
        return F.struct(
            F.get(turns, start)["role"].alias("role"),
            message_turns["text"].alias("texts"),
        )

    return evaluate_once(
        starts,
        lambda indices: F.zip_with(
            indices, F.slice(indices, 2, num_turns), build_message
        ),
    )


def _build_segments(message: Column, trained_role: str) -> Column:
    """Render a message as alternating marker and escaped text segments, each with a `trained` loss mask flag."""

    def build_segment(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def render_turn(text: Column, index: Column) -> Column:
        prefix = F.when(index > 0, NEXT_MARKER).otherwise(
            F.concat(F.lit(START_MARKER), escape(message["role"]), F.lit(BODY_MARKER))
        )
        return F.array(
            build_segment(prefix),
            build_segment(escape(text), message["role"] == trained_role),
        )

    return F.array_append(
        F.flatten(F.transform(message["texts"], render_turn)),
        build_segment(F.lit(END_MARKER)),
    )


def _running_totals(values: Column) -> Column:
    """Compute an array's cumulative sums. Works in chunks because the accumulator is copied at every step."""

    def accumulate_chunk(totals: Column, chunk: Column) -> Column:
        last_total = F.slice(totals, -1, 1)
        chunk_totals = F.aggregate(
            chunk,
            last_total,
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )
        return F.concat(totals, F.slice(chunk_totals, 2, _CUMSUM_CHUNK_SIZE))

    def compute_totals(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_CUMSUM_CHUNK_SIZE))
        chunks = F.transform(
            starts, lambda start: F.slice(numbers, start, _CUMSUM_CHUNK_SIZE)
        )
        return F.slice(
            F.aggregate(chunks, F.array(F.lit(0)), accumulate_chunk), 2, F.size(numbers)
        )

    return evaluate_once(values, compute_totals)
