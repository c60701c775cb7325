"""Tests for chat formatting and lossless round-trip parsing. All turns are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.made_up import create_df, uses_python_worker, with_conflicting_columns
from wardhouse.llm import chat

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_conversations(formatted_df):
    text_col = F.col("text")
    parsed_df = formatted_df.select(
        "conv_id",
        chat.parse_turns(text_col),
        chat.extract_loss_texts(text_col, F.col("loss_spans")),
    )
    return {
        conv_id: (list(map(tuple, turns)), loss_texts)
        for conv_id, turns, loss_texts in parsed_df.collect()
    }


def test_merges_consecutive_same_role_turns_into_one_message(spark):
    turns = [
        (1, 3, "assistant", "<|b"),
        (1, 0, "user", "é"),
        (1, 1, "user", "x"),
        (1, 2, "assistant", "a"),
    ]
    formatted_df = chat.format_conversations(create_df(spark, turns, TURNS_SCHEMA))
    row = formatted_df.first()
    assert row.text == (
        "<|im_start|>user<|im_sep|>é<|im_next|>x<|im_end|><|im_start|>assistant<|im_sep|>a<|im_next|><\\|b<|im_end|>"
    )
    assert [
        row.text.encode()[start : start + length] for start, length in row.loss_spans
    ] == [b"a", b"<\\|b"]
    assert not uses_python_worker(formatted_df)


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(2)
    conversations = defaultdict(list)
    fragments = [
        chat.START_MARKER,
        chat.BODY_MARKER,
        chat.NEXT_MARKER,
        chat.END_MARKER,
        "<",
        "|",
        "\\",
        "\n",
        "im_end|>",
        "$1",
        "😀",
        " ",
        "assistant",
    ]
    for conv_id in [*range(30)] * 6 + [99] * 700:
        role = rng.choice(
            ["user", "assistant", "assistant", "".join(rng.choices(fragments, k=2))]
        )
        conversations[conv_id].append(
            (role, "".join(rng.choices(fragments, k=rng.randrange(7))))
        )
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert parse_conversations(
        chat.format_conversations(create_df(spark, rows, TURNS_SCHEMA))
    ) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }


def test_handles_edge_case_rows(spark):
    long_text = "<" + "\\" * 500_000 + "|"
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", None),
    ]
    rows += [(None, 0, None, "x"), (None, 0, None, "x"), (2, 0, "assistant", long_text)]
    turns_df = with_conflicting_columns(
        create_df(spark, rows, TURNS_SCHEMA), "turns", "segments", "loss_spans"
    )
    assert parse_conversations(chat.format_conversations(turns_df)) == {
        1: ([("user", "a"), ("user", "b"), ("assistant", ""), ("user", "last")], [""]),
        None: ([("", "x"), ("", "x")], []),
        2: ([("assistant", long_text)], [long_text]),
    }


def test_splits_long_conversation_into_windows(spark):
    turns_df = create_df(
        spark,
        [(1, index, "assistant", str(index)) for index in range(25)],
        TURNS_SCHEMA,
    )
    windows = chat.format_conversations(turns_df, window_turns=10).collect()
    assert sorted((row.window, len(row.loss_spans)) for row in windows) == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]


def test_handles_empty_input(spark):
    assert chat.format_conversations(create_df(spark, [], TURNS_SCHEMA)).isEmpty()
