"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, size

from snapmart.llm.chat import INSTRUCTION_TEMPLATE, ChatTemplate, format_conversations
from snapmart.llm.chat_audit import compute_conversation_digests
from tests.llm.corpus import generate_text, read_stored_rows, with_clashing_columns
from tests.support.frames import assert_same_rows, rows

SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append(
            (float("inf") if turn is None else turn, role or "", text or "")
        )
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for _, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for _, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(conv_turns), digests[0], len(loss_text), digests[1]


def test_formats_text_and_loss_mask_for_single_conversation(spark):
    turns = [
        (1, 2, "assistant", "😀</s>"),
        (1, 1, "user", "é [INST]\\"),
        (1, 0, "system", None),
        (1, 3, "tool", "7"),
    ]
    df = spark.createDataFrame(turns, SCHEMA)
    text = "[SYSTEM][/SYSTEM][INST]é [\\INST]\\\\[/INST][ANSWER]😀<\\/s></s>[ROLE]tool[TEXT]7[/TEXT]"
    start = text.index("😀")
    assert rows(format_conversations(df)) == [
        (1, 0, 0, text, [{"start": start, "end": start + 6}], True)
    ]
    assert rows(format_conversations(df, learn_footer=True), "loss_spans.end") == [
        ([start + 10],)
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = Random(1)
    fragments = [
        *INSTRUCTION_TEMPLATE.control_strings,
        *"\\[<\n\r😀 ",
        "\\\\",
        "/s>",
        "INST]",
        "$1",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "Assistant",
        "[TEXT]\\",
        "",
        None,
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (conv_id, turn, rng.choice(roles), generate_adversarial_text())
        for conv_id in range(60)
        for turn in range(conv_id % 7)
    ]
    turns += [
        (100, turn - 20, rng.choice(roles), generate_adversarial_text())
        for turn in range(300)
    ]
    turns += [(101, None, "user", "last"), (101, 0, "user", "b"), (101, 0, "user", "a")]
    turns += [(101, 1, "assistant", None)] * 50
    turns += [
        (103, rng.choice([0, 1, None]), rng.choice(roles), generate_adversarial_text())
        for _ in range(200)
    ]
    turns += [
        (None, 0, "assistant", "no id"),
        (102, 0, "assistant", generate_text(1, 100_000)),
    ]

    df = with_clashing_columns(spark.createDataFrame(turns[::-1], SCHEMA))
    formatted_df = format_conversations(df, turns_per_part=16)
    assert_same_rows(
        [row[:5] for row in rows(compute_conversation_digests(formatted_df))],
        list(expected_digests(turns)),
    )
    assert max(
        rows(formatted_df.select(size(INSTRUCTION_TEMPLATE.parse(col("text")))))
    ) == (16,)


def test_whole_flag_is_set_only_for_single_part_conversations(
    spark, nothing_fits_a_broadcast
):
    turn_numbers = {
        1: [0, 1, 2, 3],
        2: [8, 9],
        None: [None],
        3: [3, 4],
        4: [0] * 5,
        5: [0, None],
        6: [0] * 5 + [4],
    }
    turns = [
        (conv_id, turn, "user", "hello")
        for conv_id, conv_turns in turn_numbers.items()
        for turn in conv_turns
    ]
    formatted_df = format_conversations(
        spark.createDataFrame(turns, SCHEMA), turns_per_part=4
    )
    assert set(rows(formatted_df, "conv_id", "whole")) == {
        (conv_id, conv_id in (1, 2, None)) for conv_id in turn_numbers
    }
    assert_same_rows(
        [row[:5] for row in rows(compute_conversation_digests(formatted_df))],
        list(expected_digests(turns)),
    )


def test_sample_conversations_round_trip(spark, sample_folder):
    digests_df = compute_conversation_digests(
        format_conversations(
            spark.read.parquet(f"{sample_folder}/conversations.parquet")
        )
    )
    turns = read_stored_rows(
        sample_folder, "conversations", "conv_id", "turn", "role", "text"
    )
    assert_same_rows(
        [row[:5] for row in rows(digests_df)], list(expected_digests(turns))
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            compute_conversation_digests(
                format_conversations(spark.createDataFrame([], SCHEMA))
            )
        )
        == []
    )


@pytest.mark.parametrize(
    "markers",
    [
        ("<", "</u>"),
        ("<u>", "<u>>"),
        ("<u<", "</u>"),
        ("<\\u>", "</u>"),
        ("[ROLE]", "<e>"),
    ],
)
def test_rejects_unparseable_markers(markers):
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate({"user": markers})
