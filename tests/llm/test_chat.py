"""Tests for deduplicating and rendering chat logs. All turns are synthetic."""

import random

from fleetloom.llm.chat import ChatTemplate, format_conversations, maximal_conversations
from tests.helpers import assert_same_rows
from tests.llm.samples import with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_drops_conversations_that_are_prefixes_of_longer_ones(spark):
    rng = random.Random(6)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = {i: tuple(rng.choices(choices, k=rng.randint(1, 5))) for i in range(150)}
    turn_numbers = {
        i: sorted(rng.sample(range(-9000, 9000), len(chat)))
        for i, chat in chats.items()
    }
    rows = [
        (i, turn, *message)
        for i, chat in chats.items()
        for turn, message in zip(turn_numbers[i], chat)
    ]
    prefixes = {chat[:length] for chat in chats.values() for length in range(len(chat))}
    ids_by_chat = {
        chat: [i for i in chats if chats[i] == chat]
        for chat in set(chats.values()) - prefixes
    }
    actual = maximal_conversations(
        with_conflicting_columns(spark.createDataFrame(rows + rows[::3], TURN_SCHEMA))
    )
    assert_same_rows(
        actual, [(min(ids), len(chat), len(ids)) for chat, ids in ids_by_chat.items()]
    )


def test_renders_edge_case_turns_in_deterministic_order_with_trained_spans(spark):
    long_text = "🙂" * 300_000
    rows = [
        (1, None, "assistant", "last]"),
        *[(1, 0, "user", "hi")] * 2,
        (1, 1, None, None),
        (1, 1, "assistant", long_text),
        (2, 5, "user", "hi"),
        (None, 0, "user", ""),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA))
    actual = {
        row.conv_id: row
        for row in format_conversations(df, ChatTemplate("[", ":", "]")).collect()
    }
    assert {conv_id: row.text for conv_id, row in actual.items()} == {
        1: f"[user:hi][assistant:{long_text}][unknown:][assistant:last]]",
        None: "[user:]",
    }
    assert [actual[1].text[start:end] for start, end in actual[1].trained_spans] == [
        f"{long_text}]",
        "last]]",
    ]
    assert actual[None].trained_spans == []


def test_splits_long_conversation_into_bounded_parts(spark):
    turns = spark.range(1999).selectExpr(
        "id % 2 AS conv_id",
        "id div 2 * 3 AS turn",
        "'user' AS role",
        "string(turn) AS text",
    )
    parts = sorted(
        format_conversations(turns, ChatTemplate("", "", ";"), part_turns=50).collect()
    )
    assert {part.conv_id for part in parts} == {0}
    assert max(part.n_turns for part in parts) < 100
    assert "".join(part.text for part in parts) == "".join(
        f"user{3 * i};" for i in range(1000)
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(spark.createDataFrame([], TURN_SCHEMA)).count() == 0
