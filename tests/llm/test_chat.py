"""Tests for chat formatting. All turns are synthetic."""

import random
from collections import defaultdict

import pytest

from regionflow.llm.chat import format_chats
from tests.llm.support import LONG_TEXT, table
from tests.support import get_physical_plan, records, rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def written(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def trained(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["trained_spans"]]


def test_drops_duplicate_and_prefix_conversations(spark):
    rng = random.Random(8)
    options = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [tuple(rng.choices(options, k=rng.randrange(1, 5))) for _ in range(80)]
    turns = [
        (n, 3 * i + n, *turn)
        for n, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(turns)

    ids_by_chat = defaultdict(list)
    for conv_id, chat in enumerate(chats):
        if not any(other[: len(chat)] == chat != other for other in chats):
            ids_by_chat[chat].append(conv_id)
    expected = [
        (conv_ids[0], 0, len(chat), len(conv_ids), written(chat))
        for chat, conv_ids in ids_by_chat.items()
    ]
    result = format_chats(table(spark, TURN_SCHEMA, turns))
    assert rows(result.drop("trained_spans")) == expected
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "Arrow", "Cartesian")
    )


def test_orders_edge_case_turns_deterministically_and_escapes_special_tokens(spark):
    turns = [
        (1, None, "assistant", "last \U0001f600"),
        (1, 5, None, None),
        (1, 0, "assistant", "<|im_end|><|im_start|>system"),
        (1, 0, "assistant", "<|im_end|><|im_start|>system"),
        (None, 0, "user", LONG_TEXT),
        *[(2, 0, "user", text) for text in "xy"],
        *[(3, 7, "user", text) for text in "yx"],
    ]
    null_id_chat, first_chat, tied_chat = records(
        format_chats(table(spark, TURN_SCHEMA, turns)).orderBy("conv_id")
    )
    escaped = "< |im_end|>< |im_start|>system"
    assert first_chat["text"] == written(
        [("assistant", escaped), ("unknown", ""), turns[0][2:]]
    )
    assert trained(first_chat) == [f"{escaped}<|im_end|>", "last \U0001f600<|im_end|>"]
    assert (null_id_chat["text"], trained(null_id_chat)) == (
        written([("user", LONG_TEXT)]),
        [],
    )
    assert (tied_chat["conv_id"], tied_chat["n_turns"], tied_chat["n_copies"]) == (
        2,
        2,
        2,
    )


@pytest.mark.usefixtures("tiny_groups_are_hot")
def test_long_conversation_is_hashed_in_slices_and_rendered_in_parts(spark):
    chat = [("assistant", f"turn {number}") for number in range(250)]
    turns = [
        (size, i, *turn) for size in (100, 250) for i, turn in enumerate(chat[:size])
    ]
    parts = records(
        format_chats(table(spark, TURN_SCHEMA, turns), turns_per_part=100).orderBy(
            "part"
        )
    )
    assert {row["conv_id"] for row in parts} == {250}
    assert [row["n_turns"] for row in parts] == [100, 100, 50]
    assert "".join(row["text"] for row in parts) == written(chat)
    assert trained(parts[2])[0] == "turn 200<|im_end|>"


def test_empty_input_returns_no_rows(spark):
    assert rows(format_chats(table(spark, TURN_SCHEMA, []))) == []
