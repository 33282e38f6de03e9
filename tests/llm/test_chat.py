"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest

from fleetlens.llm.chat import ChatTemplate, audit_chats, format_chats
from fleetlens.llm.corpus import CORPUS_SCHEMAS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    in_order,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)

TAGGED_TEMPLATE = ChatTemplate("<|start|>", "|>\n", "<|end|>", ("<|start|>", "<|end|>"))


def make_conversations_df(spark, rows):
    return table(spark, rows, CORPUS_SCHEMAS["conversations"])


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_segments_with_loss_flags(spark):
    chat_df = make_conversations_df(
        spark, [(1, 7, "assistant", "Fine\\"), (1, 3, "user", "Say </turn>")]
    )
    assert collect_sorted_rows(
        format_chats(chat_df, ChatTemplate(loss_on_turn_end=True)),
        "position",
        "text",
        "loss",
    ) == [
        (0, "### user: ", False),
        (1, "Say <\\/turn>", False),
        (2, "</turn>\n", False),
        (3, "### assistant: ", False),
        (4, "Fine\\\\", True),
        (5, "</turn>\n", True),
    ]


@pytest.mark.parametrize("turns_per_slice", [1, 3, 256])
def test_state_machine_flags_out_of_order_turns_across_slices(spark, turns_per_slice):
    role_sequences = [
        "system user assistant tool tool assistant user",
        "assistant user user assistant system narrator user",
    ]
    rows = [
        (conv_id, 2 * n - 4, role, "")
        for conv_id, roles in enumerate(role_sequences)
        for n, role in enumerate(roles.split())
    ]
    headers_df = format_chats(
        make_conversations_df(spark, rows), turns_per_slice=turns_per_slice
    ).filter("kind = 'header'")
    actual = collect_sorted_rows(headers_df, "conv_id", "position", "in_order")
    assert [position for _, position, _ in actual] == [*range(0, 21, 3)] * 2
    assert [in_order for *_, in_order in actual] == [
        *[True] * 7,
        False,
        True,
        False,
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED_TEMPLATE])
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(0)
    parts = [
        "\\",
        "#",
        "<",
        "|",
        "\n",
        "user",
        "é",
        template.turn_start,
        template.role_end,
        template.turn_end,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(300)),
        "long " * 10**5,
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        f"a{template.role_end}b{template.turn_end}\\",
    ]
    rows = [
        (
            rng.choice([None, 1, 2]),
            rng.choice([None, *range(600)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += rows[:5]
    segments_df = format_chats(
        with_conflicting_columns(
            make_conversations_df(spark, rows), "slice", "state", "loss", "position"
        ),
        template,
    )

    expected = []
    filled_rows = [
        (conv_id, -1 if turn is None else turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, conv_rows in groupby(in_order(filled_rows), lambda row: row[0]):
        turns = [row[2:] for row in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    assert (
        collect_sorted_rows(
            audit_chats(segments_df, template).drop("formatted_chars", "in_order"), "*"
        )
        == expected
    )
    for (text,) in segments_df.filter("kind = 'content'").select("text").collect():
        assert not any(control in text for control in template.control_strings)


@pytest.mark.parametrize(
    "fault",
    [{"control_strings": ("#",)}, {"turn_end": "END"}, {"turn_end": "\n</turn>\n"}],
)
def test_rejects_template_that_cannot_round_trip(fault):
    with pytest.raises(ValueError):
        ChatTemplate(**fault)


def test_empty_input(spark):
    assert audit_chats(format_chats(make_conversations_df(spark, []))).collect() == []
