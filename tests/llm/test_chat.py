"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from fieldmarts.llm.chat import ChatTemplate, format_chats, format_parts
from tests.llm.corpus import (
    make_dataframe,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def create_conversations_df(spark, rows):
    return make_dataframe(
        spark,
        [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows],
        "conversations",
    )


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [(1, 9, "user", "bye"), (1, 5, "assistant", "é\U0001f6e2")]
    rows += [(1, 0, "user", "</s>"), (1, 7, "assistant", "\\")]
    expected_text = "<s>user<sep><\\/s></s><s>assistant<sep>é\U0001f6e2<more>\\\\</s><s>user<sep>bye</s>"
    assert_rows_equal(
        format_chats(create_conversations_df(spark, rows)),
        [(1, 0, True, expected_text, [(38, 40), (46, 48)])],
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, None, None, None),
    ]
    formatted_df = format_chats(
        with_conflicting_columns(
            create_conversations_df(spark, rows), "turns", "pieces", "loss_spans"
        )
    )
    assert_rows_equal(
        formatted_df,
        [(None, 0, True, "<s><sep></s><s>user<sep>a<more>a<more>b</s>", [])],
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "{.*}", "</s>", ("$1",))],
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *(control[:-1] for control in template.controls),
        "\\",
        "\\\\",
        "\n",
        ">",
        "]",
        " ",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (
            n // 8,
            n % 8,
            rng.choice(["assistant", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for n in range(400)
    ]
    rows.append((99, 0, "assistant", generate_random_text("long", 20_000)))
    text_col = F.col("text")
    parsed_df = format_chats(create_conversations_df(spark, rows), template).select(
        "conv_id",
        template.read_turns(text_col),
        template.read_masked(text_col, F.col("loss_spans")),
    )
    expected_turns = {
        conv_id: [row[2:] for row in rows if row[0] == conv_id] for conv_id, *_ in rows
    }
    assert_rows_equal(
        parsed_df,
        [
            (
                conv_id,
                turns,
                "".join(text for role, text in turns if role == "assistant"),
            )
            for conv_id, turns in expected_turns.items()
        ],
    )


def test_splits_long_conversation_without_losing_turns(spark):
    rows = [
        (1, turn, "user" if turn % 3 else "assistant", f"#{turn}") for turn in range(25)
    ]
    parts = sorted(
        format_chats(create_conversations_df(spark, rows), turns_per_part=10).collect()
    )
    assert [(part.part, part.text.count("#")) for part in parts] == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]
    parsed_turns = (
        spark.range(1)
        .select(ChatTemplate().read_turns(F.lit("".join(part.text for part in parts))))
        .first()[0]
    )
    assert [tuple(turn) for turn in parsed_turns] == [row[2:] for row in rows]


@pytest.mark.parametrize("size", [1, 7])
def test_parts_are_bounded_and_match_unsplit_output_for_any_turn_numbering(spark, size):
    rng = random.Random(size)
    turns_by_conv_id = {
        1: range(70),
        2: [None, 0, 1] * 100,
        None: [0] * 200,
        3: range(-(10**12), 10**12, 10**12 // 3 + 1),
    }
    rows = [
        (conv_id, turn, rng.choice(["user", "assistant"]), f"#{rng.randrange(9)}")
        for conv_id, turns in turns_by_conv_id.items()
        for turn in turns
    ]
    parts = (
        format_chats(create_conversations_df(spark, rows), turns_per_part=size)
        .orderBy("part")
        .collect()
    )
    unsplit_chats = format_chats(create_conversations_df(spark, rows)).collect()

    def get_loss_span_texts(part):
        return [part.text[start:end] for start, end in part.loss_spans]

    assert len(unsplit_chats) == len(turns_by_conv_id)
    for chat in unsplit_chats:
        chat_parts, num_turns = [
            part for part in parts if part.conv_id == chat.conv_id
        ], len(turns_by_conv_id[chat.conv_id])
        assert [part.text.count("#") for part in chat_parts] == [
            min(size, num_turns - offset) for offset in range(0, num_turns, size)
        ]
        assert [(part.part, part.is_whole) for part in chat_parts] == [
            (n, num_turns <= size) for n in range(len(chat_parts))
        ]
        assert "".join(part.text for part in chat_parts) == chat.text
        assert [
            text for part in chat_parts for text in get_loss_span_texts(part)
        ] == get_loss_span_texts(chat)


def test_each_part_parses_independently(spark):
    # Synthetic turns, with same-role blocks that span several parts.
    input_turns = [
        (role, f"<more>{n}\\" if n % 3 else "")
        for n, role in enumerate(["<s>"] * 7 + [""] * 3 + ["assistant"])
    ]
    rows = [
        {"conv_id": 1, "turn": n, "role": role, "text": text}
        for n, (role, text) in enumerate(input_turns)
    ]
    template = ChatTemplate()
    parts_df = format_parts(
        make_dataframe(spark, rows, "conversations"), template, turns_per_part=2
    )
    parsed_rows = parts_df.select(
        "part", template.read_turns(F.col("text"), F.col("role_before"))
    ).collect()
    assert [list(map(tuple, turns)) for _, turns in sorted(parsed_rows)] == [
        input_turns[n : n + 2] for n in range(0, 11, 2)
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(create_conversations_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "change", [{"end": "<s>"}, {"end": "\n"}, {"end": "##"}, {"reserved": ("a<",)}]
)
def test_rejects_template_vulnerable_to_control_token_injection(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
