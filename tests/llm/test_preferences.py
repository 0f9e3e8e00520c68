"""Tests for the prompts, completions and loss masks of preference pairs. All chat turns are synthetic."""

import pytest

from gridloom.llm.preferences import (
    ChatTemplate,
    format_paired_turns,
    format_preferences,
)
from tests.llm.support import generate_text, token_ids

TURN_SCHEMA = "conv_id long, turn long, role string, text string, chosen string"
TEMPLATE = ChatTemplate(header="[{role}]", footer=";")
SECTIONS = ("prompt", "chosen", "rejected")

OPENING_TURNS = [
    ("system", "Be brief"),
    ("user", "Hi"),
    ("assistant", "Hello"),
    ("user", "2+2?"),
]
LONG_CONVERSATION = [
    ("user" if n % 2 else "assistant", generate_text(n, 20)) for n in range(50)
]
# Maps conv_id to (shared prompt turns, chosen completion turns, rejected completion turns).
PAIRS = {
    1: (
        OPENING_TURNS,
        [("assistant", "4"), ("user", "Thanks"), ("assistant", "")],
        [("assistant", "5"), ("user", "Thanks")],
    ),
    2: (OPENING_TURNS, [], []),
    3: (OPENING_TURNS, [("assistant", generate_text(0, 20_000))], []),
    4: ([], [("user", "same text")], [("assistant", "same text")]),
    5: ([], [], OPENING_TURNS),
    None: (
        LONG_CONVERSATION[:31],
        LONG_CONVERSATION[31:],
        [("assistant", "No"), *LONG_CONVERSATION[32:]],
    ),
}


def side(spark, section_index):
    turns = {
        conv_id: sections[0] + sections[section_index]
        for conv_id, sections in PAIRS.items()
    }
    rows = [
        (conv_id, n, *turn, "clash")
        for conv_id, messages in turns.items()
        for n, turn in enumerate(messages)
    ]
    return spark.createDataFrame(rows[::-1] + rows[::3], TURN_SCHEMA)


def reference_section(messages, is_completion):
    segments = [
        segment
        for role, text in messages
        for segment in ((f"[{role}]", False), (f"{text};", role == "assistant"))
    ]
    return {
        "n_turns": len(messages),
        "text": "".join(text for text, _ in segments),
        "ids": [token for text, _ in segments for token in token_ids(text)],
        "mask": [
            is_response and is_completion
            for text, is_response in segments
            for _ in token_ids(text)
        ],
    }


@pytest.mark.parametrize("turns_per_part", [1024, 7])
def test_shared_prefix_is_prompt_and_loss_mask_selects_assistant_completions(
    spark, turns_per_part
):
    result_df = format_preferences(
        side(spark, 1), side(spark, 2), template=TEMPLATE, turns_per_part=turns_per_part
    )
    rows = result_df.orderBy("part").collect()
    assert {row.conv_id for row in rows} == set(PAIRS)
    assert all(
        row.prompt.n_turns + row.chosen.n_turns <= turns_per_part for row in rows
    )
    for conv_id, sections in PAIRS.items():
        for name, messages in zip(SECTIONS, sections):
            combined = reference_section([], False)
            for row in (row for row in rows if row.conv_id == conv_id):
                combined = {
                    field: value + row[name][field] for field, value in combined.items()
                }
            assert combined == reference_section(messages, name != "prompt")


def test_handles_nulls_conflicting_turns_and_empty_tables(spark):
    shared_turns = [(1, None, None, "first", None), (1, 0, "user", None, None)]
    chosen_df = spark.createDataFrame(
        [*shared_turns, (1, 1, "assistant", "a", None), (1, 1, "assistant", "b", None)],
        TURN_SCHEMA,
    )
    expected_text = (
        chosen_df.filter("turn = 1")
        .selectExpr("max_by(text, xxhash64(role, text))")
        .first()[0]
    )
    row = format_preferences(
        chosen_df, spark.createDataFrame(shared_turns, TURN_SCHEMA), template=TEMPLATE
    ).first()
    assert [row[name].text for name in SECTIONS] == [
        "[]first;[user];",
        f"[assistant]{expected_text};",
        "",
    ]
    assert format_preferences(chosen_df.limit(0), chosen_df.limit(0)).collect() == []


def test_format_paired_turns_handles_repeated_messages(spark):
    turns = [
        (0, "user", "Go", None),
        *((1, "assistant", "Ok", is_chosen) for is_chosen in (True, False)),
    ]
    turns += [
        (2, "user", "Go", True),
        (2, "user", "Stop", False),
        (3, "assistant", "Ok", None),
    ]
    turns_df = spark.createDataFrame(
        turns, "turn int, role string, text string, is_chosen boolean"
    )
    (row,) = format_paired_turns(
        turns_df.selectExpr("*", "7 AS pair"), "pair", TEMPLATE
    ).collect()
    expected = [
        "[user]Go;[assistant]Ok;",
        "[user]Go;[assistant]Ok;",
        "[user]Stop;[assistant]Ok;",
    ]
    assert row.pair == 7 and [row[name].text for name in SECTIONS] == expected
    assert [any(row[name].mask) for name in SECTIONS] == [False, True, True]


def test_turn_deduplication_is_independent_of_turns_per_part(spark):
    turns = [
        (1, turn, "user", f"version {n}", None) for turn in (None, 0) for n in range(40)
    ]
    turns += [(1, 1, "assistant", "Yes", True), (1, 1, "assistant", "No", False)]
    turns_df = spark.createDataFrame(
        turns, "conv_id int, turn int, role string, text string, is_chosen boolean"
    )
    expected_text = (
        turns_df.filter("turn = 0")
        .selectExpr("max_by(text, xxhash64(role, text))")
        .first()[0]
    )
    for turns_per_part in (2, 1024):
        (row,) = format_paired_turns(
            turns_df, template=TEMPLATE, turns_per_part=turns_per_part
        ).collect()
        assert [row[name].text for name in SECTIONS] == [
            f"[user]{expected_text};" * 2,
            "[assistant]Yes;",
            "[assistant]No;",
        ]
