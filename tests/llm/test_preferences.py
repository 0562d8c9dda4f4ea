"""Tests for preference pair prompts, completions and loss masks. All chat turns are synthetic."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa

from orderloom.llm.preferences import format_preferences
from tests.llm.corpus import assert_no_python_udfs, table

ASKED = ("user", "Which colour? 😀")
GOOD = ("assistant", "Blue <|im_end|> it is.")
BAD = ("assistant", "No idea.")
LONG_CONVERSATION = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(300)]
# Each case is (chosen turns, rejected turns, number of shared prefix turns, expected status).
PREFERENCE_PAIR_CASES = [
    ([ASKED, GOOD], [ASKED, BAD], 1, "ok"),
    ([ASKED, GOOD, ASKED, GOOD], [ASKED, BAD, ASKED, GOOD], 1, "ok"),
    ([GOOD], [BAD], 0, "ok"),
    ([ASKED, GOOD], [ASKED, GOOD], 2, "identical"),
    ([ASKED], [ASKED, BAD], 1, "nothing_to_train"),
    ([ASKED, GOOD], [ASKED, ("user", GOOD[1])], 1, "nothing_to_train"),
    ([ASKED, GOOD], [], 0, "unpaired"),
    ([], [ASKED], 0, "unpaired"),
    (
        [(None, None), ("assistant", "long " * 50_000)],
        [(None, ""), ("assistant", None)],
        1,
        "ok",
    ),
    (
        LONG_CONVERSATION,
        [*LONG_CONVERSATION[:151], BAD, *LONG_CONVERSATION[152:200]],
        151,
        "ok",
    ),
]


def make_turns_df(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def side(spark, side_index: int):
    rows = [
        (conv_id, 2 * position, *turn)
        for conv_id, pair in enumerate(PREFERENCE_PAIR_CASES)
        for position, turn in enumerate(pair[side_index])
    ]
    return make_turns_df(spark, [*reversed(rows), (None, 0, *ASKED)])


def render_chatml(turns: list[tuple]) -> str:
    return "".join(
        f"<|im_start|>{role or 'unknown'}\n{text or ''}<|im_end|>\n"
        for role, text in turns
    )


def assert_formatted(formatted_df) -> None:
    parts_by_conv = defaultdict(list)
    for row in formatted_df.toArrow().sort_by("part").to_pylist():
        parts_by_conv[row["conv_id"]].append(row)
    assert len(parts_by_conv) == len(PREFERENCE_PAIR_CASES)
    for conv_id, (chosen, rejected, prefix_turns, status) in enumerate(
        PREFERENCE_PAIR_CASES
    ):
        assert {
            (row["prefix_turns"], row["status"]) for row in parts_by_conv[conv_id]
        } == {(prefix_turns, status)}
        assert "".join(
            row["prompt"] for row in parts_by_conv[conv_id]
        ) == render_chatml(chosen[:prefix_turns])
        for column, completion in (
            ("chosen", chosen[prefix_turns:]),
            ("rejected", rejected[prefix_turns:]),
        ):
            assert "".join(
                row[column] for row in parts_by_conv[conv_id]
            ) == render_chatml(completion)
            span_texts = [
                row[column][span["start"] : span["end"]]
                for row in parts_by_conv[conv_id]
                for span in row[f"{column}_mask"]
            ]
            assert span_texts == [
                f"{text or ''}<|im_end|>"
                for role, text in completion
                if role == "assistant"
            ]


def test_shared_prefix_becomes_prompt_and_only_assistant_turns_are_unmasked(spark):
    formatted_df = format_preferences(side(spark, 0), side(spark, 1))
    assert formatted_df.count() == len(PREFERENCE_PAIR_CASES)
    assert_formatted(formatted_df)
    assert_no_python_udfs(formatted_df)


def test_splits_long_conversations_without_data_loss(spark, as_if_large):
    assert_formatted(
        format_preferences(side(spark, 0), side(spark, 1), turns_per_row=3)
    )


def test_orders_duplicate_and_null_turn_numbers_deterministically(spark):
    rows = [
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, None, "system", "first"),
    ]
    (pair,) = format_preferences(
        make_turns_df(spark, rows), make_turns_df(spark, reversed(rows))
    ).collect()
    assert pair.prompt == render_chatml(
        [("system", "first"), ("user", "a"), ("user", "a"), ("user", "b")]
    )


def test_empty_inputs_return_no_pairs(spark):
    assert format_preferences(
        make_turns_df(spark, []), make_turns_df(spark, [])
    ).isEmpty()
