"""Tests for preference pair formatting. All conversations are synthetic."""

import random
from itertools import takewhile

import pytest

from metricloom.llm.preferences import ChatTemplate, format_preferences
from tests.llm.support import table

PLAIN_TEMPLATE = ChatTemplate(opening="[", after_role="]", closing="$", separator=" ")


def make_turns_df(spark, rows):
    return table(spark, "conv_id long, turn long, role string, text string", rows)


def render_conversation(conversation):
    return "".join(f"[{role}]{text}$ " for role, text in conversation)


def get_masked_spans(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_formats_single_preference_pair(spark):
    question = (1, 0, "user", "2+2?")
    chosen_df = make_turns_df(spark, [(1, 1, "assistant", "4 😀"), question])
    rejected_df = make_turns_df(
        spark, [question, (1, 1, "assistant", "5"), (1, 2, "user", "No.")]
    )
    assert format_preferences(chosen_df, rejected_df).first().asDict() == {
        "conv_id": 1,
        "part": 0,
        "prompt": "<|im_start|>user\n2+2?<|im_end|>\n",
        "n_prompt_turns": 1,
        "chosen": "<|im_start|>assistant\n4 😀<|im_end|>\n",
        "rejected": "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nNo.<|im_end|>\n",
        "chosen_mask": [(22, 35)],
        "rejected_mask": [(22, 33)],
        "trainable": True,
    }


@pytest.mark.parametrize("turns_per_row", [1024, 3])
def test_pairs_match_brute_force_regardless_of_part_size(spark, turns_per_row):
    rng = random.Random(1)

    def sample_turns(max_turns):
        choices = [("user", "é?"), ("assistant", "$ [user]"), ("assistant", "")]
        return rng.choices(choices, k=rng.randint(0, max_turns))

    pairs = [
        (prefix + sample_turns(8), prefix + sample_turns(8))
        for prefix in (sample_turns(7) for _ in range(200))
    ]
    input_dfs = [
        make_turns_df(
            spark,
            [
                (conv_id, pos, *turn)
                for conv_id, chat in enumerate(side)
                for pos, turn in enumerate(chat)
            ],
        )
        for side in zip(*pairs, strict=True)
    ]
    rows = (
        format_preferences(*input_dfs, PLAIN_TEMPLATE, turns_per_row)
        .orderBy("part")
        .collect()
    )

    for conv_id, pair in enumerate(pairs):
        parts = [row for row in rows if row.conv_id == conv_id]
        prefix_len = len(
            list(
                takewhile(lambda turns: turns[0] == turns[1], zip(*pair, strict=False))
            )
        )
        assert "".join(part.prompt for part in parts) == render_conversation(
            pair[0][:prefix_len]
        )
        assert sum(part.n_prompt_turns for part in parts) == prefix_len
        for side, conversation in zip(("chosen", "rejected"), pair, strict=True):
            assert "".join(part[side] for part in parts) == render_conversation(
                conversation[prefix_len:]
            )
            answers = [
                f"{text}$"
                for role, text in conversation[prefix_len:]
                if role == "assistant"
            ]
            assert [
                text for part in parts for text in get_masked_spans(part, side)
            ] == answers


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    shared_turns = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (2, 0, "user", "same"),
    ]
    chosen_df = make_turns_df(
        spark,
        [
            *shared_turns,
            *shared_turns,
            (1, 1, "assistant", long_text),
            (None, 0, "assistant", "x"),
        ],
    )
    rejected_df = make_turns_df(
        spark, [*reversed(shared_turns), (1, 1, "assistant", None)]
    )
    rows = {
        row.conv_id: row
        for row in format_preferences(chosen_df, rejected_df, PLAIN_TEMPLATE).collect()
    }

    assert rows[1].prompt == "[unknown]$ [user]a$ [user]b$ "
    assert get_masked_spans(rows[1], "chosen") == [
        f"{long_text}$"
    ] and get_masked_spans(rows[1], "rejected") == ["$"]
    assert (rows[2].prompt, rows[2].chosen, rows[2].rejected) == (
        "[user]same$ ",
        "",
        "",
    )
    assert (rows[None].prompt, rows[None].chosen, rows[None].rejected) == (
        "",
        "[assistant]x$ ",
        "",
    )
    assert {conv_id: row.trainable for conv_id, row in rows.items()} == {
        1: True,
        2: False,
        None: False,
    }


def test_part_size_is_bounded_with_duplicate_turn_numbers(spark):
    user_turns = [(None, n % 2 or None, "user", f"q{n}") for n in range(600)]
    duplicate_turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello")] * 100
    input_dfs = [
        make_turns_df(
            spark,
            [
                *user_turns,
                (None, 2, "assistant", answer),
                (None, 50, "user", "bye"),
                *duplicate_turns,
            ],
        )
        for answer in ("yes", "no")
    ]
    rows = (
        format_preferences(*input_dfs, PLAIN_TEMPLATE, turns_per_row=10)
        .orderBy("part")
        .collect()
    )
    parts = [row for row in rows if row.conv_id is None]
    prompt_turns = "".join(part.prompt for part in parts).split()

    assert [part.part for part in parts] == list(range(len(parts)))
    assert max(part.n_prompt_turns for part in parts) <= 40
    for tied_turns, start in ((prompt_turns[:300], 0), (prompt_turns[300:], 1)):
        assert sorted(tied_turns) == sorted(
            f"[user]q{n}$" for n in range(start, 600, 2)
        )
    assert "".join(part.chosen for part in parts) == "[assistant]yes$ [user]bye$ "
    assert "".join(part.rejected for part in parts) == "[assistant]no$ [user]bye$ "
    assert [row.prompt for row in rows if row.conv_id == 1] == [
        "[user]hi$ [assistant]hello$ "
    ]


def test_empty_inputs_return_no_rows(spark):
    assert (
        format_preferences(make_turns_df(spark, []), make_turns_df(spark, [])).collect()
        == []
    )
