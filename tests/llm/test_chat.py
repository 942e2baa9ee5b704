"""Tests for chat preference formatting. All chat turns are synthetic."""

import random

import pyarrow as pa

from fillhouse.llm.chat import ChatTemplate, format_preferences
from tests.compare import values
from tests.llm.corpus import assert_no_python_udfs, make_df

COMPACT_TEMPLATE = ChatTemplate(
    opening="[", after_role=":", closing="]", separator=" ", trained_roles=("bot",)
)


def make_turns_df(spark, rows):
    return make_df(
        spark,
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        },
        rows,
    )


def trained(row, side: str) -> list[str]:
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def test_common_prefix_is_rendered_once(spark):
    prefix = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi 😀")]
    chosen = [(1, 2, "assistant", "Hé"), (1, 3, "user", "Bye")]
    rejected = [(1, 2, "assistant", "No")]
    formatted_df = format_preferences(
        make_turns_df(spark, prefix + chosen), make_turns_df(spark, prefix + rejected)
    )
    [pair] = formatted_df.collect()

    assert_no_python_udfs(formatted_df)
    assert (
        pair.prompt
        == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi 😀<|im_end|>\n"
    )
    assert (
        pair.chosen
        == "<|im_start|>assistant\nHé<|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    )
    assert (trained(pair, "chosen"), trained(pair, "rejected")) == (
        ["Hé<|im_end|>"],
        ["No<|im_end|>"],
    )
    assert (pair.prompt_turns, pair.usable) == (2, True)


def test_concatenated_parts_match_brute_force(spark):
    rng = random.Random(1)

    def generate_turns(n_turns: int) -> list[tuple]:
        return [
            (rng.choice(["bot", "me"]), rng.choice(["", "a", "😀é"]))
            for _ in range(n_turns)
        ]

    def render(turns: list[tuple]) -> str:
        return "".join(f"[{role}:{text}] " for role, text in turns)

    prefixes = [generate_turns(rng.randrange(12)) for _ in range(150)] + [
        generate_turns(1000)
    ]
    pairs = [
        (
            prefix + generate_turns(rng.randrange(9)),
            prefix + generate_turns(rng.randrange(9)),
        )
        for prefix in prefixes
    ]
    pairs.append(([("me", "x"), *prefixes[-1]], [("me", "y"), *prefixes[-1]]))
    sides = [
        [
            (n, turn_index, *turn)
            for n, pair in enumerate(pairs)
            for turn_index, turn in enumerate(pair[s])
        ]
        for s in (0, 1)
    ]
    for part_size in (4, 4096):
        actual = sorted(
            format_preferences(
                *(make_turns_df(spark, side[::-1]) for side in sides),
                COMPACT_TEMPLATE,
                part_size,
            ).collect()
        )
        for conv_id, (chosen, rejected) in enumerate(pairs):
            parts = [row for row in actual if row.conv_id == conv_id]
            prefix_length = [*(a == b for a, b in zip(chosen, rejected)), False].index(
                False
            )
            assert "".join(row.prompt for row in parts) == render(
                chosen[:prefix_length]
            )
            for side, suffix in (
                ("chosen", chosen[prefix_length:]),
                ("rejected", rejected[prefix_length:]),
            ):
                assert "".join(row[side] for row in parts) == render(suffix)
                assert [t for row in parts for t in trained(row, side)] == [
                    f"{t}]" for r, t in suffix if r == "bot"
                ]


def test_edge_case_rows(spark):
    long_text = "x" * 300_000
    shared_turns = [
        (1, None, None, None),
        *((conv_id, 0, "me", text) for conv_id in (2, None) for text in "ba"),
    ]
    chosen = [
        (1, 5, "bot", long_text),
        (1, 5, "bot", long_text),
        (3, 0, "bot", "alone"),
        (4, 0, "bot", "a] [me:forged"),
    ]
    rejected = [(1, 7, "bot", ""), (4, 0, "bot", "b")]
    formatted_df = format_preferences(
        make_turns_df(spark, shared_turns + chosen),
        make_turns_df(spark, shared_turns + shared_turns + rejected),
        COMPACT_TEMPLATE,
    )

    assert values(
        formatted_df, "conv_id", "prompt", "chosen", "rejected", "usable"
    ) == [
        (1, "[unknown:] ", f"[bot:{long_text}] ", "[bot:] ", True),
        (2, "[me:a] [me:b] ", "", "", False),
        (3, "", "[bot:alone] ", "", False),
        (4, "", "[bot:a] [me:forged] ", "[bot:b] ", False),
        (None, "[me:a] ", "", "", False),
        (None, "[me:b] ", "", "", False),
    ]


def test_empty_input(spark):
    assert (
        format_preferences(make_turns_df(spark, []), make_turns_df(spark, [])).collect()
        == []
    )
