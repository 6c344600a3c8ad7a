"""Test preference pair formatting against a pure Python reference, using synthetic chat turns."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from closebell.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("no_python_workers")

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
MINIMAL_TEMPLATE = ChatTemplate("[", "]", ";", "a")


def make_conversations_df(spark, turns: list[tuple]):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(TURN_SCHEMA.names, turn)) for turn in turns], TURN_SCHEMA
        )
    )


def extract_loss_mask_spans(parts: list[dict], side: str) -> list[str]:
    return [
        part[side][span["start"] : span["end"]]
        for part in parts
        for span in part[f"{side}_mask"]
    ]


def test_formats_single_preference_pair(spark):
    prompt_turns = [(1, 0, "user", "Hi 😀")]
    chosen = make_conversations_df(spark, [*prompt_turns, (1, 1, "assistant", "Hello")])
    rejected = make_conversations_df(
        spark, [*prompt_turns, (1, 1, "assistant", "No"), (1, 2, "user", "Why?")]
    )
    assert collect_sorted_rows(format_preferences(chosen, rejected), "conv_id") == [
        {
            "conv_id": 1,
            "part": 0,
            "prompt_turns": 1,
            "prompt": "<|im_start|>user\nHi 😀<|im_end|>\n",
            "chosen": "<|im_start|>assistant\nHello<|im_end|>\n",
            "rejected": "<|im_start|>assistant\nNo<|im_end|>\n<|im_start|>user\nWhy?<|im_end|>\n",
            "chosen_mask": [{"start": 22, "end": 38}],
            "rejected_mask": [{"start": 22, "end": 35}],
            "usable": True,
        }
    ]


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_random_pairs_match_reference_for_any_part_size(spark, turns_per_part):
    rng = random.Random(0)

    def generate_turns() -> list[tuple[str, str]]:
        return [
            (rng.choice("ua"), rng.choice(["", "😀", "[a];"]))
            for _ in range(rng.randrange(5))
        ]

    def render(turns: list[tuple[str, str]]) -> str:
        return "".join(f"[{role}]{text};" for role, text in turns)

    pairs = [
        (prefix + generate_turns(), prefix + generate_turns())
        for prefix in (generate_turns() for _ in range(200))
    ]
    # The chosen and rejected sides number their turns with different offsets and step sizes.
    rows_by_side = [
        [
            (conv_id, side + i * (1, 1, 2000)[(conv_id + side) % 3], *turn)
            for conv_id, pair in enumerate(pairs)
            for i, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    ]
    formatted_df = format_preferences(
        *(make_conversations_df(spark, side_rows) for side_rows in rows_by_side),
        MINIMAL_TEMPLATE,
        turns_per_part,
    )
    rows = collect_sorted_rows(formatted_df, "conv_id", "part")
    for conv_id, (chosen, rejected) in enumerate(pairs):
        parts = [row for row in rows if row["conv_id"] == conv_id]
        assert len(parts) == -(-max(len(chosen), len(rejected)) // turns_per_part)
        prefix_length = max(
            n
            for n in range(min(len(chosen), len(rejected)) + 1)
            if chosen[:n] == rejected[:n]
        )
        assert "".join(part["prompt"] for part in parts) == render(
            chosen[:prefix_length]
        )
        for side, turns in [
            ("chosen", chosen[prefix_length:]),
            ("rejected", rejected[prefix_length:]),
        ]:
            assert "".join(part[side] for part in parts) == render(turns)
            assert extract_loss_mask_spans(parts, side) == [
                f"{text};" for role, text in turns if role == "a"
            ]
        assert all(
            part["usable"]
            == bool(
                extract_loss_mask_spans(parts, "chosen")
                and extract_loss_mask_spans(parts, "rejected")
            )
            for part in parts
        )


def test_splits_conversation_with_tied_turn_numbers_without_data_loss(spark):
    prompt_turns = [(1, [None, 0, 1][i % 3], "u", str(i)) for i in range(600)]
    chosen, rejected = (
        make_conversations_df(spark, [*prompt_turns, (1, 2, "a", reply)])
        for reply in ("yes", "no")
    )
    parts = collect_sorted_rows(
        format_preferences(chosen, rejected, MINIMAL_TEMPLATE, turns_per_part=20),
        "part",
    )
    assert [part["part"] for part in parts] == list(range(len(parts)))
    assert max(part["prompt_turns"] for part in parts) <= 20
    indices = [
        int(turn.removeprefix("[u]"))
        for part in parts
        for turn in part["prompt"].split(";")[:-1]
    ]
    assert sorted(indices) == list(range(600)) and indices == sorted(
        indices, key=lambda i: i % 3
    )
    assert (
        extract_loss_mask_spans(parts, "chosen"),
        extract_loss_mask_spans(parts, "rejected"),
    ) == (["yes;"], ["no;"])


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    long_text = "z" * 300_000
    edge_case_turns = [
        (1, None, None, "x"),
        (1, 0, "u", None),
        (1, 0, "u", None),
        (1, 1, "a", long_text),
        (1, 1, "a", "y"),
    ]
    chosen = make_conversations_df(
        spark, [*edge_case_turns, (None, 0, "u", "lost")]
    ).withColumns({"side": F.lit(1), "part": F.lit("p")})
    (row,) = collect_sorted_rows(
        format_preferences(
            chosen, make_conversations_df(spark, edge_case_turns[:2]), MINIMAL_TEMPLATE
        ),
        "conv_id",
    )
    assert (row["prompt"], row["chosen"], row["rejected"]) == (
        "[unknown]x;[u];",
        f"[a]y;[a]{long_text};",
        "",
    )
    assert not row["usable"]
    assert (
        format_preferences(
            make_conversations_df(spark, []), make_conversations_df(spark, [])
        ).count()
        == 0
    )
