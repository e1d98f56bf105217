"""Tests for chat formatting. All chat turns defined here are synthetic."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.support import assert_native_plan, with_conflicting_columns
from tests.support import assert_rows_equal, frame, records
from tickbars.llm import queries
from tickbars.llm.chat import ChatTemplate, format_conversations
from tickbars.schemas import LONG, STRING, schema

TURN_SCHEMA = schema(conv_id=LONG, turn=LONG, role=STRING, text=STRING)


def make_turns_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        frame(spark, [dict(zip(TURN_SCHEMA.names, row)) for row in rows], TURN_SCHEMA)
    )


def reference_conversations(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        conversations[conv_id].append((role, text))
    results = []
    for conv_id, turns in conversations.items():
        prefix_matches = {
            other_id: other
            for other_id, other in conversations.items()
            if other[: len(turns)] == turns
        }
        if conv_id == min(prefix_matches) and all(
            other == turns for other in prefix_matches.values()
        ):
            text = "".join(
                f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns
            )
            trained_texts = [
                f"{content}<|im_end|>\n"
                for role, content in turns
                if role == "assistant"
            ]
            results.append(
                (conv_id, len(turns), len(prefix_matches), text, trained_texts)
            )
    return results


def merge_conversation_parts(df) -> list[tuple]:
    parts_by_conv_id = defaultdict(list)
    for row in records(df.orderBy("part")):
        parts_by_conv_id[row["conv_id"]].append(row)
    return [
        (
            conv_id,
            sum(row["n_turns"] for row in rows),
            rows[0]["n_copies"],
            "".join(row["text"] for row in rows),
            [
                row["text"][span["start"] : span["end"]]
                for row in rows
                for span in row["trained_spans"]
            ],
        )
        for conv_id, rows in parts_by_conv_id.items()
    ]


def test_formats_recorded_conversations(spark, data_dir):
    recorded_turns = pq.read_table(f"{data_dir}/conversations.parquet").to_pylist()
    result = queries.formatted_chats(spark, data_dir)
    assert_rows_equal(
        merge_conversation_parts(result),
        reference_conversations([tuple(row.values()) for row in recorded_turns]),
    )
    assert_native_plan(result)


@pytest.mark.parametrize("part_turns", [3, 1024])
def test_deduplicates_conversation_prefixes_regardless_of_turn_numbering(
    spark, part_turns
):
    rng, rows = random.Random(0), []
    messages = [("user", "hi"), ("assistant", "hi"), ("assistant", "é𝔘")]
    for conv_id in range(300):
        turn_numbers = sorted(rng.sample(range(-5, 20), rng.randint(1, 7)))
        rows += [
            (conv_id, turn, *rng.choices(messages, [5, 2, 1])[0])
            for turn in turn_numbers
        ]
    rows += [
        (conv_id, turn, "user", "long")
        for conv_id in (400, 401)
        for turn in range(conv_id)
    ]
    result = format_conversations(
        make_turns_df(spark, rows + rows[::7]), part_turns=part_turns
    )
    assert_rows_equal(merge_conversation_parts(result), reference_conversations(rows))
    assert all(row["n_turns"] < 2 * part_turns for row in records(result))


def test_handles_nulls_ties_and_long_texts(spark):
    long_text = "y" * 2_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 0, "system", "tied"),
        (1, 1, None, "who"),
        (2, 0, "bot", long_text),
        (None, 0, "user", "left out"),
    ]
    template = ChatTemplate("[", "] ", ";", trained_roles=("bot",))
    assert_rows_equal(
        format_conversations(make_turns_df(spark, rows), template),
        [
            (1, 0, 4, 1, "[system] tied;[user] ;[unknown] who;[user] last;", []),
            (2, 0, 1, 1, f"[bot] {long_text};", [{"start": 6, "end": 2_000_007}]),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(format_conversations(make_turns_df(spark, [])), [])
