"""Tests for chat formatting: exact output for a small example, and round trips. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from reelworks.llm import chat, queries
from tests.llm.corpus import create_df, nulls_last, read_sample_rows
from tests.support import (
    assert_same_rows,
    disable_coalescing_and_broadcast,
    get_executed_plan,
)

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *chat.CONTROL_STRINGS,
    "<",
    "[",
    "\\",
    "|end|>",
    "/s>",
    "INST]",
    "<\\|turn|>",
    "$1",
    "\n",
    "a",
    "😀",
    "",
]


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(0)

    def generate_text() -> str | None:
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))
        )

    roles = ["user", "assistant", "assistant", "system", None, "<|text|>\n"]
    conv_ids = [None, 1, 1, 1, 2, 3, 4]
    turns = [None, *range(9)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turns), rng.choice(roles), generate_text())
        for _ in range(300)
    ]
    return [*rows, *rows[:20], (5, 0, "assistant", "long " * 100_000)]


def group_sorted_turns(rows) -> dict:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (nulls_last(row[1]), row[2] or "", row[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    return conversations


def reference_format_conversation(turns: list[tuple]) -> tuple[str, list[tuple]]:
    """Return a conversation's expected formatted text and loss spans."""

    def escape(text: str) -> str:
        for control in chat.CONTROL_STRINGS:
            text = re.sub(
                rf"({re.escape(control[0])})(\\*{re.escape(control[1:])})",
                r"\1\\\2",
                text,
            )
        return text

    output, spans = "", []
    for role, role_turns in groupby(turns, lambda turn: turn[0]):
        for index, (_, text) in enumerate(role_turns):
            output += "<|more|>" if index else f"<|turn|>{escape(role)}<|text|>"
            if role == "assistant" and text:
                spans.append((len(output), len(output) + len(escape(text))))
            output += escape(text)
        output += "<|end|>\n"
    return output, spans


def expected_digests(rows) -> list[tuple]:
    digests = []
    for conv_id, turns in group_sorted_turns(rows).items():
        transcript, loss_text = "".join(f"{r}\n{t}\n" for r, t in turns), "".join(
            t for r, t in turns if r == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests.append(
            (
                conv_id,
                len(turns),
                transcript_digest,
                len(loss_text),
                loss_digest,
                len(reference_format_conversation(turns)[0]),
            )
        )
    return digests


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 3, "assistant", "😀</s>"),
        (1, 0, "user", "Hi"),
        (1, 2, "assistant", "Yes"),
        (1, 1, "user", "a<b"),
    ]
    [row] = chat.format_conversations(create_df(spark, rows, SCHEMA)).collect()
    assert (
        row.text
        == "<|turn|>user<|text|>Hi<|more|>a<b<|end|>\n<|turn|>assistant<|text|>Yes<|more|>😀<\\/s><|end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Yes", "😀<\\/s>"]


@pytest.mark.parametrize("segment_turns", [1, 7, 1024, 10**9])
def test_concatenated_segments_match_reference_and_round_trip(spark, segment_turns):
    clashing_columns = [
        f"1 AS {name}" for name in ("entry", "segment", "turns", "count", "role_before")
    ]
    input_rows = make_edge_case_turns() + [
        (6, turn, "assistant", "x") for turn in range(1025)
    ]
    turns_df = create_df(spark, input_rows, SCHEMA).selectExpr("*", *clashing_columns)
    with disable_coalescing_and_broadcast(spark):
        formatted_df = chat.format_conversations(turns_df, segment_turns=segment_turns)
        rows = formatted_df.orderBy("segment").collect()
    actual = defaultdict(lambda: ("", []))
    for row in rows:
        assert (
            0 < row.text.count(chat.TURN) + row.text.count(chat.MORE) <= segment_turns
        )
        loss_texts = [row.text[start:end] for start, end in row.loss_spans]
        assert not any(
            control in text for text in loss_texts for control in chat.CONTROL_STRINGS
        )
        text, spans = actual[row.conv_id]
        actual[row.conv_id] = text + row.text, spans + [
            (a + len(text), b + len(text)) for a, b in row.loss_spans
        ]
    assert actual == {
        conv_id: reference_format_conversation(turns)
        for conv_id, turns in group_sorted_turns(input_rows).items()
    }
    concatenated_df = create_df(
        spark,
        [(conv_id, text) for conv_id, (text, _) in actual.items()],
        "conv_id long, text string",
    )
    assert dict(
        concatenated_df.select("conv_id", chat.parse_turns(F.col("text"))).collect()
    ) == group_sorted_turns(input_rows)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(formatted_df))


@pytest.mark.parametrize("segment_turns", [7, 1024, 10**9])
def test_transcript_and_loss_digests_match_reference(spark, sample_dir, segment_turns):
    long_conversation = [
        (-1, turn, ["user", "assistant"][turn % 3 > 0], f"turn {turn}")
        for turn in range(2500)
    ]
    sample_rows = read_sample_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    rows = (
        make_edge_case_turns()
        + long_conversation
        + [(conv_id + 10, *rest) for conv_id, *rest in sample_rows]
    )
    assert_same_rows(
        queries.chat_digests(create_df(spark, rows, SCHEMA), segment_turns),
        expected_digests(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.chat_digests(create_df(spark, [], SCHEMA)).collect() == []
