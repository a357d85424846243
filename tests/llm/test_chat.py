"""Tests for chat templates and conversation expansion. All conversations are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_dataframe, with_clashes
from tests.sessions import configured
from tillhouse.llm.chat import ChatTemplate, expand_conversations

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_loss_span_covers_only_last_assistant_reply(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], ("A", "B😀", "C", "D", "E")[turn])
        for turn in (3, 0, 2, 1, 4)
    ]
    first, second = sorted(
        expand_conversations(create_dataframe(spark, rows, TURNS_SCHEMA)).collect()
    )
    assert first.text == "<turn>user<text>A</turn><turn>assistant<text>B😀</turn>"
    assert (
        second.text
        == first.text + "<turn>user<text>C</turn><turn>assistant<text>D</turn>"
    )
    assert [
        example.text[example.loss_start : example.loss_end]
        for example in (first, second)
    ] == ["B😀", "D"]
    assert (first.n_turns, second.n_turns, second.is_complete) == (2, 4, False)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "\n", "<|end|>")]
)
def test_examples_round_trip_to_conversation_prefixes(spark, template):
    rng = random.Random(5)
    fragments = [
        template.opening,
        template.separator,
        template.closing,
        "\\",
        "\\0",
        "\\3",
        "1",
        "<",
        "turn>",
        "\n",
        "é",
    ]
    rows = [
        (
            rng.choice([None, 7, 7, 7, *range(20)]),
            rng.choice([None, *range(9)]),
            rng.choice([None, "user", "assistant", "assistant", template.closing]),
            rng.choice(
                [None, *("".join(rng.choices(fragments, k=size)) for size in range(6))]
            ),
        )
        for _ in range(400)
    ]
    rows += [
        *rows[:20],
        (50, 0, "user", "unanswered"),
        (51, 0, "assistant", "long " * 100_000),
    ]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = {}
    for conv_id, turns in conversations.items():
        messages = [turn[2:] for turn in sorted(turns)]
        for n_turns, (role, text) in enumerate(messages, start=1):
            if role == "assistant" or n_turns == len(messages):
                expected[conv_id, n_turns] = (
                    messages[:n_turns],
                    text if role == "assistant" else "",
                    n_turns == len(messages),
                )

    examples_df = expand_conversations(
        with_clashes(create_dataframe(spark, rows, TURNS_SCHEMA)),
        template,
        keep_tails=True,
        long_turns=20,
    )
    parsed_df = examples_df.select(
        "conv_id",
        "n_turns",
        template.parse("text"),
        template.trainable_text(),
        "is_complete",
    )
    actual = parsed_df.collect()
    assert len(actual) == len(expected)
    assert {row[:2]: row[2:] for row in actual} == expected


def test_long_conversation_is_expanded_across_partitions(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(600)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        examples_df = expand_conversations(create_dataframe(spark, rows, TURNS_SCHEMA))
        partition_ids = [
            row[0] for row in examples_df.select(F.spark_partition_id()).collect()
        ]
    assert (
        len(partition_ids) == 300
        and max(map(partition_ids.count, set(partition_ids))) < 100
    )


@pytest.mark.parametrize("turns", [0, 1, 80])
def test_produces_no_examples_without_assistant_reply(spark, turns):
    assert (
        expand_conversations(
            create_dataframe(
                spark, [(1, turn, "user", "hi") for turn in range(turns)], TURNS_SCHEMA
            )
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>"), ("###", ":"), ("<a>", "\\"), ("<a>", "1")]
)
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
