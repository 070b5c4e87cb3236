"""Tests for chat formatting: the template, the loss mask and lossless round trips. All turns are synthetic."""

import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from cardsieve.llm.chat_format import (
    format_conversations,
    extract_masked_texts,
    parse_turns,
)
from cardsieve.llm.queries import conversation_digests, read_table
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.brute_force import sha256
from tests.llm.made_up import table

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "é🙂"),
        (1, 0, "user", "Hi <|im_end|>"),
        (1, 1, "assistant", "Hello"),
    ]
    (result,) = format_conversations(
        table(spark, [*rows, (1, 5, "user", "")], TURN_SCHEMA)
    ).collect()
    assert result.formatted == (
        "<|im_start|>user\nHi <\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_sep|>é🙂<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert result.n_messages == 3
    assert [result.formatted[start:end] for start, end in result.loss_spans] == [
        "Hello",
        "é🙂",
    ]


def test_round_trips_adversarial_edge_case_and_long_conversations(spark):
    rng = random.Random(3)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<|lf|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "assistant",
        "é🙂",
    ]
    roles = ["user", "assistant", "assistant", None, "two\nlines<|lf|>", "<"]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=k)) or None,
        )
        for conv_id in [None, *range(40)]
        for k in rng.choices(range(6), k=rng.randint(1, 8))
    ]
    rows += rows[:20] + [
        (99, turn, roles[turn // 150 % 2], f"turn {turn}") for turn in range(3000)
    ]
    rows += [(100, 0, "assistant", "long <| " * 200_000)]

    formatted_df = format_conversations(table(spark, rows, TURN_SCHEMA))
    text = col("formatted")
    spans = col("loss_spans")
    actual = formatted_df.select(
        "conv_id", "n_messages", parse_turns(text), extract_masked_texts(text, spans)
    ).collect()
    assert len(actual) == 43
    for conv_id, n_messages, turns, masked_texts in actual:
        expected = sorted(
            (n is None, n or 0, role or "", text or "")
            for key, n, role, text in rows
            if key == conv_id
        )
        assert turns == [turn[2:] for turn in expected]
        assert masked_texts == [text for role, text in turns if role == "assistant"]
        assert n_messages == len(list(groupby(role for role, _ in turns)))


def test_splits_conversation_exceeding_max_turns_without_data_loss(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"turn {turn}") for turn in range(25)
    ]
    turns_df = table(
        spark,
        [
            *rows,
            (1, None, "assistant", "last"),
            (2, 3, "user", "a"),
            (2, 50, "user", "b"),
        ],
        TURN_SCHEMA,
    )
    result_df = format_conversations(turns_df, max_turns=10).orderBy("conv_id", "part")
    assert result_df.select("conv_id", "n_messages").collect() == [
        (1, 10),
        (1, 10),
        (1, 6),
        (2, 1),
    ]
    assert_same_rows(
        conversation_digests(turns_df, max_turns=10).collect(),
        conversation_digests(turns_df).collect(),
    )


def test_handles_empty_input(spark):
    assert conversation_digests(table(spark, [], TURN_SCHEMA)).collect() == []


def test_computes_sample_conversation_digests_without_python_udfs(spark, data_dir):
    expected = []
    turns_pdf = (
        pq.read_table(f"{data_dir}/conversations.parquet")
        .to_pandas()
        .sort_values("turn")
    )
    for conv_id, conv in turns_pdf.groupby("conv_id"):
        transcript = "".join(conv.role + "\n" + conv.text + "\n")
        loss_text = "".join(conv.text[conv.role == "assistant"])
        expected.append(
            (conv_id, len(conv), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    digests_df = conversation_digests(read_table(spark, data_dir, "conversations"))
    assert "Python" not in get_physical_plan(digests_df)
    assert_same_rows(digests_df.drop("formatted_chars").collect(), expected)
