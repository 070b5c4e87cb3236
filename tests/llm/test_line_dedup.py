"""Tests for line-level deduplication."""

import re

import pytest

from cardsieve.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, table, with_edge_case_ids

_LINE_VARIANTS = [
    "Home | About",
    "\x0b HOME | about\t\r",
    "home | about\u00a0",
    "Été",
    "ÉTÉ",
    "ok",
]
ROWS = with_edge_case_ids(
    [
        *EDGE_CASE_TEXTS,
        "only here\n" * 20,
        "\n".join(
            "Home | About" if n % 63 == 0 else f"line {n}" for n in range(20_000)
        ),
        "Home | About",
        *(
            f"{_LINE_VARIANTS[n % 6]}\n\n{generate_text('en', 30, n)}\n{_LINE_VARIANTS[n % 4]}\n"
            for n in range(30)
        ),
    ]
)


def run_line_dedup(docs, **options):
    result_df = apply_keep_bitmaps(docs, build_keep_bitmaps(docs, **options))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    return result_df.select("doc_id", "text", "n_lines", "n_dropped", "line").collect()


def test_counts_documents_by_distinct_id_and_text(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (2, "a\nb\nc"), (2, "d\nb")]
    expected = [(1, "a", 2, 1), (1, "a", 2, 1), (2, "a\nc", 3, 1), (2, "d", 2, 1)]
    assert_same_rows(
        run_line_dedup(table(spark, rows), min_documents=3),
        [(*row, "mine") for row in expected],
    )


def test_bitmap_stores_only_64_bit_words_with_dropped_lines(spark):
    lines = ["shared" if n in (1, 191) else f"line {n}" for n in range(1000)]
    docs = table(spark, [(1, "\n".join(lines)), (2, "shared"), (3, "alone")])
    bitmaps = {
        row.document.id: row.keep_bitmap
        for row in build_keep_bitmaps(docs, min_documents=2).collect()
    }
    assert bitmaps == {1: {0: ~0b10, 2: 2**63 - 1}, 2: {0: ~0b1}}


def test_handles_empty_input(spark):
    assert run_line_dedup(table(spark, [])) == []
