"""Tests for exact deduplication: duplicate detection, recursive partitioning and the hash table."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cardsieve.llm import exact_dedup
from cardsieve.llm.exact_dedup import find_exact_duplicates, find_first_occurrences
from cardsieve.session import store
from tests.comparing import assert_same_rows
from tests.llm.brute_force import lower, sha256
from tests.llm.made_up import EDGE_CASE_TEXTS, table, with_edge_case_ids


def compute_expected_rows(rows: list[tuple], normalise=lower) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        groups[normalise(text or "")].append(doc_id)
    return [
        (i, ids[0], len(ids), n == 0, sha256(text))
        for text, ids in groups.items()
        for n, i in enumerate(ids)
    ]


@pytest.mark.parametrize("fold_case", [True, False])
def test_matches_reference_on_edge_case_rows(spark, fold_case):
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            "Été",
            "été",
            "ÉTé",
            "x" * 3_000_000,
            "X" * 3_000_000,
            "one ",
            "two WORDS",
        ]
    )
    actual = find_exact_duplicates(table(spark, rows), fold_case=fold_case).collect()
    assert_same_rows(actual, compute_expected_rows(rows, lower if fold_case else str))


@pytest.fixture
def spills(monkeypatch) -> list:
    """Capture the DataFrames spilled at each recursion level, in write order."""
    spilled_dfs = []

    def record_spill(df, purpose):
        spilled_dfs.append(store(df, purpose))
        return spilled_dfs[-1]

    monkeypatch.setattr(exact_dedup, "store", record_spill)
    return spilled_dfs


def test_splits_skewed_duplicate_group_with_null_ids(spark, spills):
    rows = [(None, "The same again")] * 1200
    actual = find_exact_duplicates(
        table(spark, rows).repartition(12), bucket_bytes=2000
    ).collect()
    assert_same_rows(actual, compute_expected_rows(rows))
    assert spills[0].toPandas().group_size.max() <= 300


def test_hash_table_compares_contents_on_hash_collision():
    contents = pa.array([b"a", b"b", b"a", b"", b"ab", b"b", b""])
    assert find_first_occurrences(contents, np.full(7, -1)).tolist() == [
        0,
        1,
        0,
        3,
        4,
        1,
        3,
    ]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []
