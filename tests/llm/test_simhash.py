"""Test SimHash fingerprints and their connected components against an all-pairs reference."""

import random
import re

import pytest

from cardsieve.llm import simhash
from cardsieve.llm.queries import near_duplicates
from cardsieve.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from cardsieve.operators.components import connected_components
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, table, with_edge_case_ids

ROWS = with_edge_case_ids(
    [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d",
        *(f"{generate_text('en', 400, n % 3)} edit {n}" for n in range(30)),
    ]
)


def signed(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def compute_expected_rows(rows: list[tuple]) -> list[tuple]:
    """Return the expected ``(id, unsigned fingerprint, component_id)`` for each row."""
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in rows]
    result = []
    for group in brute_force.fingerprint_components(
        [value for _, value in fingerprints], 2
    ):
        members = [member for member in fingerprints if member[1] in group]
        result += [
            (*member, min((i for i, _ in members if i is not None), default=None))
            for member in members
        ]
    return result


def test_keeps_exactly_one_row_per_component(spark):
    docs = table(spark, ROWS * 2)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id").collect(),
        {(component,) for _, _, component in compute_expected_rows(ROWS)},
    )


def test_prunes_duplicates_before_shuffle_and_skips_window_for_distinct_rows(spark):
    distinct_rows = [(n, generate_text("en", 80, n)) for n in range(6)]
    deduped_df = drop_near_duplicates(
        table(spark, distinct_rows + [(None, "one row over and over")] * 300)
    )
    assert_same_rows(
        deduped_df.select("doc_id").collect(), [(None,), *((n,) for n in range(6))]
    )
    assert re.search(r"row_number\(\), 1, Partial", get_physical_plan(deduped_df))
    assert "Window" not in get_physical_plan(
        drop_near_duplicates(table(spark, distinct_rows))
    )


@pytest.mark.parametrize(
    ("max_distance", "segments"), [(0, 16), (1, 2), (2, 16), (2, 32), (3, 8)]
)
def test_grid_join_preserves_components_when_tiling_skewed_cells(
    spark, monkeypatch, set_conf, max_distance, segments
):
    monkeypatch.setattr(simhash, "CROWDED_HOME", 2)
    monkeypatch.setattr(simhash, "BLOCK_POINTS", 8)
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng, values = random.Random(4), set()
    for center in (0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)):
        current = center
        for _ in range(120):
            current ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            values |= {
                current,
                center
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3))),
            }

    fingerprints = table(
        spark, [(signed(value),) for value in values], "fingerprint bigint"
    )
    edges = link_fingerprints(
        fingerprints, SimHashSettings(3, max_distance, segments)
    ).selectExpr("0 AS graph", "*")
    groups = [
        set(map(signed, group))
        for group in brute_force.fingerprint_components(values, max_distance)
    ]
    expected = [
        (0, value, min(group)) for group in groups if len(group) > 1 for value in group
    ]
    assert_same_rows(connected_components(edges, 0).collect(), expected)


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    hamming_ball = [
        (signed(1 << first | 1 << second),)
        for first in range(64)
        for second in range(first + 1)
    ]
    assert link_fingerprints(
        table(spark, hamming_ball, "fingerprint bigint")
    ).count() < 10 * len(hamming_ball)


def test_large_input_uses_finer_grid_and_yields_same_edges(spark, monkeypatch):
    segment_counts = []
    original_init = simhash._BitCountGrid.__init__
    monkeypatch.setattr(
        simhash._BitCountGrid,
        "__init__",
        lambda *args: segment_counts.append(args[1]) or original_init(*args),
    )
    fingerprints = table(
        spark, [(0,), (3,), (-1,), (-2,), (0xFFFF,)], "fingerprint bigint"
    )
    coarse_edges = link_fingerprints(fingerprints).collect()
    monkeypatch.setattr(simhash, "COARSE_GRID_POINTS", 4)
    assert (
        sorted(link_fingerprints(fingerprints).collect())
        == sorted(coarse_edges)
        == [(-2, -1), (0, 3)]
    )
    assert segment_counts == [16, 32]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_near_duplicates_match_brute_force_on_sample_data(spark, data_dir, documents):
    expected = compute_expected_rows(
        [(doc_id, row["text"]) for doc_id, row in documents.items()]
    )
    assert_same_rows(
        near_duplicates(spark, data_dir).collect(),
        [(i, f"{value:016x}", c) for i, value, c in expected],
    )
