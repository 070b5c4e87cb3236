"""Test distance joins, oversampling, DBSCAN and connected components on geometric edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from cardsieve.operators import cells, components
from tests import brute_force
from tests.comparing import assert_same_rows

_RNG = np.random.default_rng(6)
_LATTICE = _RNG.permutation(np.array(list(np.ndindex(7, 7, 5)), float))
POINT_SETS = {
    "lattice full of ties": _LATTICE,
    "lattice far from the origin": _LATTICE + 2.0**40,
    "blob with a remote outlier": np.vstack(
        [_RNG.normal(0, 2, (200, 3)), [[1e18, 0, 0]]]
    ),
    "only copies": np.ones((60, 3)),
}


def make_points_df(spark, x: np.ndarray):
    features = pa.array(x.tolist(), pa.list_(pa.float64()))
    points = spark.createDataFrame(
        pa.table({"id": np.arange(len(x)), "features": features})
    )
    return points.selectExpr("*", "0 AS label")


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(cells, "CELL_ROWS", 16)
    monkeypatch.setattr(cells, "BANDED_VISITORS", 2)
    monkeypatch.setattr(cells, "MIN_DISTRICTS", 4)


def test_cell_count_increases_with_row_count():
    counts = [cells.choose_cell_count(10**power) for power in range(4, 13)]
    assert counts == sorted(set(counts))


def test_cell_grouping_roughly_halves_shuffle_of_scaled_transactions(data_dir):
    rows = brute_force.complete(
        brute_force.distinct(brute_force.read(data_dir, "card_txns"))
    )
    x = np.random.default_rng(15).permutation(brute_force.scale_features(rows, rows))
    index = cells.Cells.in_districts(cells.select_pivots(x[500:], 360))
    routes = index.routes(x[:500], np.ones(500)).to_pylist()
    mean_fanout = np.mean(
        [len({cell // index.district_cells for cell in route}) for route in routes]
    )
    assert (
        mean_fanout < 0.6 * np.mean([len(route) - 1 for route in routes])
        and mean_fanout < 15
    )


def test_pivots_form_compact_groups_in_near_linear_time(monkeypatch):
    batch_sizes = []
    distance_fn = cells.squared_distances
    monkeypatch.setattr(
        cells,
        "squared_distances",
        lambda x, y: batch_sizes.append(len(x)) or distance_fn(x, y),
    )
    pivots = np.random.default_rng(16).uniform(0, 1, (20_003, 3))
    index = cells.Cells.in_districts(pivots)
    np.testing.assert_array_equal(
        np.unique(index.pivots, axis=0), np.unique(pivots, axis=0)
    )
    assert (
        index.pivots[:20_000].reshape(-1, index.district_cells, 3).std(axis=1).mean()
        < 0.03
    )
    assert sum(batch_sizes) < 70 * len(pivots)


@pytest.mark.parametrize("edges_per_task", [10_000, 100])
def test_connected_components_handles_long_chains_hubs_and_isolated_nodes(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    chain = [(0, i + 1, i) for i in range(400)]
    hub = [(0, 999, i) for i in range(500, 700)]
    edges = [*chain, *hub, (0, 450, 450), (1, 3, 2), (1, 999, 3), (1, 0, 0)]
    actual = components.connected_components(
        spark.createDataFrame(edges, "graph int, a long, b long"), len(edges)
    )
    expected = [(0, i, 0) for i in range(401)] + [
        (0, i, 500) for i in (*range(500, 700), 999)
    ]
    assert_same_rows(
        actual.collect(),
        [*expected, (0, 450, 450), (1, 0, 0), (1, 2, 2), (1, 3, 2), (1, 999, 2)],
    )
