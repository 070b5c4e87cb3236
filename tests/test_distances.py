"""Property-based tests for the task-local distance helpers, using vectors with many ties and extreme scales."""

import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.functions.distances import (
    distance_factors,
    kth_distance_bound,
    find_nearest_centers,
    squared_distances,
)
from cardsieve.operators.cells import Cells
from cardsieve.operators.tiles import take_rows

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@st.composite
def clouds(draw) -> tuple[np.ndarray, float]:
    """Vectors on or near a lattice, perhaps far from the origin or with a remote outlier; and the lattice's step."""
    rng = np.random.default_rng(draw(st.integers(0, 10**6)))
    shape = draw(st.integers(8, 150)), draw(st.sampled_from([1, 2, 3, 30]))
    x = rng.integers(-3, 4, shape) * (rng.random(shape) < 3 / shape[1])
    x = x + draw(st.sampled_from([0, 1e-15, 1e-7, 0.5])) * rng.normal(size=shape)
    x[draw(st.sampled_from([0, -1]))] *= draw(st.sampled_from([1, 1e4, 1e12]))
    spacing = draw(st.sampled_from([1e-30, 1e-9, 0.1, 1.0, 1e9, 1e30]))
    return (x + draw(st.sampled_from([0, 1e3, 1e9]))) * spacing, spacing


def pairwise_squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.array([squared_distances(y, row) for row in x])


@hypothesis_settings
@given(clouds(), st.sampled_from([np.float32, np.float64]))
def test_distance_factor_error_follows_bias_sign(cloud, dtype):
    x, _ = cloud
    for bias in (-1, 1):
        left, right = distance_factors(x, x[::2], dtype, bias)
        assert (
            bias * (left @ right.T - pairwise_squared_distances(x, x[::2])) >= 0
        ).all()


@hypothesis_settings
@given(clouds())
def test_nearest_centers_match_brute_force_and_break_ties_by_lowest_index(cloud):
    x, _ = cloud
    assert (
        find_nearest_centers(x, x[:7]).tolist()
        == pairwise_squared_distances(x, x[:7]).argmin(axis=1).tolist()
    )


@hypothesis_settings
@given(clouds())
def test_kth_distance_bound_covers_at_least_k_targets(cloud):
    x, _ = cloud
    assert (
        np.sqrt(pairwise_squared_distances(x, x))
        <= kth_distance_bound(x, x, 6)[:, None]
    ).sum(axis=1).min() >= 6


@hypothesis_settings
@given(clouds(), st.integers(1, 8), st.sampled_from([1, 2]))
def test_each_pair_within_radius_belongs_to_exactly_one_cell(cloud, n_pivots, n_steps):
    x, spacing = cloud
    radius = n_steps * spacing
    cells = Cells(np.unique(x[:n_pivots], axis=0))
    routes = cells.routes(x, np.full(len(x), radius / 2)).to_pylist()
    points = {
        "id": np.arange(len(x)),
        "features": x,
        "home": np.array([route[0] for route in routes]),
    }
    pairs = []
    for cell in np.unique(points["home"]):
        query_points = take_rows(
            points, np.array([cell in route[1:] for route in routes])
        )
        cell_points = take_rows(points, points["home"] == cell)
        for i, j, _ in cells.unordered_pairs(query_points, cell_points, radius):
            pairs += np.sort(
                [query_points["id"][i], cell_points["id"][j]], axis=0
            ).T.tolist()
    assert (
        sorted(pairs)
        == np.argwhere(
            np.triu(np.sqrt(pairwise_squared_distances(x, x)) <= radius, 1)
        ).tolist()
    )


def test_peak_memory_is_bounded_when_all_tile_pairs_match():
    x = np.random.default_rng(12).normal(0, 0.05, (8064, 30))
    x[:64, 0] = -0.5
    points = {"id": np.arange(len(x)), "features": x, "home": np.zeros(len(x), int)}
    tile = take_rows(points, slice(64)), take_rows(points, slice(64, None))
    tracemalloc.start()
    try:
        n_pairs = sum(
            len(i) for i, _, _ in Cells(np.zeros((1, 30))).unordered_pairs(*tile, 2.0)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_pairs == 64 * 8000 and peak_bytes < n_pairs * x[0].nbytes
