"""Dividing a vector space into cells, so that a neighbour search compares only nearby vectors.

A vector resides in the cell of its nearest pivot. It can have a neighbour in another cell only if it
is close to the plane halfway between the two pivots, and only such cells does it visit. Unlike a grid
on a few axes, this follows the density of the data and uses all dimensions.

Small cells spare comparisons, but each has many neighbours. So where cells are many, adjacent ones form
districts: a vector is shuffled once to each district that it visits, and goes to its cells inside the task.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from cardsieve.functions.distances import (
    distance_factors,
    iter_squared_distances,
    find_nearest_centers,
    compute_pairs_in_batches,
    rowwise_dot,
    iter_row_slices,
    squared_distances,
    sums_by_center,
)
from cardsieve.functions.draws import SEED, random_fraction
from cardsieve.functions.vectors import to_matrix
from cardsieve.operators.tiles import Columns, Comparison, compare_in_tiles, take_rows

# Smaller cells prune better but are visited more, and a visit is a shuffled row. They shrink below
# CELL_ROWS only to spread a small input over SMALL_INPUT_CELLS tasks.
MIN_CELL_ROWS, CELL_ROWS = 1024, 16_384
SMALL_INPUT_CELLS = 16
# Districts grow to this many cells, as long as this many districts remain.
DISTRICT_CELLS, MIN_DISTRICTS = 8, 32
BANDED_VISITORS = 12

_SAMPLE_ROWS_PER_CELL = 32
_PIVOT_REFINEMENTS = 4
_MAX_PIVOTS_PER_BATCH = 1024
_PAIRS_PER_CHUNK = 32_768
_BAND_COLUMNS = 2048

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def sample_vectors(
    points: DataFrame, n_points: int, size: int, purpose: str, seed: int = SEED
) -> np.ndarray:
    """About ``size`` uniformly drawn ``features``, never more, in an order that depends only on the ids."""
    share = min(1.0, (size + 4 * size**0.5 + 16) / n_points)
    drawn = points.selectExpr(
        f"{random_fraction('id', purpose, seed)} AS draw", "features"
    )
    return to_matrix(
        drawn.filter(f"draw < {share}D")
        .orderBy("draw")
        .limit(size)
        .toArrow()["features"]
    )


def choose_cell_count(n_points: int) -> int:
    """How many cells suit an exact search. It follows from the data alone, and never stops growing with it.

    Beyond the root of the points, finding a point's cells would cost more than searching one of them.
    """
    return max(
        min(n_points // MIN_CELL_ROWS, SMALL_INPUT_CELLS),
        min(n_points // CELL_ROWS, math.isqrt(n_points)),
    )


def select_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """About ``n_pivots`` distinct centres of a shuffled sample. Many are placed region by region."""
    if n_pivots <= _MAX_PIVOTS_PER_BATCH:
        return _refine_pivots(sample, n_pivots)
    homes = find_nearest_centers(sample, _refine_pivots(sample, math.isqrt(n_pivots)))
    regions = (sample[homes == home] for home in np.unique(homes))
    pivots = [
        _refine_pivots(own, math.ceil(n_pivots * len(own) / len(sample)))
        for own in regions
    ]
    return np.unique(np.concatenate(pivots), axis=0)


def _refine_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    pivots = sample[:n_pivots]
    for _ in range(_PIVOT_REFINEMENTS):
        counts, sums = sums_by_center(
            sample, find_nearest_centers(sample, pivots), len(pivots)
        )
        pivots = np.unique(sums[counts > 0] / counts[counts > 0, None], axis=0)
    return pivots


def _order_by_proximity(pivots: np.ndarray, size: int) -> np.ndarray:
    """The pivots in runs of ``size``: again and again the most central one left, with the nearest ones left.

    That takes quadratic time, so many pivots are first halved along their widest axis, between two runs.
    """
    if len(pivots) > _MAX_PIVOTS_PER_BATCH:
        in_line = pivots[pivots[:, pivots.var(axis=0).argmax()].argsort(kind="stable")]
        halves = np.split(in_line, [len(pivots) // (2 * size) * size])
        return np.concatenate([_order_by_proximity(half, size) for half in halves])
    left = pivots[
        squared_distances(pivots, np.median(pivots, axis=0)).argsort(kind="stable")
    ]
    districts = []
    while len(left):
        members = squared_distances(left, left[0]).argsort(kind="stable")[:size]
        districts.append(left[members])
        left = np.delete(left, members, axis=0)
    return np.concatenate(districts)


@dataclass(frozen=True)
class Cells:
    """The Voronoi cells of distinct pivots, at most about the root of the points in number.

    Each run of ``district_cells`` cells is a district.
    """

    pivots: np.ndarray
    district_cells: int = 1

    @classmethod
    def in_districts(cls, pivots: np.ndarray) -> "Cells":
        """The cells of the pivots, numbered so that those of a district lie together."""
        size = min(max(len(pivots) // MIN_DISTRICTS, 1), DISTRICT_CELLS)
        return cls(_order_by_proximity(pivots, size), size)

    @classmethod
    def fit(
        cls, points: DataFrame, n_points: int, width: int, n_cells: int | None = None
    ) -> "Cells":
        """Place pivots among a sample of ``(id, features)``. Neither the cluster nor the row order affects them."""
        n_cells = choose_cell_count(n_points) if n_cells is None else n_cells
        if n_cells < 2:
            return cls(np.zeros((1, width)))
        sample = sample_vectors(
            points, n_points, n_cells * _SAMPLE_ROWS_PER_CELL, "pivots"
        )
        return cls.in_districts(select_pivots(sample, n_cells))

    def with_home(self, points: DataFrame) -> DataFrame:
        """Add ``home``, the cell in which each point resides."""

        def home(features: pa.Array) -> pa.Array:
            return pa.array(
                find_nearest_centers(to_matrix(features), self.pivots), pa.int32()
            )

        return points.withColumn("home", arrow_udf(home, "int")("features"))

    def routes(self, vectors: np.ndarray, reach: np.ndarray) -> pa.Array:
        """Per vector: its home, then the cells that it visits. All error is on the side of visiting."""
        homes = find_nearest_centers(vectors, self.pivots)
        reach = reach + self._doubt(vectors)
        stops = []
        lengths = []
        to_home = squared_distances(vectors, self.pivots[homes])[:, None]
        from_vectors = iter_squared_distances(vectors, self.pivots)
        from_homes = iter_squared_distances(self.pivots[homes], self.pivots, bias=1)
        for (rows, to_pivot), (_, between_pivots) in zip(
            from_vectors, from_homes, strict=True
        ):
            to_plane = (to_pivot * (1 - 1e-12) - to_home[rows]) / (
                2 * np.sqrt(between_pivots + 1e-300)
            )
            visits = to_plane <= reach[rows, None]
            stops.append(np.nonzero(visits)[1])
            lengths.append(visits.sum(axis=1))
        starts = np.append(0, np.cumsum(np.concatenate(lengths)))
        cells = np.insert(np.concatenate(stops), starts[:-1], homes)
        return pa.ListArray.from_arrays(
            starts + np.arange(len(starts)), cells.astype(np.int32)
        )

    def compare_along_routes(
        self, routed: DataFrame, by: Sequence[str], compare: Comparison, schema: str
    ) -> DataFrame:
        """``compare_in_tiles`` within each cell and group ``by``, for points with a ``route``; they get ``home``.

        The rows are read twice, so their routes should be stored. The result has ``by`` and ``schema``.
        """
        size = self.district_cells

        def compare_cells(visitors: Columns, residents: Columns) -> Iterator[Columns]:
            for home in np.unique(residents["home"]):
                if (coming := visitors["stops"] >> home % size & 1).any():
                    yield from compare(
                        take_rows(visitors, coming > 0),
                        take_rows(residents, residents["home"] == home),
                    )

        rows = self._in_each_district(routed.selectExpr("*", "route[0] AS home"))
        rows = rows.selectExpr("*", "stops = 0 AS resident").drop("route")
        return compare_in_tiles(
            rows, [*by, "district"], compare_cells, schema, size
        ).drop("district")

    def _in_each_district(self, routed: DataFrame) -> DataFrame:
        """A row per ``district`` visited, with a bit in ``stops`` for each cell, and one without for the resident."""
        size = self.district_cells
        if size == 1:
            rows = routed.selectExpr(
                "*", "posexplode_outer(route) AS (stops, district)"
            )
            return rows.withColumn("stops", expr("least(stops, 1)"))

        bit = f"if(cell DIV {size} = district, shiftleft(1, cell % {size}), 0)"
        stops = f"aggregate(visited, 0, (bits, cell) -> bits | {bit})"
        districts = f"array_distinct(transform(visited, cell -> cell DIV {size}))"
        stay = f"named_struct('district', home DIV {size}, 'stops', 0)"
        trips = f"transform({districts}, district -> named_struct('district', district, 'stops', {stops}))"
        return (
            routed.selectExpr("*", "slice(route, 2, size(route)) AS visited")
            .selectExpr("*", f"inline_outer(array({stay}) || {trips})")
            .drop("visited")
        )

    def reaching(self, points: Columns, reach: np.ndarray, cell: int) -> np.ndarray:
        """The rows of those points of one home from which ``cell`` is within ``reach``."""
        if not len(reach) or points["home"][0] == cell:
            return np.arange(len(reach))
        line, middle = self._line(points["home"][0], cell)
        return np.flatnonzero(
            middle - points["features"] @ line
            <= reach + self._doubt(points["features"])
        )

    def pairs_within(
        self,
        visitors: Columns,
        residents: Columns,
        reach: np.ndarray,
        once: bool = False,
    ) -> Iterator[Pairs]:
        """Yield ``(visitor rows, resident rows, distances)`` of a tile's pairs within the visitor's reach.

        A visitor's pairs come in one piece.
        """
        left, right = distance_factors(
            visitors["features"], residents["features"], np.float32
        )
        limit = _prefilter_threshold(reach, left.dtype)

        def candidates() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for rows, columns in self._bands(visitors, residents, reach, once):
                i, j = np.divmod(
                    np.flatnonzero(left[rows] @ right[columns].T <= limit[rows, None]),
                    len(columns),
                )
                yield rows[i], columns[j]

        return _verify_candidate_pairs(
            visitors["features"], residents["features"], reach, candidates()
        )

    def pairs_between(
        self, own: Columns, others: Columns, reach: np.ndarray
    ) -> Iterator[Pairs]:
        """Like ``pairs_within``, for two sets of points that each have a single home.

        Both are sorted along one line, so that the candidates of a few points lie side by side.
        """
        if not len(own["id"]) or not len(others["id"]):
            return
        first = own["features"]
        second = others["features"]
        start = own["home"][0]
        end = others["home"][0]
        line = (
            np.eye(first.shape[1])[self._sweep_axis]
            if start == end
            else self._line(start, end)[0]
        )
        # A partner is no further from the origin than the point and its reach together, which bounds its error too.
        margin = reach * (1 + 1e-9) + 2 * self._doubt(first)
        from_places = first @ line
        places = second @ line
        low = from_places - margin
        high = from_places + margin
        rows, columns = np.flatnonzero(high >= places.min()), np.flatnonzero(
            places <= high.max()
        )
        if not len(rows):
            return
        rows, columns = rows[high[rows].argsort()], columns[places[columns].argsort()]
        firsts = places[columns].searchsorted(low[rows])
        lasts = places[columns].searchsorted(high[rows], "right")
        left, right = distance_factors(first[rows], second[columns], np.float32)
        limit = _prefilter_threshold(reach[rows], left.dtype)

        def candidates() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for step in iter_row_slices(len(rows), min(len(columns), _BAND_COLUMNS)):
                found, highest = [], limit[step].max()
                limits = highest if limit[step].min() == highest else limit[step, None]
                for begin in range(
                    firsts[step].min(), lasts[step].max(), _BAND_COLUMNS
                ):
                    band = right[begin : min(begin + _BAND_COLUMNS, lasts[step].max())]
                    i, j = np.divmod(
                        np.flatnonzero(left[step] @ band.T <= limits), len(band)
                    )
                    found.append((rows[step][i], columns[begin + j]))
                if found:
                    yield tuple(map(np.concatenate, zip(*found, strict=True)))

        yield from _verify_candidate_pairs(first, second, reach, candidates())

    def unordered_pairs(
        self, visitors: Columns, residents: Columns, radius: float
    ) -> Iterator[Pairs]:
        """Like ``pairs_within``, but over all tiles each unordered pair appears exactly once.

        A pair from two cells belongs to the cell that holds its midpoint. Its visitor is then at most
        half the radius from that cell, so points need to be routed only that far.
        """
        here = residents["home"][0]
        n_residents = len(residents["id"])
        visitor_turn = self._turns(
            visitors["features"], visitors["home"], np.full_like(visitors["home"], here)
        )

        def resident_turn(other: np.ndarray, j: np.ndarray) -> np.ndarray:
            return self._turns(residents["features"][j], residents["home"][j], other)

        reach = np.full(len(visitors["id"]), radius)
        for i, j, distance in self.pairs_within(visitors, residents, reach, once=True):
            cases, case = np.unique(
                visitors["home"][i] * np.int64(n_residents) + j, return_inverse=True
            )
            first = visitor_turn[i]
            second = compute_pairs_in_batches(
                resident_turn, *np.divmod(cases, n_residents)
            )[case]
            ours = (first < second) | (
                (first == second) & (visitors["id"][i] < residents["id"][j])
            )
            yield i[ours], j[ours], distance[ours]

    def _turns(
        self, vectors: np.ndarray, home: np.ndarray, other: np.ndarray
    ) -> np.ndarray:
        """Of two points, the one with the lower turn is the pair's visitor; ``other`` is its partner's cell.

        Across cells the turn is the point's depth behind the halfway plane, and within one a coordinate.
        """
        own, far = self.pivots[home], self.pivots[other]
        return np.where(
            home == other,
            vectors[:, self._sweep_axis],
            rowwise_dot(vectors - (own + far) / 2, own - far),
        )

    def _doubt(self, vectors: np.ndarray) -> np.ndarray:
        """A generous bound on the floating-point error of each vector's place between two pivots."""
        return 1e-13 * (
            np.sqrt(vectors.shape[1] * np.einsum("ij,ij->i", vectors, vectors))
            + self._extent
        )

    def _line(self, start: int, end: int) -> tuple[np.ndarray, float]:
        """The direction from one pivot to another, and the place of their middle along it."""
        line = self.pivots[end] - self.pivots[start]
        line /= np.linalg.norm(line)
        return line, line @ (self.pivots[end] + self.pivots[start]) / 2

    @cached_property
    def _extent(self) -> float:
        return np.abs(self.pivots).sum(axis=1).max()

    @cached_property
    def _sweep_axis(self) -> int:
        return int(self.pivots.var(axis=0).argmax())

    def _bands(
        self, visitors: Columns, residents: Columns, reach: np.ndarray, once: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield small groups of visitors, each with the residents that are near it along one line.

        For visitors from another cell the line joins the two pivots and is measured from their middle.
        """
        here = residents["home"][0]
        doubt = (
            self._doubt(visitors["features"]).max()
            + self._doubt(residents["features"]).max()
        )
        # Measuring the residents along a line pays only if enough visitors come that way.
        numerous = np.bincount(visitors["home"]) >= BANDED_VISITORS
        stragglers = np.flatnonzero(~numerous[visitors["home"]])
        for step in iter_row_slices(len(stragglers), len(residents["id"])):
            yield stragglers[step], np.arange(len(residents["id"]))
        for home in np.flatnonzero(numerous):
            rows = np.flatnonzero(visitors["home"] == home)
            if home == here:
                places = residents["features"][:, self._sweep_axis]
                own = visitors["features"][rows, self._sweep_axis]
                low = own if once else own - reach[rows]
                high = own + reach[rows]
            else:
                line, middle = self._line(home, here)
                places = residents["features"] @ line - middle
                own = visitors["features"][rows] @ line - middle
                low = -own if once else own
                high = own + reach[rows]
            order = np.argsort(high)
            for step in iter_row_slices(len(rows), len(places)):
                group = order[step]
                near = (places >= low[group].min() - doubt) & (
                    places <= high[group].max() + doubt
                )
                if near.any():
                    yield rows[group], np.flatnonzero(near)


def _prefilter_threshold(reach: np.ndarray, dtype: np.dtype) -> np.ndarray:
    return np.minimum(reach * reach * (1 + 1e-6), np.finfo(dtype).max).astype(dtype)


def _verify_candidate_pairs(
    first: np.ndarray,
    second: np.ndarray,
    reach: np.ndarray,
    candidates: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[Pairs]:
    """Measure pieces of candidate pairs exactly, several small ones at a time, and keep those within reach."""

    def confirm(pieces: list[tuple[np.ndarray, np.ndarray]]) -> Pairs:
        i, j = map(np.concatenate, zip(*pieces, strict=True))
        distance = np.sqrt(
            compute_pairs_in_batches(
                lambda i, j: squared_distances(first[i], second[j]), i, j
            )
        )
        close = distance <= reach[i]
        return i[close], j[close], distance[close]

    pending, n_pending = [], 0
    for piece in candidates:
        pending.append(piece)
        n_pending += len(piece[0])
        if n_pending >= _PAIRS_PER_CHUNK:
            yield confirm(pending)
            pending, n_pending = [], 0
    if n_pending:
        yield confirm(pending)
