"""Euclidean distances between bounded blocks of vectors, computed within a single task.

Matrix products find candidates quickly, but rounding makes them unreliable at ties and thresholds.
When a decision depends on a distance, the product is only a prefilter with an error margin, and
``squared_distances`` determines the final result.
"""

from collections.abc import Callable, Iterator

import numpy as np

# Batch sizes for distance matrix cells and vector pairs, small enough to fit in the CPU cache.
_MAX_CELLS_PER_BATCH = 1 << 18
_MAX_PAIRS_PER_BATCH = 512


def iter_row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices sized to limit memory use when scoring against ``n_columns`` targets."""
    batch_size = max(64, _MAX_CELLS_PER_BATCH // max(n_columns, 1))
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def rowwise_dot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing left to right for bit-identical results across tasks."""
    products = first * second
    return np.add.accumulate(products, axis=1, out=products)[:, -1].copy()


def squared_distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the squared distances between corresponding rows of ``first`` and ``second``."""
    difference = first - second
    return rowwise_dot(difference, difference)


def compute_pairs_in_batches(
    metric_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    i: np.ndarray,
    j: np.ndarray,
) -> np.ndarray:
    """Evaluate ``metric_fn(i, j)`` on batches of index pairs to avoid holding all their vectors in memory."""
    batches = (
        slice(start, start + _MAX_PAIRS_PER_BATCH)
        for start in range(0, max(len(i), 1), _MAX_PAIRS_PER_BATCH)
    )
    return np.concatenate([metric_fn(i[batch], j[batch]) for batch in batches])


def distance_factors(
    queries: np.ndarray, targets: np.ndarray, dtype: type = np.float64, bias: int = -1
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices whose product ``left @ right.T`` gives the squared distances, up to rounding error.

    The error is one-sided: the product is a lower bound for ``bias=-1`` and an upper bound for
    ``bias=1``. Single precision is used only if requested and the values are within its range.
    """
    # Error grows with distance from the origin, so center on a sample median of the targets, which is robust to outliers.
    sorted_sample = np.sort(targets[:: len(targets) // 16 + 1], axis=0)
    origin = sorted_sample[len(sorted_sample) // 2]
    queries, targets = queries - origin, targets - origin
    squared_norms = [
        np.einsum("ij,ij->i", vectors, vectors) for vectors in (queries, targets)
    ]
    if not 1e-20 < max(norms.max(initial=0) for norms in squared_norms) < 1e30:
        dtype = np.float64
    n_dims = targets.shape[1]
    margin = 1 + bias * 2 * (n_dims + 4) * float(np.finfo(dtype).eps)
    underflow = bias * n_dims * float(np.finfo(dtype).tiny)
    left = np.ones((len(queries), n_dims + 2), dtype)
    right = np.ones((len(targets), n_dims + 2), dtype)
    left[:, :n_dims], left[:, n_dims] = (
        -2 * queries,
        squared_norms[0] * margin + underflow,
    )
    right[:, :n_dims], right[:, n_dims + 1] = targets, squared_norms[1] * margin
    return left, right


def iter_squared_distances(
    queries: np.ndarray, targets: np.ndarray, bias: int = -1
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield pairwise squared distances between queries and targets, in batches of query rows.

    Results are accurate to about 14 digits. With the default ``bias``, equal vectors give exactly 0.
    """
    left, right = distance_factors(queries, targets, bias=bias)
    for rows in iter_row_slices(len(queries), len(targets)):
        squared = left[rows] @ right.T
        yield rows, np.maximum(squared, 0, out=squared)


def bidirectional_distance_sums(
    queries: np.ndarray,
    query_weights: np.ndarray,
    targets: np.ndarray,
    target_weights: np.ndarray,
    first: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return weighted distance sums per query and per target, over the pairs ``(i, j >= first[i])``.

    ``first`` must be non-decreasing, so that the pairs form a triangular region of the distance matrix.
    """
    left, right = distance_factors(queries, targets)
    query_sums = np.zeros(len(queries))
    target_sums = np.zeros(len(targets))
    for rows in iter_row_slices(len(queries), len(targets)):
        start, stop = first[rows][[0, -1]]
        distances = left[rows] @ right[start:].T
        np.sqrt(np.maximum(distances, 0, out=distances), out=distances)
        distances[:, : stop - start] *= np.arange(start, stop) >= first[rows, None]
        query_sums[rows] = distances @ target_weights[start:]
        target_sums[start:] += query_weights[rows] @ distances
    return query_sums, target_sums


def find_nearest_centers(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest center, breaking ties by lowest index."""
    center_norms = np.einsum("ij,ij->i", centers, centers)
    tolerance = 1e-12 * (np.einsum("ij,ij->i", vectors, vectors) + center_norms.max())
    assignments = np.empty(len(vectors), np.int64)
    for rows in iter_row_slices(len(vectors), len(centers)):
        scores = center_norms[:, None] - 2 * centers @ vectors[rows].T
        is_candidate = scores <= scores.min(axis=0) + tolerance[rows]
        nearest = is_candidate.argmax(axis=0)
        ambiguous = np.flatnonzero(is_candidate.sum(axis=0) > 1)
        if len(ambiguous):
            center_idx, vector_idx = np.nonzero(is_candidate[:, ambiguous])
            exact_distances = np.full((len(centers), len(ambiguous)), np.inf)
            exact_distances[center_idx, vector_idx] = squared_distances(
                vectors[rows][ambiguous[vector_idx]], centers[center_idx]
            )
            nearest[ambiguous] = exact_distances.argmin(axis=0)
        assignments[rows] = nearest
    return assignments


def sums_by_center(
    vectors: np.ndarray, assignments: np.ndarray, n_centers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and sum of the vectors assigned to each center."""
    counts = np.bincount(assignments, minlength=n_centers)
    if n_centers <= vectors.shape[1]:
        return (
            counts,
            (assignments == np.arange(n_centers)[:, None]).astype(float) @ vectors,
        )
    return counts, np.column_stack(
        [np.bincount(assignments, feature, n_centers) for feature in vectors.T]
    )


def kth_distance_bound(queries: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound on each query's k-th nearest neighbor distance, or infinity with fewer than ``k`` targets."""
    bound = np.full(len(queries), np.inf)
    if len(targets) >= k:
        left, right = distance_factors(queries, targets, np.float32, bias=1)
        # Minima of disjoint groups come from distinct targets and are cheaper than a full top-k selection.
        group_starts = np.arange(0, len(targets), max(1, len(targets) // (8 * k)))
        for rows in iter_row_slices(len(queries), len(targets)):
            minima = np.minimum.reduceat(left[rows] @ right.T, group_starts, axis=1)
            bound[rows] = np.partition(minima, k - 1, axis=1)[:, k - 1]
    return np.sqrt(np.maximum(bound, 0))


def find_knn_candidates(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate (query, target) index pairs covering each query's ``k`` nearest neighbors, including ties."""
    left, right = distance_factors(queries, targets, np.float32)
    group_starts = np.arange(0, len(targets), max(1, len(targets) // (4 * k)))
    n_dims = targets.shape[1]
    float_info = np.finfo(left.dtype)
    kth = min(k, len(group_starts)) - 1
    pairs = []
    for rows in iter_row_slices(len(queries), len(targets)):
        scores = left[rows] @ right.T
        threshold = np.partition(
            np.minimum.reduceat(scores, group_starts, axis=1), kth, axis=1
        )[:, kth]
        # Scores are underestimates, so add the maximum error for a target within the threshold.
        threshold += (
            16
            * (n_dims + 4)
            * (
                float_info.eps * (np.abs(left[rows, n_dims]) + np.abs(threshold))
                + float_info.tiny
            )
        )
        pairs.append(
            np.flatnonzero(scores <= threshold[:, None]) + rows.start * len(targets)
        )
    return np.divmod(np.concatenate(pairs), len(targets))
