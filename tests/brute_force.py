"""Single-machine reference implementations of the algorithms. They share no code with the library."""

from itertools import combinations

import numpy as np
import pandas as pd

from cardsieve.schema import FEATURES

COLUMNS = list(FEATURES)


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def read_points(data_dir: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, feature vectors and labels of points with 30 finite features, sorted by id."""
    df = read(data_dir, "feature_points").sort_values("point_id")
    df = df[
        [v is not None and len(v) == 30 and np.isfinite(v).all() for v in df.features]
    ]
    return df.point_id.to_numpy(), np.stack(df.features), df.label.to_numpy()


def distinct(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values("row_id").drop_duplicates(
        [name for name in df if name != "row_id"]
    )


def cleaned(df: pd.DataFrame) -> pd.DataFrame:
    df = distinct(df)
    q1, q3 = np.quantile(
        df.amount[(df.label == 0) & np.isfinite(df.amount)], [0.25, 0.75]
    )
    return df[
        (df.label == 1) | df.amount.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    ]


def complete(df: pd.DataFrame, columns=COLUMNS) -> pd.DataFrame:
    return df[np.isfinite(df[columns]).all(axis=1)]


def filter_trainable_rows(df: pd.DataFrame) -> pd.DataFrame:
    return complete(df[df.label.isin([0, 1])])


def scale_features(df: pd.DataFrame, train_df: pd.DataFrame) -> np.ndarray:
    q1, median, q3 = np.quantile(train_df[COLUMNS], [0.25, 0.5, 0.75], axis=0)
    return (df[COLUMNS].to_numpy() - median) / np.where(q3 > q1, q3 - q1, 1)


def predict_probabilities(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((x @ coefficients[:-1] + coefficients[-1]) / 2)) / 2


def fit_logistic_regression(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the weights and intercept where the gradient is zero. The objective is convex, so they are optimal."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.ones(x.shape[1]), 0)
    coefficients = np.zeros(design.shape[1])
    for _ in range(1000):
        p = predict_probabilities(x, coefficients)
        gradient = design.T @ (p - y) + penalty * coefficients
        if np.abs(gradient).max() < 1e-10:
            return coefficients
        coefficients -= (
            np.linalg.solve(
                design.T * p * (1 - p) @ design + np.diag(penalty), gradient
            )
            / 4
        )
    raise AssertionError("the descent did not converge")


def variance_inflation_factors(x: np.ndarray) -> list[float]:
    def compute_vif(i: int) -> float:
        predictors = np.delete(x, i, axis=1)
        residual = x[:, i] - predictors @ np.linalg.lstsq(predictors, x[:, i])[0]
        return (x[:, i] ** 2).sum() / (residual**2).sum()

    return [compute_vif(i) for i in range(x.shape[1])]


def principal_components(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the explained variances and sign-normalised vectors of the top two principal components."""
    _, singular_values, axes = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    return singular_values[:2] ** 2 / (len(x) - 1), np.array(
        [a * np.sign(a[np.abs(a).argmax()]) for a in axes[:2]]
    )


def pairwise_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.array([np.sqrt(((row - y) ** 2).sum(axis=1)) for row in x])


def nearest_neighbors(
    ids: np.ndarray, x: np.ndarray, k: int = 5
) -> list[tuple[int, int, int, float]]:
    """Return ``(id, rank, neighbour id, distance)`` for the ``k`` nearest neighbours of each point."""
    neighbors = []
    for point_id, distances in zip(ids.tolist(), pairwise_distances(x, x)):
        nearest_indices = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != point_id
        ][:k]
        neighbors += [
            (point_id, rank, int(ids[i]), distances[i])
            for rank, i in enumerate(nearest_indices, 1)
        ]
    return neighbors


def dbscan(
    x: np.ndarray, eps: float, min_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run DBSCAN sequentially in row order and return the cluster ids and neighbour counts."""
    adjacency = pairwise_distances(x, x) <= eps
    counts = adjacency.sum(axis=1)
    clusters = np.full(len(x), -1)
    for core_point in np.flatnonzero(counts >= min_samples):
        if clusters[core_point] == -1:
            clusters[core_point], frontier = clusters.max() + 1, [core_point]
            while frontier:
                new_members = np.flatnonzero(
                    adjacency[frontier.pop()] & (clusters == -1)
                )
                clusters[new_members] = clusters[core_point]
                frontier += [i for i in new_members if counts[i] >= min_samples]
    return clusters, counts


def silhouette(x: np.ndarray, clusters: np.ndarray) -> float:
    _, cluster_indices, sizes = np.unique(
        clusters, return_inverse=True, return_counts=True
    )
    total = 0.0
    for row, cluster in zip(x, cluster_indices):
        distance_sums = np.bincount(
            cluster_indices, pairwise_distances(row[None], x)[0]
        )
        if sizes[cluster] > 1:
            a = distance_sums[cluster] / (sizes[cluster] - 1)
            b = np.delete(distance_sums / sizes, cluster).min()
            total += (b - a) / max(a, b) if max(a, b) else 0
    return total / len(x)


def clustering_metrics(
    x: np.ndarray, clusters: np.ndarray, labels: np.ndarray
) -> tuple:
    """Return ``(n_scored, n_clusters, silhouette, davies_bouldin, calinski_harabasz, ari)``, excluding noise points."""
    x, labels, clusters = (
        x[clusters != -1],
        labels[clusters != -1],
        clusters[clusters != -1],
    )
    groups = [x[clusters == cluster] for cluster in np.unique(clusters)]
    n, k = len(x), len(groups)
    if k < 2:
        return n, k, None, None, None, None
    means = np.array([group.mean(axis=0) for group in groups])
    centroid_distances = [
        np.linalg.norm(group - mean, axis=1) for group, mean in zip(groups, means)
    ]
    scatter = np.array([d.mean() for d in centroid_distances])
    separation = pairwise_distances(means, means)
    davies_bouldin = (
        ((scatter[:, None] + scatter) / np.where(separation > 0, separation, np.inf))
        .max(axis=1)
        .mean()
    )
    within_ss = sum((d**2).sum() for d in centroid_distances)
    between_ss = sum(
        len(group) * ((mean - x.mean(axis=0)) ** 2).sum()
        for group, mean in zip(groups, means)
    )
    calinski_harabasz = (
        between_ss / (k - 1) / (within_ss / (n - k)) if within_ss else 1.0
    )

    labelled = [
        (label, cluster)
        for label, cluster in zip(labels, clusters)
        if not np.isnan(label)
    ]
    pair_matches = np.array(
        [(p[0] == q[0], p[1] == q[1]) for p, q in combinations(labelled, 2)]
    )
    expected = pair_matches.sum(axis=0).prod() / len(pair_matches)
    maximum = pair_matches.sum() / 2
    ari = (
        (pair_matches.all(axis=1).sum() - expected) / (maximum - expected)
        if maximum != expected
        else 1.0
    )
    return n, k, silhouette(x, clusters), davies_bouldin, calinski_harabasz, ari


def lloyd_kmeans(
    x: np.ndarray, centers: np.ndarray, max_iterations: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's k-means and return the final centroids and the last iteration's cluster assignments."""
    previous_labels = None
    for _ in range(max_iterations):
        labels = pairwise_distances(x, centers).argmin(axis=1)
        centers = np.array(
            [
                x[labels == i].mean(axis=0) if (labels == i).any() else c
                for i, c in enumerate(centers)
            ]
        )
        if np.array_equal(labels, previous_labels):
            break
        previous_labels = labels
    return centers, labels


def fit_batch_som(x: np.ndarray, units: np.ndarray, grid: np.ndarray) -> np.ndarray:
    for epoch in range(10):
        best_matching_units = pairwise_distances(x, units).argmin(axis=1)
        weights = np.exp(
            -(pairwise_distances(grid, grid[best_matching_units]) ** 2)
            / (2 / (1 + epoch / 5) ** 2)
        )
        units = weights @ x / weights.sum(axis=1, keepdims=True)
    return units


def tsne_affinities(x: np.ndarray, perplexity: float = 30.0) -> np.ndarray:
    """Return the symmetrised Gaussian affinities for all pairs of points."""
    conditional = np.zeros((len(x), len(x)))
    for i, row in enumerate(pairwise_distances(x, x) ** 2):
        shifted_distances = np.delete(row, i) - np.delete(row, i).min()
        low = -30.0
        high = 30.0
        for _ in range(40):
            weights = np.exp(-shifted_distances * np.exp((low + high) / 2))
            weights /= weights.sum()
            entropy_too_high = -weights @ np.log(np.maximum(weights, 1e-300)) > np.log(
                perplexity
            )
            low, high = (
                ((low + high) / 2, high)
                if entropy_too_high
                else (low, (low + high) / 2)
            )
        conditional[i] = np.insert(weights, i, 0)
    return (conditional + conditional.T) / (2 * len(x))


def _student_t_kernel(embedding: np.ndarray) -> np.ndarray:
    kernel = 1 / (1 + sum((axis[:, None] - axis) ** 2 for axis in embedding.T))
    np.fill_diagonal(kernel, 0)
    return kernel


def tsne_cost(affinities: np.ndarray, embedding: np.ndarray) -> float:
    kernel = _student_t_kernel(embedding)
    nonzero = affinities > 0
    return affinities[nonzero] @ np.log(
        affinities[nonzero] * kernel.sum() / kernel[nonzero]
    )


def exact_tsne(affinities: np.ndarray, init: np.ndarray) -> np.ndarray:
    embedding = init / init[:, 0].std() * 1e-4
    velocity = 0 * init
    gains = 1 + 0 * init
    for step in range(1000):
        kernel = _student_t_kernel(embedding)
        forces = (
            (12 if step < 250 else 1) * affinities - kernel / kernel.sum()
        ) * kernel
        gradient = 4 * (forces.sum(axis=1)[:, None] * embedding - forces @ embedding)
        gains = np.where(
            gradient * velocity < 0, gains + 0.2, np.maximum(gains * 0.8, 0.01)
        )
        velocity = (0.5 if step < 250 else 0.8) * velocity - max(
            len(init) / 48, 50
        ) * gains * gradient
        embedding = embedding + velocity
    return embedding


def neighbor_preservation(x: np.ndarray, embedding: np.ndarray) -> float:
    """Return the mean number of a point's ten nearest neighbours that remain among its ten nearest in the embedding."""
    x_knn, emb_knn = (
        pairwise_distances(data, data).argsort(axis=1, kind="stable")[:, 1:11]
        for data in (x, embedding)
    )
    return (x_knn[:, :, None] == emb_knn[:, None]).sum() / len(x)
