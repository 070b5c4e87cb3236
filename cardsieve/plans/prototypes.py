"""Prototype-based clustering jobs: k-means and self-organizing maps (SOMs)."""

import hashlib
import time
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cardsieve.errors import DataError
from cardsieve.operators.codebooks import Codebook, winner
from cardsieve.operators.kmeans import (
    MAX_ITERATIONS,
    Centroids,
    KMeans,
    iterate,
    last_iteration,
)
from cardsieve.operators.lookups import collect_bounded, create_small_df
from cardsieve.operators.matrices import RowMatrix
from cardsieve.operators.som import random_map, train_maps
from cardsieve.sources.folders import join_path
from cardsieve.sources.outputs import JobOutput, append_once, get_max_partition_value

CHECKPOINT_INTERVAL_SECONDS = 20.0


def cluster_with_kmeans(
    points: DataFrame, width: int, location: str, k: int = 2
) -> DataFrame:
    """Write and return ``assignments`` from the best of ten initializations; report the inertias and centroids."""
    points = points.select("id", "features")
    model = KMeans.fit(points, points.count(), width, k)
    with JobOutput(points.sparkSession, location) as output:
        output.report(**model.summary())
        output.write(
            "assignments",
            model.assign(points).selectExpr(
                "id AS point_id", "cluster_no", "sq_distance"
            ),
        )
    return output.read("assignments")


def cluster_with_map(
    points: DataFrame, width: int, location: str, shape: tuple[int, int] = (1, 2)
) -> DataFrame:
    """Train a SOM initialized from random points, then write and return ``assignments``.

    The job report includes the unit weights and cluster sizes.
    """
    initial_som, initial_ids = random_map(points, shape)
    trained_som, cluster_sizes = train_maps(points, width, {"map": initial_som})["map"]
    initial_position_sql = f"array_position(array({', '.join(f'{point_id}L' for point_id in initial_ids)}), id)"
    assignments_df = points.select(
        "id", winner(trained_som.weights).alias("won")
    ).selectExpr(
        "id AS point_id",
        "won.place AS cluster_no",
        "sqrt(won.squared) AS distance",
        f"int(nullif({initial_position_sql}, 0)) - 1 AS start_unit",
    )
    with JobOutput(points.sparkSession, location) as output:
        output.report(units=trained_som.weights.tolist(), cluster_sizes=cluster_sizes)
        output.write("assignments", assignments_df)
    return output.read("assignments")


def train_stored_maps(
    points: DataFrame, width: int, codebooks: Mapping[str, Codebook]
) -> DataFrame:
    """Train each SOM from its stored weights and return ``(codebook_name, unit_no, n_points, weights)``."""
    return create_small_df(
        points.sparkSession,
        [
            (name, *unit)
            for name, (trained_som, cluster_sizes) in train_maps(
                points, width, codebooks
            ).items()
            for unit in zip(
                trained_som.unit_nos,
                cluster_sizes,
                trained_som.weights.tolist(),
                strict=True,
            )
        ],
        "codebook_name string, unit_no bigint, n_points bigint, weights array<double>",
    )


def continue_kmeans(
    points: DataFrame,
    width: int,
    codebooks: Mapping[str, Codebook],
    location: str,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Run k-means from each stored codebook until convergence or ``max_iterations``; write and return ``centroids``.

    Centroids are periodically checkpointed under ``progress``. A rerun with the same location, codebooks
    and points resumes from the latest checkpoint and produces the same result.
    """
    spark = points.sparkSession
    checkpoint_dir = join_path(location, "progress")
    centroids = {name: codebook.weights for name, codebook in codebooks.items()}
    with RowMatrix.of(points, "features", width).cached() as matrix:
        fingerprint = _fingerprint_inputs(matrix, centroids)
        iteration = get_max_partition_value(spark, checkpoint_dir, "iteration") or 0
        if iteration:
            centroids = _load_checkpoint(spark, checkpoint_dir, iteration, fingerprint)
        last_checkpoint_time = time.monotonic()
        for centroids in iterate(matrix, centroids, max_iterations - 1 - iteration):
            iteration += 1
            if time.monotonic() - last_checkpoint_time >= CHECKPOINT_INTERVAL_SECONDS:
                _save_checkpoint(
                    spark, checkpoint_dir, iteration, fingerprint, centroids
                )
                last_checkpoint_time = time.monotonic()
        _save_checkpoint(spark, checkpoint_dir, iteration, fingerprint, centroids)
        cluster_stats = last_iteration(matrix, centroids)

    rows = [
        (name, *unit)
        for name, stats in cluster_stats.items()
        for unit in zip(
            codebooks[name].unit_nos,
            stats.sizes,
            stats.inertias,
            stats.means.tolist(),
            strict=True,
        )
    ]
    schema = "codebook_name string, unit_no bigint, n_points bigint, inertia double, centroid array<double>"
    with JobOutput(spark, location) as output:
        output.report(iterations=iteration + 1)
        output.write("centroids", create_small_df(spark, rows, schema))
    return output.read("centroids")


def _fingerprint_inputs(matrix: RowMatrix, centroids: Centroids) -> str:
    """Return a hash of the initial centroids and the points that is independent of row order."""
    (checksum,) = matrix.aggregate(lambda block: (int(block.view(np.uint64).sum()),))
    serialized = repr(
        (
            checksum % 2**64,
            sorted((name, weights.tolist()) for name, weights in centroids.items()),
        )
    )
    return hashlib.sha256(serialized.encode()).hexdigest()


def _save_checkpoint(
    spark: SparkSession,
    path: str,
    iteration: int,
    fingerprint: str,
    centroids: Centroids,
) -> None:
    rows = [
        (fingerprint, name, vectors.tolist()) for name, vectors in centroids.items()
    ]
    checkpoint_df = create_small_df(
        spark,
        rows,
        "inputs string, codebook_name string, centroids array<array<double>>",
    )
    append_once(checkpoint_df, path, f"iteration={iteration}")


def _load_checkpoint(
    spark: SparkSession, path: str, iteration: int, fingerprint: str
) -> Centroids:
    rows = collect_bounded(
        spark.read.parquet(join_path(path, f"iteration={iteration}")), "codebooks"
    )
    if any(row.inputs != fingerprint for row in rows):
        raise DataError(
            f"{path} holds the progress of other points or starts; choose a new output location"
        )
    return {row.codebook_name: np.array(row.centroids) for row in rows}
