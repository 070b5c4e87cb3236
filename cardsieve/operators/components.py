"""Compute connected components of several graphs at once using randomised contraction.

While a graph is large, each vertex is merged into the vertex with the lowest hash among itself and its
neighbours. Each round removes a constant fraction of the vertices regardless of the graph's diameter
(Bögeholz, Brand and Todor). Once a graph is small enough, it is solved in a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.functions.draws import random_key
from cardsieve.operators.lookups import join_groups
from cardsieve.session import materialize

# Maximum size of a graph solved in a single task: 32 MB of edges.
EDGES_PER_TASK = 2_000_000


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the union-find ``roots`` (lowest vertex per component) after adding the edges ``(src[i], dst[i])``."""
    roots = roots.copy()
    while True:
        src, dst = roots[src], roots[dst]
        needs_merge = src != dst
        if not needs_merge.any():
            return roots
        src, dst = src[needs_merge], dst[needs_merge]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents


def connected_components(edges: DataFrame, max_edges: int, depth: int = 0) -> DataFrame:
    """Return ``(graph, id, component)`` for each vertex in the edge list ``(graph, a, b)``.

    Each component is labelled with its lowest id. ``max_edges`` is an upper bound on the edge count of any one graph.
    """
    if max_edges <= EDGES_PER_TASK:
        return edges.groupBy("graph").applyInArrow(
            _label_components, "graph int, id bigint, component bigint"
        )

    # Contract vertices with the same leader into a supernode (the "team" column), labelled with their lowest id.
    vertex_leaders = materialize(_choose_leaders(edges, depth))
    supernodes = materialize(
        vertex_leaders.groupBy("graph", "leader").agg(
            expr("min(id) AS team"), expr("count(*) AS size")
        )
    )
    vertex_to_supernode = materialize(
        join_groups(vertex_leaders, supernodes, ["graph", "leader"], "size")
    )
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        lookup_df = vertex_to_supernode.selectExpr(
            "graph", f"id AS {endpoint}", "team", "degree"
        )
        joined_df = join_groups(edges, lookup_df, ["graph", endpoint], "degree")
        edges = materialize(
            joined_df.selectExpr(
                "graph", f"team AS {endpoint}", other_endpoint
            ).distinct()
        )
    contracted_edges = edges.filter("a != b")
    next_max_edges = (
        contracted_edges.groupBy("graph")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )

    components = connected_components(
        contracted_edges, next_max_edges, depth + 1
    ).withColumnRenamed("id", "team")
    labels = supernodes.join(components, ["graph", "team"], "left").selectExpr(
        "graph", "leader", "size", "coalesce(component, team) AS component"
    )
    return join_groups(vertex_leaders, labels, ["graph", "leader"], "size").select(
        "graph", "id", "component"
    )


def _choose_leaders(edges: DataFrame, depth: int) -> DataFrame:
    def hash_vertex(vertex: str) -> str:
        return random_key(vertex, "contraction", depth)

    return (
        edges.selectExpr("graph", "stack(2, a, b, b, a) AS (id, other)")
        .groupBy("graph", "id")
        .agg(
            expr("count(*) AS degree"),
            expr(f"min_by(other, {hash_vertex('other')}) AS best"),
        )
        .selectExpr(
            "graph",
            "id",
            "degree",
            f"if({hash_vertex('best')} < {hash_vertex('id')}, best, id) AS leader",
        )
    )


def _label_components(edges: pa.Table) -> pa.Table:
    ids, endpoints = np.unique(
        np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True
    )
    roots = merge_roots(np.arange(len(ids)), *endpoints.reshape(2, -1))
    return pa.table(
        {
            "graph": pa.repeat(edges["graph"][0], len(ids)),
            "id": ids,
            "component": ids[roots],
        }
    )
