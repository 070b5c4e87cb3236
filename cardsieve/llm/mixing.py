"""Sample a corpus to target weights by allocating a token budget over a hierarchy, e.g. domain, language, source.

Each node splits its budget among its children by weight. A child with too few tokens is capped at its capacity,
and the shortfall is redistributed to its siblings. It moves up a level only when all siblings are at capacity.

Each leaf reshuffles its documents every epoch and samples a prefix of the resulting stream. The prefix is
represented as a number of full epochs plus a shuffle key cutoff, which avoids sorting the documents.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lag,
    least,
    lit,
    nanvl,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cardsieve.llm.batches import make_temp_column_name
from cardsieve.llm.text import column
from cardsieve.operators.lookups import join_groups, join_null_safe
from cardsieve.session import materialize, materialize_with_metrics


def lookup_by_name(
    name_column: str, values: Mapping[str, float | str], default: float | str
) -> Column:
    """Map a column through a small lookup table, returning ``default`` for null or unmatched names."""
    cases = (when(column(name_column) == name, value) for name, value in values.items())
    return coalesce(*cases, lit(default))


@dataclass(frozen=True)
class Mixture:
    """Per-leaf sampling plan for a data mixture.

    ``leaves`` has one row per leaf: ``leaf`` (a struct of its level values), ``n_docs``, ``n_tokens``, ``budget``,
    ``whole_epochs`` and ``cut_off`` (the last shuffle key sampled in the partial epoch, or null if there is none).
    """

    leaves: DataFrame
    levels: list[str]
    id_column: str
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Mapping[str, Column],
        token_count: Column,
        total_tokens: int | None = None,
        max_epochs: float = 1.0,
        id_column: str = "doc_id",
        seed: int = 42,
    ) -> "Mixture":
        """Allocate ``total_tokens`` (default: the corpus size) across the leaves, up to their capacity.

        ``weights`` lists the hierarchy levels from the top down. It maps each level, a column of ``docs``, to an
        expression for a node's weight relative to its siblings, which may also reference higher levels. A null
        level value is a regular node. Nodes with a null or non-positive weight are excluded. Each leaf is sampled
        for at most ``max_epochs`` epochs. ``token_count`` is the document size; null or negative counts as 0.
        """
        if not weights or max_epochs <= 0 or (total_tokens or 0) < 0:
            raise ValueError(
                "A mixture needs a level, max_epochs above 0 and a budget that is not negative"
            )
        size = greatest(token_count.cast("bigint"), lit(0))
        leaf = struct(*map(column, weights))
        doc_sizes = materialize(
            docs.select(
                leaf.alias("leaf"), column(id_column).alias("id"), size.alias("size")
            )
        )
        leaves, metrics = materialize_with_metrics(
            doc_sizes.groupBy("leaf").agg(
                expr("count(*) AS n_docs"), expr("sum(size) AS n_tokens")
            ),
            total="coalesce(sum(n_tokens), 0)",
        )
        budget = metrics["total"] if total_tokens is None else total_tokens
        leaves = _allocate_leaf_budgets(leaves, weights, budget, max_epochs)
        leaves = materialize(
            leaves.withColumn(
                "whole_epochs", expr("int(budget DIV greatest(n_tokens, 1))")
            )
        )
        leaves = leaves.join(
            _compute_epoch_cutoffs(doc_sizes, leaves, seed), "leaf", "left"
        )
        return cls(materialize(leaves), list(weights), id_column, seed)

    def select(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, once per zero-based ``epoch`` that includes them.

        Documents are never split, so a leaf may exceed its budget by less than the size of its last document.
        Rows in a leaf with the same id, including null, all count toward the budget and are sampled together.
        """
        leaf, n_docs, whole_epochs, cut_off, epoch = (
            make_temp_column_name() for _ in range(5)
        )
        plans = self.leaves.select("leaf", "n_docs", "whole_epochs", "cut_off")
        plans = plans.toDF(leaf, n_docs, whole_epochs, cut_off)
        joined = join_groups(
            docs.withColumn(leaf, struct(*map(column, self.levels))),
            plans,
            [leaf],
            n_docs,
        )
        within_cutoff = epoch_shuffle_key(
            column(self.id_column), col(whole_epochs), self.seed
        ) <= col(cut_off)
        n_epochs = col(whole_epochs) + when(within_cutoff, 1).otherwise(0)
        sampled = joined.withColumn(
            epoch, explode(when(n_epochs > 0, sequence(lit(0), n_epochs - 1)))
        )
        return sampled.withColumn("epoch", col(epoch)).drop(
            leaf, n_docs, whole_epochs, cut_off, epoch
        )


def epoch_shuffle_key(doc_id: Column, epoch: Column, seed: int) -> Column:
    """Return a document's deterministic shuffle key for an epoch. Lower keys are sampled first."""
    return xxhash64(lit(seed), epoch.cast("int"), doc_id)


def _allocate_leaf_budgets(
    leaves: DataFrame, weights: Mapping[str, Column], budget: int, max_epochs: float
) -> DataFrame:
    """Add each leaf's ``budget``. Only per-node rows are shuffled, so this scales to any tree width."""
    row_column = make_temp_column_name()
    level_keys = [f"name_{depth}" for depth in range(len(weights))]
    nodes = leaves.select("leaf.*", struct("*").alias(row_column)).select(
        f"{row_column}.*",
        *(
            column(level).alias(key)
            for level, key in zip(weights, level_keys, strict=True)
        ),
        array(
            *(nanvl(weight.cast("double"), lit(0.0)) for weight in weights.values())
        ).alias("weights"),
    )
    is_included = forall("weights", lambda weight: weight > 0)
    nodes = nodes.withColumn(
        "supply", when(is_included, floor(col("n_tokens") * max_epochs)).otherwise(0)
    )

    parents = None
    for depth in range(len(level_keys)):
        children = nodes.filter("supply > 0").groupBy(level_keys[: depth + 1])
        children = children.agg(
            expr("sum(supply) AS supply"), expr(f"max(weights[{depth}]) AS weight")
        )
        if parents is None:
            children = children.withColumn("budget", lit(budget))
        else:
            children = join_null_safe(children, parents, level_keys[:depth])
        parents = _allocate_child_budgets(
            children, level_keys[:depth], level_keys[depth]
        )
    allocated = join_null_safe(nodes, parents, level_keys, "left")
    return allocated.select(*leaves.columns, zeroifnull("budget").alias("budget"))


def _allocate_child_budgets(
    children: DataFrame, parent_keys: list[str], child_key: str
) -> DataFrame:
    """Split the parent's ``budget`` by water-filling: each child gets ``min(weight * rate, supply)``.

    Children saturate in order of supply per weight. Each child yields a candidate rate by assuming that only
    the preceding children are saturated. No candidate exceeds the true common rate, and that of the first
    unsaturated child equals it, so the rate is the maximum candidate.
    """
    sibling_window = Window.partitionBy(*parent_keys)
    asc_window = sibling_window.orderBy(col("supply") / col("weight"), child_key)
    running_window = asc_window.rowsBetween(Window.unboundedPreceding, 0)
    desc_window = sibling_window.orderBy(
        (col("supply") / col("weight")).desc(), desc(child_key)
    )
    remaining_budget = col("budget") - (
        F.sum("supply").over(running_window) - col("supply")
    )
    rates = children.withColumn(
        "rate", remaining_budget / F.sum("weight").over(desc_window)
    )
    shares = rates.withColumn(
        "share",
        least(col("supply"), F.max("rate").over(sibling_window) * col("weight")),
    )
    # Round the running total so that the integer allocations still sum to the parent's budget.
    running_totals = shares.withColumn(
        "total", F.round(F.sum("share").over(running_window)).cast("bigint")
    )
    budget = least(col("supply"), col("total") - lag("total", 1, 0).over(asc_window))
    return running_totals.select(*parent_keys, child_key, budget.alias("budget"))


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame, leaves: DataFrame, seed: int
) -> DataFrame:
    """Return ``(leaf, cut_off)`` for each leaf whose budget ends in a partial epoch.

    A leaf's n documents are split into about sqrt(n) buckets by shuffle key range. Bucket totals identify the
    bucket containing the cutoff, and only that bucket is sorted, so window partitions stay around sqrt(n) rows.
    """
    remainders = leaves.selectExpr(
        "leaf", "n_docs", "whole_epochs", "budget - whole_epochs * n_tokens AS wanted"
    )
    shuffle_key = epoch_shuffle_key(col("id"), col("whole_epochs"), seed)
    docs = join_groups(doc_sizes, remainders, ["leaf"], "n_docs").filter("wanted > 0")
    docs = docs.withColumns(
        {"draw": shuffle_key, "stretch": floor(shuffle_key / 2.0**64 * sqrt("n_docs"))}
    )
    boundary_buckets = _find_budget_boundary(docs, "stretch")
    boundary_docs = docs.drop("wanted").join(boundary_buckets, ["leaf", "stretch"])
    return _find_budget_boundary(boundary_docs, "draw").selectExpr(
        "leaf", "draw AS cut_off"
    )


def _find_budget_boundary(df: DataFrame, order_column: str) -> DataFrame:
    """Find each leaf's ``order_column`` value that exhausts the ``wanted`` budget, and the tokens needed from it."""
    totals = df.groupBy("leaf", "wanted", order_column).agg(expr("sum(size) AS size"))
    preceding_tokens = (
        f"sum(size) OVER (PARTITION BY leaf ORDER BY {order_column}) - size"
    )
    remaining = totals.withColumn("wanted", expr(f"wanted - ({preceding_tokens})"))
    return remaining.filter("wanted BETWEEN 1 AND size").select(
        "leaf", order_column, "wanted"
    )
