"""Outlier detection and box-plot statistics using Tukey's fences."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cardsieve.functions.values import double_literal, quoted
from cardsieve.operators.lookups import columns_to_ddl, join_null_safe, create_small_df
from cardsieve.operators.quantiles import (
    QUARTILES,
    QUARTILES_SCHEMA,
    exact_quartiles,
    unpivot_finite_values,
)

IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Fences:
    """Outlier bounds ``IQR_MULTIPLIER * IQR`` beyond the quartiles. Bounds are None if fitted on no values."""

    n: int = 0
    q1: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None

    def contain(self, column: str) -> str:
        """Return a SQL predicate that checks whether ``column`` is within the fences, inclusive."""
        lower = double_literal(self.lower_fence)
        upper = double_literal(self.upper_fence)
        return f"{quoted(column)} BETWEEN {lower} AND {upper}"


def fit_fences(df: DataFrame, column: str, weight: str | None = None) -> Fences:
    """Fit fences on the exact quartiles of a column's finite values."""
    quartiles = exact_quartiles(df, [column], weight=weight).get((column,))
    if quartiles is None:
        return Fences()
    margin = IQR_MULTIPLIER * (quartiles.q3 - quartiles.q1)
    return Fences(
        quartiles.n,
        quartiles.q1,
        quartiles.q3,
        quartiles.q1 - margin,
        quartiles.q3 + margin,
    )


def fence_report(
    df: DataFrame, column: str, fences: Fences, weight: str | None = None
) -> DataFrame:
    """Return a single row with the fences and the number of finite values strictly beyond each."""
    lower = double_literal(fences.lower_fence)
    upper = double_literal(fences.upper_fence)
    return unpivot_finite_values(df, [column], weight=weight).selectExpr(
        "coalesce(sum(weight), 0) AS n",
        f"{double_literal(fences.q1)} AS q1",
        f"{double_literal(fences.q3)} AS q3",
        f"{lower} AS lower_fence",
        f"{upper} AS upper_fence",
        f"coalesce(sum(if(value < {lower}, weight, 0)), 0) AS n_below",
        f"coalesce(sum(if(value > {upper}, weight, 0)), 0) AS n_above",
    )


def box_stats(
    df: DataFrame, column: str, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count per group. ``by`` must have low cardinality."""
    quartiles_df = create_small_df(
        df.sparkSession,
        [
            (*group, *quartiles)
            for (*group, _), quartiles in exact_quartiles(
                df, [column], by, weight
            ).items()
        ],
        f"{columns_to_ddl(df, by)}, {QUARTILES_SCHEMA}",
    )
    margin_sql = f"{IQR_MULTIPLIER}D * (q3 - q1)"
    is_inlier = f"value BETWEEN q1 - {margin_sql} AND q3 + {margin_sql}"
    return (
        join_null_safe(
            unpivot_finite_values(df, [column], by, weight), broadcast(quartiles_df), by
        )
        .groupBy(*by, "n", *QUARTILES)
        .agg(
            expr(f"min(if({is_inlier}, value, NULL)) AS whisker_low"),
            expr(f"max(if({is_inlier}, value, NULL)) AS whisker_high"),
            expr(f"sum(if({is_inlier}, 0, weight)) AS n_outliers"),
        )
    )
