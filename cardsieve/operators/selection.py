"""Exact order statistics without sorting or shuffling the input rows.

Spark's ``percentile`` holds all of a group's values in one task. This module aggregates each group into
a histogram instead. A bin containing a target rank becomes a bracket, and each subsequent pass refines
the brackets with a finer histogram until their values are few enough to collect. The first two passes
scan the full input; later passes scan only the values inside the brackets.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cardsieve.functions.vectors import group_row_indices
from cardsieve.operators.lookups import columns_to_ddl, join_null_safe, create_small_df
from cardsieve.session import materialize

# Brackets are narrowed until they hold no more than this many values.
MAX_COLLECTED_VALUES = 200_000
BINS_PER_BRACKET = 1024

# The initial histogram uses data-independent bins, 6% wide on a signed log scale.
# The full range of doubles maps to fewer than 47,000 bins.
_LOG_BIN_SQL = (
    "if(value = 0, 0, floor(signum(value) * (ln(abs(double(value))) + 800) * 16))"
)


class OrderStatistics(NamedTuple):
    """A group's size and its value at each requested rank."""

    n: int
    values: dict[int, float]


@dataclass(frozen=True)
class _Bracket:
    """An interval ``[low, high]`` containing ``size`` of a group's values, starting at rank ``start``."""

    group: tuple
    ranks: list[int]
    start: int = 0
    size: int = 0
    low: float = -np.inf
    high: float = np.inf

    def narrowed(self, bins: pa.Table) -> Iterator["_Bracket"]:
        sizes, lows, highs = (bins[name].to_numpy() for name in ("size", "low", "high"))
        ends = self.start + sizes.cumsum()
        rank_bins = np.searchsorted(ends, self.ranks, side="right")
        for bin_idx in np.unique(rank_bins):
            yield replace(
                self,
                ranks=[
                    rank
                    for rank, rank_bin in zip(self.ranks, rank_bins, strict=True)
                    if rank_bin == bin_idx
                ],
                start=int(ends[bin_idx] - sizes[bin_idx]),
                size=int(sizes[bin_idx]),
                low=lows[bin_idx].item(),
                high=highs[bin_idx].item(),
            )


def select_ranks(
    df: DataFrame, keys: Sequence[str], get_ranks: Callable[[tuple, int], Iterable[int]]
) -> dict[tuple, OrderStatistics]:
    """Return each group's values at the zero-based ranks ``get_ranks(group, n)``, ignoring out-of-range ranks.

    ``df`` must have one or more ``keys`` columns, a finite ``value`` and an integer frequency ``weight``.
    Groups can be any size, but their histograms are collected to the driver, so callers must limit their number.
    """
    stats_by_group, brackets = {}, []
    for group, bins in _split(_collect_histogram(df, keys, _LOG_BIN_SQL), keys):
        n = int(bins["size"].to_numpy().sum())
        stats_by_group[group] = OrderStatistics(n, {})
        brackets.extend(
            _Bracket(
                group, [rank for rank in get_ranks(group, n) if 0 <= rank < n]
            ).narrowed(bins)
        )

    while True:
        for bracket in brackets:
            if bracket.low == bracket.high:
                stats_by_group[bracket.group].values.update(
                    dict.fromkeys(bracket.ranks, bracket.low)
                )
        brackets = [bracket for bracket in brackets if bracket.low < bracket.high]
        if not brackets:
            return stats_by_group

        candidates_df = _filter_to_brackets(df, keys, brackets)
        if sum(bracket.size for bracket in brackets) <= MAX_COLLECTED_VALUES:
            histogram = candidates_df.selectExpr(
                "bracket", "weight AS size", "value AS low", "value AS high"
            ).toArrow()
        else:
            df = materialize(candidates_df)
            histogram = _collect_histogram(
                df,
                ["bracket"],
                f"floor((value - low) / (high - low) * {BINS_PER_BRACKET})",
            )
        brackets = [
            child
            for (i,), bins in _split(histogram, ["bracket"])
            for child in brackets[i].narrowed(bins)
        ]


def _collect_histogram(df: DataFrame, keys: Sequence[str], bin_sql: str) -> pa.Table:
    aggregates = ("sum(weight) AS size", "min(value) AS low", "max(value) AS high")
    bins_df = df.groupBy(*keys, expr(f"{bin_sql} AS slot")).agg(*map(expr, aggregates))
    return bins_df.drop("slot").toArrow()


def _split(bins: pa.Table, keys: Sequence[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield each group key with its bins in ascending order."""
    return (
        (group, bins.take(indices).sort_by("low"))
        for group, indices in group_row_indices(bins, keys).items()
    )


def _filter_to_brackets(
    df: DataFrame, keys: Sequence[str], brackets: Sequence[_Bracket]
) -> DataFrame:
    """Keep the values that fall within a bracket, adding the bracket's index and bounds."""
    value_type = dict(df.dtypes)["value"]
    bounds_df = create_small_df(
        df.sparkSession,
        [
            (*bracket.group, i, bracket.low, bracket.high)
            for i, bracket in enumerate(brackets)
        ],
        f"{columns_to_ddl(df, keys)}, bracket int, low {value_type}, high {value_type}",
    )
    joined_df = join_null_safe(
        df.select(*keys, "value", "weight"), broadcast(bounds_df), keys
    )
    return joined_df.filter("value >= low AND value <= high")
