"""Quartiles of finite values. Exact quartiles use linear interpolation at the zero-based rank ``p * (n - 1)``."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.functions.values import is_finite, quote_columns, quoted
from cardsieve.functions.vectors import to_vector_sql
from cardsieve.operators.lookups import join_null_safe
from cardsieve.operators.numbering import assign_range_partitions
from cardsieve.operators.selection import OrderStatistics, select_ranks
from cardsieve.session import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
QUARTILES_SCHEMA = "n bigint, q1 double, median double, q3 double"

# Maximum rank error, as a fraction of the value count, of the sketch used to bracket exact quartiles.
SKETCH_RANK_ERROR = 0.002

# A chunk holds up to 32 record batches, or fewer when there are more than 32 columns.
_COLUMN_BATCHES_PER_CHUNK = 32 * 32


class Quartiles(NamedTuple):
    """A value count and quartiles. The defaults represent empty input."""

    n: int = 0
    q1: float | None = None
    median: float | None = None
    q3: float | None = None


def unpivot_finite_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Unpivot finite values to ``(*by, weight, pos, value)``, where ``pos`` indexes ``columns``."""
    return df.selectExpr(
        *map(quoted, by),
        f"{quoted(weight) if weight else '1L'} AS weight",
        f"posexplode({to_vector_sql(columns)}) AS (pos, value)",
    ).filter(is_finite("value"))


def exact_quartiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> dict[tuple, Quartiles]:
    """Return quartiles keyed by ``(*by, column)`` for low-cardinality ``by``, omitting keys with no finite values."""
    return _compute_quartiles(
        unpivot_finite_values(df, columns, by, weight), columns, by
    )


def quartiles_per_group(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute ``(*by, n, q1, median, q3)``, supporting high-cardinality and skewed grouping keys.

    Value counts are range-partitioned so that a large group spans many tasks. The partition totals
    identify which segments of a group contain a target rank, and only those segments are sorted.
    """
    group_sql = quote_columns(by)
    counts_df = (
        unpivot_finite_values(df, [column], by)
        .groupBy(*by, "value")
        .agg(expr("count(*) AS weight"))
    )
    partitioned_df = assign_range_partitions(counts_df, [*by, "value"])
    rank_exprs = {name: f"({p}D * (n - 1))" for name, p in QUARTILES.items()}
    segments_df = (
        partitioned_df.groupBy(*by, "range_no")
        .agg(expr("sum(weight) AS size"))
        .selectExpr(
            "*",
            f"sum(size) OVER (PARTITION BY {group_sql}) AS n",
            f"sum(size) OVER (PARTITION BY {group_sql} ORDER BY range_no) - size AS start",
        )
        .filter(
            " OR ".join(
                f"{rank} > start - 1 AND {rank} < start + size"
                for rank in rank_exprs.values()
            )
        )
    )

    def interpolate_sql(rank: str) -> str:
        lower, upper = (
            f"min(if(reached > {round_fn}({rank}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({rank} % 1)"

    return (
        join_null_safe(partitioned_df, segments_df, [*by, "range_no"])
        .selectExpr(
            "*",
            f"start + sum(weight) OVER (PARTITION BY {group_sql}, range_no ORDER BY value) AS reached",
        )
        .groupBy(*by, "n")
        .agg(
            *(
                expr(f"{interpolate_sql(rank)} AS {name}")
                for name, rank in rank_exprs.items()
            )
        )
    )


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> dict[tuple, Quartiles]:
    """Estimate quartiles keyed by ``(column,)`` in a single pass, accurate to within ``rank_error * n`` ranks.

    Each task sorts chunks of rows and represents each short run of values by its middle element. The rank
    error is at most half a run per chunk, and this is several times cheaper than ``percentile_approx``.
    """
    return _compute_quartiles(
        _build_quantile_sketch(df, columns, rank_error), columns, by=()
    )


def exact_quartiles_wide(
    df: DataFrame, columns: Sequence[str]
) -> dict[tuple, Quartiles]:
    """Compute ``exact_quartiles`` for many columns without unpivoting the input.

    A sketch brackets each quartile. A second pass keeps the distinct values inside the brackets and collapses
    each gap between them into one weighted value, which preserves the target ranks.
    """

    def rank_bounds(n: int) -> list[int]:
        margin = math.ceil(n * SKETCH_RANK_ERROR) + 1
        return [
            int(p * (n - 1)) + offset
            for p in QUARTILES.values()
            for offset in (-margin, margin)
        ]

    sketch = select_ranks(
        _build_quantile_sketch(df, columns, SKETCH_RANK_ERROR),
        ["pos"],
        lambda _, n: rank_bounds(n),
    )
    bounds = {
        pos: np.reshape(
            [
                stats.values.get(r, math.copysign(math.inf, r))
                for r in rank_bounds(stats.n)
            ],
            (-1, 2),
        )
        for (pos,), stats in sketch.items()
    }

    def get_run_starts(pos: int, values: np.ndarray) -> np.ndarray:
        starts = values.searchsorted(bounds[pos][:, 0])
        ends = values.searchsorted(bounds[pos][:, 1], "right")
        start_values = np.concatenate(
            [values[:1], *(values[start : end + 1] for start, end in zip(starts, ends))]
        )
        return values.searchsorted(np.unique(start_values))

    return _compute_quartiles(
        _summarize_sorted_runs(df, columns, get_run_starts), columns, by=()
    )


def _build_quantile_sketch(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    def get_run_starts(pos: int, values: np.ndarray) -> np.ndarray:
        return np.arange(0, len(values), max(1, int(len(values) * rank_error)))

    return _summarize_sorted_runs(df, columns, get_run_starts)


def _summarize_sorted_runs(
    df: DataFrame,
    columns: Sequence[str],
    get_run_starts: Callable[[int, np.ndarray], np.ndarray],
) -> DataFrame:
    """Split sorted column chunks into runs and emit each run's middle element and length as ``(pos, value, weight)``."""

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(
            islice(batches, max(1, _COLUMN_BATCHES_PER_CHUNK // max(len(columns), 32)))
        ):
            for pos, column in enumerate(pa.Table.from_batches(chunk).columns):
                values = column.to_numpy()
                if len(values := np.sort(values[np.isfinite(values)])):
                    starts = get_run_starts(pos, values)
                    lengths = np.diff(starts, append=len(values))
                    runs = [
                        np.full(len(starts), pos),
                        values[starts + lengths // 2],
                        lengths,
                    ]
                    yield pa.record_batch(runs, names=["pos", "value", "weight"])

    values_df = df.selectExpr(
        *(f"double({quoted(name)}) AS value_{pos}" for pos, name in enumerate(columns))
    )
    return materialize(
        values_df.mapInArrow(
            summarize_partition, "pos bigint, value double, weight bigint"
        )
    )


def _compute_quartiles(
    values_df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> dict[tuple, Quartiles]:
    def get_ranks(group: tuple, n: int) -> set[int]:
        return {
            round_fn(p * (n - 1))
            for p in QUARTILES.values()
            for round_fn in (math.floor, math.ceil)
        }

    def interpolate(stats: OrderStatistics, p: float) -> float:
        rank = p * (stats.n - 1)
        lower = stats.values[math.floor(rank)]
        upper = stats.values[math.ceil(rank)]
        return lower + (upper - lower) * (rank % 1)

    return {
        (*group, columns[pos]): Quartiles(
            stats.n, *(interpolate(stats, p) for p in QUARTILES.values())
        )
        for (*group, pos), stats in select_ranks(
            values_df, [*by, "pos"], get_ranks
        ).items()
    }
