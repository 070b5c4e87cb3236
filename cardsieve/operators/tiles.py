"""Pairwise vector comparison within cells, using tiles of bounded size.

Distance operators assign each vector to one cell on the *build* side (``resident`` is true) and to the
cells it must search on the *probe* side. To handle skewed cells, both sides are hashed into slices, and
each pair of slices forms a tile that is processed by one task. A tile emits only the operator's results,
such as close pairs or sums, so the full cross product is never materialized as rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.functions.draws import random_index
from cardsieve.functions.vectors import group_row_indices, to_arrow, to_matrix
from cardsieve.operators.lookups import Sized, columns_to_ddl, join_groups
from cardsieve.session import get_shuffle_partitions

# Expected number of rows on each side (probe and build) of a full tile.
MIN_TILE_SIDE, MAX_TILE_SIDE = 2048, 32_768
ROWS_PER_TASK = 500_000

_OUTPUT_BATCH_ROWS = 10_000

Columns = dict[str, np.ndarray]
Comparison = Callable[[Columns, Columns], Iterable[Columns]]


def take_rows(columns: Columns, indices: slice | np.ndarray) -> Columns:
    """Select the rows at ``indices`` from every column."""
    return {name: values[indices] for name, values in columns.items()}


def union_probe_and_build(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Union both sides into the input for ``compare_in_tiles``. Each side may have its own scalar columns."""
    return probe_df.selectExpr("*", "false AS resident").unionByName(
        build_df.selectExpr("*", "true AS resident"), allowMissingColumns=True
    )


def compare_in_tiles(
    df: DataFrame,
    cell_keys: Sequence[str],
    compare: Comparison,
    schema: str,
    tile_scale: int = 1,
) -> DataFrame:
    """Call ``compare(probe, build)`` per tile, covering every probe/build pair within a cell exactly once.

    ``df`` must have non-null ``cell_keys``, a ``resident`` flag marking build rows, an ``id`` to hash into slices,
    and the numeric and vector columns ``compare`` needs. The result has ``cell_keys`` and the ``schema`` columns.
    If ``compare`` subdivides its tile, use ``tile_scale`` to multiply the maximum tile side.
    """
    tiled_df, n_tasks = _replicate_to_tiles(df, cell_keys, tile_scale)
    tile_keys = [*cell_keys, "visitor_slice", "resident_slice"]
    return _compare_within_partitions(
        tiled_df.repartition(n_tasks, *tile_keys), cell_keys, tile_keys, compare, schema
    )


def compare_in_cells(
    df: DataFrame, cell_keys: Sequence[str], compare: Comparison, schema: str
) -> DataFrame:
    """Run a single-pass variant of ``compare_in_tiles`` for cells known to be of bounded size."""
    n_tasks = get_shuffle_partitions(df.sparkSession)
    return _compare_within_partitions(
        df.repartition(n_tasks, *cell_keys), cell_keys, cell_keys, compare, schema
    )


def _compare_within_partitions(
    df: DataFrame,
    cell_keys: Sequence[str],
    tile_keys: Sequence[str],
    compare: Comparison,
    schema: str,
) -> DataFrame:
    output_schema = StructType.fromDDL(f"{columns_to_ddl(df, cell_keys)}, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def compare_tiles(
        table: pa.Table, bounds: np.ndarray
    ) -> Iterator[tuple[int, Columns]]:
        columns = _to_numpy(table.drop_columns(tile_keys))
        for start, end in pairwise(bounds):
            build_start = end - np.count_nonzero(columns["resident"][start:end])
            if start < build_start < end:
                sides = take_rows(columns, slice(start, build_start)), take_rows(
                    columns, slice(build_start, end)
                )
                yield from ((start, result) for result in compare(*sides))

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, bounds in _rebatch_by_group(batches, tile_keys):
            yield from _to_batches(
                table.select(cell_keys), compare_tiles(table, bounds), arrow_schema
            )

    return df.sortWithinPartitions(*tile_keys, "resident").mapInArrow(
        compare_partition, output_schema
    )


def compare_with_broadcast(
    probe_df: DataFrame,
    build_df: DataFrame,
    cell_keys: Sequence[str],
    compare: Comparison,
    schema: str,
) -> DataFrame:
    """Compare by broadcasting the build side (e.g. centroids), or use ``compare_in_tiles`` if it is too large."""
    sized = Sized.of(build_df)
    if not sized.fits_broadcast:
        return compare_in_tiles(
            union_probe_and_build(probe_df, sized.frame), cell_keys, compare, schema
        )
    table = sized.frame.toArrow()
    build = _to_numpy(table.drop_columns(cell_keys)) if table.num_rows else {}
    build_by_cell = {
        key: take_rows(build, indices)
        for key, indices in group_row_indices(table, cell_keys).items()
    }
    output_schema = StructType.fromDDL(
        f"{columns_to_ddl(probe_df, cell_keys)}, {schema}"
    )
    arrow_schema = to_arrow_schema(output_schema)

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.table, batches):
            probe = _to_numpy(batch.drop_columns(cell_keys))
            results = (
                (indices[0], result)
                for key, indices in group_row_indices(batch, cell_keys).items()
                if key in build_by_cell
                for result in compare(take_rows(probe, indices), build_by_cell[key])
            )
            yield from _to_batches(batch.select(cell_keys), results, arrow_schema)

    return probe_df.mapInArrow(compare_partition, output_schema)


def _replicate_to_tiles(
    df: DataFrame, cell_keys: Sequence[str], tile_scale: int
) -> tuple[DataFrame, int]:
    """Count rows per cell, replicate each row to every tile of its slice, and choose the number of tasks."""
    cell_counts = Sized.of(
        df.groupBy(*cell_keys)
        .agg(
            expr("count_if(resident) AS n_residents"),
            expr("count_if(NOT resident) AS n_visitors"),
        )
        .selectExpr("*", "n_residents + n_visitors AS n_rows"),
        all_rows="coalesce(sum(n_rows), 0)",
        all_pairs="coalesce(sum(double(n_residents) * n_visitors), 0)",
    )
    n_rows = cell_counts.measured["all_rows"]
    n_pairs = cell_counts.measured["all_pairs"]

    # Use the maximum tile size unless that would leave too few tiles to keep the cluster busy.
    cores = df.sparkSession.sparkContext.defaultParallelism
    tile_side = int(
        min(
            max(math.sqrt(n_pairs / (2 * cores)), MIN_TILE_SIDE),
            MAX_TILE_SIDE * tile_scale,
        )
    )
    # Limit tasks on small inputs to amortize startup overhead; use enough on large inputs to keep each task short.
    max_useful_tasks = max(
        n_pairs / (8 * MIN_TILE_SIDE**2), n_rows / (4 * MIN_TILE_SIDE)
    )
    min_tasks = max(
        4 * n_pairs / (MAX_TILE_SIDE * tile_scale) ** 2, n_rows / ROWS_PER_TASK
    )
    n_tasks = math.ceil(max(1, min(max_useful_tasks, 2 * cores), min_tasks))

    def slice_ids_sql(count_col: str, is_same_side: str) -> str:
        n_slices = f"int(ceil({count_col} / {tile_side}))"
        return f"if({is_same_side}, array(int({random_index('id', n_slices, 'slice')})), sequence(0, {n_slices} - 1))"

    if cell_counts.fits_broadcast:
        joined_df = df.join(broadcast(cell_counts.frame), list(cell_keys))
    else:
        joined_df = join_groups(df, cell_counts.frame, cell_keys, "n_rows")
    tiled_df = (
        joined_df.where("n_residents > 0 AND n_visitors > 0")
        .selectExpr(
            "*",
            f"explode({slice_ids_sql('n_visitors', 'NOT resident')}) AS visitor_slice",
        )
        .selectExpr(
            "*",
            f"explode({slice_ids_sql('n_residents', 'resident')}) AS resident_slice",
        )
        .drop("n_residents", "n_visitors", "n_rows")
    )
    return tiled_df, n_tasks


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted input so that no group spans two tables. Yield each table with its group boundaries."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        key_changes = [
            pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in keys
        ]
        bounds = np.append(0, np.flatnonzero(np.any(key_changes, axis=0)) + 1)
        if bounds[-1]:
            yield table.slice(0, bounds[-1]), bounds
        pending_batches = table.slice(bounds[-1]).to_batches()
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield table, np.array([0, table.num_rows])


def _to_numpy(table: pa.Table) -> Columns:
    """Convert columns to NumPy, with vectors as matrices. Nulls occur only in the other side's columns and become 0."""
    return {
        name: (
            to_matrix(column)
            if pa.types.is_nested(column.type)
            else column.fill_null(pa.scalar(0).cast(column.type)).to_numpy()
        )
        for name, column in zip(table.column_names, table.columns, strict=True)
    }


def _to_batches(
    keys: pa.Table, results: Iterable[tuple[int, Columns]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer small results into record batches, prefixing each result with its row from ``keys``."""

    def build_batch(
        pending: list[tuple[np.ndarray, list[np.ndarray]]],
    ) -> pa.RecordBatch:
        key_indices, values = zip(*pending, strict=True)
        key_cols = (
            column.combine_chunks()
            for column in keys.take(np.concatenate(key_indices)).columns
        )
        return pa.record_batch(
            [*key_cols, *(to_arrow(np.concatenate(parts)) for parts in zip(*values))],
            schema=schema,
        )

    names, pending, n_pending = schema.names[keys.num_columns :], [], 0
    for key_idx, result in results:
        n_rows = len(result[names[0]])
        pending.append((np.full(n_rows, key_idx), [result[name] for name in names]))
        n_pending += n_rows
        if n_pending >= _OUTPUT_BATCH_ROWS:
            yield build_batch(pending)
            pending, n_pending = [], 0
    if n_pending:
        yield build_batch(pending)
