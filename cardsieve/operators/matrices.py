"""Distributed linear algebra aggregations over a vector column.

Each task reduces its rows to a few small matrices. These summaries are merged by tree aggregation,
always in partition order, so that floating-point results are reproducible across runs.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cardsieve.functions.vectors import to_matrix

MERGE_FAN_IN = 256

_SUMMARY_SCHEMA = "part int, summary binary"


def add_arrays(first: tuple, second: tuple) -> tuple:
    """Add two tuples of partial sums element-wise."""
    return tuple(a + b for a, b in zip(first, second, strict=True))


@dataclass(frozen=True)
class RowMatrix:
    """A tall matrix backed by a single-column DataFrame. Each record holds one row or a packed block of rows."""

    frame: DataFrame
    width: int
    n_partitions: int

    @classmethod
    def of(cls, df: DataFrame, vector_sql: str, width: int) -> "RowMatrix":
        """Build a matrix from ``vector_sql``, a SQL expression for an array of ``width`` doubles."""
        vectors_df = df.selectExpr(f"CAST({vector_sql} AS array<double>) AS vector")
        return cls(vectors_df, width, vectors_df.rdd.getNumPartitions())

    @contextmanager
    def cached(self) -> Iterator["RowMatrix"]:
        """Cache the matrix as packed blocks, for iterative algorithms that scan it repeatedly."""

        def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch({"block": [to_matrix(batch.column(0)).tobytes()]})

        blocks_df = self.frame.mapInArrow(pack_blocks, "block binary").persist()
        try:
            yield RowMatrix(blocks_df, self.width, self.n_partitions)
        finally:
            blocks_df.unpersist()

    def aggregate(
        self, summarize: Callable[[np.ndarray], tuple], merge: Callable = add_arrays
    ) -> tuple:
        """Summarize each block and merge the results. An empty matrix returns the summary of an empty block."""
        width = self.width

        def summarize_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summaries = (
                summarize(block)
                for batch in batches
                for block in _iter_blocks(batch.column(0), width)
            )
            first = next(summaries, None)
            if first is not None:
                yield _serialize_summary(
                    TaskContext.get().partitionId(), reduce(merge, summaries, first)
                )

        def merge_branch(key: tuple, table: pa.Table) -> pa.Table:
            summaries = map(pickle.loads, table.sort_by("part")["summary"].to_pylist())
            return pa.table(
                _serialize_summary(key[0].as_py(), reduce(merge, summaries))
            )

        partials_df, n_partials = (
            self.frame.mapInArrow(summarize_partition, _SUMMARY_SCHEMA),
            self.n_partitions,
        )
        while n_partials > MERGE_FAN_IN:
            n_partials = -(-n_partials // MERGE_FAN_IN)
            branches = partials_df.selectExpr(
                "*", f"part div {MERGE_FAN_IN} AS branch"
            ).groupBy("branch")
            partials_df = branches.applyInArrow(merge_branch, _SUMMARY_SCHEMA)
        collected = [pickle.loads(row.summary) for row in sorted(partials_df.collect())]
        return (
            reduce(merge, collected) if collected else summarize(np.empty((0, width)))
        )


def _iter_blocks(column: pa.Array, width: int) -> Iterable[np.ndarray]:
    if pa.types.is_nested(column.type):
        return [to_matrix(column)]
    return (np.frombuffer(block.as_buffer()).reshape(-1, width) for block in column)


def _serialize_summary(partition_id: int, summary: tuple) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "summary": [pickle.dumps(tuple(summary))],
        }
    )
