"""Block storage that shuffles and writes points once, partitioned by cell, for comparisons spanning many cells.

In high dimensions each point is compared against a large fraction of all cells, so replicating it to each would
make the shuffle quadratic in the number of points. Instead, Spark writes the cells to shared storage as Parquet
files of bounded size (blocks). A task holds one block in memory and reads the blocks in range one at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.functions.distances import squared_distances
from cardsieve.functions.vectors import from_bytes, to_arrow, to_bytes, to_matrix
from cardsieve.operators.cells import Cells
from cardsieve.operators.tiles import Columns
from cardsieve.session import read_in_task, write_parquet_files_by_key

BLOCK_ROWS = 32_768
# Maximum number of blocks per side in a task that aggregates results for both sides.
SHARE_BLOCKS = 128


def map_range(
    spark: SparkSession, n_tasks: int, func: Callable[[int], Iterable], schema: str
) -> DataFrame:
    """Run ``func`` on each index in ``range(n_tasks)``, one per task, and union the tables or column dicts it yields."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task_index in (
            task_index for batch in batches for task_index in batch["id"].to_pylist()
        ):
            for result in func(task_index):
                yield from pa.table(result).select(arrow_schema.names).cast(
                    arrow_schema
                ).to_batches(BLOCK_ROWS)

    return spark.range(n_tasks, numPartitions=max(n_tasks, 1)).mapInArrow(
        process_partition, spark_schema
    )


@dataclass(frozen=True)
class Blocks:
    """Block ``files`` and the cell each belongs to (``homes``). Rows within a block are sorted by id."""

    cells: Cells
    files: list[str]
    homes: np.ndarray

    @classmethod
    def of(cls, points: DataFrame, cells: Cells) -> "Blocks":
        """Write the points' ``id``, ``features`` and any other columns as blocks partitioned by cell."""

        def serialize_features(features: pa.Array) -> pa.Array:
            return to_bytes(to_matrix(features))

        df = cells.with_home(points).withColumn(
            "features", arrow_udf(serialize_features, "binary")("features")
        )
        df = df.repartition(len(cells.pivots), "home").sortWithinPartitions(
            "home", "id"
        )
        files_by_cell = write_parquet_files_by_key(df, "home", "blocks", BLOCK_ROWS)
        cell_by_file = {
            file: cell for cell in sorted(files_by_cell) for file in files_by_cell[cell]
        }
        return cls(
            cells, list(cell_by_file), np.array(list(cell_by_file.values()), int)
        )

    def __len__(self) -> int:
        return len(self.files)

    def read(self, block: int, *extra_columns: str) -> Columns:
        """Read a block's ``id``, ``features`` and ``home``, plus any ``extra_columns``."""
        table = read_in_task(self.files[block], ["id", "features", *extra_columns])
        columns = {name: table[name].to_numpy() for name in ("id", *extra_columns)}
        return columns | {
            "features": from_bytes(table["features"]),
            "home": np.full(len(table), self.homes[block]),
        }

    def frame(self, spark: SparkSession, extra_schema: str) -> DataFrame:
        """Read all blocks as one DataFrame with ``id``, ``features`` and the columns in ``extra_schema``."""

        def deserialize_features(features: pa.Array) -> pa.Array:
            return to_arrow(from_bytes(pa.chunked_array([features])))

        df = spark.read.schema(f"id bigint, features binary, {extra_schema}").parquet(
            *self.files
        )
        return df.withColumn(
            "features", arrow_udf(deserialize_features, "array<double>")("features")
        )

    def around(self, block: int) -> list[int]:
        """Return the other blocks sorted by pivot distance, nearest first."""
        sq_distances = squared_distances(
            self.cells.pivots[self.homes], self.cells.pivots[self.homes[block]]
        )
        return [
            other
            for other in sq_distances.argsort(kind="stable").tolist()
            if other != block
        ]

    def map_shares(
        self, spark: SparkSession, func: Callable[[range, range], Iterable], schema: str
    ) -> DataFrame:
        """Group the blocks round-robin and run ``func`` on each ordered pair of groups, as in ``map_range``.

        There are few groups, so the output stays small even if each task returns a value per point in both groups.
        """
        n_groups = max(
            math.isqrt(6 * spark.sparkContext.defaultParallelism),
            math.ceil(len(self) / SHARE_BLOCKS),
        )
        groups = [
            range(group, len(self), n_groups)
            for group in range(min(n_groups, len(self)))
        ]

        def process_group_pair(task_index: int) -> Iterable:
            return func(
                groups[task_index // len(groups)], groups[task_index % len(groups)]
            )

        return map_range(spark, len(groups) ** 2, process_group_pair, schema)
