"""Distribute size-limited models to executors as memory-mapped arrays or broadcast objects, and select their entries."""

import mmap
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, lit, log2

from cardsieve.session import new_scratch_path
from cardsieve.sources.folders import write_bytes

_ALIGNMENT = 8
_CHUNK_BYTES = 1 << 20
_STEPS_PER_DOUBLING = 16


@dataclass(frozen=True)
class MappedArrays:
    """A handle to named arrays in one memory-mapped file. All workers on an executor share its pages.

    The file is stored in the shared folder, from which Spark fetches it for each executor, including
    replacements for lost executors.
    """

    file_name: str
    layout: dict[str, tuple[str, int, int]]

    @classmethod
    def publish(
        cls, spark: SparkSession, purpose: str, **arrays: np.ndarray
    ) -> "MappedArrays":
        """Write one-dimensional arrays and make them available to all later tasks."""
        layout, offset = {}, 0
        for name, array in arrays.items():
            layout[name] = (array.dtype.str, len(array), offset)
            offset += array.nbytes + _padding_size(array)
        path = new_scratch_path(spark, purpose)
        write_bytes(
            spark,
            path,
            (chunk for array in arrays.values() for chunk in _iter_chunks(array)),
        )
        spark.sparkContext.addFile(path)
        return cls(path.rpartition("/")[2], layout)

    def open(self) -> dict[str, np.ndarray]:
        """Memory-map the arrays. Pages are loaded lazily on first access."""
        with open(SparkFiles.get(self.file_name), "rb") as file:
            buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        return {
            name: np.frombuffer(buffer, *array_spec)
            for name, array_spec in self.layout.items()
        }


def broadcast_with_code[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object with its class definition, which executors may lack. Return a loader for tasks to call."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(pickled.value)


def build_top_frequency_filter(counts_df: DataFrame, max_rows: int) -> Column:
    """Return a predicate that selects at most ``max_rows`` rows with the highest ``count``.

    The threshold comes from a log-scale histogram of at most about a thousand bins, which avoids a global sort.
    """
    log_bin = floor(log2("count") * _STEPS_PER_DOUBLING)
    remaining_rows = max_rows
    for bin_index, n_rows in sorted(
        counts_df.groupBy(log_bin).count().collect(), reverse=True
    ):
        remaining_rows -= n_rows
        if remaining_rows < 0:
            return log_bin > bin_index
    return lit(True)


def _padding_size(array: np.ndarray) -> int:
    """Return the alignment padding in bytes. It is never 0, because an empty file cannot be memory-mapped."""
    return _ALIGNMENT - array.nbytes % _ALIGNMENT


def _iter_chunks(array: np.ndarray) -> Iterator[bytes]:
    data = np.ascontiguousarray(array).view(np.uint8)
    for start in range(0, len(data), _CHUNK_BYTES):
        yield data[start : start + _CHUNK_BYTES].tobytes()
    yield bytes(_padding_size(array))
