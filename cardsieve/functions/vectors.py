"""Helpers for ``array<double>`` vector columns and their conversion to and from NumPy."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from cardsieve.functions.values import INFINITY, quoted


def to_vector_sql(columns: Iterable[str]) -> str:
    """Return SQL that assembles the columns into an array of doubles."""
    return f"array({', '.join(f'double({quoted(name)})' for name in columns)})"


def is_valid_vector(name: str, n_dims: int) -> str:
    """Return a SQL predicate that is true only for an array of exactly ``n_dims`` finite numbers."""
    vector = quoted(name)
    # NaN sorts above infinity, and array_contains returns null if there is no match and an element is null.
    return (
        f"size({vector}) = {n_dims} AND array_max({vector}) < {INFINITY} "
        f"AND NOT array_contains({vector}, -{INFINITY})"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def group_row_indices(table: pa.Table, keys: Sequence[str]) -> dict[tuple, np.ndarray]:
    """Map each distinct key in an Arrow table to its row indices."""
    indexed = table.select(keys).append_column(
        "_row", pa.array(np.arange(table.num_rows))
    )
    groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
    row_lists = groups["_row_list"].combine_chunks()
    group_indices = np.split(
        row_lists.flatten().to_numpy(), row_lists.offsets.to_numpy()[1:-1]
    )
    return dict(
        zip(zip(*(groups[key].to_pylist() for key in keys), strict=True), group_indices)
    )


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column. A matrix becomes one list per row."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def to_bytes(vectors: np.ndarray) -> pa.Array:
    """Serialize matrix rows to binary values, which are much faster to shuffle and read back than arrays."""
    data = pa.py_buffer(np.ascontiguousarray(vectors, "<f8"))
    return pa.Array.from_buffers(
        pa.binary(8 * vectors.shape[1]), len(vectors), [None, data]
    ).cast(pa.binary())


def from_bytes(vectors: pa.ChunkedArray) -> np.ndarray:
    """Deserialize a non-empty column produced by ``to_bytes`` into a matrix."""
    packed = vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
    n_dims = len(packed[0].as_py()) // 8
    packed = packed.cast(pa.binary(8 * n_dims))
    return np.frombuffer(
        packed.buffers()[1], "<f8", len(packed) * n_dims, 8 * n_dims * packed.offset
    ).reshape(-1, n_dims)
