"""Size-bounded batch execution of NumPy and Arrow text kernels, plus shared array utilities."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Maximum bytes of text per kernel call. A longer text is processed on its own.
SLICE_BYTES = 2 << 20

# Takes one Arrow array per input column and returns one sequence of values per output column.
Kernel = Callable[..., Sequence]


def with_kernel_columns(
    df: DataFrame, start: Callable[[], Kernel], inputs: Sequence[Column], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying a kernel to ``inputs``. ``start`` creates the kernel once per task.

    The first input must be a non-null text or list column; its lengths determine how batches are sliced.
    Pass-through columns stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = start()
        for batch in batches:
            for rows in iter_batch_slices(batch.field(0)):
                results = zip(kernel(*batch[rows].flatten()), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [_as_array(v, field.type) for v, field in results], fields=fields
                )

    # Mark the UDF nondeterministic so the optimizer can't inline it into a later filter and evaluate it twice.
    kernel_udf = arrow_udf(compute, output_schema).asNondeterministic()
    input_struct = struct(*(col.alias(f"input_{i}") for i, col in enumerate(inputs)))
    temp_column = make_temp_column_name()
    result_df = df.withColumn(temp_column, kernel_udf(input_struct))
    return result_df.withColumns(
        {name: F.col(temp_column)[name] for name in output_schema.names}
    ).drop(temp_column)


def make_temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def iter_batch_slices(values: pa.Array, size: int | None = None) -> Iterator[slice]:
    """Yield slices of consecutive rows whose lengths total at most ``size``. An oversized row gets its own slice."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(lengths.to_numpy())
    start = 0
    while start < len(values):
        stop_within_limit = (
            int(
                np.searchsorted(
                    offsets, offsets[start] + (size or SLICE_BYTES), "right"
                )
            )
            - 1
        )
        stop = max(start + 1, stop_within_limit)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and each text's offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``, returning 0 for empty segments. The segments must cover all values."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words in order, with each text's offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def group_into_lists(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Collect values into one list per zero-based group ID, preserving input order within each group."""
    offsets = lengths_to_offsets(np.bincount(group_ids, minlength=n_groups))
    return pa.ListArray.from_arrays(
        offsets, values[np.argsort(group_ids, kind="stable")]
    )


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each segment defined by ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.to_numpy()[offsets], lists.values)


def search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the sorted ``keys``, returning each query's leftmost insertion index and whether it was found."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return indices, found


def _as_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
