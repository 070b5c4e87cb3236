"""Byte n-grams packed into integers, with the last byte in the least significant position.

One n-gram ends at each byte of a text. Texts are left-padded with 0xFF, which never occurs in UTF-8.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.batches import byte_view, iter_batch_slices

MAX_NGRAM_LENGTH = 7
# N-grams are extracted in windows of this many bytes, regardless of text length.
WINDOW_BYTES = 2 << 20
# Bytes of text a task pre-aggregates before emitting partial n-gram counts to Spark.
POOLED_BYTES = 16 << 20


def ngram_mask(length: int) -> int:
    """Return a bitmask for the last ``length`` bytes of an n-gram."""
    return (1 << 8 * length) - 1


def iter_ngram_windows(
    texts: pa.Array, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the texts' n-grams one window at a time, with each text's offsets within the window."""
    data, offsets = byte_view(texts)
    for start in range(0, len(data), WINDOW_BYTES):
        end = min(start + WINDOW_BYTES, len(data))
        lookback = min(start, MAX_NGRAM_LENGTH)
        padded = np.concatenate(
            [
                np.zeros(MAX_NGRAM_LENGTH - lookback, np.uint8),
                data[start - lookback : end],
            ]
        )
        ngrams = np.ndarray(end - start, ">i8", padded, strides=(1,)) & ngram_mask(
            length
        )
        for prefix_length in range(1, length):
            positions = offsets[:-1] + prefix_length - 1
            positions = positions[
                (positions < offsets[1:]) & (positions >= start) & (positions < end)
            ]
            ngrams[positions - start] |= ngram_mask(length) ^ ngram_mask(prefix_length)
        yield ngrams, np.clip(offsets, start, end) - start


def count_ngrams(
    docs_df: DataFrame, language: Column, text: Column, length: int
) -> DataFrame:
    """Count n-grams over full texts, returning ``(language, gram, count)``. ``language`` must be a non-null integer."""
    if not 1 <= length <= MAX_NGRAM_LENGTH:
        raise ValueError(f"An n-gram has 1 to {MAX_NGRAM_LENGTH} bytes, not {length}")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language_ids = batch["language"].to_numpy()
            for language_id in np.unique(language_ids):
                texts = batch["text"].filter(language_ids == language_id)
                for rows in iter_batch_slices(texts, POOLED_BYTES):
                    ngrams, counts = _count_batch_ngrams(texts[rows], length)
                    yield pa.record_batch(
                        {
                            "language": np.full(len(ngrams), language_id),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    texts_df = docs_df.select(
        language.cast("bigint").alias("language"), text.alias("text")
    )
    partial_counts_df = texts_df.mapInArrow(
        count_partition, "language bigint, gram bigint, count bigint"
    )
    return partial_counts_df.groupBy("language", "gram").agg(
        F.sum("count").alias("count")
    )


def _count_batch_ngrams(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    ngrams = counts = np.empty(0, np.int64)
    for window, _ in iter_ngram_windows(texts, length):
        window_ngrams, window_counts = np.unique(window, return_counts=True)
        ngrams, inverse_indices = np.unique(
            np.concatenate([ngrams, window_ngrams]), return_inverse=True
        )
        counts = np.bincount(
            inverse_indices, np.concatenate([counts, window_counts])
        ).astype(np.int64)
    return ngrams, counts
