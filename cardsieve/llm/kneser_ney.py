"""Per-language, byte-level interpolated modified Kneser-Ney models (Chen and Goodman, 1998).

Byte-level models need no vocabulary or tokenization, so all scripts are handled the same way. Spark counts
and smooths every n-gram without pruning. The most frequent entries are distributed to every executor as a
sorted array of hashes; rare entries stay in a DataFrame, and the few lookups that need them use a join.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
    zeroifnull,
)

from cardsieve.llm.batches import (
    Kernel,
    search_sorted,
    group_into_lists,
    sum_segments,
    make_temp_column_name,
)
from cardsieve.llm.byte_grams import count_ngrams, ngram_mask, iter_ngram_windows
from cardsieve.llm.mapped import MappedArrays, build_top_frequency_filter
from cardsieve.llm.text import column, to_valid_utf8
from cardsieve.operators.lookups import join_groups
from cardsieve.session import materialize, materialize_with_count

SCORER_SCHEMA = "bits double, rare_keys array<bigint>"
# Discounts for counts of 1, 2 and 3 or more, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_BYTE_VALUES = 256
_ROWS_PER_TASK = 1_000_000
# The five XXH64 prime constants.
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def language_key(language_column: str) -> Column:
    """Hash a row's language to its integer model key. Null is treated as a separate language."""
    return xxhash64(column(language_column).cast("string"))


@dataclass(frozen=True)
class KneserNeyModel:
    """A language model that stores costs in bits, keyed by the 64-bit hash of a language and an n-gram or context.

    A context entry holds its backoff cost. A ``common`` n-gram entry holds its full cost. A ``rare`` n-gram
    entry holds a correction to the backed-off cost, so that it can be added after scoring.
    """

    order: int
    common: MappedArrays
    rare: DataFrame | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        order: int = 5,
        common_entries: int = 1_000_000,
    ) -> "KneserNeyModel":
        """Fit the model on every byte of every row. Null texts are ignored, and duplicate rows are all counted.

        Executors memory-map at most ``common_entries`` entries of 16 bytes each. This limit does not affect scores.
        """
        counts_df, _ = _materialize_ngrams(
            count_ngrams(
                docs, language_key(language_column), to_valid_utf8(text_column), order
            )
        )
        adjusted_df, _ = _materialize_ngrams(_adjust_counts(counts_df, order))
        smoothed_df, _ = _materialize_ngrams(_smooth(adjusted_df))
        entries_df, n_entries = _materialize_ngrams(
            _to_model_entries(_interpolate(smoothed_df, order))
        )

        is_common = build_top_frequency_filter(entries_df, common_entries)
        common_table = (
            entries_df.where(is_common).select("key", "bits").toArrow().sort_by("key")
        )
        arrays = {
            "keys": common_table["key"].to_numpy(),
            "bits": common_table["bits"].to_numpy(),
        }
        rare_df = (
            entries_df.where(~is_common).select("key", "correction")
            if len(common_table) < n_entries
            else None
        )
        return cls(
            order,
            MappedArrays.publish(docs.sparkSession, "kneser-ney", **arrays),
            rare_df,
        )

    def scorer(self) -> partial[Kernel]:
        """Return a factory for a kernel that maps texts and language keys to ``SCORER_SCHEMA``.

        Pass the scored rows to ``settle`` to get the final scores.
        """
        return partial(_Scorer, self.common, self.order, self.rare is not None)

    def settle(self, scored_df: DataFrame) -> DataFrame:
        """Add the corrections for ``rare_keys`` to make ``bits`` exact.

        The input is materialized, so drop text columns first. Text in an unseen language costs 8 bits per byte.
        """
        if self.rare is None:
            return scored_df.drop("rare_keys")
        row_id_column = make_temp_column_name()
        correction_column = make_temp_column_name()
        scored_df = materialize(
            scored_df.withColumn(row_id_column, monotonically_increasing_id())
        )
        matched_df = scored_df.select(
            row_id_column, explode("rare_keys").alias("key")
        ).join(self.rare, "key")
        corrections_df = matched_df.groupBy(row_id_column).agg(
            F.sum("correction").alias(correction_column)
        )
        joined_df = scored_df.drop("rare_keys").join(
            corrections_df, row_id_column, "left"
        )
        return joined_df.withColumn(
            "bits", col("bits") + zeroifnull(correction_column)
        ).drop(row_id_column, correction_column)


def _materialize_ngrams(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count an n-gram table, then coalesce it because it is far smaller than the corpus."""
    materialized_df, n_rows = materialize_with_count(df)
    return (
        materialized_df.coalesce(
            max(
                n_rows // _ROWS_PER_TASK,
                df.sparkSession.sparkContext.defaultParallelism,
            )
        ),
        n_rows,
    )


def _ngram_suffix_sql(length: str) -> str:
    return f"gram & (shiftleft(1L, 8 * ({length})) - 1)"


def _adjust_counts(counts_df: DataFrame, order: int) -> DataFrame:
    """Compute ``adjusted`` for every order ``n``: raw counts at the highest order, continuation counts below it."""
    highest_order_df = counts_df.selectExpr(
        "language", f"{order} AS n", "gram", "count", "count AS adjusted"
    )
    suffixes_df = counts_df.withColumn(
        "n", explode(lit(list(range(1, order))).cast("array<int>"))
    ).selectExpr(
        "language",
        "n",
        f"{_ngram_suffix_sql('n')} AS gram",
        "shiftright(gram, 8 * n) & 255 AS before",
        "count",
    )
    count_aggs = expr("sum(count) AS count"), expr("count(DISTINCT before) AS adjusted")
    return highest_order_df.unionByName(
        suffixes_df.groupBy("language", "n", "gram").agg(*count_aggs)
    )


def _estimate_discounts(ngrams_df: DataFrame) -> DataFrame:
    """Estimate the three ``discounts`` per language and order from the number of n-grams with counts 1 to 4."""
    counts_of_counts = [
        expr(f"count_if(adjusted = {count}) AS n{count}") for count in (1, 2, 3, 4)
    ]
    estimates = {
        k: f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        for k in (1, 2, 3)
    }
    is_valid_sql = " AND ".join(
        f"{estimate} > 0 AND {estimate} < {k}" for k, estimate in estimates.items()
    )
    estimated_discounts = array(*map(expr, estimates.values()))
    discounts = when(expr(is_valid_sql), estimated_discounts).otherwise(
        lit(list(FALLBACK_DISCOUNTS))
    )
    stats_df = ngrams_df.groupBy("language", "n").agg(
        expr("count(*) AS n_grams"), *counts_of_counts
    )
    return stats_df.select("language", "n", "n_grams", discounts.alias("discounts"))


def _smooth(ngrams_df: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's backoff weight (``backoff``)."""
    discounted_df = join_groups(
        ngrams_df, _estimate_discounts(ngrams_df), ["language", "n"], "n_grams"
    ).selectExpr(
        *ngrams_df.columns,
        "shiftright(gram, 8) AS context",
        "discounts[least(adjusted, 3) - 1] AS discount",
    )
    # A context has at most 256 continuations, so window partitions stay small.
    over_clause = "OVER (PARTITION BY language, n, context)"
    return discounted_df.selectExpr(
        "language",
        "n",
        "gram",
        "count",
        f"(adjusted - discount) / sum(adjusted) {over_clause} AS own",
        f"sum(discount) {over_clause} / sum(adjusted) {over_clause} AS backoff",
        f"if(gram = min(gram) {over_clause}, sum(count) {over_clause}, NULL) AS context_count",
    )


def _interpolate(smoothed_df: DataFrame, order: int) -> DataFrame:
    """Add ``lower``, the lower-order probability of each n-gram without its first byte, from unigrams upwards."""
    interpolated_df = smoothed_df.where("n = 1").withColumn(
        "lower", lit(1 / _BYTE_VALUES)
    )
    for length in range(2, order + 1):
        # Each window partition holds one n-gram and up to 256 next-order n-grams that have it as a suffix.
        partition_clause = f"PARTITION BY language, least(n, {length - 1}), {_ngram_suffix_sql(str(length - 1))}"
        lower_prob_sql = (
            f"coalesce(lower, max(own + backoff * lower) OVER ({partition_clause}))"
        )
        combined_df = interpolated_df.unionByName(
            smoothed_df.where(f"n = {length}"), allowMissingColumns=True
        )
        interpolated_df = combined_df.withColumn("lower", expr(lower_prob_sql))
    return interpolated_df


def _to_model_entries(ngrams_df: DataFrame) -> DataFrame:
    """Return a ``(key, count, bits, correction)`` row for every n-gram and context."""
    # A leading 1 bit distinguishes n-grams of different lengths, and negative codes identify contexts.
    code_sql = "(shiftleft(1L, 8 * n) | gram)"
    ngram_sql = f"{code_sql}, count, -log2(own + backoff * lower), -log2(own / (backoff * lower) + 1)"
    context_sql = (
        f"-shiftright({code_sql}, 8), context_count, -log2(backoff), -log2(backoff)"
    )
    stacked_df = ngrams_df.selectExpr(
        "language",
        f"stack(2, {ngram_sql}, {context_sql}) AS (code, count, bits, correction)",
    )
    return stacked_df.where("count IS NOT NULL").selectExpr(
        "xxhash64(language, code) AS key", "count", "bits", "correction"
    )


class _Scorer:
    """Scores texts using the common entries and collects the missing keys for lookup in the rare entries."""

    def __init__(self, common: MappedArrays, order: int, has_rare: bool):
        arrays = common.open()
        self.keys = arrays["keys"]
        self.bits = arrays["bits"]
        self.order = order
        self.has_rare = has_rare

    def __call__(
        self, texts: pa.Array, languages: pa.Array
    ) -> tuple[np.ndarray, pa.ListArray]:
        languages = languages.to_numpy()
        bits = np.zeros(len(texts))
        rare_key_rows = [np.empty(0, np.int64)]
        rare_keys = [np.empty(0, np.int64)]
        for language in np.unique(languages):
            row_indices = np.flatnonzero(languages == language)
            for ngrams, bounds in iter_ngram_windows(
                texts.take(row_indices), self.order
            ):
                inverse_indices, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 16)
                costs, missing_keys = self._back_off(unique_ngrams, language)
                bits[row_indices] += sum_segments(costs[inverse_indices], bounds)
                if self.has_rare:
                    n_missing = np.diff(missing_keys.offsets.to_numpy())[
                        inverse_indices
                    ]
                    rare_key_rows.append(
                        np.repeat(row_indices, sum_segments(n_missing, bounds))
                    )
                    rare_keys.append(
                        missing_keys.take(inverse_indices[n_missing > 0])
                        .flatten()
                        .to_numpy()
                    )
        return bits, group_into_lists(
            np.concatenate(rare_key_rows), np.concatenate(rare_keys), len(texts)
        )

    def _back_off(
        self, ngrams: np.ndarray, language: np.int64
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Back off each n-gram to its longest suffix in the common entries; return the costs and missing keys."""
        costs = np.zeros(len(ngrams))
        missing_indices = []
        missing_keys = []

        def accumulate_costs(indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
            keys = _xxhash64(codes, language)
            positions, found = search_sorted(self.keys, keys)
            costs[indices[found]] += self.bits[positions[found]]
            missing_indices.append(indices[~found])
            missing_keys.append(keys[~found])
            return found

        pending = np.arange(len(ngrams))
        for length in range(self.order, 0, -1):
            codes = ngrams[pending] & ngram_mask(length) | 1 << 8 * length
            found = accumulate_costs(pending, codes)
            pending = pending[~found]
            accumulate_costs(pending, -(codes[~found] >> 8))
        costs[pending] += np.log2(_BYTE_VALUES)
        return costs, group_into_lists(
            np.concatenate(missing_indices), np.concatenate(missing_keys), len(ngrams)
        )


def _xxhash64(codes: np.ndarray, language: np.int64) -> np.ndarray:
    """Reproduce Spark's ``xxhash64(language, code)``, where the first value's hash seeds the hash of the second."""
    seed = _hash_longs(np.array([language]).view(np.uint64), np.array([42], np.uint64))
    return _hash_longs(codes.view(np.uint64), seed).view(np.int64)


def _hash_longs(values: np.ndarray, seed: np.ndarray) -> np.ndarray:
    def rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
        return words << bits | words >> 64 - bits

    prime1, prime2, prime3, prime4, prime5 = _PRIMES
    state = (seed + prime5 + 8) ^ (rotate_left(values * prime2, 31) * prime1)
    state = rotate_left(state, 27) * prime1 + prime4
    state = (state ^ state >> 33) * prime2
    state = (state ^ state >> 29) * prime3
    return state ^ state >> 32
