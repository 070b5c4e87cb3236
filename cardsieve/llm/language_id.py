"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a byte-level context tree, which is not updated during scoring. A text is assigned to the
language whose tree encodes it in the fewest bits. Escapes follow method C (Moffat, 1990), with exclusion.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from cardsieve.llm.batches import search_sorted, sum_segments, with_kernel_columns
from cardsieve.llm.byte_grams import count_ngrams, ngram_mask, iter_ngram_windows
from cardsieve.llm.mapped import broadcast_with_code
from cardsieve.llm.text import column, to_valid_utf8
from cardsieve.operators.lookups import collect_bounded, create_small_df

UNDETERMINED = "und"
# Baseline cost of a byte without a model.
UNCOMPRESSED_BITS_PER_BYTE = 8.0
_RANDOM_RANGE = 1 << 53


@dataclass(frozen=True)
class _ContextTreeLevel:
    """The nodes at one depth of a context tree and the bytes observed after each, in sorted order."""

    contexts: np.ndarray
    escape_bits: np.ndarray
    grams: np.ndarray
    symbol_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """One language's context tree, rooted at the empty context. Dropping a node's first byte gives its parent."""

    depths: list[_ContextTreeLevel]

    @classmethod
    def grow(cls, ngrams: np.ndarray, counts: np.ndarray, order: int) -> "ContextTree":
        """Build the tree from counts of n-grams made up of ``order`` context bytes and one predicted byte."""
        levels = []
        for depth in range(order + 1):
            suffixes, inverse_indices = np.unique(
                ngrams & ngram_mask(depth + 1), return_inverse=True
            )
            suffix_counts = np.bincount(inverse_indices, counts)
            contexts, context_indices = np.unique(suffixes >> 8, return_inverse=True)
            escape_counts = np.bincount(context_indices)
            totals = np.bincount(context_indices, suffix_counts) + escape_counts
            if levels:
                parent = levels[-1]
                parent_bits = parent.symbol_bits[
                    np.searchsorted(parent.grams, suffixes & ngram_mask(depth))
                ]
            else:
                parent_bits = np.full(len(suffixes), UNCOMPRESSED_BITS_PER_BYTE)
            # An escape excludes the bytes seen at this node, so the parent's remaining probabilities are rescaled.
            # The factor depends only on the node, so it is precomputed here as part of the escape cost.
            remaining_mass = 1 - np.bincount(context_indices, np.exp2(-parent_bits))
            escape_bits = -np.log2(escape_counts / totals / remaining_mass)
            levels.append(
                _ContextTreeLevel(
                    contexts,
                    escape_bits,
                    suffixes,
                    -np.log2(suffix_counts / totals[context_indices]),
                )
            )
        return cls(levels)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self.depths))):
            suffixes = ngrams[pending] & ngram_mask(depth + 1)
            positions, symbol_found = search_sorted(level.grams, suffixes)
            bits[pending[symbol_found]] += level.symbol_bits[positions[symbol_found]]
            pending = pending[~symbol_found]
            positions, context_found = search_sorted(
                level.contexts, suffixes[~symbol_found] >> 8
            )
            bits[pending[context_found]] += level.escape_bits[positions[context_found]]
        bits[pending] += UNCOMPRESSED_BITS_PER_BYTE
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one static context tree per language, in alphabetical order."""

    trees: dict[str, ContextTree]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        order: int = 4,
        sample_bytes: int = 4 << 20,
        max_grams: int = 1_000_000,
        seed: int = 42,
    ) -> "LanguageIdentifier":
        """Train on the rows that have a language and a non-empty text, deduplicating texts within each language.

        A language with more than ``sample_bytes`` of text is trained on a seeded sample of whole texts,
        which has that size on average and is never empty. To bound the broadcast size, the trees keep at
        most ``max_grams`` highest-order n-grams in total, ranked by frequency within their language. Raises
        ``DataError`` if the language column has over 10,000 distinct values, too many to be language labels.
        """
        text = to_valid_utf8(text_column)
        training_df = labelled_df.select(
            column(language_column).cast("string").alias("name"),
            text.alias("text"),
            (pmod(xxhash64(lit(seed), text), lit(_RANDOM_RANGE)) / _RANDOM_RANGE).alias(
                "draw"
            ),
        ).where("name IS NOT NULL AND text != ''")
        sizes_df = training_df.groupBy("name").agg(
            F.sum(octet_length("text")), F.min("draw")
        )
        languages = sorted(collect_bounded(sizes_df, "languages"))
        quotas = [
            (
                name,
                language_id,
                max(sample_bytes / n_bytes, min_draw),
                min(n_bytes, sample_bytes),
            )
            for language_id, (name, n_bytes, min_draw) in enumerate(languages)
        ]
        schema = "name string, language bigint, rate double, n_bytes bigint"
        quotas = broadcast(create_small_df(labelled_df.sparkSession, quotas, schema))

        sample_df = (
            training_df.join(quotas, "name")
            .where("draw <= rate")
            .select("language", "text")
            .distinct()
        )
        counts_df = count_ngrams(
            sample_df, col("language"), col("text"), order + 1
        ).join(quotas, "language")
        top_ngrams_df = counts_df.orderBy(
            expr("count / n_bytes").desc(), "language", "gram"
        ).limit(max_grams)
        language_ids, ngrams, counts = (
            c.to_numpy()
            for c in top_ngrams_df.select("language", "gram", "count").toArrow()
        )
        trees = {
            languages[language_id]["name"]: ContextTree.grow(
                ngrams[language_ids == language_id],
                counts[language_ids == language_id],
                order,
            )
            for language_id in np.unique(language_ids)
        }
        return cls(trees)

    def predict(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred``, its posterior probability ``score`` and its ``bits_per_byte`` to every row.

        Predictions use the full text and no other columns. Ties are broken alphabetically by language. Texts
        that are null or have no letters get 'und' with score 0 and null bits, as do all texts if the model is empty.
        """
        text = to_valid_utf8(text_column)
        load_trees = broadcast_with_code(docs.sparkSession, self.trees)
        schema = "lang_pred string, score double, bits_per_byte double"
        return with_kernel_columns(
            docs,
            lambda: partial(_predict_batch_languages, load_trees()),
            [text, text.rlike(r"\p{L}")],
            schema,
        )


def compute_code_lengths(trees: Sequence[ContextTree], texts: pa.Array) -> np.ndarray:
    """Return a matrix of exact code lengths in bits, with one row per text and one column per tree."""
    bits = np.zeros((len(texts), len(trees)))
    for ngrams, bounds in iter_ngram_windows(
        texts, max(len(tree.depths) for tree in trees)
    ):
        inverse_indices, unique_ngrams = pd.factorize(
            ngrams, sort=True, size_hint=1 << 16
        )
        for tree_index, tree in enumerate(trees):
            bits[:, tree_index] += sum_segments(
                tree.code_lengths(unique_ngrams)[inverse_indices], bounds
            )
    return bits


def _predict_batch_languages(
    trees: dict[str, ContextTree], texts: pa.Array, has_letter: pa.Array
) -> tuple:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores, bits_per_byte = np.zeros((2, len(texts)))
    is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(trees)
    if is_scorable.any():
        texts = texts.filter(is_scorable)
        bits = compute_code_lengths(list(trees.values()), texts)
        min_bits = bits.min(axis=1)
        labels[is_scorable] = np.array(list(trees), object)[bits.argmin(axis=1)]
        scores[is_scorable] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte[is_scorable] = min_bits / pc.binary_length(texts).to_numpy()
    return labels, scores, pa.array(bits_per_byte, mask=~is_scorable)


def filter_identified(predictions_df: DataFrame, min_score: float = 0.65) -> DataFrame:
    """Keep rows with an identified language that scores at least ``min_score`` and whose model compresses the text."""
    return predictions_df.where(
        (col("score") >= min_score)
        & (col("bits_per_byte") < UNCOMPRESSED_BITS_PER_BYTE)
    )
