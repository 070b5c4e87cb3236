"""Evaluate document quality using length, repetition and per-language n-gram perplexity thresholds.

Unusually high perplexity indicates garbled text, and unusually low perplexity indicates padding or boilerplate,
so each language has a lower and an upper bound. Perplexity is computed both per byte and per word: the former
is insensitive to symbols attached to every word, and the latter to separators inserted between words.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, sqrt, try_divide

from cardsieve.llm.batches import sum_segments, split_words, with_kernel_columns
from cardsieve.llm.kneser_ney import SCORER_SCHEMA, KneserNeyModel, language_key
from cardsieve.llm.text import column, to_valid_utf8
from cardsieve.operators.lookups import join_groups
from cardsieve.session import materialize

# Characters that are common in markup and spam but rare in prose.
SYMBOLS = b"#*$%&|<>"
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
UNITS = ("byte", "word")
# Round rates to 0.1% relative precision before computing quartiles, to limit their cardinality.
_RATE_DECIMALS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    The bounds lie ``band_width`` interquartile ranges outside the quartiles of a language's bits per unit, with
    a margin of at least ``min_margin`` times the lower quartile. Short texts have higher variance, so below the
    language's geometric mean length the margin is scaled by ``sqrt(mean length / text length)``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    band_width: float = 1.5
    min_margin: float = 0.03


def evaluate_quality(
    docs: DataFrame,
    model: KneserNeyModel,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the id, ``METRICS``, perplexity and quality flags for every input row, including duplicates.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated trigram.
    ``base_failed`` is true if the text is too short or too repetitive. ``kept`` is true if those checks pass
    and, for each of ``UNITS``, ``<unit>_perplexity`` is between ``<unit>_lower_band`` and
    ``<unit>_upper_band``, inclusive.

    Bounds are computed over all texts in a language, with null treated as a separate language. A text with no
    bytes or no words, such as a null text, has null perplexity for that unit and is rejected. Perplexity may be
    infinite for a very long word. Ids are passed through and may be null.
    """
    scorer_factory = model.scorer()

    def make_kernel():
        score = scorer_factory()
        return lambda texts, languages: (
            *compute_text_metrics(texts),
            pc.binary_length(texts),
            *score(texts, languages),
        )

    language = language_key(language_column).alias("language")
    text = to_valid_utf8(text_column).alias("text")
    inputs = docs.select(column(id_column).alias("id"), language, text)
    schema = ", ".join(
        [*(f"{name} bigint" for name in (*METRICS, "n_bytes")), SCORER_SCHEMA]
    )
    scored = model.settle(
        with_kernel_columns(
            inputs, make_kernel, [col("text"), col("language")], schema
        ).drop("text")
    )
    # Round away floating-point differences caused by summation order.
    rates = {
        f"{unit}_rate": F.round(try_divide("bits", f"n_{unit}s"), 9) for unit in UNITS
    }
    scored = materialize(scored.withColumns(rates))

    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    margin_scale = sqrt(greatest(try_divide("usual_bytes", "n_bytes"), lit(1.0)))
    passed, log_columns = ~base_failed, {}
    for unit in UNITS:
        rate, q1, q3 = (col(f"{unit}_{name}") for name in ("rate", "q1", "q3"))
        margin = (
            greatest(rules.band_width * (q3 - q1), rules.min_margin * q1) * margin_scale
        )
        passed &= coalesce(rate.between(q1 - margin, q3 + margin), lit(False))
        log_columns |= {
            f"{unit}_perplexity": rate,
            f"{unit}_lower_band": q1 - margin,
            f"{unit}_upper_band": q3 + margin,
        }
    return join_groups(
        scored, _compute_language_stats(scored), ["language"], "n_docs"
    ).select(
        col("id").alias(id_column),
        *METRICS,
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        *(F.pow(2.0, bits).alias(name) for name, bits in log_columns.items()),
    )


def compute_text_metrics(texts: pa.Array) -> tuple:
    """Compute the ``METRICS`` for each text."""
    words, offsets = split_words(texts)
    contents = texts.cast(pa.large_binary()).to_pylist()
    return (
        np.diff(offsets),
        sum_segments(pc.utf8_length(words).to_numpy(), offsets),
        [len(content) - len(content.translate(None, SYMBOLS)) for content in contents],
        [_count_repeated_lines(content) for content in contents],
        sum_segments(_flag_repeated_trigrams(words, offsets), offsets),
    )


def _count_repeated_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _flag_repeated_trigrams(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    encoded = words.dictionary_encode()
    n_texts = len(offsets) - 1
    codes = encoded.indices.to_numpy().astype(np.int64)
    vocab_size = len(encoded.dictionary)
    text_indices = np.repeat(np.arange(n_texts), np.diff(offsets))
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    # Factorize the bigrams first so that collision-free trigram keys fit in 64 bits.
    bigram_ids, _ = pd.factorize(
        (text_indices[starts] * vocab_size + codes[starts]) * vocab_size
        + codes[starts + 1]
    )
    repeated_starts = starts[
        pd.Index(bigram_ids * vocab_size + codes[starts + 2]).duplicated(keep=False)
    ]
    mask = np.zeros(len(words), bool)
    for i in range(3):
        mask[repeated_starts + i] = True
    return mask


def _compute_language_stats(scored: DataFrame) -> DataFrame:
    """Compute each language's bits-per-unit quartiles and geometric mean text length."""
    rates = ", ".join(
        f"'{unit}', exp(round(ln({unit}_rate), {_RATE_DECIMALS}))" for unit in UNITS
    )
    histogram = (
        scored.selectExpr(
            "language",
            "ln(n_bytes) AS size",
            f"stack({len(UNITS)}, {rates}) AS (unit, rate)",
        )
        .groupBy("language", "unit", "rate")
        .agg(
            *map(
                expr,
                ("count(*) AS n_docs", "count(size) AS n_sizes", "sum(size) AS sizes"),
            )
        )
    )
    quartiles = (
        expr(
            f"percentile(if(unit = '{unit}', rate, NULL), {quantile}, n_docs) AS {unit}_{name}"
        )
        for unit in UNITS
        for name, quantile in (("q1", 0.25), ("q3", 0.75))
    )
    return histogram.groupBy("language").agg(
        expr(f"sum(n_docs) DIV {len(UNITS)} AS n_docs"),
        expr("round(exp(try_divide(sum(sizes), sum(n_sizes)))) AS usual_bytes"),
        *quartiles,
    )
