"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardsieve.operators.lookups import create_small_df

SYLLABLES = {
    "en": ["th", "er", "on", "an", "ing", "ly", "sh", "wh"],
    "fr": ["é", "eau", "que", "ou", "ment", "ai", "ç", "elle"],
    "ru": ["ст", "но", "ени", "ов", "ка", "пр", "ый", "то"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "ÉCOLE École école İSTANBUL ΟΔΟΣ \u212a",
    "no\u00a0break\u2003wide\u0085next\u2028line\x1cfield",
    "🙂 e\u0301 \x00 日本語のテキスト\r\nsecond line\r\n",
    "12 34 !! ??",
]

# Possible input column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "id row key count value line lines position document fingerprint content weight bucket leaf size epoch cut_off "
    "score lang_pred host path rule verdict parts spans language bits rate kept n_words n_tokens n_lines a.b"
).split()


def generate_text(language: str, n_words: int, seed: int) -> str:
    """Generate random words of one to three of the language's syllables, with about 12 words per line."""
    rng = random.Random(f"{language}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    return "".join(
        word + ("\n" if rng.random() < 0.08 else " ") for word in words
    ).strip()


def table(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame, adding each conflicting column not in ``schema`` with the value 'mine'."""
    df = create_small_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {
            name: lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def with_edge_case_ids(texts) -> list[tuple]:
    """Assign sequential ids from 0, then append a duplicate of the last row and two rows with null ids."""
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        (None, rows[-1][1]),
        (None, "a text of a row that has no id"),
    ]
