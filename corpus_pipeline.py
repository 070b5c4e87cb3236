"""Convert raw documents to token ids: language identification, deduplication, source mixing and BPE encoding.

Each stage takes ``(spark, docs, sf_dir)`` and fits any models or statistics it needs on ``docs``. All but
the last return ``DOCUMENT_COLUMNS``. Extra input columns are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from cardsieve.llm.bpe import BpeCodec
from cardsieve.llm.language_id import LanguageIdentifier, filter_identified
from cardsieve.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from cardsieve.llm.queries import mix_documents, read_table, find_word_tokenizer_file
from cardsieve.llm.simhash import drop_near_duplicates
from cardsieve.llm.text import WHITESPACE
from cardsieve.session import store

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on labelled rows, set ``lang`` to its prediction, and drop unidentified rows.

    Null texts and texts without letters are dropped, as are all rows if none is labelled. Duplicate rows are kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    identified_df = filter_identified(LanguageIdentifier.fit(docs).predict(docs))
    return identified_df.withColumn("lang", col("lang_pred")).select(DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in ten or more documents, and recompute ``n_chars``.

    A document is dropped if this removes all of its words. Null text becomes an empty string.
    Duplicate rows are kept but count as one document.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    deduplicated_df = apply_keep_bitmaps(docs, build_keep_bitmaps(docs))
    filtered_df = deduplicated_df.filter(
        (col("n_dropped") == 0) | col("text").rlike(f"[^{WHITESPACE}]")
    )
    return filtered_df.withColumn("n_chars", length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id per connected component of SimHash fingerprints.

    Identical rows are also deduplicated, and all null and blank texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample domains, languages and sources to their target weights, emitting a row once per epoch that samples it.

    A null language or source forms its own group with weight 1. Null texts have no words and consume no budget.
    """
    return mix_documents(docs.select(DOCUMENT_COLUMNS)).select(DOCUMENT_COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with BPE ``token_ids`` and their count, ``n_tokens``. Null or blank text yields no tokens."""
    docs = docs.select("doc_id", "lang", "source", "text")
    return BpeCodec.compile(docs, find_word_tokenizer_file()).encode(docs).drop("text")


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
