"""Predefined queries that run the text operators over full tables. Each takes ``(spark, data_dir)``.

Long texts are returned as digests so that runs are cheap to compare. Queries that can be expressed in SQL
are followed by their DuckDB equivalent.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from cardsieve.llm.bpe import BpeCodec
from cardsieve.llm.chat_format import (
    format_conversations,
    extract_masked_texts,
    parse_turns,
)
from cardsieve.llm.exact_dedup import find_exact_duplicates
from cardsieve.llm.kneser_ney import KneserNeyModel
from cardsieve.llm.language_id import LanguageIdentifier
from cardsieve.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from cardsieve.llm.mixing import Mixture, lookup_by_name
from cardsieve.llm.quality import evaluate_quality
from cardsieve.llm.secret_scan import STRONG_DETECTORS, scan_secrets
from cardsieve.llm.simhash import find_near_duplicates
from cardsieve.llm.text import to_valid_utf8, word_count
from cardsieve.llm.url_filter import ALLOW, BLOCK, UrlFilter
from cardsieve.operators.lookups import create_small_df
from cardsieve.sources.folders import join_path

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

# Training mixture configuration. Unlisted sources default to the web domain, and missing weights default to 1.
SOURCE_DOMAINS = {f"src{n}": "books" for n in range(10, 15)} | {
    f"src{n}": "forums" for n in range(15, 20)
}
MIXTURE_WEIGHTS = {
    "domain": {"web": 5.0, "books": 3.0, "forums": 2.0},
    "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0},
    "source": {"src0": 6.0},
}
MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def find_word_tokenizer_file(tokenizer_dir: str | None = None) -> Path:
    """Return the path of the word-level BPE file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    predictions = LanguageIdentifier.fit(docs.filter("NOT held_out")).predict(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Pages that match no rule are allowed."""
    url_filter = UrlFilter.compile(
        create_small_df(spark, URL_RULES, "host string, path string, verdict string")
    )
    return url_filter.judge(
        read_table(spark, data_dir, "pages").select("page_id", "url")
    ).drop("url")


_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parsed AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def conversation_digests(turns: DataFrame, **format_options) -> DataFrame:
    """Format conversations, then hash the turns and loss-masked text parsed back from the output."""
    formatted = col("formatted")
    turn_texts = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts = format_conversations(turns, **format_options)
    parsed = parts.withColumn("turns", parse_turns(formatted, col("open_role"))).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join(turn_texts, "").alias("listed"),
        array_join(extract_masked_texts(formatted, col("loss_spans")), "").alias(
            "loss"
        ),
        length(formatted).alias("n_chars"),
    )
    # Per-part SHA-256 digests cannot be merged, so reassemble long conversations before hashing.
    joined = (
        array_join(sort_array(collect_list(struct("part", c)))[c], "")
        for c in ("listed", "loss")
    )
    reassembled = (
        parsed.filter("part IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sum("n_turns"), *joined, F.sum("n_chars"))
    )
    return (
        parsed.filter("part IS NULL")
        .drop("part")
        .union(reassembled)
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(listed, 256) AS turns_sha256",
            "bigint(length(loss)) AS loss_chars",
            "sha2(loss, 256) AS loss_sha256",
            "n_chars AS formatted_chars",
        )
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, and return each document's line counts and digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = apply_keep_bitmaps(docs, build_keep_bitmaps(docs))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'), {_LOWER}) AS key FROM lines),
judged AS (SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, perplexity and quality flags, using a model fit on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(docs, KneserNeyModel.fit(docs))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, plus all its spans as 'kind:start:end'."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in STRONG_DETECTORS),
        sha2(format_spans(F.filter("spans", lambda span: span["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenized = BpeCodec.compile(
        docs, find_word_tokenizer_file(tokenizer_dir)
    ).round_trip(docs)
    digests = sha2("packed_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return tokenized.select("doc_id", "n_tokens", *digests)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and the group's canonical document."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = f"""
WITH folded AS (SELECT doc_id, translate(coalesce(text, ''), {_LOWER}) AS content FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM folded WINDOW copies AS (PARTITION BY content)
"""


def mix_documents(docs: DataFrame) -> DataFrame:
    """Sample a training mixture sized to the word count of ``docs``, adding ``domain``, ``n_words`` and ``epoch``."""
    domain = lookup_by_name("source", SOURCE_DOMAINS, "web")
    docs = docs.withColumns(
        {"domain": domain, "n_words": word_count(to_valid_utf8("text"))}
    )
    weights = {
        level: lookup_by_name(level, level_weights, 1.0)
        for level, level_weights in MIXTURE_WEIGHTS.items()
    }
    return Mixture.plan(docs, weights, col("n_words"), max_epochs=MAX_EPOCHS).select(
        docs
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per sampled document and epoch."""
    sampled = mix_documents(read_table(spark, data_dir, "documents"))
    return sampled.select("doc_id", "epoch", "domain", "lang", "source", "n_words")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    grouped = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
