"""Remove lines that repeat across a corpus, such as menus and footers, using only DataFrame operations.

Lines are shuffled as 128-bit hashes. The result is a small bitmap per document, which can be stored and
applied when the text is next read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    getbit,
    length,
    lit,
    map_from_entries,
    posexplode_outer,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from cardsieve.llm.batches import make_temp_column_name
from cardsieve.llm.text import WHITESPACE, ascii_lower, document_key, to_valid_utf8
from cardsieve.operators.lookups import join_high_cardinality_groups
from cardsieve.session import materialize

_LINE_HASH = ("hash_high", "hash_low")
# Each bitmap word covers 2^6 lines.
_WORD_SHIFT, _WORD_BITS = 6, 64


def build_keep_bitmaps(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return ``(document, keep_bitmap)`` for each document with lines to drop; ``document`` is its ``document_key``.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased.
    If a key has at least ``min_chars`` code points and appears in at least ``min_documents`` documents, all
    its occurrences are dropped. With ``keep_first``, the first by id and position is kept.

    The bitmap maps index w to a 64-bit word whose bit b is set if line 64w + b is kept. Words with no dropped
    lines are omitted. A null or empty text counts as one empty line. Rows with the same id and text count as
    one document. A null id is a valid id and sorts first.
    """
    occurrences_df = materialize(_hash_lines(docs, id_column, text_column, min_chars))
    duplicates_df = _count_documents(occurrences_df).filter(
        col("n_documents") >= min_documents
    )
    if keep_first:
        matched_df = join_high_cardinality_groups(
            occurrences_df, duplicates_df, _LINE_HASH, "n_lines"
        )
        dropped_df = matched_df.filter(struct("document", "position") != col("first"))
    else:
        dropped_df = join_high_cardinality_groups(
            occurrences_df, duplicates_df.drop("first"), _LINE_HASH, "n_lines"
        )

    grouped_by_word = dropped_df.groupBy(
        "document", shiftright("position", _WORD_SHIFT).alias("word")
    )
    words_df = grouped_by_word.agg(
        expr(f"~bit_or(shiftleft(1L, position % {_WORD_BITS})) AS bits")
    )
    bitmap = map_from_entries(sort_array(collect_list(struct("word", "bits"))))
    return words_df.groupBy("document").agg(bitmap.alias("keep_bitmap"))


def apply_keep_bitmaps(
    docs: DataFrame,
    bitmaps: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Filter each row's lines by its bitmap, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Null texts and texts whose lines are all dropped become empty strings.
    """
    key_column, bitmap_column, lines_column, filtered_column = (
        make_temp_column_name() for _ in range(4)
    )
    # The bitmaps are much smaller than the texts, so use a shuffle hash join to avoid sorting the texts.
    lookup_df = bitmaps.select(
        col("document").alias(key_column), col("keep_bitmap").alias(bitmap_column)
    ).hint("shuffle_hash")
    joined_df = docs.withColumn(key_column, document_key(id_column, text_column)).join(
        lookup_df, key_column, "left"
    )
    split_df = joined_df.withColumn(lines_column, _split_lines(text_column)).withColumn(
        filtered_column, _filter_lines_by_bitmap(col(lines_column), col(bitmap_column))
    )
    output_columns = {
        text_column: array_join(filtered_column, "\n"),
        "n_lines": size(lines_column).cast("bigint"),
        "n_dropped": (size(lines_column) - size(filtered_column)).cast("bigint"),
    }
    return split_df.withColumns(output_columns).drop(
        key_column, bitmap_column, lines_column, filtered_column
    )


def _split_lines(text_column: str) -> Column:
    return split(to_valid_utf8(text_column), "\n")


def _hash_lines(
    docs: DataFrame, id_column: str, text_column: str, min_chars: int
) -> DataFrame:
    keyed_df = docs.select(
        document_key(id_column, text_column).alias("document"),
        _split_lines(text_column).alias("lines"),
    )
    lines_df = keyed_df.select(
        "document", posexplode_outer("lines").alias("position", "line")
    )
    trimmed_df = lines_df.select(
        "document", "position", btrim("line", lit(WHITESPACE)).alias("line")
    )
    line_keys_df = trimmed_df.filter(length("line") >= min_chars).withColumn(
        "line", ascii_lower(col("line"))
    )
    hash_columns = [xxhash64(lit(name), "line").alias(name) for name in _LINE_HASH]
    return line_keys_df.select(*hash_columns, "document", "position")


def _count_documents(occurrences_df: DataFrame) -> DataFrame:
    """Return ``n_lines``, ``n_documents`` and the ``first`` occurrence for each line hash."""
    # Include the document in the range key to avoid skew: a very frequent line then spans many partitions.
    # Each partition streams through its sorted rows and emits one partial aggregate per hash.
    partitioned_df = occurrences_df.repartitionByRange(*_LINE_HASH, "document")
    document_window = Window.partitionBy(*_LINE_HASH, "document").orderBy("position")
    flagged_df = partitioned_df.withColumn(
        "is_first", row_number().over(document_window) == 1
    )
    return flagged_df.groupBy(*_LINE_HASH).agg(
        count("*").alias("n_lines"),
        count_if("is_first").alias("n_documents"),
        F.min(struct("document", "position")).alias("first"),
    )


def _filter_lines_by_bitmap(lines: Column, bitmap: Column) -> Column:
    def filter_block(bits: Column, word_index: Column) -> Column:
        block = F.slice(lines, word_index * _WORD_BITS + 1, _WORD_BITS)
        return F.filter(block, lambda _, bit_index: getbit(bits, bit_index) == 1)

    word_indices = sequence(lit(0), shiftright(size(lines) - 1, _WORD_SHIFT))
    dense_bitmap = transform(
        word_indices,
        lambda word_index: coalesce(try_element_at(bitmap, word_index), lit(-1)),
    )
    return when(bitmap.isNull(), lines).otherwise(
        flatten(transform(dense_bitmap, filter_block))
    )
