"""Column expressions shared by the text operators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    struct,
    translate,
    when,
    xxhash64,
)

from cardsieve.functions.values import quoted

# Word delimiters: space and U+0009 through U+000D.
WHITESPACE = " \t\n\x0b\x0c\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains a dot."""
    return col(quoted(name))


def to_valid_utf8(name: str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with an empty string and invalid byte sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # ``lower`` is several times faster than ``translate`` and is equivalent for ASCII-only text.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def word_count(text: Column) -> Column:
    """Count the words delimited by ``WHITESPACE``."""
    return regexp_count(text, lit(f"[^{WHITESPACE}]+")).cast("bigint")


def document_key(id_column: str, text_column: str) -> Column:
    """Build an ``(id, text_hash)`` key for joining results back to rows, even when ids are null or duplicated.

    Rows with the same id and text share a key and are treated as one document.
    """
    return struct(
        column(id_column).alias("id"),
        xxhash64(to_valid_utf8(text_column)).alias("text_hash"),
    )
