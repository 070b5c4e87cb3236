"""SQL fragments for missing, finite and literal values.

Per-feature expressions are built as SQL strings so that Spark can parse them in a single call.
"""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame

INFINITY = "double('inf')"


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def quote_columns(columns: Iterable[str]) -> str:
    """Return the quoted column names, separated by commas."""
    return ", ".join(map(quoted, columns))


def double_literal(value: float | None) -> str:
    """Return a SQL double literal that Spark parses without loss of precision."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def string_at_index(texts: Iterable[str], index_expr: str) -> str:
    """Return SQL that selects the element of ``texts`` at the zero-based ``index_expr``."""
    # Hex encoding protects the strings from quoting, escape settings and variable substitution.
    literals = ", ".join(f"string(X'{text.encode().hex()}')" for text in texts)
    return f"CAST(array({literals}) AS array<string>)[{index_expr}]"


def is_finite(name: str) -> str:
    """Return a SQL predicate that is true for finite numbers, false for NaN and infinities, and null for null."""
    return f"abs(double({quoted(name)})) < {INFINITY}"


def all_finite(columns: Iterable[str]) -> str:
    """Return a SQL predicate that is true when all the columns are finite."""
    return " AND ".join(map(is_finite, columns))


def finite_or_null(name: str) -> str:
    """Return SQL that replaces the column's non-finite values with null."""
    return f"if({is_finite(name)}, {quoted(name)}, NULL)"


def is_missing(name: str) -> str:
    """Return a non-nullable SQL predicate that is true when a numeric column is null or NaN."""
    return f"nanvl({quoted(name)}, NULL) IS NULL"


def count_missing(columns: Iterable[str]) -> str:
    """Return SQL that counts null or NaN values per row across the given numeric columns."""
    return " + ".join(f"int({is_missing(name)})" for name in columns)


def get_float_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns, which can contain NaN."""
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark orders NaN above all other numbers."""
    float_columns = set(get_float_columns(df))
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if name in float_columns
                else quoted(name)
            )
            for name in df.columns
        )
    )
