"""Find and remove duplicate rows.

Rows are duplicates when they match on every column except their id. Null equals NaN and 0.0 equals -0.0.
Rows are grouped by their actual values, so each task pre-aggregates its duplicates before the
shuffle and hash collisions cannot merge distinct rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from cardsieve.functions.values import get_float_columns, quote_columns, quoted

MAX_BROADCAST_FINGERPRINTS = 5_000_000

# Doubles are compared as arrays to keep generated code short. An array's sign bits must fit in one bigint.
_ARRAY_WIDTH = 60


class _ColumnPacker:
    """Builds SQL expressions that pack a DataFrame's columns into a few grouping ``keys`` and unpack them again."""

    def __init__(self, df: DataFrame, exclude: Sequence[str]):
        self._columns = [name for name in df.columns if name not in exclude]
        self._floating = set(get_float_columns(df))
        double_columns = [
            name
            for name, dtype in df.dtypes
            if dtype == "double" and name not in exclude
        ]
        self._others = [name for name in self._columns if name not in double_columns]
        self.arrays = {
            f"_doubles_{start}": double_columns[start : start + _ARRAY_WIDTH]
            for start in range(0, len(double_columns), _ARRAY_WIDTH)
        }
        self.keys = [*map(quoted, self._others), *self.arrays]

    def packed(self) -> list[str]:
        array_exprs = (
            f"array({', '.join(map(self._value, names))})"
            for names in self.arrays.values()
        )
        exprs = [*map(self._value, self._others), *array_exprs]
        return [f"{expr} AS {key}" for expr, key in zip(exprs, self.keys, strict=True)]

    def unpacked(self) -> list[str]:
        element_exprs = {
            name: f"get({array}, {i}) AS {quoted(name)}"
            for array, names in self.arrays.items()
            for i, name in enumerate(names)
        }
        return [element_exprs.get(name, quoted(name)) for name in self._columns]

    def _value(self, name: str) -> str:
        return (
            f"nanvl({quoted(name)}, NULL)" if name in self._floating else quoted(name)
        )


def group_duplicates(df: DataFrame, order_by: Sequence[str] = ("row_id",)) -> DataFrame:
    """Return the first row of each duplicate group, with its size (``n_copies``) and last sort key (``last_copy``).

    The row is unchanged except that NaN becomes null. An existing ``row_no`` column is excluded from the
    comparison and dropped.
    """
    packer = _ColumnPacker(df, [*order_by, "row_no"])
    ids = quote_columns(order_by)
    sort_key, first_ids = (
        (ids, f"_first AS {ids}")
        if len(order_by) == 1
        else (f"struct({ids})", "_first.*")
    )
    # Grouping normalises -0.0 to 0.0, so preserve the first row's negative zeros in a bitmask.
    sign_masks = (
        f"min_by({_encode_zero_signs(array)}, _place) AS _signs{array}"
        for array in packer.arrays
    )
    aggregates = (
        "min(_place) AS _first",
        "max(_place) AS last_copy",
        "count(*) AS n_copies",
        *sign_masks,
    )
    return (
        df.selectExpr(f"{sort_key} AS _place", *packer.packed())
        .groupBy(*packer.keys)
        .agg(*map(F.expr, aggregates))
        .withColumns(
            {array: F.expr(_restore_zero_signs(array)) for array in packer.arrays}
        )
        .selectExpr(first_ids, *packer.unpacked(), "n_copies", "last_copy")
    )


def deduplicate(df: DataFrame, order_by: Sequence[str] = ("row_id",)) -> DataFrame:
    """Remove duplicate rows, keeping the first according to ``order_by``."""
    return group_duplicates(df, order_by).drop("n_copies", "last_copy")


def summarize_test_leakage(
    split_df: DataFrame, id_column: str = "row_id", label_column: str = "label"
) -> DataFrame:
    """Count test rows that have a duplicate in the train set, as ``(label, n_test, n_leaked, leaked_share)``."""
    packer = _ColumnPacker(split_df, [id_column, label_column, "split"])
    return (
        split_df.selectExpr("split", quoted(label_column), *packer.packed())
        .groupBy(label_column, *packer.keys)
        .agg(
            F.expr("count_if(split = 'test') AS n_test"),
            F.expr("bool_or(split = 'train') AS in_train"),
        )
        .groupBy(label_column)
        .agg(
            F.expr("sum(n_test) AS n_test"),
            F.expr("sum(if(in_train, n_test, 0)) AS n_leaked"),
        )
        .selectExpr("*", "try_divide(n_leaked, n_test) AS leaked_share")
    )


def drop_existing_rows(
    new_df: DataFrame, existing_df: DataFrame, max_rows: int, id_column: str = "row_id"
) -> DataFrame:
    """Drop rows whose content is in ``existing_df``. ``new_df`` must be deduplicated, with at most ``max_rows`` rows."""
    content_expr = (
        f"struct({', '.join(_ColumnPacker(new_df, [id_column]).packed())}) AS _content"
    )
    new_df = new_df.selectExpr("*", content_expr)
    existing_df = existing_df.selectExpr(content_expr)
    if max_rows <= MAX_BROADCAST_FINGERPRINTS:
        # Prefilter with a broadcast semi-join to avoid shuffling existing rows that cannot match.
        fingerprints = broadcast(new_df.selectExpr("xxhash64(_content) AS fingerprint"))
        existing_df = existing_df.join(
            fingerprints, F.expr("xxhash64(_content) = fingerprint"), "left_semi"
        )
    return new_df.join(existing_df, "_content", "left_anti").drop("_content")


def _encode_zero_signs(array: str) -> str:
    sign_mask = f"aggregate(reverse({array}), 0L, (bits, x) -> bits * 2 + if(x = 0 AND pow(x, -1) < 0, 1, 0))"
    return f"if(array_contains({array}, 0D), {sign_mask}, 0L)"


def _restore_zero_signs(array: str) -> str:
    signed_array = (
        f"transform({array}, (x, i) -> if(getbit(_signs{array}, i) = 1, -abs(x), x))"
    )
    return f"if(_signs{array} = 0, {array}, {signed_array})"
