"""Size-checked collects and broadcasts, and skew-aware joins."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from cardsieve.errors import DataError
from cardsieve.functions.values import quoted
from cardsieve.session import materialize_with_metrics

# Maximum number of classes, models or units that a job accepts.
MAX_COLLECT_ROWS = 10_000
# Maximum size of a table broadcast to the executors.
MAX_BROADCAST_BYTES = 64 << 20
# A group is skewed if it has more rows than this and more than 1 / MAX_SKEWED_GROUPS of all rows.
SKEW_THRESHOLD_ROWS = 20_000
MAX_SKEWED_GROUPS = 10_000


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small, model-sized results via Arrow, so that reading it needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def columns_to_ddl(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a DDL schema fragment for the given columns."""
    dtypes = dict(df.dtypes)
    return ", ".join(f"{quoted(name)} {dtypes[name]}" for name in columns)


def collect_bounded(df: DataFrame, description: str) -> list[Row]:
    """Collect a small DataFrame, such as classes or model weights; raise ``DataError`` if it has too many rows."""
    rows = df.take(MAX_COLLECT_ROWS + 1)
    if len(rows) > MAX_COLLECT_ROWS:
        raise DataError(
            f"Expected at most {MAX_COLLECT_ROWS:,} {description}, but there are more"
        )
    return rows


@dataclass(frozen=True)
class Sized:
    """A materialised DataFrame with size metrics, used to choose an execution strategy."""

    frame: DataFrame
    measured: dict[str, Any]

    @classmethod
    def of(cls, df: DataFrame, **aggregates: str) -> "Sized":
        """Materialise ``df`` and compute ``n_rows``, ``n_bytes`` and the named SQL aggregates."""
        row_bytes = " + ".join(
            _estimate_bytes_sql(quoted(field.name), field.dataType)
            for field in df.schema
        )
        n_bytes = f"coalesce(sum({row_bytes}), 0)"
        return cls(
            *materialize_with_metrics(
                df, n_rows="count(*)", n_bytes=n_bytes, **aggregates
            )
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.measured["n_bytes"] <= MAX_BROADCAST_BYTES

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.frame) if self.fits_broadcast else self.frame


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal, as ``groupBy`` does."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} {'<=>' if left.schema[key].nullable else '='} {quoted(alias)}"
        for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    count_column: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Join each row to its group. ``groups`` has one row per join key, with its row count in ``count_column``.

    ``groups`` is measured and broadcast if it is small enough. Otherwise only groups above a fixed fraction of
    all rows are broadcast, which bounds their number; the rest use a shuffle join with no skewed keys. Passing
    a ``max_group_size`` within the skew threshold skips the measurement.
    """
    if max_group_size is not None and max_group_size <= SKEW_THRESHOLD_ROWS:
        return join_null_safe(df, groups, keys)

    sized_groups = _measure_groups(groups, count_column)
    if sized_groups.fits_broadcast:
        return join_null_safe(df, broadcast(sized_groups.frame), keys)
    return _join_skewed_groups(df, sized_groups, keys, count_column)


def join_high_cardinality_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Like ``join_groups``, for about as many groups as rows: only skewed groups are broadcast."""
    return _join_skewed_groups(
        df, _measure_groups(groups, count_column), keys, count_column
    )


def _measure_groups(groups: DataFrame, count_column: str) -> Sized:
    return Sized.of(
        groups,
        total=f"coalesce(sum({quoted(count_column)}), 0)",
        largest=f"coalesce(max({quoted(count_column)}), 0)",
    )


def _join_skewed_groups(
    df: DataFrame, groups: Sized, keys: Sequence[str], count_column: str
) -> DataFrame:
    threshold = max(SKEW_THRESHOLD_ROWS, groups.measured["total"] // MAX_SKEWED_GROUPS)
    if groups.measured["largest"] <= threshold:
        return join_null_safe(df, groups.frame, keys)
    skewed_groups = broadcast(
        groups.frame.where(f"{quoted(count_column)} > {threshold}")
    )
    non_skewed_df = join_null_safe(df, skewed_groups, keys, "left_anti")
    return join_null_safe(df, skewed_groups, keys).unionByName(
        join_null_safe(non_skewed_df, groups.frame, keys)
    )


def _estimate_bytes_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(dtype, StructType):
        return " + ".join(
            _estimate_bytes_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in dtype
        )
    if isinstance(dtype, ArrayType):
        return f"coalesce(aggregate({expr}, 24L, (sum, x) -> sum + {_estimate_bytes_sql('x', dtype.elementType)}), 8)"
    return (
        f"8L + coalesce(octet_length({expr}), 0)"
        if isinstance(dtype, StringType)
        else "8L"
    )
