"""Consecutive row numbers and running totals without a single-partition window."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from cardsieve.functions.values import quote_columns, quoted
from cardsieve.operators.lookups import Sized
from cardsieve.session import materialize

ID_RANGE_BITS = 14
MAX_LOCAL_SUM_ROWS = 10_000


def assign_range_partitions(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` into similarly sized partitions and add the partition id as ``range_no``."""
    # Range bounds are sampled, so materialize to give every downstream branch the same partitioning.
    return materialize(
        df.repartitionByRange(*order).withColumn("range_no", spark_partition_id())
    )


def with_preceding_total(
    df: DataFrame, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over all preceding rows. ``order`` must be a unique key.

    Large inputs are range-partitioned. Each partition is summed separately and offset by the preceding totals.
    """
    sized = Sized.of(df)
    if sized.fits_broadcast and sized.measured["n_rows"] <= MAX_LOCAL_SUM_ROWS:
        return _compute_local_running_total(sized.frame, order, value_col, output_col)

    partitioned_df = assign_range_partitions(sized.frame, order)
    totals_df = partitioned_df.groupBy("range_no").agg(F.sum(value_col).alias("_total"))
    offsets_df = _compute_local_running_total(
        totals_df, ["range_no"], "_total", "_start"
    )
    running_total_sql = f"sum({quoted(value_col)}) OVER (PARTITION BY range_no ORDER BY {quote_columns(order)})"
    return partitioned_df.join(broadcast(offsets_df), "range_no").selectExpr(
        *map(quoted, df.columns),
        f"_start + {running_total_sql} - {quoted(value_col)} AS {quoted(output_col)}",
    )


def _compute_local_running_total(
    df: DataFrame, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    table = df.toArrow().sort_by(
        [(key, "ascending") for key in order], null_placement="at_start"
    )
    table = table.append_column(
        output_col, pc.subtract(pc.cumulative_sum(table[value_col]), table[value_col])
    )
    return df.sparkSession.createDataFrame(table)


def with_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Add consecutive zero-based row numbers. The ``order`` columns and ``output_col`` come first in the result.

    ``order`` must be a unique, non-null key ending in an integer id, which bounds the number of rows
    per id range. The input is scanned twice, so materialize it first if it is expensive to compute.
    """
    *prefix_cols, id_col = order
    range_keys = [*prefix_cols, "_id_range"]
    bucketed_df = df.selectExpr(
        "*", f"shiftright({quoted(id_col)}, {ID_RANGE_BITS}) AS _id_range"
    )
    counts_df = bucketed_df.groupBy(*range_keys).agg(expr("count(*) AS _size"))
    offsets_df = with_preceding_total(counts_df, range_keys, "_size", "_offset")
    row_number_sql = f"row_number() OVER (PARTITION BY {quote_columns(range_keys)} ORDER BY {quoted(id_col)})"
    other_cols = [column for column in df.columns if column not in (*order, output_col)]
    return bucketed_df.join(offsets_df, range_keys).selectExpr(
        *map(quoted, order),
        f"_offset + {row_number_sql} - 1 AS {quoted(output_col)}",
        *map(quoted, other_cols),
    )
