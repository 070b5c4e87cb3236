"""Union and merge input batches that share column names but may differ in column order or types."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardsieve.functions.values import nan_to_null, quoted
from cardsieve.operators.duplicates import deduplicate, drop_existing_rows
from cardsieve.operators.numbering import with_row_numbers
from cardsieve.schema import (
    ID_COLUMNS,
    FEATURES_AND_LABEL,
    require_same_columns,
    require_transaction_schema,
)
from cardsieve.sources.outputs import append_once, get_max_partition_value

logger = logging.getLogger(__name__)


class MergeReport(NamedTuple):
    """The number of rows inserted and skipped by a merge."""

    inserted: int
    skipped: int


def conform_schema(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, casting ids to bigint and the features and label to double."""
    dtypes = {
        **dict.fromkeys(ID_COLUMNS, "bigint"),
        **dict.fromkeys(FEATURES_AND_LABEL, "double"),
    }
    return df.selectExpr(
        *(
            f"{dtypes.get(name, '')}({quoted(name)}) AS {quoted(name)}"
            for name in columns
        )
    )


def append(dfs_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union the batches, adding their ``source`` and a consecutive ``row_no`` across them in input order."""
    first_df = next(iter(dfs_by_source.values()))
    dfs = []
    for i, (source, df) in enumerate(dfs_by_source.items()):
        require_same_columns(first_df, df)
        dfs.append(
            conform_schema(df, first_df.columns).withColumns(
                {"turn": lit(i), "source": lit(source)}
            )
        )
    numbered_df = with_row_numbers(
        nan_to_null(reduce(DataFrame.unionByName, dfs)), ["turn", "row_id"]
    )
    return numbered_df.select(
        "source",
        *(name for name in numbered_df.columns if name not in ("turn", "source")),
    )


def merge(batch_df: DataFrame, source: str, table_path: str) -> MergeReport:
    """Insert the first occurrence of each transaction missing from the target table, creating the table if needed.

    Existing rows are never rewritten. New rows are appended atomically, so the merge is idempotent
    and can be rerun or retried after a failure without inserting duplicates.
    """
    require_transaction_schema(batch_df)
    spark = batch_df.sparkSession
    n_rows = batch_df.count()
    last_merge_no = get_max_partition_value(spark, table_path, "merge_no")
    if last_merge_no is None:
        new_df = deduplicate(conform_schema(batch_df, batch_df.columns))
    else:
        existing_df = read_merged(spark, table_path).drop("source")
        require_same_columns(existing_df, batch_df)
        new_df = drop_existing_rows(
            deduplicate(conform_schema(batch_df, existing_df.columns)),
            existing_df,
            n_rows,
        )

    inserts_df = new_df.select(lit(source).alias("source"), "*")
    n_inserted = append_once(
        inserts_df, table_path, f"merge_no={(last_merge_no or 0) + 1}"
    )
    report = MergeReport(n_inserted, n_rows - n_inserted)
    logger.info("Merged delivery %s: %d rows inserted, %d skipped", source, *report)
    return report


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table maintained by ``merge``."""
    return spark.read.parquet(table_path).drop("merge_no")
