"""Queries that append, merge, filter, split and sample transaction deliveries."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.values import nan_to_null
from cardsieve.operators import sampling
from cardsieve.operators.duplicates import deduplicate
from cardsieve.plans import deliveries
from cardsieve.plans.preparation import split_table
from cardsieve.queries.inputs import (
    FEATURE_LIST,
    LATE_CTE,
    MAIN_CTE,
    load_late_transactions,
    load_main_transactions,
)
from cardsieve.session import materialize, new_scratch_path
from cardsieve.sources.tables import load_table

SAMPLE_ROWS, PLOT_ROWS = 50_000, 5_000

_ALL_DELIVERIES_CTE = f"""{MAIN_CTE}, {LATE_CTE},
delivered AS (SELECT 'main' AS source, * FROM main UNION ALL SELECT 'late', * FROM late)"""


def append_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the late delivery to the main one by column name and renumber the rows, keeping duplicates."""
    return deliveries.append(
        {
            "main": load_main_transactions(spark, data_dir),
            "late": load_late_transactions(spark, data_dir),
        }
    )


APPEND_DELIVERIES_SQL = f"""WITH {_ALL_DELIVERIES_CTE}
SELECT source, row_id, row_number() OVER (ORDER BY source DESC, row_id) - 1 AS row_no, * EXCLUDE (source, row_id)
FROM delivered"""


def merge_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated main transactions, insert new late-arriving ones, and return the merged table."""
    table_path = new_scratch_path(spark, "merged")
    deliveries.merge(load_main_transactions(spark, data_dir), "main", table_path)
    deliveries.merge(load_late_transactions(spark, data_dir), "late", table_path)
    return deliveries.read_merged(spark, table_path)


MERGE_LATE_DELIVERY_SQL = f"""WITH {_ALL_DELIVERIES_CTE}
SELECT max(source) AS source, first(row_id ORDER BY source DESC, row_id) AS row_id,
    merchant_id, {FEATURE_LIST}, label
FROM delivered GROUP BY merchant_id, {FEATURE_LIST}, label"""


def subset_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions whose ``row_id`` appears in ``score_log``."""
    score_log_df = load_table(spark, data_dir, "score_log")
    return nan_to_null(
        sampling.subset_by_ids(load_main_transactions(spark, data_dir), score_log_df)
    )


SUBSET_BY_IDS_SQL = (
    f"WITH {MAIN_CTE} SELECT * FROM main WHERE row_id IN (SELECT row_id FROM score_log)"
)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a random 80/20 train/test split with exact sizes per label, and return each row's assignment."""
    return split_table(
        load_main_transactions(spark, data_dir), new_scratch_path(spark, "split")
    )


def uniform_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 50,000 distinct transactions, or all if there are fewer; ``in_plot`` flags 5,000 of them."""
    deduplicated_df = materialize(deduplicate(load_main_transactions(spark, data_dir)))
    flagged_df = sampling.with_nested_sample_flags(
        deduplicated_df, {"in_sample": SAMPLE_ROWS, "in_plot": PLOT_ROWS}
    )
    return flagged_df.filter("in_sample").drop("in_sample")
