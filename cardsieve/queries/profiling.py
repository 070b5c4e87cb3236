"""Data profiling queries for raw transactions."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.values import nan_to_null, string_at_index
from cardsieve.operators import profile
from cardsieve.operators.duplicates import group_duplicates
from cardsieve.operators.histograms import density_histograms
from cardsieve.operators.quantiles import quartiles_per_group
from cardsieve.plans.cleaning import build_quality_report
from cardsieve.queries.inputs import (
    DEDUPLICATED_CTE,
    MAIN_CTE,
    MISSING_COUNT_SQL,
    QUARTILE_COLUMNS_SQL,
    unpivot_sql,
    load_main_transactions,
)
from cardsieve.schema import (
    FEATURES,
    ID_COLUMNS,
    FEATURES_AND_LABEL,
    require_transaction_schema,
)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with counts of rows, columns, fraud cases, missing values, duplicates and rule violations."""
    transactions = load_main_transactions(spark, data_dir)
    require_transaction_schema(transactions)
    return build_quality_report(group_duplicates(transactions))


DATA_QUALITY_REPORT_SQL = f"""WITH {DEDUPLICATED_CTE}
SELECT count(*) AS n_rows, 31 AS n_columns, count(*) FILTER (label = 1) AS n_fraud,
    coalesce(sum(gaps), 0)::BIGINT AS n_missing_cells, count(*) FILTER (gaps > 0) AS n_incomplete_rows,
    (SELECT count(*) FROM firsts) AS n_distinct_rows, count(*) - (SELECT count(*) FROM firsts) AS n_duplicates,
    (SELECT count(*) FROM firsts WHERE amount < 0) AS n_negative_amount,
    (SELECT count(*) FROM firsts WHERE time_s < 0) AS n_negative_time
FROM (SELECT label, {MISSING_COUNT_SQL} AS gaps FROM card_txns)"""


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's position, type and counts of present and missing (null or NaN) values."""
    return profile.schema_profile(load_main_transactions(spark, data_dir))


SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {pos} AS pos,
        replace(lower(typeof(min({name}))), 'integer', 'int') AS data_type,
        count(*) FILTER (NOT isnan({name})) AS n_present, count(*) - n_present AS n_missing FROM card_txns"""
    for pos, name in enumerate((*ID_COLUMNS, *FEATURES_AND_LABEL))
)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each feature and the label."""
    return profile.describe(load_main_transactions(spark, data_dir), FEATURES_AND_LABEL)


DESCRIBE_COLUMNS_SQL = f"""
SELECT feature AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    {QUARTILE_COLUMNS_SQL}, max(x) AS max_value
FROM ({unpivot_sql("card_txns", FEATURES_AND_LABEL)}) GROUP BY feature"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and percentage for each label."""
    return profile.class_distribution(load_main_transactions(spark, data_dir))


CLASS_DISTRIBUTION_SQL = """
SELECT label, count(*) AS n_rows, round_even(100 * count(*) / sum(count(*)) OVER (), 4) AS pct
FROM card_txns WHERE label IS NOT NULL GROUP BY label"""


def head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five transactions by ``row_id``."""
    return nan_to_null(profile.head_and_tail(load_main_transactions(spark, data_dir)))


HEAD_AND_TAIL_SQL = f"""WITH {MAIN_CTE}
(SELECT 'head' AS side, * FROM main ORDER BY row_id LIMIT 5)
UNION ALL (SELECT 'tail', * FROM main ORDER BY row_id DESC LIMIT 5)"""


def feature_quartiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of each feature per label to compare fraud and non-fraud distributions."""
    return profile.quartiles_by_class(load_main_transactions(spark, data_dir), FEATURES)


FEATURE_QUARTILES_BY_CLASS_SQL = f"""
SELECT label, feature, count(x) AS n, {QUARTILE_COLUMNS_SQL}
FROM ({unpivot_sql("card_txns")}) WHERE label IS NOT NULL GROUP BY label, feature"""


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each feature in a single pass, with a relative rank error of at most 0.001."""
    return profile.estimated_quartiles(
        load_main_transactions(spark, data_dir), FEATURES
    )


def amount_quartiles_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact amount quartiles per merchant, tolerating data skew across merchants."""
    merchant_txns_df = load_main_transactions(spark, data_dir).filter(
        "merchant_id IS NOT NULL"
    )
    return quartiles_per_group(merchant_txns_df, "amount", ["merchant_id"])


AMOUNT_QUARTILES_BY_MERCHANT_SQL = f"""
SELECT merchant_id, count(*) AS n, {QUARTILE_COLUMNS_SQL}
FROM (SELECT merchant_id, amount AS x FROM card_txns)
WHERE merchant_id IS NOT NULL AND isfinite(x) GROUP BY merchant_id"""


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin density histogram for each feature."""
    bins_df = density_histograms(load_main_transactions(spark, data_dir), FEATURES)
    return bins_df.selectExpr(
        f"{string_at_index(FEATURES, 'pos')} AS feature", "*"
    ).drop("pos")


def histogram_sql(source_sql: str, group_keys: str) -> str:
    """Build DuckDB SQL for 50-bin histograms of column ``x`` in ``source_sql``, grouped by ``group_keys``."""
    return f"""WITH finite AS (SELECT * FROM ({source_sql}) WHERE isfinite(x)),
ranges AS (
    SELECT {group_keys}, count(*) AS total, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0) AS hi, (hi - lo) / 50 AS width
    FROM finite GROUP BY {group_keys}),
filled AS (
    SELECT {group_keys}, least(49, floor(50 * (x - lo) / (hi - lo)))::INT AS bin_no, count(*) AS found
    FROM finite JOIN ranges USING ({group_keys}) GROUP BY ALL)
SELECT {group_keys}, bin_no, lo + (bin_no + 0.5) * width AS bin_center, width, coalesce(found, 0) AS n,
    n / (total * width) AS density
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges) LEFT JOIN filled USING ({group_keys}, bin_no)"""


FEATURE_HISTOGRAMS_SQL = histogram_sql(unpivot_sql("card_txns"), "feature")
