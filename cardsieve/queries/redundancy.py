"""Correlation and multicollinearity queries that identify redundant features in the cleaned transactions."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import correlation
from cardsieve.operators.collinearity import variance_inflation
from cardsieve.plans.classifier_study import HEATMAP_PART, SPOT_CHECK_PART
from cardsieve.plans.cleaning import cleaned
from cardsieve.queries.inputs import CLEANED_CTE, unpivot_sql, load_main_transactions
from cardsieve.schema import FEATURES

HEATMAP_FEATURES = FEATURES[HEATMAP_PART]
SPOT_CHECK_FEATURES = FEATURES[SPOT_CHECK_PART]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every ordered feature pair, using rows where both values are finite."""
    return correlation.correlation_matrix(
        cleaned(load_main_transactions(spark, data_dir)), FEATURES
    )


CORRELATION_MATRIX_SQL = f"""WITH {CLEANED_CTE}, cells AS ({unpivot_sql("cleaned")})
SELECT a.feature AS col_a, b.feature AS col_b, a.pos AS pos_a, b.pos AS pos_b, count(a.x + b.x) AS n,
    nullif(corr(a.x, b.x), 'nan'::DOUBLE) AS r
FROM cells a JOIN cells b USING (row_id) GROUP BY ALL"""


def correlation_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlations among the first 15 features in wide format for plotting."""
    matrix = correlation.correlation_matrix(
        cleaned(load_main_transactions(spark, data_dir)), HEATMAP_FEATURES
    )
    return correlation.heatmap(matrix, HEATMAP_FEATURES)


CORRELATION_HEATMAP_SQL = f"""
SELECT col_a AS feature, pos_a AS pos,
    {", ".join(f"max(r) FILTER (col_b = '{name}') AS {name}" for name in HEATMAP_FEATURES)}
FROM ({CORRELATION_MATRIX_SQL}) WHERE pos_a < 15 GROUP BY ALL"""


def high_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten feature pairs, in column order, with an absolute correlation above 0.7."""
    return correlation.high_correlation_pairs(correlation_matrix(spark, data_dir))


HIGH_CORRELATION_PAIRS_SQL = f"""
SELECT (row_number() OVER (ORDER BY pos_a, pos_b))::INT AS pair_no, col_a, col_b, r
FROM ({CORRELATION_MATRIX_SQL}) WHERE pos_a < pos_b AND abs(r) > 0.7 QUALIFY pair_no <= 10"""


def vif_last_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot-check multicollinearity among the last five features using uncentered variance inflation factors."""
    return variance_inflation(
        cleaned(load_main_transactions(spark, data_dir)), SPOT_CHECK_FEATURES
    ).drop("vif_centered")


def vif_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's variance inflation factor against all others, with and without an intercept."""
    return variance_inflation(
        cleaned(load_main_transactions(spark, data_dir)), FEATURES
    )
