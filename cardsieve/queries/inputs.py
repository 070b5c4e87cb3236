"""Shared query inputs, each defined as a DataFrame and as a DuckDB common table expression (CTE)."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.classification import labelled_scores
from cardsieve.schema import FEATURES, NOISE_CLUSTER
from cardsieve.sources.tables import filter_complete_points, load_table

FEATURE_LIST = ", ".join(FEATURES)
# Detect NaN by casting to text, because DuckDB may optimize away isnan based on Parquet statistics.
NAN_TO_NULL_FEATURES_SQL = ", ".join(
    f"if({name}::TEXT LIKE '%nan', NULL, {name}) AS {name}" for name in FEATURES
)
ALL_FINITE_SQL = " AND ".join(f"isfinite({name})" for name in FEATURES)
MISSING_COUNT_SQL = " + ".join(
    f"coalesce(isnan({name}), true)::INT" for name in (*FEATURES, "label")
)
QUARTILE_COLUMNS_SQL = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3"


def unpivot_sql(table: str, columns: tuple[str, ...] = FEATURES) -> str:
    """Build DuckDB SQL to unpivot ``columns`` to ``(row_id, label, pos, feature, x)``; non-finite x becomes null."""
    values_sql = ", ".join(
        f"if(isfinite({name}), {name}::DOUBLE, NULL)" for name in columns
    )
    return f"""SELECT row_id, label, unnest(range({len(columns)}))::INT AS pos,
        unnest({list(columns)}) AS feature, unnest([{values_sql}]) AS x FROM {table}"""


def load_main_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the main delivery of transactions."""
    return load_table(spark, data_dir, "card_txns")


def load_late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the late-arriving delivery, which has a different column order and a label of type double."""
    return load_table(spark, data_dir, "late_txns")


MAIN_CTE = f"main AS (SELECT row_id, merchant_id, {NAN_TO_NULL_FEATURES_SQL}, label FROM card_txns)"
LATE_CTE = f"""late AS (
    SELECT row_id, merchant_id, {NAN_TO_NULL_FEATURES_SQL}, if(label::TEXT LIKE '%nan', NULL, label) AS label FROM late_txns)"""
DEDUPLICATED_CTE = f"""{MAIN_CTE},
firsts AS (SELECT min(row_id) AS row_id, merchant_id, {FEATURE_LIST}, label FROM main GROUP BY ALL)"""
OUTLIER_FILTER_CTE = """fences AS (
    SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
          FROM firsts WHERE label = 0 AND isfinite(amount))),
cleaned AS (SELECT firsts.* FROM firsts, fences WHERE label = 1 OR amount BETWEEN lower_fence AND upper_fence)"""
CLEANED_CTE = f"{DEDUPLICATED_CTE}, {OUTLIER_FILTER_CTE}"


def load_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load logged scores joined to their labels, keeping rows with a finite score and a label of 0 or 1."""
    return labelled_scores(
        load_table(spark, data_dir, "score_log"),
        load_main_transactions(spark, data_dir),
    )


SCORES_CTE = """scored AS (
    SELECT scorer, label, score, (score > 0.5)::INT AS prediction
    FROM (SELECT DISTINCT * FROM score_log) JOIN card_txns USING (row_id)
    WHERE isfinite(score) AND label IN (0, 1))"""


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the points with a complete feature vector as ``(id, features, label)``."""
    return filter_complete_points(load_table(spark, data_dir, "feature_points"))


POINTS_CTE = """points AS MATERIALIZED (
    SELECT * FROM feature_points
    WHERE len(features) = 30 AND len([x FOR x IN features IF isfinite(x)]) = 30)"""


def assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct analyst-provided cluster assignments as ``(run, id, cluster)``."""
    segments_df = load_table(spark, data_dir, "point_segments").filter(
        "cluster_no IS NOT NULL"
    )
    return segments_df.selectExpr(
        "run_name AS run", "point_id AS id", "cluster_no AS cluster"
    ).distinct()


ASSIGNMENTS_CTE = (
    "assigned AS (SELECT DISTINCT * FROM point_segments WHERE cluster_no IS NOT NULL)"
)


def load_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load non-noise cluster assignments joined to the feature vectors and labels of complete points."""
    clustered_df = assignments(spark, data_dir).filter(f"cluster != {NOISE_CLUSTER}")
    return clustered_df.join(points(spark, data_dir), "id").selectExpr(
        "*", "1L AS weight"
    )


CLUSTER_MEMBERS_CTE = f"""{POINTS_CTE}, {ASSIGNMENTS_CTE},
members AS MATERIALIZED (SELECT * FROM assigned JOIN points USING (point_id) WHERE cluster_no <> -1),
runs AS (
    SELECT run_name, count(*) AS n_scored, count(DISTINCT cluster_no) AS n_clusters
    FROM members GROUP BY run_name HAVING n_clusters >= 2)"""
