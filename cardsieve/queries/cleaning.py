"""Deduplication and outlier removal queries, with before-and-after statistics."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.duplicates import deduplicate, group_duplicates
from cardsieve.operators.numbering import with_row_numbers
from cardsieve.operators.profile import negative_values
from cardsieve.plans.cleaning import VALIDATION_RULES, StageCounts, clean_table
from cardsieve.queries.inputs import (
    ALL_FINITE_SQL,
    CLEANED_CTE,
    DEDUPLICATED_CTE,
    FEATURE_LIST,
    MAIN_CTE,
    QUARTILE_COLUMNS_SQL,
    load_main_transactions,
)
from cardsieve.queries.profiling import histogram_sql
from cardsieve.session import materialize, new_scratch_path

_RENUMBER_SELECT_SQL = "SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_no, * EXCLUDE (row_id)"
_STAGE_AMOUNTS_SQL = f"""WITH {CLEANED_CTE}
SELECT * FROM (SELECT 'raw' AS stage, label, amount AS x FROM main
               UNION ALL SELECT 'cleaned', label, amount FROM cleaned)
WHERE label IN (0, 1) AND isfinite(x)"""


def _compute_stage_counts(spark: SparkSession, data_dir: str) -> StageCounts:
    return StageCounts.of(group_duplicates(load_main_transactions(spark, data_dir)))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per group of duplicate transactions, with the number of extra copies."""
    return (
        group_duplicates(load_main_transactions(spark, data_dir))
        .filter("n_copies > 1")
        .selectExpr(
            "row_id AS first_row_id",
            "last_copy AS last_row_id",
            "label",
            "n_copies - 1 AS n_extra",
        )
    )


DUPLICATE_GROUPS_SQL = f"""WITH {MAIN_CTE}
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, label, count(*) - 1 AS n_extra
FROM main GROUP BY merchant_id, {FEATURE_LIST}, label HAVING count(*) > 1"""


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions, keeping the first occurrence and renumbering rows from 0."""
    return with_row_numbers(
        materialize(deduplicate(load_main_transactions(spark, data_dir))), ["row_id"]
    )


DROP_DUPLICATE_ROWS_SQL = f"WITH {DEDUPLICATED_CTE} {_RENUMBER_SELECT_SQL} FROM firsts"


def rule_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct transactions with a negative amount or time, one row per rule violation."""
    # Duplicates violate the same rules, so filter first and deduplicate only the few invalid rows.
    invalid_df = load_main_transactions(spark, data_dir).filter(
        " OR ".join(f"{name} < 0" for name in VALIDATION_RULES.values())
    )
    return negative_values(group_duplicates(invalid_df), VALIDATION_RULES)


RULE_VIOLATION_ROWS_SQL = f"""WITH {DEDUPLICATED_CTE}
SELECT row_id, 'negative_amount' AS rule_name, amount AS bad_value FROM firsts WHERE amount < 0
UNION ALL SELECT row_id, 'negative_time', time_s FROM firsts WHERE time_s < 0"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates and non-fraud amount outliers, then write and return the table, renumbered from 0."""
    return clean_table(
        load_main_transactions(spark, data_dir), new_scratch_path(spark, "clean")
    )


CLEAN_TRANSACTIONS_SQL = f"WITH {CLEANED_CTE} {_RENUMBER_SELECT_SQL} FROM cleaned"


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per label in the raw data, after deduplication and after outlier removal."""
    return _compute_stage_counts(spark, data_dir).funnel()


CLEANING_FUNNEL_SQL = f"""WITH {CLEANED_CTE}
SELECT stage, label, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER (PARTITION BY stage) AS pct
FROM (SELECT 'raw' AS stage, label FROM main UNION ALL SELECT 'distinct', label FROM firsts
      UNION ALL SELECT 'cleaned', label FROM cleaned)
GROUP BY stage, label"""


def amount_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR fences and outlier counts for the amounts of deduplicated non-fraud transactions."""
    return _compute_stage_counts(spark, data_dir).fence_report()


AMOUNT_FENCES_SQL = f"""WITH {CLEANED_CTE}
SELECT count(amount) AS n, fences.*, count(*) FILTER (amount < lower_fence) AS n_below,
    count(*) FILTER (amount > upper_fence) AS n_above
FROM fences LEFT JOIN firsts ON label = 0 AND isfinite(amount) GROUP BY ALL"""


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the amount per class, before and after cleaning."""
    return _compute_stage_counts(spark, data_dir).box_stats()


AMOUNT_BOX_STATS_SQL = f"""WITH amounts AS ({_STAGE_AMOUNTS_SQL}),
boxes AS (SELECT stage, label, count(*) AS n, {QUARTILE_COLUMNS_SQL} FROM amounts GROUP BY ALL)
SELECT stage, label, n, q1, median, q3, min(x) FILTER (inside) AS whisker_low,
    max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM amounts JOIN boxes USING (stage, label))
GROUP BY ALL"""


def amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin density histograms of the amount per class, before and after cleaning."""
    return _compute_stage_counts(spark, data_dir).histograms()


AMOUNT_HISTOGRAMS_SQL = histogram_sql(_STAGE_AMOUNTS_SQL, "stage, label")


def class_balance_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the raw, cleaned, train, test and oversampled datasets."""
    return _compute_stage_counts(spark, data_dir).class_balance()


CLASS_BALANCE_BY_STAGE_SQL = f"""WITH {CLEANED_CTE},
counts AS (
    SELECT class AS label, (SELECT count(*) FROM main WHERE main.label = class) AS n_raw,
        (SELECT count(*) FROM cleaned WHERE cleaned.label = class) AS n_cleaned,
        (SELECT count(*) FROM cleaned WHERE cleaned.label = class AND {ALL_FINITE_SQL}) AS m
    FROM (VALUES (0), (1)) classes(class)),
totals AS (SELECT *, greatest(sum(m) OVER (), 1) AS n, sum(m) OVER () * 4 // 5 AS t FROM counts),
shares AS (
    SELECT *, t * m // n + (row_number() OVER (ORDER BY t * m % n DESC, label)
                            <= t - sum(t * m // n) OVER ())::INT AS n_train
    FROM totals),
stages AS (
    SELECT unnest(['raw', 'cleaned', 'train', 'test', 'balanced']) AS stage, label,
        unnest([n_raw, n_cleaned, n_train, m - n_train, (SELECT max(n_train) FROM shares)])::BIGINT AS n_rows
    FROM shares)
SELECT *, 100 * n_rows / nullif(sum(n_rows) OVER (PARTITION BY stage), 0) AS pct FROM stages"""
