"""Queries that evaluate scores logged by external services against ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import classification
from cardsieve.queries.inputs import (
    SCORES_CTE,
    load_main_transactions,
    load_valid_scores,
)
from cardsieve.sources.tables import load_table


def align_scores_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged scores to transaction labels and amounts, adding the prediction and its outcome (tp/fp/fn/tn)."""
    return classification.align_scores(
        load_table(spark, data_dir, "score_log"),
        load_main_transactions(spark, data_dir),
    )


ALIGN_SCORES_WITH_LABELS_SQL = """
SELECT *, CASE [label, prediction] WHEN [1, 1] THEN 'tp' WHEN [0, 1] THEN 'fp'
    WHEN [1, 0] THEN 'fn' WHEN [0, 0] THEN 'tn' END AS outcome
FROM (SELECT row_id, scorer, label, if(isnan(amount), NULL, amount) AS amount,
          if(isnan(score), NULL, score) AS score, if(isfinite(score), (score > 0.5)::INT, NULL) AS prediction
      FROM (SELECT DISTINCT * FROM score_log) JOIN card_txns USING (row_id))"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each scorer, plus accuracy and averages."""
    return classification.classification_report(load_valid_scores(spark, data_dir))


CLASSIFICATION_REPORT_SQL = f"""WITH {SCORES_CTE},
counts AS (
    SELECT scorer, class, count(*) FILTER (label = class AND prediction = class) AS hits,
        count(*) FILTER (prediction = class) AS predicted, count(*) FILTER (label = class) AS support
    FROM scored JOIN (VALUES (0), (1)) classes(class) ON class IN (label, prediction) GROUP BY ALL),
entries AS (
    SELECT *, hits / greatest(predicted, 1) AS p, hits / greatest(support, 1) AS r,
        2 * hits / (predicted + support) AS f
    FROM counts)
SELECT scorer, class::VARCHAR AS entry, p AS precision, r AS recall, f AS f1, support FROM entries
UNION ALL SELECT scorer, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM entries GROUP BY scorer
UNION ALL SELECT scorer, 'weighted avg', wavg(p, support), wavg(r, support), wavg(f, support),
    sum(support)::BIGINT FROM entries GROUP BY scorer
UNION ALL SELECT scorer, 'accuracy', share, share, share, n
    FROM (SELECT scorer, avg((label = prediction)::INT) AS share, count(*) AS n FROM scored GROUP BY scorer)"""


def fraud_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and fraud-class precision, recall and F1 for each scorer."""
    return classification.with_fraud_measures(
        classification.confusion_counts(load_valid_scores(spark, data_dir))
    )


FRAUD_PRECISION_RECALL_SQL = f"""WITH {SCORES_CTE}
SELECT scorer,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM scored GROUP BY scorer"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each scorer, giving tied (fraud, non-fraud) pairs half credit."""
    summary_df = classification.ranking_summary(load_valid_scores(spark, data_dir))
    return summary_df.select("scorer", "n_fraud", "n_normal", "auc")


ROC_AUC_SQL = f"""WITH {SCORES_CTE}
SELECT scorer, sum(label)::BIGINT AS n_fraud, count(*) - n_fraud AS n_normal,
    (sum(label * mid_rank) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_normal, 0) AS auc
FROM (SELECT *, rank() OVER (PARTITION BY scorer ORDER BY score)
                + (count(*) OVER (PARTITION BY scorer, score) - 1) / 2 AS mid_rank FROM scored)
GROUP BY scorer"""


def metric_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the differences in precision, recall, F1 and AUC (challenger minus incumbent)."""
    return classification.metric_deltas(
        load_valid_scores(spark, data_dir), "incumbent", "challenger"
    )


METRIC_DELTAS_SQL = f"""WITH metrics AS (
    SELECT wanted AS scorer, unnest(['precision', 'recall', 'f1', 'auc']) AS metric,
        unnest([coalesce("precision", 0), coalesce(recall, 0), coalesce(f1, 0), auc]) AS x
    FROM (VALUES ('incumbent'), ('challenger')) scorers(wanted)
    LEFT JOIN (FROM ({FRAUD_PRECISION_RECALL_SQL}) JOIN ({ROC_AUC_SQL}) USING (scorer)) ON scorer = wanted)
SELECT metric, max(x) FILTER (scorer = 'incumbent') AS baseline,
    max(x) FILTER (scorer = 'challenger') AS processed, processed - baseline AS delta
FROM metrics GROUP BY metric"""
