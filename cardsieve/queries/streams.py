"""Queries that run the streaming jobs to completion by replaying stored data in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.duplicates import group_duplicates
from cardsieve.operators.logistic import load_models
from cardsieve.plans.cleaning import StageCounts
from cardsieve.queries.evaluation import FRAUD_PRECISION_RECALL_SQL
from cardsieve.queries.exports import VALIDATED_LINES_CTE, unpack_exports
from cardsieve.queries.inputs import (
    CLEANED_CTE,
    DEDUPLICATED_CTE,
    LATE_CTE,
    MISSING_COUNT_SQL,
    load_main_transactions,
)
from cardsieve.queries.models import PROBABILITIES_CTE
from cardsieve.schema import ID_COLUMNS, FEATURES_AND_LABEL
from cardsieve.session import new_scratch_path
from cardsieve.sources.folders import join_path
from cardsieve.sources.outputs import read_output
from cardsieve.sources.tables import find_first_available, load_table, table_path
from cardsieve.streaming import transactions
from cardsieve.streaming.exports import build_file_audit, start_export_ingestion
from cardsieve.streaming.plumbing import replay_reader, replay_as_stream
from cardsieve.streaming.scores import monitor_scorers


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str = "card_txns"
) -> DataFrame:
    return replay_as_stream(spark, table_path(data_dir, table_name))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV export exactly once from a stream and return the per-file audit."""
    source = find_first_available(spark, unpack_exports(spark, data_dir))
    location = new_scratch_path(spark, "stream-ingest")
    start_export_ingestion(
        replay_reader(spark, source), source, location
    ).awaitTermination()
    return build_file_audit(spark, location)


STREAM_CSV_INGEST_SQL = f"""WITH {VALIDATED_LINES_CTE}
SELECT file_name, count(*) - count(reason) AS n_accepted, count(*) FILTER (label = 1) AS n_fraud,
    count(*) FILTER (reason IS NULL AND {MISSING_COUNT_SQL} > 0) AS n_incomplete, count(reason) AS n_rejected
FROM judged LEFT JOIN records USING (file_name, line_no) GROUP BY file_name"""


def stream_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed transactions by content, regardless of how late the duplicates arrive."""
    location = new_scratch_path(spark, "stream-distinct")
    transactions.drop_repeats(
        _read_table_stream(spark, data_dir), location
    ).awaitTermination()
    return spark.read.parquet(join_path(location, "transactions"))


STREAM_DROP_DUPLICATES_SQL = (
    f"WITH {DEDUPLICATED_CTE} SELECT * EXCLUDE (row_id) FROM firsts"
)


def stream_quality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, normal, fraudulent, incomplete and negative-amount streamed transactions per event-time hour."""
    location = new_scratch_path(spark, "stream-quality")
    transactions.monitor_quality(
        _read_table_stream(spark, data_dir), location
    ).awaitTermination()
    return read_output(spark, location, "hourly_quality")


STREAM_QUALITY_BY_HOUR_SQL = f"""
SELECT if(isfinite(time_s), floor(time_s / 3600), NULL)::BIGINT AS hour_no, count(*) AS n_rows,
    count(*) FILTER (label = 0) AS n_normal, count(*) FILTER (label = 1) AS n_fraud,
    count(*) FILTER ({MISSING_COUNT_SQL} > 0) AS n_incomplete, count(*) FILTER (amount < 0) AS n_negative_amount
FROM card_txns GROUP BY hour_no"""


def stream_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed late transactions that are fraudulent or within the main dataset's amount outlier bounds."""
    amount_bounds = StageCounts.of(
        group_duplicates(load_main_transactions(spark, data_dir))
    ).fences
    late_stream = _read_table_stream(spark, data_dir, "late_txns").select(
        *ID_COLUMNS, *FEATURES_AND_LABEL
    )
    location = new_scratch_path(spark, "stream-filter")
    transactions.filter_outliers(
        late_stream, amount_bounds, location
    ).awaitTermination()
    return spark.read.parquet(join_path(location, "transactions"))


STREAM_OUTLIER_FILTER_SQL = f"""WITH {CLEANED_CTE}, {LATE_CTE}
SELECT late.* FROM late, fences WHERE label = 1 OR amount BETWEEN lower_fence AND upper_fence"""


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per streamed transaction and stored model where the fraud probability exceeds 0.5."""
    models = load_models(load_table(spark, data_dir, "stored_models"))
    location = new_scratch_path(spark, "stream-alerts")
    transactions.raise_alerts(
        _read_table_stream(spark, data_dir), models, location
    ).awaitTermination()
    return spark.read.parquet(join_path(location, "alerts")).drop("batch_no")


STREAM_FRAUD_ALERTS_SQL = f"""WITH {PROBABILITIES_CTE}
SELECT row_id, model_name, merchant_id, time_s, amount, probability FROM probabilities WHERE probability > 0.5"""


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's confusion counts, precision, recall and F1 after processing all streamed scores."""
    scores = _read_table_stream(spark, data_dir, "score_log")
    location = new_scratch_path(spark, "stream-metrics")
    monitor_scorers(
        scores, load_main_transactions(spark, data_dir), location
    ).awaitTermination()
    return read_output(spark, location, "scorer_metrics")


STREAM_MODEL_METRICS_SQL = FRAUD_PRECISION_RECALL_SQL
