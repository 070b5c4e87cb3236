"""Streaming ingestion of CSV exports, using the same validation rules as the batch job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cardsieve.functions.values import count_missing
from cardsieve.schema import FRAUD, FEATURES_AND_LABEL
from cardsieve.sources.csv_exports import validate
from cardsieve.sources.csv_lines import number_lines, raw_lines
from cardsieve.sources.folders import join_path
from cardsieve.streaming.plumbing import append_to_tables


def start_export_ingestion(
    reader: DataStreamReader,
    source: str,
    location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest new files under ``source``, appending valid records to ``transactions`` and rejected lines to ``quarantine``.

    Files must be added atomically, for example by a rename. ``reader`` supplies options such as the batch size.
    """

    def split_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        valid_df, rejected_df = validate(number_lines(batch_df, source))
        return {"transactions": valid_df, "quarantine": rejected_df}

    return append_to_tables(
        raw_lines(reader, source), split_batch, location, trigger_interval
    )


def build_file_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count the accepted, fraudulent, incomplete and rejected lines per ingested file from the output tables."""
    accepted_df = spark.read.parquet(join_path(location, "transactions")).selectExpr(
        "file_name",
        "true AS accepted",
        f"label = {FRAUD} AS fraud",
        f"{count_missing(FEATURES_AND_LABEL)} > 0 AS incomplete",
    )
    rejected_df = spark.read.parquet(join_path(location, "quarantine")).selectExpr(
        "file_name", "true AS rejected"
    )
    counts = (
        expr(f"count_if({flag}) AS n_{flag}")
        for flag in ("accepted", "fraud", "incomplete", "rejected")
    )
    return (
        accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*counts)
    )
