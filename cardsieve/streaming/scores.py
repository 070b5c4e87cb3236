"""Monitor fraud scorer performance from a stream of scores."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cardsieve.operators.classification import (
    OUTCOMES,
    confusion_counts,
    distinct_scores,
    known_labels,
    with_fraud_measures,
)
from cardsieve.session import materialize_with_metrics, new_scratch_path
from cardsieve.sources.outputs import read_output
from cardsieve.streaming.plumbing import (
    publish_incremental_snapshots,
    deduplicate_arrow_batches,
)

LABELS_PER_RANGE = 4_000_000

_TABLE = "scorer_metrics"


@dataclass(frozen=True)
class LabelRanges:
    """A ``(row_id, label)`` lookup table partitioned by ID range.

    ``range_no`` is the SQL expression that maps a ``row_id`` to its partition.
    """

    table: DataFrame
    range_no: str

    @classmethod
    def write(cls, transactions: DataFrame) -> "LabelRanges":
        """Write the valid labels to the shared directory, partitioned into equal-width ID ranges."""
        spark = transactions.sparkSession
        labels = known_labels(transactions)
        n_labels, min_id, max_id = labels.selectExpr(
            "count(*)", "ifnull(min(row_id), 0)", "ifnull(max(row_id), 0)"
        ).first()
        n_ranges = max(1, math.ceil(n_labels / LABELS_PER_RANGE))
        scaled_id_sql = (
            f"(row_id - {float(min_id)}D) / {float(max_id - min_id + 1)}D * {n_ranges}"
        )
        range_no_sql = f"int(least(greatest({scaled_id_sql}, 0), {n_ranges - 1}))"

        lookup_df = labels.selectExpr("*", f"{range_no_sql} AS range_no")
        location = new_scratch_path(spark, "labels")
        # Balance rows across tasks so that a skewed ID range is written by multiple tasks.
        lookup_df.repartitionByRange(n_ranges, "row_id").write.partitionBy(
            "range_no"
        ).parquet(location)
        return cls(spark.read.schema(lookup_df.schema).parquet(location), range_no_sql)

    def label(self, scores: DataFrame) -> DataFrame:
        """Join scores to their labels on ``row_id``, reading only the partitions that cover their IDs."""
        scores, metrics = materialize_with_metrics(
            scores, touched=f"collect_set({self.range_no})"
        )
        return scores.join(
            self.table.filter(col("range_no").isin(list(metrics["touched"]))), "row_id"
        )


def monitor_scorers(
    scores: DataFrame, transactions: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Update ``scorer_metrics`` by evaluating deduplicated scores against the labels in a static table.

    The transactions are read once, at startup. Each micro-batch adds its counts to the published totals.
    ``every`` is the optional trigger interval.
    """
    labels = LabelRanges.write(transactions)

    def update_metrics(batch_df: DataFrame, batch_no: int) -> DataFrame:
        counts = confusion_counts(labels.label(batch_df))
        if batch_no > 0:
            counts = counts.union(
                read_output(batch_df.sparkSession, location, _TABLE).select(
                    counts.columns
                )
            )
        return with_fraud_measures(
            counts.groupBy("scorer").agg(
                *(F.sum(name).alias(name) for name in OUTCOMES)
            )
        )

    return publish_incremental_snapshots(
        distinct_scores(deduplicate_arrow_batches(scores)),
        update_metrics,
        location,
        _TABLE,
        every,
    )
