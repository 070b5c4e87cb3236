"""Structured Streaming jobs for transactions.

No job sets a watermark, so late transactions and those without an event time are always processed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.values import (
    all_finite,
    count_missing,
    finite_or_null,
    get_float_columns,
    nan_to_null,
    quoted,
)
from cardsieve.operators.logistic import LogisticModel, score
from cardsieve.operators.outliers import Fences
from cardsieve.plans.cleaning import inlier_predicate
from cardsieve.schema import (
    FEATURES,
    FRAUD,
    FEATURES_AND_LABEL,
    NORMAL,
    require_scoring_schema,
    require_transaction_schema,
)
from cardsieve.streaming.plumbing import (
    append_to_table,
    append_to_tables,
    publish_snapshots,
    deduplicate_arrow_batches,
)

SECONDS_PER_HOUR = 3600


def drop_repeats(
    stream: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Drop ``row_id``, deduplicate on the remaining columns, and append the result to ``transactions``.

    Duplicates can arrive arbitrarily late, so the state store retains every distinct transaction.
    """
    require_transaction_schema(stream)
    float_columns = get_float_columns(stream)
    # Adding zero normalises -0.0 to 0.0.
    normalised_df = stream.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) + 0 AS {quoted(name)}"
                if name in float_columns
                else quoted(name)
            )
            for name in stream.columns
            if name != "row_id"
        )
    )
    return append_to_table(
        deduplicate_arrow_batches(normalised_df).distinct(),
        location,
        "transactions",
        every,
    )


def filter_outliers(
    stream: DataFrame, fences: Fences, location: str, every: str | None = None
) -> StreamingQuery:
    """Append fraud rows and rows whose amount is within the outlier fences to ``transactions``."""
    require_transaction_schema(stream)
    return append_to_table(
        nan_to_null(stream).filter(inlier_predicate(fences)),
        location,
        "transactions",
        every,
    )


def monitor_quality(
    stream: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Publish total, per-class, incomplete and negative-amount row counts by event-time hour to ``hourly_quality``."""
    require_transaction_schema(stream)
    hourly_df = stream.groupBy(
        expr(f"floor({finite_or_null('time_s')} / {SECONDS_PER_HOUR}) AS hour_no")
    ).agg(
        expr("count(*) AS n_rows"),
        expr(f"count_if(label = {NORMAL}) AS n_normal"),
        expr(f"count_if(label = {FRAUD}) AS n_fraud"),
        expr(f"count_if({count_missing(FEATURES_AND_LABEL)} > 0) AS n_incomplete"),
        expr("count_if(amount < 0) AS n_negative_amount"),
    )
    return publish_snapshots(hourly_df, location, "hourly_quality", every)


def raise_alerts(
    stream: DataFrame,
    models: Sequence[LogisticModel],
    location: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a row to ``alerts`` for each (transaction, model) pair with a fraud prediction.

    Rows that cannot be scored are counted in the log, and their ids are appended to ``unscored``.
    """
    require_scoring_schema(stream)
    detail_columns = [
        name for name in ("merchant_id", "time_s", "amount") if name in stream.columns
    ]

    def score_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        flagged_df = score(
            batch_df, FEATURES, models, ["row_id", *detail_columns]
        ).filter(f"prediction = {FRAUD}")
        return {
            "alerts": flagged_df.select(
                "row_id", "model_name", *detail_columns, "probability"
            ),
            "unscored": batch_df.filter(f"({all_finite(FEATURES)}) IS NOT TRUE").select(
                "row_id"
            ),
        }

    return append_to_tables(stream, score_batch, location, every)
