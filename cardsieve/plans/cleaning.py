"""Transaction cleaning: deduplicate, then drop amount outliers unless they are labelled as fraud.

Fraudulent transactions are rare and often extreme, so they are excluded from fence fitting and outlier removal.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.values import all_finite, count_missing
from cardsieve.operators.duplicates import group_duplicates
from cardsieve.operators.histograms import density_histograms
from cardsieve.operators.lookups import create_small_df
from cardsieve.operators.numbering import with_row_numbers
from cardsieve.operators.outliers import Fences, box_stats, fence_report, fit_fences
from cardsieve.operators.sampling import allocate_train_quotas
from cardsieve.schema import (
    CLASSES,
    FEATURES,
    FRAUD,
    NORMAL,
    require_transaction_schema,
)
from cardsieve.session import materialize, store, store_with_metrics
from cardsieve.sources.outputs import JobOutput

# Maps each validation rule name to the column that must be non-negative.
VALIDATION_RULES = {"negative_amount": "amount", "negative_time": "time_s"}


def fit_amount_fences(deduped_df: DataFrame, weight: str | None = None) -> Fences:
    """Fit amount fences on the normal transactions in a deduplicated DataFrame."""
    return fit_fences(deduped_df.filter(f"label = {NORMAL}"), "amount", weight)


def inlier_predicate(fences: Fences) -> str:
    """Return a SQL predicate matching rows that are fraudulent or have an amount within the fences."""
    return f"(label = {FRAUD} OR {fences.contain('amount')})"


def cleaned(transactions: DataFrame) -> DataFrame:
    """Return cleaned transactions for downstream analysis, with the output schema of ``group_duplicates``."""
    require_transaction_schema(transactions, ["amount"])
    deduped_df = store(group_duplicates(transactions), "copies")
    return deduped_df.filter(inlier_predicate(fit_amount_fences(deduped_df)))


def write_cleaned(
    transactions: DataFrame, output: JobOutput, order: Sequence[str] = ("row_id",)
) -> None:
    """Write ``clean_transactions``, renumbered by ``order``, and report the fences and per-stage row counts."""
    deduped_df, metrics = store_with_metrics(
        group_duplicates(transactions, order),
        "copies",
        raw="coalesce(sum(n_copies), 0)",
        distinct="count(*)",
    )
    fences = fit_amount_fences(deduped_df)
    cleaned_df = deduped_df.filter(inlier_predicate(fences)).drop(
        "n_copies", "last_copy"
    )
    output.write("clean_transactions", with_row_numbers(cleaned_df, order))
    output.report(
        fences=asdict(fences),
        stage_rows=metrics | {"cleaned": output.row_counts["clean_transactions"]},
    )


def clean_table(transactions: DataFrame, location: str) -> DataFrame:
    """Publish the cleaned table to ``location`` and read it back."""
    require_transaction_schema(transactions)
    with JobOutput(transactions.sparkSession, location) as output:
        write_cleaned(transactions, output)
    return output.read("clean_transactions")


def build_quality_report(
    deduped_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Summarize ``group_duplicates`` output in one row: shape and fraud, missing, duplicate and invalid counts."""

    def weighted_sum_sql(expr: str) -> str:
        return f"coalesce(sum(n_copies * int({expr})), 0)"

    data_cols = (*features, "label")
    return deduped_df.withColumn(
        "n_missing", F.expr(count_missing(data_cols))
    ).selectExpr(
        f"{weighted_sum_sql('1')} AS n_rows",
        f"{len(data_cols)} AS n_columns",
        f"{weighted_sum_sql(f'label = {FRAUD}')} AS n_fraud",
        f"{weighted_sum_sql('n_missing')} AS n_missing_cells",
        f"{weighted_sum_sql('n_missing > 0')} AS n_incomplete_rows",
        "count(*) AS n_distinct_rows",
        f"{weighted_sum_sql('1')} - count(*) AS n_duplicates",
        *(
            f"count_if({column} < 0) AS n_{rule}"
            for rule, column in VALIDATION_RULES.items()
            if column in features
        ),
    )


@dataclass(frozen=True)
class StageCounts:
    """Row counts by label and amount at each cleaning stage.

    Amounts have cent precision, so this aggregate is much smaller than the transaction table, and all
    before-and-after statistics can be derived from it. ``complete`` indicates whether all features are finite.
    """

    counts: DataFrame
    fences: Fences

    @classmethod
    def of(
        cls, deduped_df: DataFrame, features: Sequence[str] = FEATURES
    ) -> "StageCounts":
        """Aggregate ``group_duplicates`` output into ``(stage, label, amount, complete, n_rows)``."""
        aggregated_df = materialize(
            deduped_df.groupBy(
                "label", "amount", F.expr(f"{all_finite(features)} AS complete")
            ).agg(F.expr("sum(n_copies) AS n_raw"), F.expr("count(*) AS n_distinct"))
        )
        fences = fit_amount_fences(aggregated_df, weight="n_distinct")
        stages = f"'raw', n_raw, 'distinct', n_distinct, 'cleaned', if({inlier_predicate(fences)}, n_distinct, 0)"
        counts_df = aggregated_df.selectExpr(
            "label", "amount", "complete", f"stack(3, {stages}) AS (stage, n_rows)"
        )
        return cls(counts_df.filter("n_rows > 0"), fences)

    def funnel(self) -> DataFrame:
        """Return ``(stage, label, n_rows, pct)`` for each cleaning stage. Null labels form their own group."""
        totals_df = self.counts.groupBy("stage", "label").agg(
            F.expr("sum(n_rows) AS n_rows")
        )
        return totals_df.selectExpr(
            "*", "100D * n_rows / sum(n_rows) OVER (PARTITION BY stage) AS pct"
        )

    def fence_report(self) -> DataFrame:
        """Return the fences and the number of distinct normal transactions beyond each."""
        normal_df = self.counts.filter(f"stage = 'distinct' AND label = {NORMAL}")
        return fence_report(normal_df, "amount", self.fences, weight="n_rows")

    def box_stats(self) -> DataFrame:
        """Compute box-plot statistics of the amount per class, before and after cleaning."""
        return box_stats(
            self._before_and_after(), "amount", ["stage", "label"], weight="n_rows"
        )

    def histograms(self) -> DataFrame:
        """Compute density histograms of the amount per class, before and after cleaning."""
        return density_histograms(
            self._before_and_after(), ["amount"], ["stage", "label"], "n_rows"
        ).drop("pos")

    def class_balance(self) -> DataFrame:
        """Return ``(stage, label, n_rows, pct)`` for each stage from the raw table to the balanced training set.

        Splitting and oversampling produce exact sizes, so those stages are derived from the counts alone.
        """
        totals = (
            self._before_and_after()
            .groupBy("stage", "label", "complete")
            .sum("n_rows")
            .collect()
        )
        stage_counts = {
            stage: dict.fromkeys(CLASSES, 0) for stage in ("raw", "cleaned")
        }
        complete_counts = dict.fromkeys(CLASSES, 0)
        for stage, label, is_complete, n_rows in totals:
            stage_counts[stage][label] += n_rows
            if stage == "cleaned" and is_complete:
                complete_counts[label] += n_rows
        stage_counts["train"] = allocate_train_quotas(complete_counts)
        stage_counts["test"] = {
            label: complete_counts[label] - stage_counts["train"][label]
            for label in CLASSES
        }
        stage_counts["balanced"] = dict.fromkeys(
            CLASSES, max(stage_counts["train"].values())
        )
        return create_small_df(
            self.counts.sparkSession,
            [
                (
                    stage,
                    label,
                    n_rows,
                    (
                        100 * n_rows / sum(counts.values())
                        if any(counts.values())
                        else None
                    ),
                )
                for stage, counts in stage_counts.items()
                for label, n_rows in counts.items()
            ],
            "stage string, label int, n_rows bigint, pct double",
        )

    def _before_and_after(self) -> DataFrame:
        return self.counts.filter(f"stage != 'distinct' AND label IN {CLASSES}")
