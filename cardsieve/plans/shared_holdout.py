"""Comparison of the baseline and treated classifiers on a shared, unmodified holdout set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.logistic import LogisticModel
from cardsieve.operators.sampling import stratified_split, allocate_train_quotas
from cardsieve.plans.cleaning import cleaned
from cardsieve.plans.fraud_models import TrainingRows, compare_on_test_rows, fit_model
from cardsieve.schema import numeric_features
from cardsieve.session import run_concurrently
from cardsieve.sources.outputs import JobOutput
from cardsieve.sources.tables import read_transactions

MODELS = ("baseline", "treated")


def compare_on_shared_holdout(
    spark: SparkSession, sources: str | Sequence[str], location: str
) -> DataFrame:
    """Split the first available source once, train both models, and return their ``predictions`` for every row.

    Duplicates and outliers are removed from the training set only. To avoid data leakage, test rows are
    never used for outlier fences, scaler fitting, oversampling or model training. Metrics are written to
    ``comparison`` and ``class_reports``.
    """
    transactions, rejected_df = read_transactions(spark, sources, ["amount"])
    features = numeric_features(transactions)
    dataset = TrainingRows.of(transactions, features, whole=True)
    train_quotas = allocate_train_quotas(dataset.counts)
    split_df = stratified_split(dataset.rows, train_quotas)
    train_df = split_df.filter("split = 'train'")

    def fit_treated_model() -> tuple[LogisticModel, dict, DataFrame]:
        clean_train_df = cleaned(train_df)
        class_counts = dict(sorted(clean_train_df.groupBy("label").count().collect()))
        return (
            *fit_model(
                clean_train_df,
                features,
                class_counts,
                output,
                "treated",
                dataset.next_id,
            ),
            clean_train_df,
        )

    with JobOutput(spark, location) as output:
        (
            (baseline_model, baseline_summary),
            (treated_model, treated_summary, clean_train_df),
            _,
        ) = run_concurrently(
            spark,
            lambda: fit_model(train_df, features, train_quotas, output, "baseline"),
            fit_treated_model,
            lambda: output.quarantine(rejected_df),
        )
        output.report(features=features, unusable_rows=dataset.n_unusable)
        output.report(baseline=baseline_summary, treated=treated_summary)
        output.write(
            "predictions",
            _predict(
                split_df, clean_train_df, features, [baseline_model, treated_model]
            ),
        )

        stack_args = ", ".join(f"'{name}', {name}_probability" for name in MODELS)
        test_df = output.read("predictions").filter("split = 'test'")
        test_scores_df = test_df.selectExpr(
            "label", f"stack({len(MODELS)}, {stack_args}) AS (scorer, score)"
        )
        output.write(
            "comparison", compare_on_test_rows(test_scores_df, *MODELS, output)
        )
    return output.read("predictions")


def _predict(
    df: DataFrame,
    clean_train_df: DataFrame,
    features: Sequence[str],
    models: list[LogisticModel],
) -> DataFrame:
    score_exprs = {
        f"{model.model_name}_probability": model.probability(features)
        for model in models
    }
    scored_df = df.selectExpr(
        "row_id",
        "label",
        "split",
        *(f"{sql} AS {name}" for name, sql in score_exprs.items()),
    )
    joined_df = scored_df.join(
        clean_train_df.selectExpr("row_id", "true AS survived"), "row_id", "left"
    )
    return joined_df.selectExpr(
        "row_id",
        "label",
        "split",
        "survived IS NOT NULL AS in_treated_train",
        *score_exprs,
    )
