"""Jobs that preprocess model input and save the fitted parameters for reuse by downstream jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardsieve.functions.values import nan_to_null
from cardsieve.functions.vectors import is_valid_vector, to_vector_sql
from cardsieve.operators.duplicates import deduplicate
from cardsieve.operators.encoding import fit_indicators, one_hot
from cardsieve.operators.sampling import split_by_label
from cardsieve.operators.scaling import RobustScaler
from cardsieve.operators.smote import oversample
from cardsieve.schema import (
    CLASSES,
    FEATURES,
    N_FEATURES,
    feature_columns,
    require_transaction_schema,
)
from cardsieve.session import materialize
from cardsieve.sources.outputs import JobOutput
from cardsieve.sources.tables import filter_complete_points

SIDES = ("train", "test")


def split_features_and_label(df: DataFrame) -> DataFrame:
    """Return ``(row_id, features, label)``; all columns except the IDs and label are features, in schema order."""
    feature_cols = feature_columns(df)
    return nan_to_null(df).selectExpr(
        "row_id",
        f"{to_vector_sql(feature_cols)} AS features",
        f"if(label IN {CLASSES}, int(label), NULL) AS label",
    )


def encode_categories(
    df: DataFrame, columns: Sequence[str], location: str
) -> DataFrame:
    """One-hot encode ``columns``, write the fitted ``indicators`` and return ``(row_id, n_indicators, ones)``."""
    with JobOutput(df.sparkSession, location) as output:
        output.write("indicators", fit_indicators(df, columns))
    encoded_df = one_hot(df, columns, output.read("indicators"))
    return encoded_df.selectExpr(
        "row_id", f"{output.row_counts['indicators']} AS n_indicators", "ones"
    )


def fit_scaler(transactions: DataFrame, location: str) -> DataFrame:
    """Fit a robust scaler on the deduplicated transactions; write and return its parameters as ``scaler``."""
    require_transaction_schema(transactions)
    scaler = RobustScaler.fit(
        materialize(deduplicate(transactions).select(*FEATURES)), FEATURES
    )
    with JobOutput(transactions.sparkSession, location) as output:
        output.write("scaler", scaler.to_frame(output.spark))
    return output.read("scaler")


def split_table(transactions: DataFrame, location: str) -> DataFrame:
    """Write the labelled rows to ``train`` and ``test``; return ``(row_id, label, split, label_test_rows)``."""
    split_df = split_by_label(transactions)
    split_cols = ("split", "label_test_rows")
    with JobOutput(transactions.sparkSession, location) as output:
        output.write_all(
            **{
                name: split_df.filter(f"split = '{name}'").drop(*split_cols)
                for name in SIDES
            }
        )
    return split_df.select("row_id", "label", *split_cols)


def oversample_points(df: DataFrame) -> DataFrame:
    """Balance the complete points labelled 0 or 1 with SMOTE. Synthetic IDs start after the maximum input ID."""
    valid_df = (
        filter_complete_points(df)
        .filter(f"label IN {CLASSES}")
        .select("id", "label", "features")
    )
    count_exprs = (
        f"count_if(label = {label} AND {is_valid_vector('features', N_FEATURES)})"
        for label in CLASSES
    )
    max_id, *class_counts = df.selectExpr(
        "coalesce(max(point_id), 0)", *count_exprs
    ).first()
    balanced_df = oversample(
        valid_df, N_FEATURES, dict(zip(CLASSES, class_counts, strict=True)), max_id + 1
    )
    return balanced_df.withColumnRenamed("id", "point_id")
