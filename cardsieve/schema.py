"""Transaction column definitions and input schema validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegralType, NumericType

from cardsieve.errors import SchemaError

PCA_COLUMNS = tuple(f"v{number}" for number in range(1, 29))
FEATURES = ("time_s", *PCA_COLUMNS, "amount")
FEATURES_AND_LABEL = (*FEATURES, "label")
N_FEATURES = len(FEATURES)
ID_COLUMNS = ("row_id", "merchant_id")

NORMAL, FRAUD = 0, 1
CLASSES = (NORMAL, FRAUD)
NOISE_CLUSTER = -1

# Maps canonical column names to their CSV export headers.
CSV_COLUMN_NAMES = {
    "time_s": "Time",
    **{name: name.upper() for name in PCA_COLUMNS},
    "amount": "Amount",
    "label": "Class",
}

# Metadata columns added by jobs. These names are reserved and cannot be used for input features.
METADATA_COLUMNS = ("row_no", "n_copies", "last_copy", "split")


@dataclass(frozen=True)
class Roles:
    """Names of an input's label, amount and ID columns. All other columns are features.

    The first column in ``ids``, if present in the input, is the unique integer key that orders the rows.
    """

    label: str = "label"
    amount: str = "amount"
    ids: Sequence[str] = ID_COLUMNS

    def own_names(self, columns: Sequence[str]) -> list[str]:
        """Return canonical column names, normalizing CSV headers and mapping roles to ``label``, ``amount`` and ``row_id``."""
        renames = {
            csv_name: name
            for name, csv_name in CSV_COLUMN_NAMES.items()
            if name not in columns
        }
        for source_name, name in zip(
            (self.label, self.amount, *self.ids[:1]), ("label", "amount", "row_id")
        ):
            if source_name in columns:
                renames = {old: new for old, new in renames.items() if new != name} | {
                    source_name: name
                }
        names = [renames.get(name, name) for name in columns]
        lower_names = [name.lower() for name in names]
        if conflicts := sorted(
            {
                name
                for name in lower_names
                if lower_names.count(name) > 1 or name in METADATA_COLUMNS[1:]
            }
        ):
            raise SchemaError(
                f"Cannot use the transactions: rename the column {', '.join(conflicts)}"
            )
        return names


def feature_columns(df: DataFrame, id_columns: Sequence[str] = ID_COLUMNS) -> list[str]:
    """Return all column names except the ID, label and metadata columns, in schema order."""
    return [
        name
        for name in df.columns
        if name not in (*id_columns, "row_id", "label", *METADATA_COLUMNS)
    ]


def numeric_features(
    df: DataFrame, id_columns: Sequence[str] = ID_COLUMNS
) -> list[str]:
    """Return the ``feature_columns`` that have a numeric type."""
    return [
        name
        for name in feature_columns(df, id_columns)
        if isinstance(df.schema[name].dataType, NumericType)
    ]


def require_columns(
    df: DataFrame, expected_types: Mapping[str, type[DataType]], table_name: str
) -> None:
    """Validate required columns, raising a single ``SchemaError`` that lists all missing columns and type mismatches."""
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in expected_types if name not in actual_types]
    errors = [f"no column {', '.join(missing)}"] if missing else []
    for name, expected_type in expected_types.items():
        if name in actual_types and not isinstance(actual_types[name], expected_type):
            type_name = expected_type.__name__.removesuffix("Type").lower()
            errors.append(
                f"column {name} is {actual_types[name].simpleString()}, not {type_name}"
            )
    if errors:
        raise SchemaError(f"Cannot use the {table_name}: {'; '.join(errors)}")


def require_transaction_schema(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> None:
    """Check for an integer ``row_id``, the numeric ``features`` and a numeric ``label``."""
    expected_types = {
        "row_id": IntegralType,
        **dict.fromkeys((*features, "label"), NumericType),
    }
    require_columns(df, expected_types, "transactions")


def require_scoring_schema(df: DataFrame) -> None:
    """Check for the integer ``row_id`` and numeric features needed for scoring. No label is required."""
    require_columns(
        df,
        {"row_id": IntegralType, **dict.fromkeys(FEATURES, NumericType)},
        "transactions",
    )


def require_point_schema(df: DataFrame) -> None:
    """Check for an integer ``point_id`` and an array of ``features``."""
    require_columns(df, {"point_id": IntegralType, "features": ArrayType}, "points")


def require_same_columns(left_df: DataFrame, right_df: DataFrame) -> None:
    """Check that two DataFrames have the same column names, in any order."""
    unmatched = set(left_df.columns) ^ set(right_df.columns)
    if unmatched:
        raise SchemaError(
            f"The deliveries differ in these columns: {', '.join(sorted(unmatched))}"
        )
