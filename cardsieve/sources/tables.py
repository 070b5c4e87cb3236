"""Locate and read input tables."""

import logging
from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardsieve.errors import SchemaError
from cardsieve.functions.values import quoted
from cardsieve.functions.vectors import is_valid_vector
from cardsieve.operators.numbering import with_row_numbers
from cardsieve.schema import (
    CSV_COLUMN_NAMES,
    FEATURES,
    ID_COLUMNS,
    FEATURES_AND_LABEL,
    N_FEATURES,
    Roles,
    require_point_schema,
    require_transaction_schema,
)
from cardsieve.session import store
from cardsieve.sources import folders
from cardsieve.sources.csv_exports import validate
from cardsieve.sources.csv_lines import read_lines
from cardsieve.sources.csv_tables import CsvFields, distinct_names, first_header
from cardsieve.sources.outputs import resolve_location

logger = logging.getLogger(__name__)

_PARQUET_MAGIC = b"PAR1"
# Composite keys for file-based and merged datasets, each mapped to the extra metadata columns to drop.
_COMPOUND_KEYS = {("file_name", "line_no"): (), ("merge_no", "row_id"): ("source",)}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``, which may be a Parquet file or directory."""
    return folders.join_path(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def find_first_available(spark: SparkSession, locations: str | Sequence[str]) -> str:
    """Return the first location with a data file. Missing or empty locations are skipped; other errors propagate."""
    locations = list(
        map(str, [locations] if isinstance(locations, str | PathLike) else locations)
    )
    for location in (resolve_location(spark, candidate) for candidate in locations):
        if next(folders.iter_data_files(spark, location), None):
            logger.info("Reading %s", location)
            return location
    raise FileNotFoundError(
        f"None of these locations holds a file: {', '.join(locations)}"
    )


def read_csv(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Read a CSV file or directory with any header, inferring column types. Return the records and rejected lines."""
    lines = read_lines(spark, location)
    header = first_header(lines)
    df, rejected_df = CsvFields.of(lines).table(header)
    return df.drop("file_name", "line_no").toDF(*distinct_names(header)), rejected_df


def read_transactions(
    spark: SparkSession,
    locations: str | Sequence[str],
    features: Sequence[str] = FEATURES,
    roles: Roles = Roles(),
) -> tuple[DataFrame, DataFrame | None]:
    """Read transactions from the first available location and return them with any rejected CSV lines.

    The input may be Parquet, CSV exports or CSV with any other header, and must contain ``features``.
    Rows without a unique ID are numbered in input order.
    """
    location = find_first_available(spark, locations)
    rejected_df = None
    first_file = next(folders.iter_data_files(spark, location))
    if folders.read_bytes(spark, first_file, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC:
        df = spark.read.parquet(location)
        df = df.withColumnsRenamed(
            dict(zip(df.columns, roles.own_names(df.columns), strict=True))
        )
        if not {"row_id", "line_no"} & set(df.columns):
            df = df.selectExpr(
                "_metadata.file_path AS file_name",
                "_metadata.row_index AS line_no",
                "*",
            )
    else:
        df, rejected_df = _read_csv_transactions(read_lines(spark, location), roles)
        if df.isEmpty():
            raise SchemaError(f"No usable record at {location}")
    transactions = _ensure_unique_ids(df)
    require_transaction_schema(transactions, features)
    return transactions, rejected_df


def _read_csv_transactions(
    lines: DataFrame, roles: Roles
) -> tuple[DataFrame, DataFrame]:
    if roles == Roles() and not lines.filter("places IS NOT NULL").isEmpty():
        return validate(lines)
    header = first_header(lines)
    numeric_columns = (
        *FEATURES_AND_LABEL,
        *CSV_COLUMN_NAMES.values(),
        roles.label,
        roles.amount,
        *roles.ids[:1],
    )
    df, rejected_df = CsvFields.of(lines).table(header, numeric=numeric_columns)
    df = df.toDF(*roles.own_names(df.columns))
    # Tools without nullable integer types write IDs and labels as floats, such as 1.0.
    integer_types = {**dict.fromkeys(ID_COLUMNS, "bigint"), "label": "int"}
    casts = {
        name: expr(
            f"if({quoted(name)} % 1 = 0, try_cast({quoted(name)} AS {integer_types[name]}), NULL)"
        )
        for name, dtype in df.dtypes
        if name in integer_types and dtype != "string"
    }
    return df.withColumns(casts), rejected_df


def _ensure_unique_ids(df: DataFrame) -> DataFrame:
    for key, extra_columns in _COMPOUND_KEYS.items():
        if set(key) <= set(df.columns):
            if "row_id" in df.columns and "row_id" not in key:
                return df.drop(*key)
            return store(
                with_row_numbers(df, key)
                .drop(*key, *extra_columns)
                .withColumnRenamed("row_no", "row_id"),
                "numbered",
            )
    return df


def read_points(spark: SparkSession, locations: str | Sequence[str]) -> DataFrame:
    """Read the first available Parquet table and apply ``filter_complete_points``.

    Also accepts a feature matrix keyed by ``row_id`` instead of ``point_id``.
    """
    df = spark.read.parquet(find_first_available(spark, locations))
    return filter_complete_points(
        df if "point_id" in df.columns else df.withColumnRenamed("row_id", "point_id")
    )


def filter_complete_points(df: DataFrame) -> DataFrame:
    """Keep points whose feature vector is complete and finite, and rename ``point_id`` to ``id``."""
    require_point_schema(df)
    other_columns = (
        quoted(name) for name in df.columns if name not in ("point_id", "features")
    )
    return df.filter(is_valid_vector("features", N_FEATURES)).selectExpr(
        "bigint(point_id) AS id",
        "CAST(features AS array<double>) AS features",
        *other_columns,
    )
