"""Jobs for ingesting and exporting CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardsieve.plans.cleaning import write_cleaned
from cardsieve.schema import require_transaction_schema
from cardsieve.session import run_concurrently
from cardsieve.sources.csv_exports import read_export, validate, write_export
from cardsieve.sources.csv_lines import read_lines
from cardsieve.sources.csv_tables import CsvFields
from cardsieve.sources.outputs import JobOutput
from cardsieve.sources.tables import find_first_available, read_csv


def ingest_exports(
    spark: SparkSession, sources: str | Sequence[str], location: str
) -> DataFrame:
    """Load the first available source into ``transactions``, writing malformed lines to ``quarantine``."""
    source = find_first_available(spark, sources)
    valid_df, rejected_df = validate(read_lines(spark, source))
    with JobOutput(spark, location) as output:
        output.report(source=source)
        output.write_all(transactions=valid_df, quarantine=rejected_df)
    return output.read("transactions")


def ingest_csv_table(
    spark: SparkSession, sources: str | Sequence[str], location: str
) -> DataFrame:
    """Load CSV files that share a header into ``table`` with an inferred schema, quarantining rejected lines."""
    valid_df, rejected_df = read_csv(spark, find_first_available(spark, sources))
    with JobOutput(spark, location) as output:
        output.report(columns=dict(valid_df.dtypes))
        output.write_all(table=valid_df, quarantine=rejected_df)
    return output.read("table")


def ingest_csv_cells(
    spark: SparkSession, sources: str | Sequence[str], location: str
) -> DataFrame:
    """Load CSV files with different schemas into ``cells``, one row per value.

    Types are inferred per file. Rejected lines are written to ``quarantine``.
    """
    cells_df, rejected_df = CsvFields.of(
        read_lines(spark, find_first_available(spark, sources))
    ).cells()
    with JobOutput(spark, location) as output:
        output.write_all(cells=cells_df, quarantine=rejected_df)
    return output.read("cells")


def exports_to_clean_table(
    spark: SparkSession, sources: str | Sequence[str], location: str
) -> DataFrame:
    """Clean the first available source and write it to ``clean_transactions``, quarantining malformed lines."""
    source = find_first_available(spark, sources)
    valid_df, rejected_df = validate(read_lines(spark, source))
    with JobOutput(spark, location) as output:
        output.report(source=source)
        run_concurrently(
            spark,
            lambda: output.write("quarantine", rejected_df),
            lambda: write_cleaned(valid_df, output, order=["file_name", "line_no"]),
        )
    return output.read("clean_transactions")


def export_transactions(transactions: DataFrame, location: str) -> DataFrame:
    """Write the transactions as CSV to the ``export`` directory and return the rows read back from it."""
    require_transaction_schema(transactions)
    with JobOutput(transactions.sparkSession, location) as output:
        write_export(transactions, output.path("export"))
    return read_export(transactions.sparkSession, output.path("export"))
