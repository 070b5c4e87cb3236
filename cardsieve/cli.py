"""Run a cardsieve job from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardsieve.errors import DataError, SchemaError
from cardsieve.operators.codebooks import load_codebooks
from cardsieve.operators.duplicates import group_duplicates
from cardsieve.operators.logistic import load_models
from cardsieve.operators.outliers import Fences
from cardsieve.plans import (
    cleaning,
    deliveries,
    fraud_models,
    ingest,
    preparation,
    prototypes,
)
from cardsieve.plans.classifier_study import compare_classifiers
from cardsieve.plans.cluster_study import compare_clusterings, prepare_matrix
from cardsieve.plans.density_search import search_settings, search_transactions
from cardsieve.plans.shared_holdout import compare_on_shared_holdout
from cardsieve.plans.table_study import study_any_table
from cardsieve.schema import N_FEATURES, Roles
from cardsieve.session import build_session
from cardsieve.sources.folders import join_path
from cardsieve.sources.outputs import JobOutput
from cardsieve.sources.tables import (
    find_first_available,
    read_points,
    read_transactions,
)
from cardsieve.streaming import transactions as streaming
from cardsieve.streaming.exports import start_export_ingestion
from cardsieve.streaming.plumbing import rate_limited_reader
from cardsieve.streaming.scores import monitor_scorers

logger = logging.getLogger(__name__)

Job = Callable[[SparkSession, argparse.Namespace], object]

# Holds the lines rejected while loading a job's input DataFrame. Parquet readers skip this directory.
INPUT_SUBDIR = "_input"


def _load_transactions(
    spark: SparkSession, input_paths: str | Sequence[str], output_path: str
) -> DataFrame:
    transactions_df, rejected_df = read_transactions(spark, input_paths)
    if rejected_df is not None:
        with JobOutput(spark, join_path(output_path, INPUT_SUBDIR)) as output:
            output.quarantine(rejected_df)
        if n_rejected := output.row_counts["quarantine"]:
            logger.warning(
                "Left out %d malformed lines; see %s",
                n_rejected,
                output.path("quarantine"),
            )
    return transactions_df


def _read_parquet(spark: SparkSession, input_paths: str | Sequence[str]) -> DataFrame:
    return spark.read.parquet(find_first_available(spark, input_paths))


def _read_parquet_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    input_path = find_first_available(spark, args.input)
    return (
        rate_limited_reader(spark)
        .schema(spark.read.parquet(input_path).schema)
        .parquet(input_path)
    )


def _make_path_job(job: Callable) -> Job:
    return lambda spark, args: job(spark, args.input, args.output)


def _make_transactions_job(job: Callable) -> Job:
    return lambda spark, args: job(
        _load_transactions(spark, args.input, args.output), args.output
    )


def _make_points_job(job: Callable) -> Job:
    return lambda spark, args: job(
        read_points(spark, args.input), N_FEATURES, args.output
    )


def _make_streaming_job(job: Callable, *arg_loaders: Job) -> Job:
    def run(spark: SparkSession, args: argparse.Namespace) -> None:
        job_args = (loader(spark, args) for loader in arg_loaders)
        job(
            _read_parquet_stream(spark, args), *job_args, args.output, args.every
        ).awaitTermination()

    return run


def _run_table_analysis(spark: SparkSession, args: argparse.Namespace) -> None:
    study_any_table(
        spark, args.input, args.output, Roles(args.label, args.amount, tuple(args.ids))
    )


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    deliveries.merge(
        _load_transactions(spark, args.input, args.output), args.source, args.output
    )


def _run_scoring(spark: SparkSession, args: argparse.Namespace) -> None:
    fraud_models.score_delivery(
        _read_parquet(spark, args.input), _read_parquet(spark, args.models), args.output
    )


def _run_resume_kmeans(spark: SparkSession, args: argparse.Namespace) -> None:
    initial_codebooks = load_codebooks(_read_parquet(spark, args.codebooks))
    prototypes.continue_kmeans(
        read_points(spark, args.input), N_FEATURES, initial_codebooks, args.output
    )


def _fit_history_fences(spark: SparkSession, args: argparse.Namespace) -> Fences:
    return cleaning.StageCounts.of(
        group_duplicates(_load_transactions(spark, args.history, args.output))
    ).fences


def _run_stream_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    input_path = find_first_available(spark, args.input)
    start_export_ingestion(
        rate_limited_reader(spark), input_path, args.output, args.every
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="cardsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, run: Job, description: str, **options: str
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        job_parser.add_argument(
            "--input",
            nargs="+",
            required=True,
            help="locations to try; the first that exists is read",
        )
        job_parser.add_argument("--output", required=True, help="the job's own folder")
        for option, help_text in options.items():
            job_parser.add_argument(f"--{option}", required=True, help=help_text)
        if name.startswith("stream-"):
            job_parser.add_argument(
                "--every", help="keep running at this interval, such as '1 minute'"
            )
        job_parser.set_defaults(run=run)
        return job_parser

    models_help = "a Parquet table of saved models"
    add_job(
        "compare-classifiers",
        _make_path_job(compare_classifiers),
        "train with and without preparation, and compare",
    )
    add_job(
        "compare-on-holdout",
        _make_path_job(compare_on_shared_holdout),
        "the same on one untouched test set",
    )
    table_parser = add_job(
        "study-table",
        _run_table_analysis,
        "train both classifiers on any labelled table, categories included",
    )
    table_parser.add_argument(
        "--label",
        default=Roles.label,
        help="the column that is 1 for fraud and 0 otherwise",
    )
    table_parser.add_argument(
        "--amount", default=Roles.amount, help="the column whose outliers are removed"
    )
    table_parser.add_argument(
        "--ids",
        nargs="*",
        default=Roles.ids,
        help="the unique id, then other non-features",
    )
    add_job(
        "compare-clusterings",
        _make_path_job(compare_clusterings),
        "cluster in three ways, and score each",
    )
    add_job(
        "search-dbscan",
        _make_path_job(search_settings),
        "score 24 DBSCAN settings on a table of vectors",
    )
    add_job(
        "search-transactions",
        _make_path_job(search_transactions),
        "the same on scaled, distinct transactions",
    )
    add_job(
        "ingest",
        _make_path_job(ingest.ingest_exports),
        "load CSV exports and quarantine malformed lines",
    )
    add_job(
        "ingest-csv",
        _make_path_job(ingest.ingest_csv_table),
        "load CSV files of any header under inferred types",
    )
    add_job(
        "clean-exports",
        _make_path_job(ingest.exports_to_clean_table),
        "go from CSV exports to a clean table",
    )
    add_job(
        "export",
        _make_transactions_job(ingest.export_transactions),
        "write transactions as CSV exports",
    )
    add_job(
        "clean",
        _make_transactions_job(cleaning.clean_table),
        "drop repeats and non-fraud amount outliers",
    )
    add_job(
        "merge",
        _run_merge,
        "insert a delivery's new transactions into the output table",
        source="the delivery's name",
    )
    add_job(
        "split",
        _make_transactions_job(preparation.split_table),
        "write a stratified 80/20 split",
    )
    add_job(
        "fit-scaler",
        _make_transactions_job(preparation.fit_scaler),
        "save each feature's median and interquartile range",
    )
    add_job(
        "matrix",
        _make_transactions_job(prepare_matrix),
        "write distinct, complete transactions as scaled vectors",
    )
    add_job(
        "train",
        _make_transactions_job(fraud_models.train_on_all_rows),
        "fit and save a classifier on all rows",
    )
    add_job(
        "train-baseline",
        _make_transactions_job(fraud_models.train_baseline),
        "train on raw rows, holding a fifth out",
    )
    add_job(
        "train-treated",
        _make_transactions_job(fraud_models.train_treated),
        "the same on cleaned, oversampled rows",
    )
    add_job(
        "score",
        _run_scoring,
        "score a Parquet delivery with saved models",
        models=models_help,
    )
    add_job(
        "kmeans",
        _make_points_job(prototypes.cluster_with_kmeans),
        "split vectors in two, best of ten starts",
    )
    add_job(
        "continue-kmeans",
        _run_resume_kmeans,
        "iterate k-means from stored vectors",
        codebooks="a table of starts",
    )
    add_job(
        "som",
        _make_points_job(prototypes.cluster_with_map),
        "split vectors with a 1 x 2 self-organizing map",
    )
    add_job("stream-ingest", _run_stream_ingest, "ingest CSV exports as they arrive")
    add_job(
        "stream-distinct",
        _make_streaming_job(streaming.drop_repeats),
        "pass on each arriving transaction once",
    )
    add_job(
        "stream-quality",
        _make_streaming_job(streaming.monitor_quality),
        "keep hourly quality counts current",
    )
    add_job(
        "stream-filter",
        _make_streaming_job(streaming.filter_outliers, _fit_history_fences),
        "drop arriving non-fraud amount outliers",
        history="the transactions on which to fit the fences",
    )
    add_job(
        "stream-alerts",
        _make_streaming_job(
            streaming.raise_alerts,
            lambda spark, args: load_models(_read_parquet(spark, args.models)),
        ),
        "raise fraud alerts on arriving transactions",
        models=models_help,
    )
    add_job(
        "stream-metrics",
        _make_streaming_job(
            monitor_scorers,
            lambda spark, args: _load_transactions(spark, args.labels, args.output),
        ),
        "keep each scorer's precision and recall current",
        labels="the labelled transactions",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job. On invalid input, log a single error and return exit status 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cardsieve").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (SchemaError, DataError, FileNotFoundError) as error:
        logger.error("%s", error)
        return 1
    return 0
