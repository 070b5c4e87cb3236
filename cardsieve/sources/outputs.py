"""Publish results atomically, so that interrupted or retried jobs never expose partial tables or duplicate rows.

Each run writes to its own directory and adds a completion marker last. Readers use the latest complete run.
Publishing a run does not rename or overwrite anything, so it is also safe on object stores::

    <output>/run-<number>-<id>/<table>/       a plain Parquet table
    <output>/run-<number>-<id>/report.json    the run's metrics
    <output>/run-<number>-<id>/_COMPLETE      absent if the run is in progress or was interrupted

In any job input location, ``<output>/current/<table>`` is an alias for that table in the latest complete run.
"""

import json
import logging
import re
import uuid
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from cardsieve.session import run_concurrently
from cardsieve.sources import folders
from cardsieve.sources.folders import join_path

logger = logging.getLogger(__name__)

_CURRENT = "current"
_REPORT = "report.json"
_MARKER = "_COMPLETE"
_MAX_REPORT_BYTES = 1 << 24


def _list_runs(spark: SparkSession, location: str) -> list[tuple[int, str]]:
    """Return the number and directory of every run, including incomplete runs, newest first."""
    matches = (
        re.fullmatch(r"run-(\d+)-\w+", name)
        for name in folders.list_visible_entries(spark, location)
    )
    return sorted(
        ((int(match[1]), join_path(location, match[0])) for match in matches if match),
        reverse=True,
    )


def _find_latest_complete_run(spark: SparkSession, location: str) -> str | None:
    return next(
        (
            run
            for _, run in _list_runs(spark, location)
            if folders.exists(spark, join_path(run, _MARKER))
        ),
        None,
    )


def _write_and_count(frame: DataFrame, path: str) -> int:
    if frame.isLocal():
        frame = frame.coalesce(1)
    observation = Observation()
    frame.observe(observation, expr("count(*) AS n_rows")).write.parquet(path)
    return observation.get["n_rows"]


class JobOutput:
    """Context manager that writes a run's tables and report and publishes them on successful exit."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.row_counts: dict[str, int] = {}
        run_number = (
            max((number for number, _ in _list_runs(spark, location)), default=0) + 1
        )
        self._folder = folders.ScratchFolder(spark, location, f"run-{run_number:06}")
        self._schemas: dict[str, StructType] = {}
        self._facts: dict[str, Any] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self._publish()

    def path(self, name: str) -> str:
        """Return the path of the named table or file in this run."""
        return join_path(self._folder.location, name)

    def write(self, name: str, frame: DataFrame) -> None:
        """Write one Parquet table."""
        self._schemas[name], self.row_counts[name] = frame.schema, _write_and_count(
            frame, self.path(name)
        )

    def write_all(self, **frames: DataFrame) -> None:
        """Write multiple tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.write, name, frame) for name, frame in frames.items()),
        )

    def quarantine(self, rejected_df: DataFrame | None) -> None:
        """Write rejected lines to the quarantine table. Pass None for input formats that cannot have any."""
        if rejected_df is not None:
            self.write("quarantine", rejected_df)

    def read(self, name: str) -> DataFrame:
        """Read a table written by this run."""
        return self.spark.read.schema(self._schemas[name]).parquet(self.path(name))

    def report(self, **metrics: Any) -> None:
        """Log run metrics and add them to the report."""
        logger.info("%s", json.dumps(metrics))
        self._facts.update(metrics)

    def withdraw(self) -> None:
        """Delete this run's output. Call only after a later run has superseded it."""
        self._folder.remove()

    def _publish(self) -> None:
        report = {**self._facts, "table_rows": dict(sorted(self.row_counts.items()))}
        folders.write_text(self.spark, self.path(_REPORT), json.dumps(report, indent=2))
        folders.write_text(self.spark, self.path(_MARKER), "")


def published_location(location: str, name: str) -> str:
    """Return the path alias for the named table in the latest complete run."""
    return join_path(location, _CURRENT, name)


def resolve_location(spark: SparkSession, location: str) -> str:
    """Resolve a ``published_location`` alias to its physical path. Other locations are returned unchanged."""
    output_dir, separator, name = str(location).rpartition(f"/{_CURRENT}/")
    run_dir = (
        _find_latest_complete_run(spark, output_dir)
        if output_dir and separator
        else None
    )
    return join_path(run_dir, name) if run_dir else str(location)


def has_complete_run(spark: SparkSession, location: str) -> bool:
    """Return whether the location contains a complete run."""
    return _find_latest_complete_run(spark, location) is not None


def read_output(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table from the latest complete run."""
    return spark.read.parquet(
        resolve_location(spark, published_location(location, name))
    )


def read_report(spark: SparkSession, location: str) -> dict[str, Any]:
    """Read the report from the latest complete run."""
    return json.loads(
        folders.read_bytes(
            spark,
            resolve_location(spark, published_location(location, _REPORT)),
            _MAX_REPORT_BYTES,
        )
    )


def append_once(frame: DataFrame, table: str, partition: str) -> int:
    """Append ``frame`` to a Parquet table as the partition ``column=value`` and return the number of rows added.

    Data is staged and then renamed into place to avoid exposing a partial partition. The write is idempotent:
    it is skipped if the partition already exists.
    """
    spark = frame.sparkSession
    staging = join_path(table, f"_pending-{uuid.uuid4().hex}")
    target = join_path(table, partition)
    if folders.exists(spark, target):
        return 0
    n_rows = _write_and_count(frame, staging)
    folders.rename(spark, staging, target)
    return n_rows


def get_max_partition_value(spark: SparkSession, table: str, column: str) -> int | None:
    """Return the maximum value of an integer partition column, or None if the table has no partitions."""
    parsed_names = (
        name.partition("=") for name in folders.list_visible_entries(spark, table)
    )
    return max(
        (int(value) for key, _, value in parsed_names if key == column), default=None
    )
