"""Spark session setup, shared scratch storage and materialization of intermediate results."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Let Spark delete this session's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs plan many wide queries; these settings reduce planning overhead and keep generated code compilable.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName("cardsieve").config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Where that is unset, it is a folder in the session's warehouse, which executors share as well.
    """
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def _observe_metrics(
    df: DataFrame, aggregates: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        df.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        ),
        observation,
    )


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate the named SQL aggregates in the same pass."""
    observed_df, observation = _observe_metrics(df, aggregates)
    return materialize(observed_df), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, n_rows="count(*)")
    return materialized_df, metrics["n_rows"]


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet. Use for wide tables that benefit from column pruning or predicate pushdown."""
    location = new_scratch_path(df.sparkSession, prefix)
    df.write.option("parquet.enable.dictionary", False).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def store_with_metrics(
    df: DataFrame, prefix: str, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` as Parquet and evaluate the named SQL aggregates in the same pass."""
    observed_df, observation = _observe_metrics(df, aggregates)
    return store(observed_df, prefix), observation.get


def write_parquet_files(
    df: DataFrame, prefix: str, max_rows_per_file: int, *partition_keys: str
) -> list[str]:
    """Write Parquet files of at most ``max_rows_per_file`` rows (0 for no limit) and return their URIs in row order."""
    location = new_scratch_path(df.sparkSession, prefix)
    options = {
        "parquet.enable.dictionary": False,
        "maxRecordsPerFile": max_rows_per_file,
    }
    df.write.options(**options).parquet(
        location, partitionBy=list(partition_keys) or None
    )
    return sorted(df.sparkSession.read.schema(df.schema).parquet(location).inputFiles())


def write_parquet_files_by_key(
    df: DataFrame, key: str, prefix: str, max_rows_per_file: int = 0
) -> dict[int, list[str]]:
    """Write Parquet files partitioned by a zero-based integer ``key`` and return their URIs grouped by key value."""
    uris_by_key = {}
    for uri in write_parquet_files(df, prefix, max_rows_per_file, key):
        uris_by_key.setdefault(
            int(uri.split("/")[-2].removeprefix(f"{key}=")), []
        ).append(uri)
    return uris_by_key


def read_in_task(uri: str, columns: Sequence[str] | None = None) -> pa.Table:
    """Read a Parquet file with PyArrow for use as a side input within a task."""
    fs, path = FileSystem.from_uri(uri)
    with pq.ParquetFile(path, filesystem=fs) as parquet_file:
        return parquet_file.read(columns, use_threads=False)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small stages do not leave executors idle."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
