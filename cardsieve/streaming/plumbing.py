"""Shared streaming utilities: exactly-once sinks and replay of stored data as a stream.

Each job stores its tables and ``_checkpoint`` under one location and resumes from that checkpoint on restart.
By default it processes the available data and stops; with a ``trigger_interval`` it keeps running.
"""

import logging
import math
import threading
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from cardsieve.session import run_concurrently, new_scratch_path
from cardsieve.sources.folders import join_path, get_size_and_file_count
from cardsieve.sources.outputs import (
    JobOutput,
    append_once,
    has_complete_run,
    read_report,
)

logger = logging.getLogger(__name__)

# Input size limit per micro-batch, regardless of backlog. Only a single oversized file can exceed it.
MAX_BATCH_BYTES = 8 << 30
REPLAY_BATCHES = 3
# Number of published snapshots a job retains so that slow readers can finish.
RETAINED_SNAPSHOTS = 10

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_settings_lock = threading.Lock()


def _start(
    stream: DataFrame,
    writer: DataStreamWriter,
    location: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _state_store_defaults(stream.sparkSession):
        return configured_writer.option(
            "checkpointLocation", join_path(location, "_checkpoint")
        ).start()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings; a query copies them when it starts.

    RocksDB keeps state on disk, since it can grow with every row. State partitions are fixed at the first start
    and never coalesced, so local mode uses one per core and a cluster uses at least Spark's default of 200.
    """
    sc = spark.sparkContext
    n_partitions = max(
        sc.defaultParallelism, 1 if sc.master.startswith("local") else 200
    )
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.shuffle.partitions": n_partitions,
    }
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def append_to_table(
    stream: DataFrame, location: str, name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append each row exactly once to the Parquet table ``<location>/<name>``."""
    writer = stream.writeStream.format("parquet").option(
        "path", join_path(location, name)
    )
    return _start(stream, writer, location, trigger_interval)


def append_to_tables(
    stream: DataFrame,
    split_batch: Callable[[DataFrame], Mapping[str, DataFrame]],
    location: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Append the DataFrames that ``split_batch`` returns for each micro-batch to their tables and log the row counts.

    Each batch is written as one partition per table. If it is replayed after a restart, only missing partitions are written.
    """

    def append_batch(batch_df: DataFrame, batch_no: int) -> None:
        tables = split_batch(batch_df)
        writes = (
            partial(
                append_once,
                tables[name],
                join_path(location, name),
                f"batch_no={batch_no}",
            )
            for name in tables
        )
        row_counts = dict(
            zip(tables, run_concurrently(batch_df.sparkSession, *writes), strict=True)
        )
        logger.info("Batch %d added these rows: %s", batch_no, row_counts)

    return _start(
        stream,
        stream.writeStream.foreachBatch(append_batch),
        location,
        trigger_interval,
    )


def publish_snapshots(
    agg_df: DataFrame, location: str, name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Publish a full snapshot of a streaming aggregate as ``<location>/current/<name>`` after each micro-batch."""
    publish_batch = _make_batch_publisher(location, name, lambda snapshot, _: snapshot)
    return _start(
        agg_df,
        agg_df.writeStream.outputMode("complete").foreachBatch(publish_batch),
        location,
        trigger_interval,
    )


def publish_incremental_snapshots(
    stream: DataFrame,
    update: Callable[[DataFrame, int], DataFrame],
    location: str,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Publish an incrementally updated snapshot as ``<location>/current/<name>`` after each micro-batch.

    ``update`` takes the batch and its number, and returns the result of merging it with the previous snapshot.
    """
    return _start(
        stream,
        stream.writeStream.foreachBatch(_make_batch_publisher(location, name, update)),
        location,
        trigger_interval,
    )


def _make_batch_publisher(
    location: str, name: str, update: Callable[[DataFrame, int], DataFrame]
) -> Callable:
    snapshots = deque()

    def publish_batch(batch_df: DataFrame, batch_no: int) -> None:
        spark = batch_df.sparkSession
        if (
            has_complete_run(spark, location)
            and read_report(spark, location).get("batch_no") == batch_no > 0
        ):
            # This batch was replayed after a restart. It is already published, but must run to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with JobOutput(spark, location) as output:
            output.report(batch_no=batch_no)
            output.write(name, update(batch_df, batch_no))
        snapshots.append(output)
        if len(snapshots) > RETAINED_SNAPSHOTS:
            snapshots.popleft().withdraw()

    return publish_batch


def deduplicate_arrow_batches(stream: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch before a global ``distinct``.

    Streaming deduplication has no map-side step, so all copies of a heavily duplicated row would otherwise skew one task.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate, stream.schema)


def rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that limits each micro-batch to ``MAX_BATCH_BYTES``."""
    return spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def replay_reader(spark: SparkSession, source: str) -> DataStreamReader:
    """Return a stream reader that splits ``source`` into about ``REPLAY_BATCHES`` batches, capped at ``MAX_BATCH_BYTES`` each."""
    n_bytes, n_files = get_size_and_file_count(spark, source)
    # Files are not split across batches, so add half the average file size as headroom.
    bytes_per_batch = math.ceil(
        n_bytes / REPLAY_BATCHES + n_bytes / (2 * max(n_files, 1))
    )
    return spark.readStream.option(
        "maxBytesPerTrigger", min(max(bytes_per_batch, 1), MAX_BATCH_BYTES)
    )


def replay_as_stream(spark: SparkSession, source: str) -> DataFrame:
    """Replay a Parquet table as a stream of several micro-batches, first copying it to smaller files if it has too few."""
    df = spark.read.parquet(source)
    if len(df.inputFiles()) < REPLAY_BATCHES:
        source = new_scratch_path(spark, "arrivals")
        rows_per_file = math.ceil(df.count() / REPLAY_BATCHES**2)
        df.write.option("maxRecordsPerFile", rows_per_file).option(
            "parquet.enable.dictionary", False
        ).parquet(source)
    return replay_reader(spark, source).schema(df.schema).parquet(source)
