"""Shared streaming utilities: micro-batch options, file sources and sinks for running metrics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyfit.runtime import cached
from tallyfit.session import overridden
from tallyfit.sources.store import SnapshotTable, TableStore
from tallyfit.sources.tables import TABLE_SCHEMAS, to_ddl
from tallyfit.sources.text import LINE_SCHEMA

METRICS_TABLE = "figures"
# Deduplication state holds every ID seen, so store it on disk rather than on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Micro-batch options for a stream. These do not affect its result.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is None, the stream processes
    the available files and stops. ``state_partitions`` is fixed when the query first starts and
    defaults to the session's number of shuffle partitions. Each run retains the latest
    ``keep_snapshots`` metrics snapshots it publishes, or all of them if that is None.
    """

    every: str | None = None
    files_per_batch: int = 1_000
    state_partitions: int | None = None
    keep_snapshots: int | None = 100


def read_line_stream(spark: SparkSession, input_dir: str, options: Pace) -> DataFrame:
    """Stream lines from incoming text files."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    return reader.option("maxFilesPerTrigger", options.files_per_batch).text(input_dir)


def read_table_stream(
    spark: SparkSession, input_dir: str, table_name: str, options: Pace
) -> DataFrame:
    """Stream rows from incoming Parquet files using the named input table's schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name]))
    return reader.option("maxFilesPerTrigger", options.files_per_batch).parquet(
        input_dir
    )


def start(writer: DataStreamWriter, store: TableStore, options: Pace) -> StreamingQuery:
    """Start a query with its checkpoint in the store."""
    settings = dict(_STATE_STORE_SETTINGS)
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    # A query copies the session's settings when it starts.
    with overridden(store.spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=store.path("_checkpoint")
        )


def start_foreach_batch(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, int], object],
    options: Pace,
) -> StreamingQuery:
    """Pass each batch of a stateful stream and its ID to ``process_batch``, which may skip it."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # The whole batch must be consumed to commit state, even on a replay.
            batch_df.count()
            process_batch(batch_df, batch_id)

    return start(stream.writeStream.foreachBatch(process_cached_batch), store, options)


def start_metrics_stream(
    stream: DataFrame,
    output: str,
    update_metrics: Callable[[DataFrame, DataFrame | None], DataFrame],
    options: Pace,
) -> StreamingQuery:
    """Publish ``update_metrics(batch_df, previous_df)`` as the current metrics after each batch.

    The metrics are rewritten in full, which suits tables with one row per day or month. Replaying
    a batch after a restart is idempotent, because its existing snapshot is reused.
    """
    store = TableStore(stream.sparkSession, output)
    metrics_table = SnapshotTable(store, METRICS_TABLE, keep=options.keep_snapshots)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics_table.advance(
            batch_id, lambda previous_df: update_metrics(batch_df, previous_df)
        )

    return start_foreach_batch(stream, store, process_batch, options)


def read_current_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the metrics in ``output`` as of the stream's last completed batch."""
    metrics_df = SnapshotTable(TableStore(spark, output), METRICS_TABLE).latest()
    if metrics_df is None:
        raise FileNotFoundError(f"no batch has finished in {output}")
    return metrics_df


def union_with_previous(
    partials: DataFrame, previous_df: DataFrame | None
) -> DataFrame:
    """Union a batch's partial aggregates with those from the previous snapshot, if any."""
    return (
        partials
        if previous_df is None
        else partials.unionByName(previous_df.select(*partials.columns))
    )
