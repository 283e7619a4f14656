"""Helpers for starting streaming queries with defaults tuned for large state."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from newsvane.functions.times import format_interval
from newsvane.session import apply_default_settings, is_local_mode
from newsvane.sources import storage

BatchHandler = Callable[[DataFrame, str], None]

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# RocksDB keeps state on disk rather than on the heap. Changelog checkpointing uploads only each batch's changes.
_LARGE_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

# Faster than RocksDB, but only suitable when the state is known to fit on the heap.
SMALL_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": f"{_STREAMING_PACKAGE}.state.HDFSBackedStateStoreProvider"
}

# On local disk, the default checkpoint file manager spawns shell processes for every file rename.
_LOCAL_CHECKPOINT_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def start_parquet_sink(
    stream_df: DataFrame,
    path: str,
    checkpoint_path: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append the stream to a Parquet directory with exactly-once semantics.

    If ``every`` is set, trigger at that interval until stopped. Otherwise, process the available data and stop.
    """
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return _start_query(stream_df.sparkSession, writer, checkpoint_path, every)


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    every: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and a label that is stable across replays.

    The label includes the query ID because batch IDs restart at 0 with a new checkpoint, and those
    batches must not be mistaken for ones that are already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"batch-{batch_id:010d}-{query_id}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(stream_df.sparkSession, writer, checkpoint_path, every)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    every: timedelta | None,
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_interval(every)}
    )
    defaults = dict(_LARGE_STATE_CONFIG)
    if is_local_mode(spark):
        # AQE cannot coalesce the default 200 shuffle partitions in a stateful query.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if storage.is_on_local_disk(spark, checkpoint_path):
        defaults |= _LOCAL_CHECKPOINT_CONFIG
    with default_settings(spark, defaults):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the session config on start."""
    applied_keys = apply_default_settings(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
