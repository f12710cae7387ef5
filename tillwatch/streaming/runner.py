"""Run a streaming query until it has processed all available input.

The checkpoint and state are stored in the job's folder, alongside its output tables. On restart,
Spark replays the uncommitted micro-batch with the same batch ID, so a batch handler must skip IDs
that it has already written, as ``BatchTable.merge`` does.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.sources.storage import join_path
from tillwatch.sources.workspace import checkpoint

BatchHandler = Callable[[DataFrame, int], object]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CONFIG_LOCK = threading.Lock()


def run_stateless_stream(
    stream_df: DataFrame, folder: str, handler: BatchHandler
) -> None:
    """Run a stateless stream, passing each new micro-batch and its ID to ``handler``."""
    _await_query(_start_query(stream_df, folder, handler, "append"))


def run_stateful_stream(
    stream_df: DataFrame, folder: str, handler: BatchHandler
) -> None:
    """Run an aggregation or deduplication, passing each micro-batch's updated rows to ``handler``.

    Spark commits the new state while computing those rows, so they are fully materialized here
    exactly once, even if the handler then skips the batch or reads it twice.
    """

    def materialize_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        handler(checkpoint(batch_df), batch_id)

    with _CONFIG_LOCK, _use_rocksdb_state_store(stream_df.sparkSession):
        query = _start_query(stream_df, folder, materialize_and_handle, "update")
    _await_query(query)


def _start_query(
    stream_df: DataFrame, folder: str, handler: BatchHandler, output_mode: str
) -> StreamingQuery:
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", join_path(folder, "progress"))
        .trigger(availableNow=True)
        .foreachBatch(handler)
        .start()
    )


def _await_query(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB to keep unbounded state off the heap, unless the session already sets a provider."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
