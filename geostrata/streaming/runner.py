"""Helpers for configuring and running streaming queries."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from geostrata.session import preferring
from geostrata.sources.table import Table

STATE_STORE_SETTINGS = {
    # State has one entry per event, so keep it on disk in RocksDB with changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions before the shuffle so a shared account's pings do not all go to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def append_to(stream_df: DataFrame, table: Table, checkpoint: str) -> DataStreamWriter:
    """Return a writer that appends ``stream_df`` to ``table`` exactly once."""
    return table.stream_writer(stream_df).option("checkpointLocation", checkpoint)


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` per micro-batch. Interrupted batches are replayed."""
    return stream_df.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint
    )


def for_each_batch_with_new_flag(
    stream_df: DataFrame, handler: Callable[[DataFrame, bool], None], checkpoint: str
) -> DataStreamWriter:
    """Like :func:`for_each_batch`, but tell ``handler`` whether the batch is guaranteed to be new.

    Only the first batch after startup may already be partially written, so it is the only one
    that needs checking against existing data.
    """
    last_batch_id = math.inf

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_batch_id
        is_new_batch, last_batch_id = batch_id > last_batch_id, batch_id
        handler(batch_df, is_new_batch)

    return for_each_batch(stream_df, process_batch, checkpoint)


def start(writer: DataStreamWriter, **trigger: str | bool) -> StreamingQuery:
    """Start the query with a trigger such as ``processingTime="1 minute"``."""
    with preferring(SparkSession.active(), STATE_STORE_SETTINGS):
        return writer.trigger(**trigger).start()


def run_available_now(writer: DataStreamWriter) -> StreamingQuery:
    """Process all available data in batches sized by the source's rate limits, then stop."""
    query = start(writer, availableNow=True)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query
