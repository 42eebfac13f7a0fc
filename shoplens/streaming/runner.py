"""Streaming queries that apply micro-batches to an incremental table.

Late rows must be counted and duplicates can arrive weeks after the original, so no watermark would let Spark safely
evict state. To avoid an unbounded state store, jobs keep their state in partitioned tables and each batch reads only
the partitions it needs. Checkpointing provides at-least-once delivery and applying a batch is idempotent, which
together give exactly-once semantics.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoplens.incremental.base import IncrementalTable
from shoplens.sources.deliveries import ReplayBatches
from shoplens.sources.files import Location
from shoplens.sources.workspace import scratch_scope

_log = logging.getLogger(__name__)


def start_stream(
    stream: DataFrame,
    table: IncrementalTable,
    checkpoint: str,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start a query that updates ``table`` from ``stream`` every ``interval``, resuming from ``checkpoint``."""
    return (
        _build_stream_writer(stream, table, checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


def process_available(
    stream: DataFrame, table: IncrementalTable, checkpoint: str
) -> None:
    """Resume from ``checkpoint``, process all available data, then stop."""
    _build_stream_writer(stream, table, checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def replay(stream: DataFrame, table: IncrementalTable, *sources: ReplayBatches) -> None:
    """Backfill ``table`` from a stream over archived ``sources``, resuming the query for each replayed batch."""
    checkpoint = (
        (Location(table.spark, table.path) / "_checkpoints").new_folder("replay").path
    )
    while any(source.pending for source in sources):
        for source in sources:
            source.deliver_next()
        process_available(stream, table, checkpoint)


def _build_stream_writer(
    stream: DataFrame, table: IncrementalTable, checkpoint: str
) -> DataStreamWriter:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(table.spark):
            table.apply(batch)
        _log.info("%s: applied batch %d", table.path, batch_id)

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )
