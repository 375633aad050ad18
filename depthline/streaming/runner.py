"""Utilities for starting and monitoring streaming jobs.

Every job stores its Structured Streaming checkpoint inside its target directory, so restarting it
with the same target resumes from that checkpoint.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from depthline.sources.store import Store
from depthline.sources.tables import read_stream

log = logging.getLogger(__name__)

_LOG_INTERVAL_SECONDS = 5


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming job.

    If `refresh_seconds` is set, the job triggers a micro-batch at that interval until stopped. Otherwise it
    processes all available input and terminates. `files_per_batch` limits the size of a micro-batch.
    """

    refresh_seconds: int | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, source: str, table: str) -> DataFrame:
        return read_stream(spark, source, table, self.files_per_batch)

    def writer(self, stream_df: DataFrame, target: str) -> DataStreamWriter:
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{target}/_checkpoint"
        )
        if self.refresh_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.refresh_seconds} seconds")


CATCH_UP = Pace()


def start_incremental_job(
    stream_df: DataFrame,
    target: str,
    trigger: Pace,
    process_batch: Callable[[Store, DataFrame], object],
) -> StreamingQuery:
    """Start a job that applies each micro-batch to the tables under `target` exactly once.

    All tables that a batch writes are committed atomically with the batch ID. If Spark retries a batch
    after a failure, either none of its writes are visible or it is already committed and is skipped.
    """
    store = Store(stream_df.sparkSession, target)

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == store.batch_id:
            return
        expected_batch_id = 0 if store.batch_id is None else store.batch_id + 1
        if batch_id != expected_batch_id:
            raise RuntimeError(
                f"{target} expects batch {expected_batch_id}, but its checkpoint is at batch {batch_id}"
            )
        process_batch(store, batch_df)
        store.commit(batch_id)

    return (
        trigger.writer(stream_df, target)
        .outputMode("update")
        .foreachBatch(process_batch_once)
        .start()
    )


def _log_batches(query: StreamingQuery, last_logged_id: int) -> int:
    for progress in query.recentProgress:
        if progress.batchId > last_logged_id and progress.numInputRows:
            last_logged_id = progress.batchId
            metrics = {
                name: row.asDict() for name, row in progress.observedMetrics.items()
            }
            log.info(
                "batch %d read %d rows %s",
                last_logged_id,
                progress.numInputRows,
                metrics or "",
            )
    return last_logged_id


def drain(query: StreamingQuery) -> None:
    """Process all available input, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    _log_batches(query, -1)


def follow(query: StreamingQuery) -> None:
    """Log micro-batch progress until the query terminates."""
    last_logged_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(_LOG_INTERVAL_SECONDS)
        last_logged_id = _log_batches(query, last_logged_id)
