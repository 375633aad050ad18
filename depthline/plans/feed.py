"""Queries over `feed_messages`, the raw messages received from the exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depthline.book import snapshots
from depthline.ingest import connections, feed, topic
from depthline.jobs.backfill import backfill
from depthline.plans.running import run_to_folder, run_to_store
from depthline.session import new_scratch_path
from depthline.sources.schemas import LEVEL_FIELDS
from depthline.sources.store import publish
from depthline.sources.tables import load, table_path
from depthline.streaming.feed import (
    read_level_records,
    start_feed_health,
    start_feed_quotes,
    start_level_records,
)

_MESSAGES_TABLE = "feed_messages"


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw messages into keyed JSON level records and return their parsed fields."""
    records = read_level_records(
        spark, run_to_folder(start_level_records, spark, data_dir, _MESSAGES_TABLE)
    )
    return topic.extract_level_fields(records).select(
        "message_id", "entry_no", *LEVEL_FIELDS
    )


def feed_to_nbbo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw messages into a table of each market's best bid and offer."""
    return run_to_store(start_feed_quotes, spark, data_dir, _MESSAGES_TABLE).read(
        "nbbo"
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw messages into valid and invalid message counts and maximum latency per connection and minute."""
    return run_to_store(start_feed_health, spark, data_dir, _MESSAGES_TABLE).read(
        "health"
    )


def explode_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw messages into one row per price level, in a single batch pass."""
    return feed.extract_level_rows(load(spark, data_dir, _MESSAGES_TABLE)).select(
        "message_id", "entry_no", *LEVEL_FIELDS
    )


def level_rows_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode captured messages as keyed JSON level records in a single batch pass, to backfill a topic."""
    records = feed.to_topic_records(
        feed.extract_level_rows(load(spark, data_dir, _MESSAGES_TABLE))
    )
    return records.select("message_id", "entry_no", "record_key", "record_value")


def feed_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a typed, date-partitioned archive from raw messages and return a summary per date and market."""
    return backfill(
        spark, table_path(data_dir, _MESSAGES_TABLE), new_scratch_path(spark, "archive")
    )


def feed_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine messages that cannot be fully parsed into level records, each with a failure reason."""
    invalid_messages = feed.find_invalid_messages(
        load(spark, data_dir, _MESSAGES_TABLE)
    )
    return publish(
        invalid_messages,
        target or new_scratch_path(spark, "quarantine"),
        "feed_quarantine",
    )


def book_snapshot_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current order book, replacing a market's levels on each reconnect snapshot."""
    return snapshots.build_book_since_last_snapshot(
        load(spark, data_dir, _MESSAGES_TABLE)
    )


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reconnect snapshot with the book replayed up to it to find changes missed during the outage."""
    return snapshots.reconcile_snapshots(load(spark, data_dir, _MESSAGES_TABLE))


def feed_connection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each connection's time range, message counts and longest gap between messages."""
    return connections.build_connection_report(load(spark, data_dir, _MESSAGES_TABLE))


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency from exchange time to receipt, per connection and 15-minute window."""
    return connections.compute_feed_latency(load(spark, data_dir, _MESSAGES_TABLE))
