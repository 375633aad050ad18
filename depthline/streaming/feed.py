"""Streaming jobs that consume raw exchange messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depthline.book.current import BOOK_COLUMNS
from depthline.book.levels import BOOK_SIDE_KEY, IS_LIVE, PRICE_LEVEL_KEY
from depthline.functions.clock import (
    MINUTE,
    epoch_second,
    floor_to_period,
    from_epoch_second,
)
from depthline.functions.prices import notional
from depthline.ingest import connections, feed
from depthline.operators.ranking import latest_per_key
from depthline.session import cached
from depthline.sources import kafka
from depthline.sources.schemas import (
    MESSAGE_HEADER_SCHEMA,
    TABLE_SCHEMAS,
    with_column_comments,
)
from depthline.sources.store import Store
from depthline.streaming.runner import CATCH_UP, Pace, start_incremental_job
from depthline.streaming.state import merge_aggregates
from depthline.streaming.views import ViewRefresh, partition_by_market


def start_level_records(
    spark: SparkSession,
    source: str,
    target: str,
    pace: Pace = CATCH_UP,
    topic: str | None = None,
) -> StreamingQuery:
    """Convert raw messages to one keyed JSON record per price level.

    Records are written exactly once to the directory `target`, which the topic jobs can use as their source.
    If `topic` is a Kafka URI, they are sent there instead, at least once, and `target` holds only the
    checkpoint. Messages without levels are skipped; each batch logs skip counts by reason.
    """
    parsed = feed.parse_messages(pace.read(spark, source, "feed_messages"))
    level_messages = feed.get_level_messages(
        parsed.observe("skipped", *feed.skip_counts())
    )
    records = feed.to_topic_records(feed.explode_entries(level_messages))
    writer = pace.writer(records, target)
    if topic is None:
        return writer.format("parquet").start(target)
    return writer.foreachBatch(
        lambda batch, _batch_id: kafka.send_records(batch, topic)
    ).start()


def read_level_records(spark: SparkSession, target: str) -> DataFrame:
    """Read the records that `start_level_records` has written to the directory `target`."""
    return spark.read.schema(TABLE_SCHEMAS["topic_records"]).parquet(target)


def start_feed_quotes(
    spark: SparkSession, source: str, target: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain `book`, `best_quotes` and `nbbo` directly from raw messages, without an intermediate topic.

    The tables are committed atomically, so they are always consistent. Messages without levels go to `skipped`.
    """
    key_cols = [*BOOK_SIDE_KEY, "price_text"]

    def apply_batch(store: Store, messages: DataFrame) -> None:
        parsed = feed.parse_messages(messages)
        with cached(
            parsed.withColumn(
                "payload", F.when(feed.skip_reason().isNotNull(), F.col("payload"))
            )
        ) as parsed:
            # A message never spans batches, so its ID is enough to order updates across batches.
            levels = partition_by_market(
                with_column_comments(_get_latest_entries(parsed))
            )
            refresh = ViewRefresh.after(
                store, store.upsert("book", levels, key_cols, "message_id", IS_LIVE)
            )
            store.append("skipped", feed.find_skipped_messages(parsed))
        refresh.nbbo(refresh.book(), "price_text")

    return start_incremental_job(
        pace.read(spark, source, "feed_messages"), target, pace, apply_batch
    )


def _get_latest_entries(parsed: DataFrame) -> DataFrame:
    """Return the latest entry per price level. Keys are built and numbers parsed only after deduplication."""
    entries = feed.explode_entries(feed.get_level_messages(parsed)).drop(
        "received_at", "message_key"
    )
    latest_entries = latest_per_key(
        entries, PRICE_LEVEL_KEY, ["message_id", "entry_no"]
    ).withColumn("message_key", feed.level_key())
    levels = feed.with_numeric_columns(latest_entries).withColumn(
        "notional_size", notional()
    )
    return levels.select(*BOOK_COLUMNS, "price_text", "message_id")


def start_feed_health(
    spark: SparkSession, source: str, target: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain `health`: message counts and latency per connection and minute of receive time.

    The receiver's clock can jump arbitrarily in either direction, so windows are never finalized: a batch can update any.
    """
    key_cols = ["minute_start", "connection_id"]

    def apply_batch(store: Store, messages: DataFrame) -> None:
        minute_stats = (
            feed.parse_messages(messages, MESSAGE_HEADER_SCHEMA)
            .groupBy(*key_cols)
            .agg(*connections.health_aggregates())
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in minute_stats.drop(*key_cols, "max_delay_us").columns
        ]
        merge_aggregates(
            store,
            "health",
            minute_stats,
            key_cols,
            [*sum_exprs, F.max("max_delay_us").alias("max_delay_us")],
            "messages",
        )

    minute_start = from_epoch_second(
        floor_to_period(epoch_second("received_at"), MINUTE)
    )
    messages = pace.read(spark, source, "feed_messages").withColumn(
        "minute_start", minute_start
    )
    return start_incremental_job(messages, target, pace, apply_batch)
