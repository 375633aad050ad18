"""Build the current order book, using different strategies to select each level's latest update."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.book.levels import PRICE_LEVEL_KEY, filter_live_levels
from depthline.functions.clock import seconds_between
from depthline.functions.parsing import is_finite
from depthline.functions.prices import SIDES, notional
from depthline.ingest.topic import stage_topic, get_staged_levels
from depthline.operators.ranking import latest_per_key
from depthline.sources.schemas import TIME_COLUMN

BOOK_COLUMNS = (
    "message_type",
    "message_key",
    "product_id",
    "side",
    "price",
    "size",
    "notional_size",
    "message_created_at_utc",
)


def build_book_from_topic(topic: DataFrame) -> DataFrame:
    """Build the live book from a keyed topic, keeping keys whose latest record parses to a non-empty level."""
    return filter_live_levels(get_staged_levels(stage_topic(topic)))


def get_latest_by_arrival(changes: DataFrame) -> DataFrame:
    """Return the change with the highest `seq` for each key, including deletes."""
    return latest_per_key(
        changes.where(F.col("message_key").isNotNull()), ["message_key"], ["seq"]
    )


def get_latest_by_event_time(changes: DataFrame) -> DataFrame:
    """Return the change with the latest event time for each key, including deletes. Ties are broken by `seq`."""
    return latest_per_key(
        changes.where(F.col("message_key").isNotNull()),
        ["message_key"],
        [TIME_COLUMN, "seq"],
    )


def build_book_from_history(changes: DataFrame) -> DataFrame:
    """Build the live book from an append-only history. Late-arriving rows never overwrite newer events."""
    return (
        filter_live_levels(get_latest_by_event_time(changes))
        .withColumn("notional_size", notional())
        .select("seq", *BOOK_COLUMNS)
    )


def build_book_by_numeric_price(changes: DataFrame) -> DataFrame:
    """Build the live book keyed by numeric price (`7.5` equals `7.50`), counting each level's string variants."""
    valid_changes = changes.where(
        F.col("product_id").isNotNull()
        & F.col("side").isin(*SIDES)
        & is_finite("price")
    )
    latest_aggs = [
        F.max_by("size", "seq").alias("size"),
        F.max("seq").alias("seq"),
        F.max_by(TIME_COLUMN, "seq").alias(TIME_COLUMN),
    ]
    latest_per_variant = valid_changes.groupBy(*PRICE_LEVEL_KEY, "message_key").agg(
        *latest_aggs
    )
    return filter_live_levels(
        latest_per_variant.groupBy(*PRICE_LEVEL_KEY).agg(
            *latest_aggs, F.count("message_key").alias("spellings")
        )
    )


def find_ordering_conflicts(changes: DataFrame) -> DataFrame:
    """Return keys whose latest size differs between arrival order and event-time order."""
    valid_changes = changes.where(
        F.col("message_key").isNotNull()
        & F.col(TIME_COLUMN).isNotNull()
        & is_finite("size")
    )
    latest_changes = valid_changes.groupBy("message_key").agg(
        F.max(F.struct("seq", TIME_COLUMN, "size")).alias("by_arrival"),
        F.max(F.struct(TIME_COLUMN, "seq", "size")).alias("by_time"),
    )
    return latest_changes.where(
        F.col("by_arrival.size") != F.col("by_time.size")
    ).select(
        "message_key",
        F.col("by_arrival.seq").alias("arrival_seq"),
        F.col("by_arrival.size").alias("arrival_size"),
        F.col("by_time.seq").alias("time_seq"),
        F.col("by_time.size").alias("time_size"),
        seconds_between(f"by_arrival.{TIME_COLUMN}", f"by_time.{TIME_COLUMN}")
        .cast("long")
        .alias("seconds_behind"),
    )
