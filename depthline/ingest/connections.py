"""Health and latency metrics for raw feed connections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.functions.clock import (
    QUARTER_HOUR,
    epoch_second,
    floor_to_period,
    seconds_between,
    from_epoch_second,
)
from depthline.functions.parsing import message_time, with_columns_evaluated_once
from depthline.ingest.feed import parse_messages, skip_counts, skip_reason
from depthline.operators.ordered import OrderedGroups, previous
from depthline.sources.schemas import MESSAGE_HEADER_SCHEMA, SNAPSHOT, UPDATE


def _microseconds_between(start: Column | str, end: str) -> Column:
    return (seconds_between(start, end) * 1_000_000).cast("long")


def _is_valid_message(message_type: str) -> Column:
    return skip_reason().isNull() & (F.col("message.type") == message_type)


def _latency_micros() -> Column:
    return _microseconds_between(message_time(F.col("message.time")), "received_at")


def health_aggregates() -> list[Column]:
    """Return aggregate expressions for parsed messages: counts by category and the maximum update latency."""
    return [
        F.count("*").alias("messages"),
        F.count_if(_is_valid_message(SNAPSHOT)).alias("snapshots"),
        F.count_if(_is_valid_message(UPDATE)).alias("updates"),
        *skip_counts(),
        F.max(F.when(_is_valid_message(UPDATE), _latency_micros())).alias(
            "max_delay_us"
        ),
    ]


def build_connection_report(messages: DataFrame) -> DataFrame:
    """Report each connection's time range, message counts, longest gap and number of markets missing a snapshot.

    A missing snapshot matters because a book built from updates alone lacks the levels that were already resting.
    """
    is_valid = skip_reason().isNull()
    market_stats = (
        parse_messages(messages, MESSAGE_HEADER_SCHEMA)
        .groupBy(
            "connection_id",
            F.when(is_valid, F.col("message.product_id")).alias("product_id"),
        )
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count_if(_is_valid_message(SNAPSHOT)).alias("market_snapshots"),
            F.count_if(_is_valid_message(UPDATE)).alias("market_updates"),
            F.count_if(~is_valid).alias("others"),
        )
    )
    snapshots = F.col("market_snapshots")
    updates = F.col("market_updates")
    others = F.col("others")
    connection_stats = market_stats.groupBy("connection_id").agg(
        F.min("first_at").alias("opened_at"),
        F.max("last_at").alias("closed_at"),
        F.sum(snapshots + updates + others).alias("messages"),
        F.sum(snapshots).alias("snapshots"),
        F.sum(updates).alias("updates"),
        F.sum(others).alias("other_messages"),
        F.count("product_id").alias("products"),
        F.count_if((updates > 0) & (snapshots == 0)).alias("products_without_snapshot"),
    )
    return connection_stats.join(_compute_max_message_gaps(messages), "connection_id")


def _compute_max_message_gaps(messages: DataFrame) -> DataFrame:
    arrivals = messages.select("connection_id", "received_at", "message_id")
    return (
        OrderedGroups.of(arrivals, ["connection_id"], ["received_at", "message_id"])
        .running(heard_before=previous("received_at"))
        .rows()
        .groupBy("connection_id")
        .agg(
            F.max(_microseconds_between("heard_before", "received_at")).alias(
                "longest_silence_us"
            )
        )
    )


def compute_feed_latency(
    messages: DataFrame, period: int = QUARTER_HOUR, relative_error: float = 0.001
) -> DataFrame:
    """Compute p50, p99 and maximum latency from exchange time to receipt, per connection and period.

    The percentiles are approximated with a mergeable sketch and have a rank error of at most `relative_error`.
    """
    updates = parse_messages(messages, MESSAGE_HEADER_SCHEMA).where(
        F.col("message.type") == UPDATE
    )
    quantiles = F.percentile_approx("delay", [0.5, 0.99], round(1 / relative_error))
    return (
        with_columns_evaluated_once(updates, delay=_latency_micros())
        .where(F.col("delay").isNotNull())
        .groupBy(
            "connection_id",
            from_epoch_second(
                floor_to_period(epoch_second("received_at"), period)
            ).alias("period_start"),
        )
        .agg(
            F.count("*").alias("messages"),
            quantiles[0].alias("p50_us"),
            quantiles[1].alias("p99_us"),
            F.max("delay").alias("max_us"),
        )
    )
