"""Flatten the exchange's snapshot and update messages into one row per price level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depthline.functions.parsing import (
    finite_number,
    parse_message_second,
    with_json_object,
    with_columns_evaluated_once,
)
from depthline.functions.prices import BUY, SELL
from depthline.sources.schemas import (
    LEVEL_FIELDS,
    MESSAGE_SCHEMA,
    MESSAGE_TYPES,
    SNAPSHOT,
)


def parse_messages(
    messages: DataFrame, schema: StructType = MESSAGE_SCHEMA
) -> DataFrame:
    """Parse the payload into a `message` struct, which is null if the payload is not a JSON object."""
    return with_json_object(messages, "message", F.col("payload"), schema)


def skip_reason() -> Column:
    """Return the reason to skip a parsed message, or null for a snapshot or update with a product ID."""
    return (
        F.when(F.col("message").isNull(), "unreadable")
        .when(
            F.col("message.type").isNull()
            | ~F.col("message.type").isin(*MESSAGE_TYPES),
            "unexpected_type",
        )
        .when(F.col("message.product_id").isNull(), "no_product")
    )


def skip_counts() -> list[Column]:
    """Return aggregate expressions that count parsed messages by `skip_reason`."""
    reasons = ("unreadable", "unexpected_type", "no_product")
    return [F.count_if(skip_reason() == reason).alias(reason) for reason in reasons]


def level_key() -> Column:
    """Build the `product-side-price` key from the raw strings. The key is null if any part is missing."""
    return F.concat("product_id", F.lit("-"), "side", F.lit("-"), "price")


def _unpack_messages(parsed: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Extract each parsed message's type, market, whole-second timestamp and `entries` in their original order.

    Snapshot entries have no side field: the first `ask_count` entries are asks and the rest are bids.
    """
    asks, bids = (
        F.coalesce(f"message.{field}", F.array()) for field in ("asks", "bids")
    )
    entries = F.when(F.col("message.type") == SNAPSHOT, F.concat(asks, bids)).otherwise(
        F.col("message.changes")
    )
    return with_columns_evaluated_once(
        parsed.select("message", *passthrough_cols),
        message_type=F.col("message.type"),
        product_id=F.col("message.product_id"),
        message_created_at_utc=parse_message_second(F.col("message.time")),
        entries=F.when(skip_reason().isNull(), entries),
        ask_count=F.size(asks),
    ).drop("message")


def _extract_entry_fields(entry: Column) -> dict[str, Column]:
    """Extract the side, price and size from an unpacked message's entry. Missing fields are null."""
    is_snapshot = F.col("message_type") == SNAPSHOT
    snapshot_side = F.when(F.col("entry_no") < F.col("ask_count"), SELL).otherwise(BUY)
    price_idx = F.when(is_snapshot, 0).otherwise(1)
    return {
        "side": F.when(is_snapshot, snapshot_side).otherwise(F.get(entry, 0)),
        "price": F.get(entry, price_idx),
        "size": F.get(entry, price_idx + 1),
    }


def get_level_messages(parsed: DataFrame) -> DataFrame:
    """Return the snapshots and updates that have a product ID, unpacked for `explode_entries`."""
    return _unpack_messages(
        parsed.where(skip_reason().isNull()), "message_id", "received_at"
    )


def _explode_all_entries(messages: DataFrame) -> DataFrame:
    exploded = messages.select(
        "*", F.posexplode_outer("entries").alias("entry_no", "entry")
    )
    return exploded.withColumns(_extract_entry_fields(F.col("entry"))).drop(
        "entries", "ask_count", "entry"
    )


def _is_complete() -> Column:
    return (
        F.col("side").isNotNull()
        & F.col("price").isNotNull()
        & F.col("size").isNotNull()
    )


def explode_entries(messages: DataFrame) -> DataFrame:
    """Explode `get_level_messages` output into one row per complete entry. Incomplete entries leave gaps in `entry_no`."""
    return (
        _explode_all_entries(messages)
        .where(_is_complete())
        .withColumn("message_key", level_key())
    )


def extract_level_rows(messages: DataFrame) -> DataFrame:
    """Flatten raw messages into one row per price level, keeping side, price and size as raw strings."""
    return explode_entries(get_level_messages(parse_messages(messages)))


def with_numeric_columns(levels: DataFrame) -> DataFrame:
    """Cast price and size to doubles (null unless finite), and keep the raw price string in `price_text`."""
    price, size = F.col("price"), F.col("size")
    return with_columns_evaluated_once(
        levels, price_text=price, price=finite_number(price), size=finite_number(size)
    )


def to_topic_records(levels: DataFrame) -> DataFrame:
    """Serialize level rows as topic records: the level key and a JSON value with its seven fields, both in UTF-8.

    Topic jobs order each key's records by `message_id` and `entry_no`.
    `record_offset` is null until a broker assigns one.
    """
    value = F.struct(*[F.col(name).cast("string").alias(name) for name in LEVEL_FIELDS])
    return levels.select(
        F.lit(None).cast("long").alias("record_offset"),
        F.col("message_key").cast("binary").alias("record_key"),
        F.to_json(value, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("record_value"),
        F.col("received_at").alias("appended_at"),
        "message_id",
        "entry_no",
    )


def find_skipped_messages(parsed: DataFrame) -> DataFrame:
    """Return parsed messages that are not snapshots or updates with a product ID, along with the skip reason."""
    return parsed.select("message_id", skip_reason().alias("reason"), "payload").where(
        F.col("reason").isNotNull()
    )


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return raw messages that cannot be fully converted to level records, each with its first validation error."""

    def has_invalid_entry(field: str, price_idx: int) -> Column:
        def is_invalid(entry: Column) -> Column:
            price, size = (
                finite_number(F.get(entry, idx)) for idx in (price_idx, price_idx + 1)
            )
            return F.get(entry, 0).isNull() | price.isNull() | size.isNull()

        return F.exists(f"message.{field}", is_invalid)

    snapshot_check = F.when(
        F.col("message.type") == SNAPSHOT,
        has_invalid_entry("asks", 0) | has_invalid_entry("bids", 0),
    )
    reason = F.coalesce(
        skip_reason(),
        F.when(snapshot_check.otherwise(has_invalid_entry("changes", 1)), "bad_entry"),
        F.when(parse_message_second(F.col("message.time")).isNull(), "bad_time"),
    )
    validated = parse_messages(messages).select(
        "message_id", reason.alias("reason"), "payload"
    )
    return validated.where(F.col("reason").isNotNull())


def validate_entries(messages: DataFrame) -> DataFrame:
    """Parse raw messages into typed level rows, plus a row with a `reason` for each rejected message or entry.

    `rejected_text` holds the payload of a skipped message, or the raw side, price and size of an invalid entry.
    """
    skip_cols = skip_reason().alias("skipped"), F.when(
        skip_reason().isNotNull(), F.col("payload")
    ).alias("payload")
    entries = _explode_all_entries(
        _unpack_messages(
            parse_messages(messages), "message_id", "received_at", *skip_cols
        )
    )
    typed = with_numeric_columns(
        entries.withColumns(
            {"sent": F.array("side", "price", "size"), "complete": _is_complete()}
        )
    )
    has_entry = F.col("entry_no").isNotNull()
    reason = (
        F.when(~has_entry, F.coalesce("skipped", F.lit("no_entries")))
        .when(~F.col("complete"), "incomplete_entry")
        .when(F.col("price").isNull() | F.col("size").isNull(), "bad_number")
    )
    rejected_text = F.when(~has_entry, F.col("payload")).when(
        reason.isNotNull(), F.to_json("sent")
    )
    validated = typed.withColumns({"reason": reason, "rejected_text": rejected_text})
    return validated.drop("skipped", "payload", "sent", "complete")
