"""Explicit schemas for all inputs, and column comments for published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The two exchange message types that contain price levels.
SNAPSHOT = "snapshot"
UPDATE = "l2update"
MESSAGE_TYPES = (SNAPSHOT, UPDATE)

# Level record fields in serialization order. All are encoded as JSON strings.
LEVEL_FIELDS = (
    "message_type",
    "message_key",
    "product_id",
    "side",
    "price",
    "size",
    "message_created_at_utc",
)

# Event-time column: the exchange timestamp of a change.
TIME_COLUMN = "message_created_at_utc"

_TEXT = StringType()
_TIMESTAMP = TimestampNTZType()
_ENTRIES_TYPE = ArrayType(ArrayType(_TEXT))


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


MESSAGE_SCHEMA = _struct(
    type=_TEXT,
    product_id=_TEXT,
    time=_TEXT,
    asks=_ENTRIES_TYPE,
    bids=_ENTRIES_TYPE,
    changes=_ENTRIES_TYPE,
)
MESSAGE_HEADER_SCHEMA = _struct(type=_TEXT, product_id=_TEXT, time=_TEXT)
LEVEL_RECORD_SCHEMA = _struct(**dict.fromkeys(LEVEL_FIELDS, _TEXT))

_TYPED_LEVEL_FIELDS = {
    "message_key": _TEXT,
    "message_type": _TEXT,
    "product_id": _TEXT,
    "side": _TEXT,
    "price": DoubleType(),
    "size": DoubleType(),
    "message_created_at_utc": _TIMESTAMP,
}

_RECORD_FIELDS = {
    "record_offset": LongType(),
    "record_key": BinaryType(),
    "record_value": BinaryType(),
    "appended_at": _TIMESTAMP,
}

TABLE_SCHEMAS = {
    "feed_messages": _struct(
        message_id=LongType(),
        connection_id=LongType(),
        received_at=_TIMESTAMP,
        payload=_TEXT,
    ),
    "level_topic": _struct(**_RECORD_FIELDS),
    # The topic schema used by jobs, including the broker partition and feed position where available.
    "topic_records": _struct(
        **_RECORD_FIELDS,
        partition=IntegerType(),
        message_id=LongType(),
        entry_no=IntegerType(),
    ),
    "level_changes": _struct(seq=LongType(), **_TYPED_LEVEL_FIELDS),
    "book_levels": _struct(**_TYPED_LEVEL_FIELDS),
    "view_requests": _struct(
        request_id=LongType(),
        viewer_id=LongType(),
        requested_at=_TIMESTAMP,
        product_id=_TEXT,
        bps_offset=IntegerType(),
        refresh_seconds=IntegerType(),
    ),
    "markets": _struct(
        product_id=_TEXT,
        base_currency=_TEXT,
        quote_currency=_TEXT,
        price_decimals=IntegerType(),
    ),
    "trades": _struct(
        trade_id=LongType(),
        product_id=_TEXT,
        traded_at=_TIMESTAMP,
        price=DoubleType(),
        size=DoubleType(),
        taker_side=_TEXT,
    ),
}

COLUMN_COMMENTS = {
    "record_key": "Key of the topic record; the book holds one level per key.",
    "record_offset": "Position in the topic of the record that last set the level.",
    "record_order": "What decides which record of a key is the latest: its place in the feed, or else in the topic.",
    "record_value": "The record's value, byte for byte.",
    "message_type": "Kind of exchange message that last set the level: snapshot or l2update.",
    "message_key": "Market, side and price text, joined by hyphens.",
    "product_id": "The market, as base currency and quote currency.",
    "side": "buy for a bid, sell for an ask.",
    "price": "Price of the level in the quote currency.",
    "size": "Total amount on offer at this price, in the base currency.",
    "notional_size": "Worth of the level in the quote currency: price times size.",
    "message_created_at_utc": "Exchange time of the level's last change, in whole UTC seconds.",
    "nbb_price": "Highest price that a buyer offers.",
    "nbb_size": "Amount bid at the best bid price.",
    "nbb_notional_size": "Worth of the best bid level.",
    "nbb_last_updated_at_utc": "Exchange time of the best bid level's last change.",
    "nbo_price": "Lowest price that a seller asks.",
    "nbo_size": "Amount offered at the best ask price.",
    "nbo_notional_size": "Worth of the best ask level.",
    "nbo_last_updated_at_utc": "Exchange time of the best ask level's last change.",
    "nbbo_midpoint": "Mean of best bid and best ask; null for a one-sided book.",
    "nbbo_spread": "Best ask minus best bid; negative for a crossed book.",
}


def with_column_comments(df: DataFrame) -> DataFrame:
    """Attach a comment to every known column. Comments are preserved in Parquet and shown by SQL DESCRIBE."""
    return df.select(
        *[
            (
                F.col(name).alias(name, metadata={"comment": COLUMN_COMMENTS[name]})
                if name in COLUMN_COMMENTS
                else name
            )
            for name in df.columns
        ]
    )
