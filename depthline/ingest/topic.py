"""Read the keyed level topic, where the latest record determines each key's current state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.functions.clock import timestamp_literal
from depthline.functions.parsing import (
    finite_number,
    record_time,
    utf8_text,
    with_json_object,
    with_columns_evaluated_once,
)
from depthline.functions.prices import notional
from depthline.operators.ranking import latest_per_key
from depthline.sources.schemas import LEVEL_FIELDS, LEVEL_RECORD_SCHEMA

RECORD_COLUMNS = ("record_key", "record_offset", "record_value")
ORDER_COLUMN = "record_order"


def with_record_order(topic: DataFrame) -> DataFrame:
    """Add `ORDER_COLUMN`, a sort key that is highest for each key's latest record.

    The feed position (`message_id`, `entry_no`) takes precedence because it does not depend on how the record was
    delivered. The broker timestamp and the offset break ties. Columns missing from the topic are skipped.
    """
    if ORDER_COLUMN in topic.columns:
        return topic
    order_cols = [
        name
        for name in ("message_id", "entry_no", "logged_at", "record_offset")
        if name in topic.columns
    ]
    is_orderable = F.coalesce(
        *[name for name in ("message_id", "record_offset") if name in order_cols]
    ).isNotNull()
    ordering_error = F.raise_error(
        "records without an offset or a message id cannot be put in order"
    )
    return topic.withColumn(
        ORDER_COLUMN,
        F.when(is_orderable, F.struct(*order_cols)).otherwise(ordering_error),
    )


def get_latest_records(
    topic: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Return `columns` and `ORDER_COLUMN` for each key's latest record, including tombstones. Null keys are ignored."""
    keyed = with_record_order(topic.where(F.col("record_key").isNotNull()))
    return latest_per_key(
        keyed.select(*columns, ORDER_COLUMN), ["record_key"], [ORDER_COLUMN]
    )


def get_current_records(topic: DataFrame) -> DataFrame:
    """Return each key's latest raw record, excluding keys deleted by a tombstone (null value)."""
    return (
        get_latest_records(topic)
        .where(F.col("record_value").isNotNull())
        .drop(ORDER_COLUMN)
    )


def _with_parsed_level(records: DataFrame) -> DataFrame:
    return with_json_object(
        records, "level", utf8_text(F.col("record_value")), LEVEL_RECORD_SCHEMA
    )


def extract_level_fields(records: DataFrame) -> DataFrame:
    """Keep records whose value is a UTF-8 JSON object, and add its seven fields as string columns."""
    parsed = _with_parsed_level(records).where(F.col("level").isNotNull())
    return parsed.select(*records.columns, *[f"level.{name}" for name in LEVEL_FIELDS])


def decode(records: DataFrame) -> DataFrame:
    """Add the value's seven fields as typed columns, and their raw strings as `level`. Unparseable values are null."""
    fields = {name: F.col(f"level.{name}") for name in LEVEL_FIELDS}
    for name, parser in (
        ("price", finite_number),
        ("size", finite_number),
        ("message_created_at_utc", record_time),
    ):
        fields[name] = parser(fields[name])
    return with_columns_evaluated_once(_with_parsed_level(records), **fields)


def unreadable_reason() -> Column:
    """Return the parse error of a decoded record, or null if its value is a JSON object or a tombstone."""
    value = F.col("record_value")
    reason = F.when(utf8_text(value).isNull(), "bad_utf8").otherwise("bad_json")
    return F.when(value.isNotNull() & F.col("level").isNull(), reason)


def _invalid_reason() -> Column:
    """Return the reason a decoded record is invalid, or null for a live level or a normal removal."""
    return (
        F.when(F.col("level").isNull(), unreadable_reason())
        .when(F.col("level.size").isNull() | (F.col("size") == 0), None)
        .when(F.col("size").isNull(), "bad_size")
        .when(F.col("price").isNull(), "bad_price")
        .when(F.col("product_id").isNull() | F.col("side").isNull(), "missing_field")
    )


def stage_latest_records(latest_records: DataFrame) -> DataFrame:
    """Decode records already deduplicated to the latest per key. Invalid ones get a `reason` and keep their raw value."""
    *level_cols, timestamp_col = LEVEL_FIELDS
    notional_col = notional().alias("notional_size")
    reason = _invalid_reason()
    invalid_value = F.when(reason.isNotNull(), F.col("record_value")).alias(
        "record_value"
    )
    metadata_cols = [name for name in latest_records.columns if name != "record_value"]
    return decode(latest_records).select(
        *metadata_cols,
        *level_cols,
        notional_col,
        timestamp_col,
        invalid_value,
        reason.alias("reason"),
    )


def stage_topic(topic: DataFrame) -> DataFrame:
    """Stage the latest record for each key. Superseded records are never parsed.

    Deduplication must happen before filtering. Otherwise a stale size would be used for a level
    whose latest record is a removal or is invalid.
    """
    return stage_latest_records(get_latest_records(topic))


def get_staged_levels(staged: DataFrame) -> DataFrame:
    """Return the typed columns of staged records: one row per key, whether or not the level is live."""
    return staged.drop("record_value", "reason")


def get_staged_errors(staged: DataFrame) -> DataFrame:
    """Return the raw columns and error reason of invalid staged records."""
    return staged.where(F.col("reason").isNotNull()).select(
        "record_offset", "record_key", "record_value", "reason"
    )


def find_invalid_records(topic: DataFrame) -> DataFrame:
    """Return records rejected from the live book: those with a null key, and each key's latest record if invalid."""
    null_key_records = topic.where(F.col("record_key").isNull()).withColumn(
        "reason", F.lit("no_key")
    )
    return get_staged_errors(stage_topic(topic)).unionByName(
        get_staged_errors(null_key_records)
    )


def compact(topic: DataFrame, before: str) -> DataFrame:
    """Remove superseded records and deleted keys, up to the last record appended before `before`.

    All records after the cutoff are kept, so a consumer that starts there still sees every change.
    """
    records = with_record_order(topic)
    cutoff = (
        records.where(F.col("appended_at") < timestamp_literal(before))
        .agg(F.max(ORDER_COLUMN))
        .scalar()
    )
    is_compactable = F.coalesce(F.col(ORDER_COLUMN) <= cutoff, F.lit(False))
    latest_at_cutoff = get_latest_records(
        records.where(is_compactable), topic.columns
    ).where(F.col("record_value").isNotNull())
    compacted = (
        _with_parsed_level(latest_at_cutoff)
        .where(~finite_number(F.col("level.size")).eqNullSafe(0.0))
        .drop("level")
    )
    return compacted.unionByName(records.where(~is_compactable)).drop(ORDER_COLUMN)
