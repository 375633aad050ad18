"""Strict parsers for JSON, numbers and timestamps. Malformed input yields null and never fails a job."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Spark's casts accept more than the feed allows ("1d", "0x1p3", a date without a time), so
# strings are validated against a regex before casting.
_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"
_MESSAGE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}Z\z"
_RECORD_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# A random token prevents JSON injection: input cannot forge the end of its wrapper array or reopen it.
_SENTINEL_TOKEN = secrets.token_hex(8)
_ITEMS = f"_{_SENTINEL_TOKEN}"
_END_MARK = "_end_of_text"
_DAMAGED = "_damaged_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _DAMAGED,
}


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite; null for null input."""
    return F.abs(number) < float("inf")


def finite_number(text: Column) -> Column:
    """Parse a decimal string as a double, or return null if it is not a finite number."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number)


def message_time(text: Column) -> Column:
    """Parse an exchange timestamp such as `2024-03-04T23:00:00.25Z`, keeping fractional seconds."""
    return F.when(text.rlike(_MESSAGE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_message_second(text: Column) -> Column:
    """Parse an exchange timestamp, truncating it to whole seconds."""
    return F.when(
        text.rlike(_MESSAGE_TIME_PATTERN),
        F.substring_index(text, ".", 1).try_cast("timestamp_ntz"),
    )


def record_time(text: Column) -> Column:
    """Parse a level record's timestamp, such as `2024-03-04 23:00:00`."""
    return F.when(text.rlike(_RECORD_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, or return null if they are invalid."""
    return F.try_validate_utf8(data.cast("string"))


def with_json_object(
    rows: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse `text` into the struct column `name`, which is null unless `text` is exactly one JSON object.

    On its own `from_json` is lenient in two ways. It stops after the first value and so accepts
    trailing content; to detect this, the input is wrapped in an array that must end with a sentinel.
    It also skips malformed data inside a field, which only its corrupt-record column reveals.
    The unused sentinel field stays in the result because dropping it makes downstream steps much slower.
    """
    element_schema = StructType([*schema.fields, StructField(_END_MARK, StringType())])
    envelope_schema = (
        StructType().add(_ITEMS, ArrayType(element_schema)).add(_DAMAGED, StringType())
    )
    wrapped = F.concat(
        F.lit(f'{{"{_ITEMS}":['),
        text,
        F.lit(f',{{"{_END_MARK}":"{_SENTINEL_TOKEN}"}}]}}'),
    )
    parsed = with_columns_evaluated_once(
        rows, **{name: F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)}
    )
    items = F.col(name)[_ITEMS]
    is_single_object = (
        F.col(name)[_DAMAGED].isNull()
        & (F.size(items) == 2)
        & (F.get(items, 1)[_END_MARK] == _SENTINEL_TOKEN)
    )
    return parsed.withColumn(name, F.when(is_single_object, F.get(items, 0)))


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    After `withColumn`, Catalyst inlines the expression into every downstream filter that references it.
    A generator acts as an optimization barrier.
    """
    fields = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select(
        *[name for name in rows.columns if name not in columns],
        F.inline(F.array(fields)),
    )
