"""Time arithmetic in Unix epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
QUARTER_HOUR = 900
HOUR = 3600


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def timestamp_literal(text: str) -> Column:
    """A UTC time literal such as `2024-03-05 00:00:00`."""
    return F.lit(text).cast("timestamp_ntz")


def _epoch() -> Column:
    return timestamp_literal("1970-01-01 00:00:00")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact difference `end - start` in seconds, as a decimal with six places."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def epoch_second(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, rounding down."""
    # `unix_timestamp` is much faster, but it truncates toward zero, which rounds pre-1970 timestamps up.
    floored_seconds = F.floor(seconds_between(_epoch(), timestamp)).cast("long")
    return F.when(_to_column(timestamp) < _epoch(), floored_seconds).otherwise(
        F.unix_timestamp(timestamp)
    )


def from_epoch_second(second: Column | str) -> Column:
    """Convert epoch seconds to a timestamp."""
    return _epoch() + _to_column(second).cast("interval second")


def floor_to_period(second: Column | str, period_seconds: int) -> Column:
    """Round an epoch second down to a multiple of `period_seconds`."""
    return _to_column(second) - F.pmod(second, F.lit(period_seconds))
