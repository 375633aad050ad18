"""Price level history: point-in-time state, versions, order flow and lifecycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.book.levels import BOOK_SIDE_KEY, PRICE_LEVEL_KEY
from depthline.functions.clock import (
    MINUTE,
    timestamp_literal,
    floor_to_period,
    from_epoch_second,
)
from depthline.functions.prices import notional, sum_where
from depthline.history.replay import group_by_level, filter_replayable_changes
from depthline.operators.ordered import (
    OrderedGroups,
    next_value,
    forward_fill,
    previous,
)
from depthline.operators.ranking import latest_per_key
from depthline.sources.schemas import TIME_COLUMN, UPDATE


def get_book_as_of(changes: DataFrame, as_of: str) -> DataFrame:
    """Return each market's book after applying all changes with an exchange time at or before `as_of`."""
    rows = (
        filter_replayable_changes(changes)
        .where(F.col(TIME_COLUMN) <= timestamp_literal(as_of))
        .select(*PRICE_LEVEL_KEY, "size", "seq", TIME_COLUMN)
    )
    resting_levels = latest_per_key(rows, PRICE_LEVEL_KEY, [TIME_COLUMN, "seq"]).where(
        F.col("size") > 0
    )
    return resting_levels.select(
        *PRICE_LEVEL_KEY,
        "size",
        notional().alias("notional_size"),
        "seq",
        F.col(TIME_COLUMN).alias("updated_at"),
    )


def compute_book_diff(changes: DataFrame, old_time: str, new_time: str) -> DataFrame:
    """Compute the minimal diff from the book at `old_time` to the book at `new_time` in a single pass."""

    def size_as_of(as_of: str) -> Column:
        return F.coalesce(
            F.max_by(
                "size",
                F.when(
                    F.col(TIME_COLUMN) <= timestamp_literal(as_of),
                    F.struct(TIME_COLUMN, "seq"),
                ),
            ),
            F.lit(0.0),
        )

    rows = filter_replayable_changes(changes).where(
        F.col(TIME_COLUMN)
        <= F.greatest(timestamp_literal(old_time), timestamp_literal(new_time))
    )
    sizes = rows.groupBy(*PRICE_LEVEL_KEY).agg(
        size_as_of(old_time).alias("old_size"), size_as_of(new_time).alias("new_size")
    )
    old_size = F.col("old_size")
    new_size = F.col("new_size")
    change_type = (
        F.when(old_size == 0, "added")
        .when(new_size == 0, "removed")
        .otherwise("resized")
    )
    return sizes.where(old_size != new_size).withColumn("change", change_type)


def build_level_versions(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each level's size; `valid_to` is null for the current version.

    Only the last size in each second is used, and an unchanged size does not start a new version.
    """
    size, second = F.col("size"), F.col("second")
    versions = (
        group_by_level(filter_replayable_changes(changes))
        .running(next_second=next_value("second"))
        .where(~second.eqNullSafe(F.col("next_second")))
        .running(size_before=previous("size"))
        .where(~size.eqNullSafe(F.col("size_before")))
        .running(replaced_at=next_value("second"))
        .rows()
    )
    validity_cols = from_epoch_second("second").alias("valid_from"), from_epoch_second(
        "replaced_at"
    ).alias("valid_to")
    return versions.where(size > 0).select(*PRICE_LEVEL_KEY, *validity_cols, "size")


def get_book_from_versions(level_versions: DataFrame, as_of: str) -> DataFrame:
    """Filter stored `build_level_versions` output to the book at `as_of`, avoiding the shuffle in `get_book_as_of`."""
    has_started = F.col("valid_from") <= timestamp_literal(as_of)
    has_ended = F.col("valid_to") <= timestamp_literal(as_of)
    return level_versions.where(
        has_started & (F.col("valid_to").isNull() | ~has_ended)
    ).select(*PRICE_LEVEL_KEY, "size")


def _with_previous_size(changes: DataFrame) -> OrderedGroups:
    """Deduplicate changes and add the level's previous size as `size_before`."""
    is_update = F.col("message_type").eqNullSafe(UPDATE).alias("is_update")
    return (
        group_by_level(filter_replayable_changes(changes), is_update)
        .running(size_before=previous("size"), seq_before=previous("seq"))
        .where(~F.col("seq").eqNullSafe(F.col("seq_before")))
    )


def _previous_size() -> Column:
    return F.coalesce("size_before", F.lit(0.0))


def _opens_level() -> Column:
    return (_previous_size() == 0) & (F.col("size") > 0)


def _closes_level() -> Column:
    return (_previous_size() > 0) & (F.col("size") == 0)


def compute_order_flow(changes: DataFrame) -> DataFrame:
    """Aggregate the size added and removed by updates per market, side and minute.

    Snapshot rows also set level sizes, but they restate the book and are not counted as flow.
    """
    updates = _with_previous_size(changes).rows().where("is_update")
    delta = F.col("size") - _previous_size()
    minute_flows = updates.groupBy(
        *BOOK_SIDE_KEY, floor_to_period("second", MINUTE).alias("minute_start")
    ).agg(
        F.count("*").alias("updates"),
        sum_where(delta > 0, delta).alias("added_size"),
        sum_where(delta < 0, -delta).alias("removed_size"),
        F.count_if(_opens_level()).alias("levels_opened"),
        F.count_if(_closes_level()).alias("levels_closed"),
    )
    return minute_flows.withColumn("minute_start", from_epoch_second("minute_start"))


def build_level_lifecycles(changes: DataFrame) -> DataFrame:
    """Build one row per level lifecycle, with the epoch seconds it `opened` and `closed` (null if still open)."""
    rows = (
        _with_previous_size(changes)
        .where((F.col("size") > 0) | _closes_level())
        .running(opened_seq=forward_fill(F.when(_opens_level(), F.col("seq"))))
        .rows()
    )
    return rows.groupBy(*PRICE_LEVEL_KEY, "opened_seq").agg(
        F.min("second").alias("opened"),
        F.max(F.when(_closes_level(), F.col("second"))).alias("closed"),
        F.count_if(F.col("size") > 0).alias("updates"),
        F.max("size").alias("peak_size"),
        F.max(F.when(_opens_level(), F.col("size"))).alias("opening_size"),
        F.bool_or(_opens_level() & F.col("is_update")).alias("opened_by_update"),
    )


def with_lifecycle_times(lifecycles: DataFrame) -> DataFrame:
    """Add `opened_at`, `closed_at` and `lifetime_seconds` to the output of `build_level_lifecycles`."""
    opened, closed = F.col("opened"), F.col("closed")
    return lifecycles.withColumns(
        {
            "opened_at": from_epoch_second(opened),
            "closed_at": from_epoch_second(closed),
            "lifetime_seconds": closed - opened,
        }
    )


def compute_level_lifetimes(changes: DataFrame) -> DataFrame:
    """Return each level lifecycle from open to close, with its duration, update count and peak size."""
    return with_lifecycle_times(build_level_lifecycles(changes)).select(
        "opened_seq",
        *PRICE_LEVEL_KEY,
        "opened_at",
        "closed_at",
        "lifetime_seconds",
        "updates",
        "peak_size",
    )
