"""Reconstruct order books from level changes without processing each market row by row.

Each change sets the size of one level (market, side, price); 0 removes it. Each level's history is
therefore independent, and sorting by level turns the changes into resting spans: a price and size
valid for a range of ticks. The book at a tick is the set of spans that cover it.

`order` lists the columns that define the replay order. The first of them is the tick column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from depthline.book.levels import PRICE_LEVEL_KEY, MARKET_KEY
from depthline.functions.clock import MINUTE, epoch_second, floor_to_period
from depthline.functions.parsing import is_finite
from depthline.functions.prices import BUY, SELL, SIDES, is_buy
from depthline.history import sweep
from depthline.operators.intervals import spread_over_periods
from depthline.operators.ordered import OrderedGroups, next_value
from depthline.operators.skew import HotGroups
from depthline.session import checkpointed
from depthline.sources.schemas import TIME_COLUMN

BY_ARRIVAL = ("seq",)
BY_SECOND = ("second", "seq")
BY_MINUTE = ("minute", "second", "seq")
_SPAN_BOUNDS = ("since", "until")

QUOTE_COLUMNS = ("bid", "bid_size", "ask", "ask_size")


def is_valid_level_change() -> Column:
    """Check that a change has a market, a valid side, a finite positive price and a finite non-negative size."""
    has_valid_numbers = (
        is_finite("price")
        & is_finite("size")
        & (F.col("price") > 0)
        & (F.col("size") >= 0)
    )
    return (
        F.col("product_id").isNotNull() & F.col("side").isin(*SIDES) & has_valid_numbers
    )


def filter_replayable_changes(changes: DataFrame) -> DataFrame:
    """Keep valid level changes with a non-null timestamp, and add their `second` and `minute` buckets."""
    valid_changes = changes.where(
        is_valid_level_change() & F.col(TIME_COLUMN).isNotNull()
    )
    return valid_changes.withColumn("second", epoch_second(TIME_COLUMN)).withColumn(
        "minute", floor_to_period("second", MINUTE)
    )


def group_by_level(
    changes: DataFrame, *extra_cols: Column | str, order: Sequence[str] = BY_SECOND
) -> OrderedGroups:
    """Group changes by level in replay order; redelivered changes may appear as adjacent duplicates."""
    return OrderedGroups.of(
        changes.select(*PRICE_LEVEL_KEY, "size", *order, *extra_cols),
        PRICE_LEVEL_KEY,
        order,
        has_copies=True,
    )


def build_resting_spans(changes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Build spans of levels resting at the end of ticks `since <= tick < until`; `until` is null for open spans."""
    tick = F.col(order[0])
    spans = group_by_level(changes, order=order).running(until=next_value(tick)).rows()
    resting_spans = spans.where((F.col("size") > 0) & ~F.col("until").eqNullSafe(tick))
    return resting_spans.select(*PRICE_LEVEL_KEY, "size", tick.alias("since"), "until")


def get_active_ticks(df: DataFrame, tick_col: str) -> DataFrame:
    """Return the distinct (market, tick) pairs, taking ticks from `tick_col`."""
    return df.select(*MARKET_KEY, F.col(tick_col).alias("tick")).distinct()


def build_minute_grid(changes: DataFrame, lookback: int = 0) -> DataFrame:
    """Build ticks for each market, from its first change onward, at every minute in which any market has a change.

    With `lookback`, keep only minutes for which some market also has a change in the minute `lookback` seconds earlier.
    """
    active_ticks = checkpointed(get_active_ticks(changes, "minute"))
    minutes = active_ticks.select(F.col("tick").alias("period")).distinct()
    shifted_minutes = minutes.select(
        (F.col("period") + lookback).alias("period"), F.lit(True).alias("looks_back")
    )
    time_spine = minutes.join(shifted_minutes, "period", "left").withColumn(
        "clock", F.lit("shared")
    )
    first_minutes = active_ticks.groupBy(*MARKET_KEY).agg(
        F.min("tick").alias("first_period")
    )
    # Spark would put these few rows in one partition, but each is about to expand into a full timeline.
    markets = first_minutes.repartition(
        changes.sparkSession.sparkContext.defaultParallelism, F.xxhash64(*MARKET_KEY)
    )
    open_intervals = markets.withColumns(
        {"clock": F.lit("shared"), "last_period": F.lit(None).cast("long")}
    )
    ticks = spread_over_periods(
        checkpointed(open_intervals), time_spine, ["clock"], MINUTE
    ).where("looks_back")
    return ticks.select(*MARKET_KEY, F.col("period").alias("tick"))


def compute_quotes_at_ticks(
    df: DataFrame,
    order: Sequence[str],
    ticks: DataFrame | None = None,
    lookback: int = 1,
) -> DataFrame:
    """Compute `QUOTE_COLUMNS` at the end of each `(product_id, tick)`, with nulls for an empty side.

    `ticks` defaults to the ticks in which the market has a change. The same columns with the
    prefix `prior_` hold the quote at `tick - lookback`.
    """
    quote_schema = ", ".join(
        f"{prefix}{name} double" for prefix in ("", "prior_") for name in QUOTE_COLUMNS
    )
    return _group_for_sweep(df, order, ticks, depth=1, lookback=lookback).applyInArrow(
        lambda events: sweep.compute_market_quotes(events, order[1:], lookback),
        f"product_id string, tick long, {quote_schema}",
    )


def compute_quotes_from_spans(spans: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute quotes at `ticks` by reusing `build_resting_spans` output, which has far fewer rows than the changes."""
    return compute_quotes_at_ticks(_with_finite_ends(spans), _SPAN_BOUNDS, ticks)


def compute_ladders_at_ticks(
    changes: DataFrame, order: Sequence[str], depth: int
) -> DataFrame:
    """Compute the top `depth` levels per side, numbered from 1, at the end of each tick in which a market changes."""
    ladders = _group_for_sweep(
        changes, order, None, depth=depth, lookback=0
    ).applyInArrow(
        lambda events: sweep.compute_market_ladders(events, order[1:], depth),
        "product_id string, is_buy boolean, price double, size double, tick long, level_no int",
    )
    side = F.when(F.col("is_buy"), BUY).otherwise(SELL)
    return ladders.select(
        *MARKET_KEY, "tick", side.alias("side"), "level_no", "price", "size"
    )


def _level_columns() -> list[Column | str]:
    return [*MARKET_KEY, is_buy().alias("is_buy"), "price", "size"]


def _group_for_sweep(
    df: DataFrame,
    order: Sequence[str],
    ticks: DataFrame | None,
    depth: int,
    lookback: int,
) -> GroupedData:
    """Group each market's query ticks (`asked`) with its levels, in groups sized for a single task.

    A non-skewed market forms one group and needs one shuffle. A hot market is first partitioned by
    level across all tasks and pruned to the spans that can reach the top `depth` levels. Its timeline
    is then split into slices, and each span is replicated to every slice that needs it.
    """
    since = F.col(order[0]).alias("since")
    is_query_tick = F.lit(ticks is None).alias("asked")
    events = df.select(*_level_columns(), since, *order[1:], is_query_tick)
    if ticks is not None:
        query_ticks = ticks.select(
            *MARKET_KEY, F.col("tick").alias("since"), F.lit(True).alias("asked")
        )
        events = events.unionByName(query_ticks, allowMissingColumns=True)
    hot_markets = HotGroups.find(events, MARKET_KEY, ["since"])
    if hot_markets is None:
        return events.groupBy(*MARKET_KEY)

    last_needed_tick = F.least("until", F.lit(sweep.MAX_TICK - lookback)) + (
        lookback - 1
    )
    top_spans = _get_top_spans(hot_markets.among(df), order, depth)
    with_slice_bounds = hot_markets.sliced(
        hot_markets.sliced(top_spans, "first_slice", "since"),
        "last_slice",
        last_needed_tick,
    )
    hot_levels = with_slice_bounds.select(
        *top_spans.columns,
        F.explode(F.sequence("first_slice", "last_slice")).alias("slice"),
    )
    hot_query_ticks = hot_markets.sliced(
        events.where("asked").select(*MARKET_KEY, "since", "asked"), "slice", "since"
    ).distinct()
    return (
        hot_markets.outside(events)
        .unionByName(hot_levels, allowMissingColumns=True)
        .unionByName(hot_query_ticks, allowMissingColumns=True)
        .groupBy(*MARKET_KEY, "slice")
    )


def _with_finite_ends(spans: DataFrame) -> DataFrame:
    return spans.withColumn("until", F.coalesce("until", F.lit(sweep.MAX_TICK)))


def _get_top_spans(df: DataFrame, order: Sequence[str], depth: int) -> DataFrame:
    spans = (
        df
        if order is _SPAN_BOUNDS
        else _with_finite_ends(build_resting_spans(df, order))
    )
    projected = spans.select(*_level_columns(), "since", "until")
    top_spans = projected.mapInArrow(
        lambda batches: sweep.prune_to_top_spans(batches, depth),
        projected.schema.toNullable(),
    )
    return checkpointed(top_spans)
