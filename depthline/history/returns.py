"""Mid-price returns on a time grid shared by all markets, and correlations between markets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.book.levels import MARKET_KEY
from depthline.functions.clock import HOUR, MINUTE, floor_to_period, from_epoch_second
from depthline.functions.prices import uncrossed_midpoint
from depthline.history.replay import (
    BY_MINUTE,
    compute_quotes_at_ticks,
    filter_replayable_changes,
    build_minute_grid,
)
from depthline.operators.correlation import find_correlated_groups, find_most_correlated


def compute_log_returns(changes: DataFrame, minutes: int) -> DataFrame:
    """Compute each market's mid-price log return over a window of `minutes` ending at each `minute`.

    Mid prices are sampled at the end of every minute in which any market has a change. An inactive market's
    book carries forward, so its return is 0. A one-sided or crossed book has no mid price and no return.
    """
    replayable_changes = filter_replayable_changes(changes)
    lookback = minutes * MINUTE
    quotes = compute_quotes_at_ticks(
        replayable_changes,
        BY_MINUTE,
        build_minute_grid(replayable_changes, lookback),
        lookback,
    )
    log_return = F.log(
        uncrossed_midpoint() / uncrossed_midpoint("prior_bid", "prior_ask")
    )
    return quotes.select(
        *MARKET_KEY, F.col("tick").alias("minute"), log_return.alias("log_return")
    ).dropna()


def compute_realized_volatility(changes: DataFrame) -> DataFrame:
    """Compute hourly volatility per market as the root sum of squares of one-minute returns (not annualized)."""
    log_return = F.col("log_return")
    return (
        compute_log_returns(changes, 1)
        .groupBy(
            *MARKET_KEY,
            from_epoch_second(floor_to_period("minute", HOUR)).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("max_abs_return"),
        )
    )


def _build_return_series(changes: DataFrame, minutes: int) -> DataFrame:
    step = (F.col("minute") / MINUTE).cast("long")
    return (
        compute_log_returns(changes, minutes)
        .select(*MARKET_KEY, step, "log_return")
        .toDF("series", "step", "value")
    )


def find_most_correlated_markets(
    changes: DataFrame, top_n: int = 5, minutes: int = 5, min_overlap: int = 30
) -> DataFrame:
    """Return each market's `top_n` most correlated peers, requiring at least `min_overlap` paired returns."""
    ranked = find_most_correlated(
        _build_return_series(changes, minutes), top_n, min_overlap
    )
    return ranked.select("series", "rank", "peer", "correlation", "common").toDF(
        "product_id", "peer_rank", "peer_id", "correlation", "common_minutes"
    )


def cluster_correlated_markets(
    changes: DataFrame, threshold: float = 0.6, minutes: int = 5, min_overlap: int = 30
) -> DataFrame:
    """Group markets into connected components, linking pairs whose return correlation is at least `threshold`."""
    groups = find_correlated_groups(
        _build_return_series(changes, minutes), threshold, min_overlap
    )
    return groups.toDF("product_id", "group_id", "group_size")
