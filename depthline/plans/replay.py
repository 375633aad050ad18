"""Queries that replay `level_changes` in exchange time to reconstruct historical order books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depthline.history import depth, levels, quotes, returns, surveillance, trades
from depthline.session import new_scratch_path
from depthline.sources.store import publish
from depthline.sources.tables import load

_CHANGES_TABLE = "level_changes"


def book_as_of(
    spark: SparkSession, data_dir: str, at: str = "2024-03-05 00:00:00"
) -> DataFrame:
    """Return each market's order book as of the timestamp `at`."""
    return levels.get_book_as_of(load(spark, data_dir, _CHANGES_TABLE), at)


def book_diff(
    spark: SparkSession,
    data_dir: str,
    old: str = "2024-03-04 23:30:00",
    new: str = "2024-03-05 00:30:00",
) -> DataFrame:
    """Return the levels that differ between the order books at two timestamps."""
    return levels.compute_book_diff(load(spark, data_dir, _CHANGES_TABLE), old, new)


def level_versions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of each level's sizes and their validity intervals."""
    versions = levels.build_level_versions(load(spark, data_dir, _CHANGES_TABLE))
    return publish(
        versions, target or new_scratch_path(spark, "history"), "level_versions"
    )


def level_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size added and removed per market, side and minute."""
    return levels.compute_order_flow(load(spark, data_dir, _CHANGES_TABLE))


def level_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per price level lifetime, from creation to removal."""
    return levels.compute_level_lifetimes(load(spark, data_dir, _CHANGES_TABLE))


def ladder_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten levels per side at the end of each minute."""
    return depth.ladder_history(load(spark, data_dir, _CHANGES_TABLE))


def depth_history(spark: SparkSession, data_dir: str, bps: int = 100) -> DataFrame:
    """Compute total depth within the dashboard's price band at the end of each minute."""
    return depth.band_history(load(spark, data_dir, _CHANGES_TABLE), bps)


def depth_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average resting size per price bin and 15-minute window."""
    return depth.heatmap(load(spark, data_dir, _CHANGES_TABLE))


def fleeting_large_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect large levels that were removed within seconds of being added."""
    return surveillance.detect_fleeting_levels(load(spark, data_dir, _CHANGES_TABLE))


def layering_surveillance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible layering (levels removed together after a price move) and rank the episodes for review."""
    return surveillance.detect_layering_episodes(load(spark, data_dir, _CHANGES_TABLE))


def quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each market's best bid and offer at one-second resolution."""
    return quotes.build_quote_history(load(spark, data_dir, _CHANGES_TABLE))


def midpoint_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute OHLC bars of each market's mid price."""
    return quotes.compute_midpoint_bars(load(spark, data_dir, _CHANGES_TABLE))


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's hourly time-weighted spread and time spent quoted, crossed or one-sided."""
    return quotes.compute_time_weighted_spread(load(spark, data_dir, _CHANGES_TABLE))


def crossed_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a market's book was locked or crossed, a sign of missed updates."""
    return quotes.find_crossed_episodes(load(spark, data_dir, _CHANGES_TABLE))


def request_quotes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each dashboard request to the best quote as of the request time."""
    return quotes.join_quotes_as_of(
        load(spark, data_dir, "view_requests"), load(spark, data_dir, _CHANGES_TABLE)
    )


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy and sell pressure per market and minute from top-of-book changes."""
    return quotes.compute_order_flow_imbalance(load(spark, data_dir, _CHANGES_TABLE))


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's mid price change per unit of order flow imbalance."""
    return quotes.estimate_price_impact(load(spark, data_dir, _CHANGES_TABLE))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's hourly realized volatility from one-minute returns."""
    return returns.compute_realized_volatility(load(spark, data_dir, _CHANGES_TABLE))


def market_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each market's five most correlated peers based on five-minute returns."""
    return returns.find_most_correlated_markets(load(spark, data_dir, _CHANGES_TABLE))


def comoving_market_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster markets connected by strongly correlated five-minute returns."""
    return returns.cluster_correlated_markets(load(spark, data_dir, _CHANGES_TABLE))


def level_fill_outcomes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Match trades to levels to distinguish fills from cancellations, and write unmatched trades to a table."""
    executions = load(spark, data_dir, "trades")
    matched = trades.match_trades(load(spark, data_dir, _CHANGES_TABLE), executions)
    publish(
        trades.unmatched_trades(executions, matched),
        target or new_scratch_path(spark, "fills"),
        "unmatched_trades",
    )
    return trades.compute_fill_outcomes(matched)


def trade_execution_costs(
    spark: SparkSession, data_dir: str, horizon: int = 60
) -> DataFrame:
    """Compute each trade's effective spread against the mid price and its realized spread after `horizon` seconds."""
    return trades.compute_execution_costs(
        load(spark, data_dir, "trades"), load(spark, data_dir, _CHANGES_TABLE), horizon
    )
