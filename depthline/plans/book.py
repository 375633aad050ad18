"""Queries over the stored order book (`book_levels`), `markets` and the dashboard's `view_requests`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depthline.book import crossing, currencies, dashboard, depth, liquidity, quotes
from depthline.book.levels import PRICE_LEVEL_KEY
from depthline.jobs.export import export_snapshots
from depthline.jobs.merge import merge_changes
from depthline.session import new_scratch_path
from depthline.sources.tables import load, table_path

_BOOK_TABLE = "book_levels"
_MARKETS_TABLE = "markets"
_REQUESTS_TABLE = "view_requests"


def book_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge `level_changes` into a copy of the stored book."""
    changes_path = table_path(data_dir, "level_changes")
    book_path = table_path(data_dir, _BOOK_TABLE)
    return merge_changes(
        spark, changes_path, new_scratch_path(spark, "book"), book_path
    )


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the book as JSON pages of 1000 prices and sizes, ordered best price first."""
    return export_snapshots(
        spark, table_path(data_dir, _BOOK_TABLE), new_scratch_path(spark, "snapshots")
    )


def best_quotes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's best bid and best ask levels, one row per side."""
    return quotes.get_best_levels(load(spark, data_dir, _BOOK_TABLE))


def quote_for_product(
    spark: SparkSession, data_dir: str, product_id: str | None = None
) -> DataFrame:
    """Return best prices and sizes, midpoint and spread per market, optionally filtered by `product_id`."""
    return dashboard.market_quotes(load(spark, data_dir, _BOOK_TABLE), product_id)


def dashboard_quote_tiles(
    spark: SparkSession, data_dir: str, product_id: str | None = None
) -> DataFrame:
    """Return the best bid, mid price and best ask formatted for display, with sizes."""
    return dashboard.quote_tiles(
        load(spark, data_dir, _BOOK_TABLE),
        load(spark, data_dir, _MARKETS_TABLE),
        product_id,
    )


def depth_band(
    spark: SparkSession, data_dir: str, bps: int = 1000, product_id: str | None = None
) -> DataFrame:
    """Return levels up to `bps` basis points behind the best quote, unordered and without shuffling the book."""
    return dashboard.band(load(spark, data_dir, _BOOK_TABLE), bps, product_id).select(
        "message_key", *PRICE_LEVEL_KEY, "size"
    )


def dashboard_depth_chart(
    spark: SparkSession, data_dir: str, bps: int = 300, product_id: str | None = None
) -> DataFrame:
    """Return levels up to `bps` basis points behind the best quote, with cumulative size."""
    return dashboard.depth_chart(load(spark, data_dir, _BOOK_TABLE), bps, product_id)


def dashboard_ladders(
    spark: SparkSession,
    data_dir: str,
    bps: int = 100,
    rows: int = 10,
    product_id: str | None = None,
) -> DataFrame:
    """Return the bid and ask ladders: the band's top `rows` levels per side, with formatted prices."""
    return dashboard.ladders(
        load(spark, data_dir, _BOOK_TABLE),
        load(spark, data_dir, _MARKETS_TABLE),
        bps,
        rows,
        product_id,
    )


def quote_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each dashboard request to its market's best quote."""
    return dashboard.answer_with_quotes(
        load(spark, data_dir, _REQUESTS_TABLE), load(spark, data_dir, _BOOK_TABLE)
    )


def depth_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute band totals per market at each of the dashboard's 100 offsets."""
    return dashboard.depth_by_offset(load(spark, data_dir, _BOOK_TABLE))


def request_depth_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each dashboard request and join it to the band totals for its market and offset."""
    return dashboard.answer_with_depth(
        load(spark, data_dir, _REQUESTS_TABLE), load(spark, data_dir, _BOOK_TABLE)
    )


def crossed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locked or crossed markets and summarize their overlapping levels."""
    return crossing.find_crossed_markets(load(spark, data_dir, _BOOK_TABLE))


def stale_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find levels to remove from crossed books: those invalidated by a newer level on the opposite side."""
    return crossing.find_stale_levels(load(spark, data_dir, _BOOK_TABLE))


def price_bins(spark: SparkSession, data_dir: str, width: float = 1.0) -> DataFrame:
    """Aggregate resting size by market, side and price bin."""
    return depth.aggregate_price_bins(load(spark, data_dir, _BOOK_TABLE), width)


def cumulative_size(
    spark: SparkSession, data_dir: str, width: float = 1.0
) -> DataFrame:
    """Compute cumulative size over price bins, starting from the best price."""
    return depth.cumulative_size(load(spark, data_dir, _BOOK_TABLE), width)


def cumulative_size_by_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative size over 100-tick bins, which preserves resolution for low-priced markets."""
    return depth.compute_cumulative_size_by_tick(
        load(spark, data_dir, _BOOK_TABLE), load(spark, data_dir, _MARKETS_TABLE)
    )


def depth_band_symmetric(
    spark: SparkSession, data_dir: str, bps: int = 100
) -> DataFrame:
    """Compute depth within `bps` of each side's own best price, with cumulative size and notional."""
    return depth.compute_symmetric_band_depth(load(spark, data_dir, _BOOK_TABLE), bps)


def full_depth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full, unbinned depth curve for each market."""
    return depth.compute_depth_curve(load(spark, data_dir, _BOOK_TABLE))


def book_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bid/ask imbalance near the top of each book, with microprice and relative spread."""
    return liquidity.compute_imbalance(load(spark, data_dir, _BOOK_TABLE))


def sweep_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the filled size and average fill price for market orders of several notional amounts."""
    return liquidity.compute_sweep_cost(load(spark, data_dir, _BOOK_TABLE))


def liquidity_walls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually large resting levels and the cumulative size ahead of each."""
    return liquidity.find_liquidity_walls(load(spark, data_dir, _BOOK_TABLE))


def liquidity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up resting and stale notional by side, market and quote currency."""
    return liquidity.rollup(
        load(spark, data_dir, _BOOK_TABLE), load(spark, data_dir, _MARKETS_TABLE)
    )


def triangular_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gross return of each three-currency cycle at the best quotes."""
    return currencies.compute_triangular_returns(
        load(spark, data_dir, _BOOK_TABLE), load(spark, data_dir, _MARKETS_TABLE)
    )


def usd_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each traded currency in USD along the shortest conversion path."""
    valuations = currencies.compute_currency_valuations(
        load(spark, data_dir, _BOOK_TABLE), load(spark, data_dir, _MARKETS_TABLE), "USD"
    )
    return valuations.withColumnRenamed("value", "usd_value")


def usd_depth(spark: SparkSession, data_dir: str, bps: int = 100) -> DataFrame:
    """Compute each market's depth within `bps` of its best prices in USD, regardless of quote currency."""
    return currencies.compute_depth_in_currency(
        load(spark, data_dir, _BOOK_TABLE),
        load(spark, data_dir, _MARKETS_TABLE),
        "USD",
        bps,
    )


def best_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's best conversion rate to USD using at most eight trades."""
    return currencies.compute_conversion_rates(
        load(spark, data_dir, _BOOK_TABLE), load(spark, data_dir, _MARKETS_TABLE), "USD"
    )
