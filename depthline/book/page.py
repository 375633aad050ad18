"""Build the dashboard page from a live book and the quotes table maintained alongside it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.book.dashboard import with_running_size
from depthline.book.levels import BOOK_SIDE_KEY, PRICE_LEVEL_KEY, MARKET_KEY
from depthline.functions.display import price_text
from depthline.functions.prices import in_dashboard_band, is_buy, best_price_sort_key
from depthline.operators.ranking import top_n_per_group
from depthline.operators.skew import Lookup

LADDER_ROWS = 10


def build_depth_chart(book: DataFrame, quotes: DataFrame, bps: int) -> DataFrame:
    """Build the depth chart from levels up to `bps` basis points behind each market's quote, with cumulative size."""
    best_prices = Lookup.of(
        quotes.select(
            *MARKET_KEY,
            F.col("nbb_price").alias("bid"),
            F.col("nbo_price").alias("ask"),
        )
    )
    band_levels = best_prices.attach_to(book, MARKET_KEY).where(in_dashboard_band(bps))
    quote_cols = F.col("bid").alias("nbb_price"), F.col("ask").alias("nbo_price")
    return with_running_size(
        band_levels.select(
            "record_key", "record_offset", *PRICE_LEVEL_KEY, "size", *quote_cols
        ),
        "record_key",
    )


def _panel_struct(panel: str, price_col: str, size: Column) -> Column:
    return F.struct(
        F.lit(panel).alias("panel"), F.col(price_col).alias("price"), size.alias("size")
    )


def panels(quotes: DataFrame, depth: DataFrame, markets: DataFrame) -> DataFrame:
    """Return one row per panel entry beside the chart, with a formatted price if the market's precision is known.

    The `bid`, `mid` and `ask` tiles have `level_no` 0. The `bids` and `asks` ladders hold the chart's top levels.
    """
    bid = _panel_struct("bid", "nbb_price", F.col("nbb_size"))
    ask = _panel_struct("ask", "nbo_price", F.col("nbo_size"))
    tiles = quotes.select(
        *MARKET_KEY,
        F.inline(F.array(bid, _panel_struct("mid", "nbbo_midpoint", F.lit(None)), ask)),
    )
    tiles = tiles.where(F.col("price").isNotNull()).withColumn("level_no", F.lit(0))
    ladders = top_n_per_group(
        depth,
        BOOK_SIDE_KEY,
        [best_price_sort_key(), "record_key"],
        LADDER_ROWS,
        "level_no",
    )
    ladders = ladders.withColumn(
        "panel", F.when(is_buy(), "bids").otherwise("asks")
    ).select(*tiles.columns)
    entries = tiles.unionByName(ladders).join(markets, "product_id", "left")
    formatted_price = price_text("price", "price_decimals").alias("price_text")
    return entries.select(
        *MARKET_KEY, "panel", "level_no", "price", "size", formatted_price
    )
