"""Key columns and filters for order book price levels.

Functions in this package take a book: a DataFrame with `product_id`, `side`, `price` and `size`, plus a
column, usually `message_key`, that distinguishes levels with the same price. Many scan it more than once,
so pass a materialized table to avoid expensive recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.functions.prices import SIDES

MARKET_KEY = ("product_id",)
BOOK_SIDE_KEY = ("product_id", "side")
PRICE_LEVEL_KEY = ("product_id", "side", "price")

IS_LIVE = (
    "product_id IS NOT NULL AND side IS NOT NULL"
    " AND abs(price) < double('inf') AND abs(size) < double('inf') AND size != 0"
)


def filter_live_levels(book: DataFrame) -> DataFrame:
    """Keep rows with a non-null market and side, a finite price and a finite, non-zero size."""
    return book.where(IS_LIVE)


def filter_quotable_levels(book: DataFrame) -> DataFrame:
    """Keep live buy and sell levels for quotes and the dashboard, including non-positive prices and negative sizes."""
    return filter_live_levels(book).where(F.col("side").isin(*SIDES))


def filter_tradable_levels(book: DataFrame) -> DataFrame:
    """Keep quotable levels with a positive price and size, which an order could be filled against."""
    return filter_quotable_levels(book).where(
        (F.col("price") > 0) & (F.col("size") > 0)
    )


def filter_by_market(df: DataFrame, product_id: str | None) -> DataFrame:
    """Filter to one market, or return all rows if `product_id` is None."""
    return df if product_id is None else df.where(F.col("product_id") == product_id)


def merge_equal_prices(levels: DataFrame) -> DataFrame:
    """Sum size by market, side and numeric price, merging different string representations of the same price."""
    return levels.groupBy(*PRICE_LEVEL_KEY).agg(F.sum("size").alias("size"))
