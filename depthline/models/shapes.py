"""Cluster markets by the distribution of resting size in their order books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.book.levels import MARKET_KEY, filter_tradable_levels
from depthline.book.quotes import with_best_prices
from depthline.functions.prices import BASIS_POINTS, is_buy, sum_where
from depthline.models.fitting import with_clusters
from depthline.session import checkpointed

_DISTANCES_BPS = (10, 100, 300, 1000)


def compute_book_shapes(book: DataFrame, min_levels: int = 20) -> DataFrame:
    """Compute the share of each market's size within 10, 100, 300 and 1000 bps of the best price.

    Markets with fewer than `min_levels` levels are excluded.
    """
    best_price = F.when(is_buy(), F.col("bid")).otherwise(F.col("ask"))
    distance = F.abs(F.col("price") - best_price) / best_price
    shares = [
        (sum_where(distance <= bps / BASIS_POINTS) / F.sum("size")).alias(
            f"share_{bps}"
        )
        for bps in _DISTANCES_BPS
    ]
    markets = (
        with_best_prices(filter_tradable_levels(book))
        .groupBy(*MARKET_KEY)
        .agg(F.count("*").alias("levels"), *shares)
    )
    return markets.where(F.col("levels") >= min_levels).drop("levels")


def cluster_books(
    book: DataFrame, num_clusters: int = 4, min_levels: int = 20
) -> DataFrame:
    """Return the output of `compute_book_shapes` with each market's k-means cluster."""
    shapes = checkpointed(compute_book_shapes(book, min_levels))
    return with_clusters(
        shapes, [f"share_{bps}" for bps in _DISTANCES_BPS], num_clusters, starts=3
    )[0]
