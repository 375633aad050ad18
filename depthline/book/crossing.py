"""Detect locked and crossed books (bid >= ask). The exchange would have matched these levels, so a delete was missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.book.levels import PRICE_LEVEL_KEY, MARKET_KEY, filter_quotable_levels
from depthline.book.quotes import get_best_prices
from depthline.functions.prices import BUY, SIDES, is_buy, is_sell, sum_where
from depthline.operators.ordered import OrderedGroups, max_before
from depthline.operators.skew import Lookup
from depthline.sources.schemas import TIME_COLUMN


def _get_overlapping_levels(book: DataFrame) -> DataFrame:
    levels = filter_quotable_levels(book)
    bid, ask = F.col("bid"), F.col("ask")
    crossed_quotes = Lookup.of(get_best_prices(levels).where(bid >= ask))
    return crossed_quotes.attach_to(levels, MARKET_KEY).where(
        F.col("price").between(ask, bid)
    )


def find_crossed_markets(book: DataFrame) -> DataFrame:
    """Return locked and crossed markets with the count, total size and oldest update of their overlapping levels."""
    state = F.when(F.col("bid") == F.col("ask"), "locked").otherwise("crossed")
    return (
        _get_overlapping_levels(book)
        .groupBy(*MARKET_KEY, state.alias("state"), "bid", "ask")
        .agg(
            F.count_if(is_buy()).alias("buy_levels"),
            F.count_if(is_sell()).alias("sell_levels"),
            sum_where(is_buy()).alias("buy_size"),
            sum_where(is_sell()).alias("sell_size"),
            F.min(TIME_COLUMN).alias("oldest_update"),
        )
    )


def find_stale_levels(book: DataFrame) -> DataFrame:
    """Return levels that must be stale because a newer level on the opposite side locks or crosses them.

    `disproved_at` is the timestamp of the newest such opposite level. A null timestamp is treated as the oldest.
    """
    checked_side = F.col("judged_side")
    price = F.col("price")
    event_time = F.col(TIME_COLUMN)
    is_checked_side = F.col("side") == checked_side
    # Sort each side from worst to best price, so each level is preceded by all opposite levels that cross it.
    levels_per_side = _get_overlapping_levels(book).withColumn(
        "judged_side", F.explode(F.lit(list(SIDES)))
    )
    worst_price_first = F.when(checked_side == BUY, price).otherwise(-price)
    return (
        OrderedGroups.of(
            levels_per_side,
            [*MARKET_KEY, "judged_side"],
            [worst_price_first, is_checked_side, "message_key"],
        )
        .running(disproved_at=max_before(F.when(~is_checked_side, event_time)))
        .rows()
        .where(
            is_checked_side
            & F.col("disproved_at").isNotNull()
            & (event_time.isNull() | (event_time < F.col("disproved_at")))
        )
        .select("message_key", *PRICE_LEVEL_KEY, "size", TIME_COLUMN, "disproved_at")
    )
