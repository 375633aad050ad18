"""Liquidity metrics derived from an order book's resting size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.book.levels import (
    BOOK_SIDE_KEY,
    PRICE_LEVEL_KEY,
    MARKET_KEY,
    merge_equal_prices,
    filter_tradable_levels,
)
from depthline.functions.clock import HOUR, seconds_between
from depthline.functions.prices import (
    is_buy,
    is_sell,
    notional,
    best_price_sort_key,
    spread_bps,
    sum_where,
)
from depthline.operators.ordered import (
    OrderedGroups,
    forward_fill,
    previous,
    sum_before,
)
from depthline.operators.ranking import exact_median, top_n_per_group
from depthline.operators.skew import Lookup


def _buy_share() -> Column:
    return sum_where(is_buy()) / F.sum("size")


def _order_by_best_price(levels: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(
        levels.select("message_key", *PRICE_LEVEL_KEY, "size"),
        BOOK_SIDE_KEY,
        [best_price_sort_key(), "message_key"],
    )


def compute_imbalance(book: DataFrame) -> DataFrame:
    """Compute the bid share of size at the top level, the top 10 levels and all levels of each two-sided market.

    The microprice shifts from the midpoint towards the side with less size, which is more likely to be depleted.
    """
    levels = filter_tradable_levels(book)
    top_levels = top_n_per_group(
        merge_equal_prices(levels),
        BOOK_SIDE_KEY,
        [best_price_sort_key()],
        10,
        "level_no",
    )
    is_best = F.col("level_no") == 1
    top_stats = top_levels.groupBy(*MARKET_KEY).agg(
        F.max(F.when(is_buy(), F.col("price"))).alias("bid"),
        F.min(F.when(is_sell(), F.col("price"))).alias("ask"),
        sum_where(is_best & is_buy()).alias("bid_size"),
        sum_where(is_best & is_sell()).alias("ask_size"),
        _buy_share().alias("bid_share_10"),
    )
    overall_stats = levels.groupBy(*MARKET_KEY).agg(_buy_share().alias("bid_share_all"))
    bid = F.col("bid")
    ask = F.col("ask")
    bid_size = F.col("bid_size")
    ask_size = F.col("ask_size")
    return (
        top_stats.where(bid.isNotNull() & ask.isNotNull())
        .join(overall_stats, "product_id")
        .select(
            "product_id",
            "bid",
            "ask",
            ((bid * ask_size + ask * bid_size) / (ask_size + bid_size)).alias(
                "microprice"
            ),
            spread_bps().alias("spread_bps"),
            (bid_size / (ask_size + bid_size)).alias("bid_share_1"),
            "bid_share_10",
            "bid_share_all",
        )
    )


def compute_sweep_cost(
    book: DataFrame, budgets: Sequence[int] = (1_000, 100_000, 10_000_000)
) -> DataFrame:
    """Simulate market order fills against each side for each budget, given in the quote currency."""
    spent = F.coalesce("worth_ahead", F.lit(0.0))
    budget = F.col("budget")
    swept_levels = (
        _order_by_best_price(filter_tradable_levels(book))
        .running(worth_ahead=sum_before(notional()))
        .rows()
        .withColumn(
            "budget", F.explode(F.lit(sorted(set(budgets))).cast("array<long>"))
        )
        .where(spent < budget)
    )
    fills = swept_levels.groupBy(*BOOK_SIDE_KEY, "budget").agg(
        F.min_by("price", best_price_sort_key()).alias("best_price"),
        F.least(F.sum(notional()), budget.cast("double")).alias("filled_notional"),
        F.sum(F.least("size", (budget - spent) / F.col("price"))).alias("filled_size"),
    )
    return fills.withColumn(
        "average_price", F.try_divide("filled_notional", "filled_size")
    )


def find_liquidity_walls(book: DataFrame, median_multiple: float = 20.0) -> DataFrame:
    """Return levels at least `median_multiple` times their side's median size, with the total size at better prices."""
    levels = filter_tradable_levels(book)
    is_new_price = ~F.col("price").eqNullSafe(F.col("price_before"))
    with_size_ahead = (
        _order_by_best_price(levels)
        .running(size_before=sum_before("size"), price_before=previous("price"))
        .running(
            size_ahead=forward_fill(
                F.when(is_new_price, F.coalesce("size_before", F.lit(0.0)))
            )
        )
        .rows()
    )
    medians = Lookup.of(exact_median(levels, BOOK_SIDE_KEY, "size", "median_size"))
    walls = medians.attach_to(with_size_ahead, BOOK_SIDE_KEY).where(
        F.col("size") >= median_multiple * F.col("median_size")
    )
    return walls.select(
        "message_key", *PRICE_LEVEL_KEY, "size", "median_size", "size_ahead"
    )


def rollup(book: DataFrame, markets: DataFrame, stale_after: int = HOUR) -> DataFrame:
    """Roll up total and stale (older than `stale_after` seconds) resting notional by side, market and quote currency.

    Age is relative to the newest level in the book. Notional is never summed across currencies.
    """
    levels = filter_tradable_levels(book)
    max_event_time = levels.agg(F.max("message_created_at_utc")).scalar()
    is_stale = F.coalesce(
        seconds_between("message_created_at_utc", max_event_time) > stale_after,
        F.lit(True),
    )
    metrics = {
        "levels": F.count("*"),
        "notional": F.sum(notional()),
        "stale_levels": F.count_if("is_stale"),
        "stale_notional": sum_where(F.col("is_stale"), notional()),
    }
    side_totals = (
        levels.withColumn("is_stale", is_stale)
        .groupBy(*BOOK_SIDE_KEY)
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
        .join(markets, "product_id", "left")
        .fillna("?", ["quote_currency"])
    )
    group_cols = ["quote_currency", *BOOK_SIDE_KEY]
    rolled_up = side_totals.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(*[F.sum(name).alias(name) for name in metrics])
    grain = (
        F.when(F.col("product_id").isNull(), "currency")
        .when(F.col("side").isNull(), "market")
        .otherwise("side")
    )
    return rolled_up.select(grain.alias("grain"), *group_cols, *metrics).fillna(
        "*", list(BOOK_SIDE_KEY)
    )
