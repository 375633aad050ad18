"""Market depth: cumulative resting size from the best price outward."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.book.levels import (
    BOOK_SIDE_KEY,
    PRICE_LEVEL_KEY,
    MARKET_KEY,
    merge_equal_prices,
    filter_quotable_levels,
    filter_tradable_levels,
)
from depthline.book.quotes import with_best_prices
from depthline.functions.prices import in_symmetric_band, notional, best_price_sort_key
from depthline.operators.ordered import (
    OrderedGroups,
    next_value,
    group_sum,
    position,
    previous,
    cumulative_sum,
)
from depthline.operators.skew import Lookup
from depthline.session import checkpointed


def aggregate_price_bins(
    book: DataFrame, width: float = 1.0, ties_to_even: bool = False
) -> DataFrame:
    """Sum size by price rounded to the nearest multiple of `width`. Ties round away from zero unless `ties_to_even`."""
    round_fn = F.rint if ties_to_even else F.round
    rounded_price = round_fn(F.col("price") / width) * width
    return (
        filter_quotable_levels(book)
        .groupBy(*BOOK_SIDE_KEY, rounded_price.alias("rounded_price"))
        .agg(F.sum("size").alias("bin_size"))
    )


def _accumulate_bins(bins: DataFrame, price_col: str) -> DataFrame:
    ordered = OrderedGroups.of(
        checkpointed(bins), BOOK_SIDE_KEY, [best_price_sort_key(price_col)]
    )
    return ordered.running(cumulative_size=cumulative_sum("bin_size")).rows()


def cumulative_size(
    book: DataFrame, width: float = 1.0, ties_to_even: bool = False
) -> DataFrame:
    """Compute cumulative size per price bin, starting from the best price. Scans the book once."""
    return _accumulate_bins(
        aggregate_price_bins(book, width, ties_to_even), "rounded_price"
    ).drop("bin_size")


def compute_cumulative_size_by_tick(
    book: DataFrame, markets: DataFrame, ticks_per_bin: int = 100
) -> DataFrame:
    """Compute cumulative size over bins of `ticks_per_bin` ticks, for markets with a known price precision.

    A fixed bin width of one currency unit would put the whole book of a market priced in cents into bin 0.
    """
    precisions = markets.where(F.col("price_decimals").isNotNull()).select(
        "product_id", F.pow(F.lit(10.0), "price_decimals").alias("ticks_per_unit")
    )
    bin_index = F.round(
        F.round(F.col("price") * F.col("ticks_per_unit")) / ticks_per_bin
    )
    bins = (
        Lookup.of(precisions)
        .attach_to(filter_tradable_levels(book), MARKET_KEY)
        .withColumn("bin", bin_index)
        .groupBy(
            *BOOK_SIDE_KEY,
            "bin",
            (F.col("bin") * ticks_per_bin / F.col("ticks_per_unit")).alias(
                "rounded_price"
            ),
        )
        .agg(F.sum("size").alias("bin_size"))
    )
    return _accumulate_bins(bins, "bin")


def compute_symmetric_band_depth(book: DataFrame, bps: int = 100) -> DataFrame:
    """Return levels within `bps` of their side's best price, with cumulative size and notional."""
    columns = ("message_key", *PRICE_LEVEL_KEY, "size")
    band_levels = (
        with_best_prices(filter_tradable_levels(book))
        .where(in_symmetric_band(bps))
        .select(*columns)
    )
    return (
        OrderedGroups.of(
            band_levels, BOOK_SIDE_KEY, [best_price_sort_key(), "message_key"]
        )
        .running(
            cumulative_size=cumulative_sum("size"),
            cumulative_notional=cumulative_sum(notional()),
        )
        .rows()
    )


def compute_depth_curve(book: DataFrame) -> DataFrame:
    """Compute each distinct price's rank, gap to the previous price, and cumulative size, notional and side share."""
    levels = filter_tradable_levels(book)
    curve = (
        OrderedGroups.of(
            merge_equal_prices(levels),
            BOOK_SIDE_KEY,
            [best_price_sort_key()],
            sized_by=levels,
        )
        .running(
            level_no=position(),
            cumulative_size=cumulative_sum("size"),
            cumulative_notional=cumulative_sum(notional()),
            side_size=group_sum("size"),
            better_price=previous("price"),
            worse_price=next_value("price"),
        )
        .rows()
    )
    # Floating-point summation order may differ between the two sums, so set the last share to exactly 1.0.
    share = F.when(F.col("worse_price").isNull(), 1.0).otherwise(
        F.col("cumulative_size") / F.col("side_size")
    )
    return curve.select(
        *PRICE_LEVEL_KEY,
        "size",
        "level_no",
        "cumulative_size",
        "cumulative_notional",
        share.alias("share_of_side"),
        F.abs(F.col("price") - F.col("better_price")).alias("price_gap"),
    )
