"""Market surveillance alerts for liquidity that was displayed and then withdrawn.

Level data shows neither who posted a level nor whether it was cancelled or traded, so the results are
candidates for review, not confirmed findings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.book.levels import BOOK_SIDE_KEY, PRICE_LEVEL_KEY, MARKET_KEY
from depthline.functions.clock import from_epoch_second
from depthline.functions.prices import BASIS_POINTS, in_symmetric_band, is_buy
from depthline.history.levels import build_level_lifecycles, with_lifecycle_times
from depthline.history.quotes import compute_prior_prices, with_prior_prices
from depthline.operators.ordered import OrderedGroups, position
from depthline.operators.ranking import exact_median
from depthline.operators.skew import Lookup
from depthline.session import checkpointed


def detect_fleeting_levels(
    changes: DataFrame, max_seconds: int = 10, min_size_multiple: float = 10.0
) -> DataFrame:
    """Return large levels that were removed within `max_seconds`.

    A level is large if its peak size is at least `min_size_multiple` times its market's median opening size.
    """
    lifecycles = checkpointed(build_level_lifecycles(changes))
    median_sizes = Lookup.of(
        exact_median(lifecycles, MARKET_KEY, "opening_size", "median_size")
    )
    short_lived = with_lifecycle_times(lifecycles).where(
        F.col("lifetime_seconds") <= max_seconds
    )
    large_levels = median_sizes.attach_to(short_lived, MARKET_KEY).where(
        F.col("peak_size") >= min_size_multiple * F.col("median_size")
    )
    return large_levels.select(
        "opened_seq",
        *PRICE_LEVEL_KEY,
        "opened_at",
        "lifetime_seconds",
        "peak_size",
        "median_size",
    )


def detect_layering_episodes(
    changes: DataFrame,
    min_levels: int = 3,
    band_bps: int = 100,
    max_lifetime: int = 60,
    cancel_window: int = 3,
    min_size_multiple: float = 2.0,
) -> DataFrame:
    """Detect stacks of same-side levels cancelled together after a price move, and rank them for review.

    A stack is at least `min_levels` levels that were posted within `band_bps` of the best price, rested
    concurrently for at most `max_lifetime` seconds each, and were removed within `cancel_window` seconds.
    Its size excluding the largest level must be at least `min_size_multiple` times that side's median size
    removed per window, so a single large level with small unrelated neighbors does not qualify.

    A stack is reported only if the opposite best price moved in the direction of its pressure: the ask rose
    for a buy stack, or the bid fell for a sell stack. This excludes levels that the market traded through.
    The score is `size_multiple * log1p(move_bps)`.
    """
    prices = checkpointed(compute_prior_prices(changes))
    short_lived = build_level_lifecycles(changes).where(
        F.col("opened_by_update") & (F.col("closed") - F.col("opened") <= max_lifetime)
    )
    levels_in_band = with_prior_prices(short_lived, "opened", prices).where(
        in_symmetric_band(band_bps)
    )
    cancellations = checkpointed(_group_cancellations(levels_in_band, cancel_window))

    median_sizes = Lookup.of(
        exact_median(cancellations, BOOK_SIDE_KEY, "stack_size", "usual_size")
    )
    size_multiple = (F.col("stack_size") - F.col("largest_size")) / F.col("usual_size")
    candidates = median_sizes.attach_to(cancellations, BOOK_SIDE_KEY).withColumn(
        "size_multiple", size_multiple
    )
    stacks = candidates.where(
        (F.col("levels") >= min_levels) & (F.col("size_multiple") >= min_size_multiple)
    )

    return_bps = BASIS_POINTS * (
        F.log(_opposite_price()) - F.log("opposite_when_posted")
    )
    priced_stacks = with_prior_prices(
        _deduplicate_overlapping_stacks(stacks), "pulled", prices
    )
    episodes = priced_stacks.withColumn(
        "move_bps", F.when(is_buy(), return_bps).otherwise(-return_bps)
    ).where(F.col("move_bps") > 0)
    return _rank_for_review(episodes)


def _rank_for_review(episodes: DataFrame) -> DataFrame:
    scored = episodes.withColumns(
        {
            "score": F.col("size_multiple") * F.log1p("move_bps"),
            "queue": F.lit("review"),
        }
    )
    ranked = OrderedGroups.of(
        checkpointed(scored), ["queue"], [-F.col("score"), *BOOK_SIDE_KEY, "pulled"]
    )
    return (
        ranked.running(review_rank=position())
        .rows()
        .select(
            "review_rank",
            *BOOK_SIDE_KEY,
            from_epoch_second("posted").alias("posted_at"),
            from_epoch_second("pulled").alias("pulled_at"),
            "levels",
            "low_price",
            "high_price",
            "stack_size",
            "size_multiple",
            "move_bps",
            "score",
        )
    )


def _opposite_price() -> Column:
    return F.when(is_buy(), F.col("ask")).otherwise(F.col("bid"))


def _group_cancellations(lifecycles: DataFrame, cancel_window: int) -> DataFrame:
    """Aggregate removed levels over sliding windows of `cancel_window` seconds, each starting at a removal (`pulled`)."""
    opened = F.col("opened")
    closed = F.col("closed")
    window_start = F.col("pulled")
    return (
        lifecycles.withColumn(
            "pulled", F.explode(F.sequence(closed - (cancel_window - 1), closed))
        )
        .where(opened < window_start)
        .groupBy(*BOOK_SIDE_KEY, "pulled")
        .agg(
            F.min(opened).alias("posted"),
            F.min(closed).alias("first_gone"),
            F.max(closed).alias("last_gone"),
            F.count("*").alias("levels"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            F.sum("peak_size").alias("stack_size"),
            F.max("peak_size").alias("largest_size"),
            F.min_by(_opposite_price(), opened).alias("opposite_when_posted"),
        )
        .where(F.col("first_gone") == window_start)
    )


def _deduplicate_overlapping_stacks(stacks: DataFrame) -> DataFrame:
    """Keep only stacks that are the largest in every second they span, since overlapping stacks share levels."""
    stack_seconds = stacks.withColumn(
        "second", F.explode(F.sequence("first_gone", "last_gone"))
    )
    rank_window = Window.partitionBy(*BOOK_SIDE_KEY, "second").orderBy(
        F.desc("stack_size"), "pulled"
    )
    ranked = stack_seconds.withColumn("place", F.row_number().over(rank_window))
    return (
        ranked.groupBy(*stacks.columns)
        .agg(F.max("place").alias("place"))
        .where(F.col("place") == 1)
        .drop("place")
    )
