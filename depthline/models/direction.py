"""Predict the direction of a market's mid price over the next minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.book.levels import BOOK_SIDE_KEY, MARKET_KEY
from depthline.functions.clock import (
    MINUTE,
    epoch_second,
    timestamp_literal,
    from_epoch_second,
)
from depthline.functions.prices import is_buy, is_sell, uncrossed_midpoint
from depthline.history.replay import (
    BY_MINUTE,
    compute_quotes_at_ticks,
    filter_replayable_changes,
)
from depthline.models.fitting import bounded, with_probability
from depthline.session import checkpointed


def _posted_size_ratio_per_minute(changes: DataFrame) -> DataFrame:
    """Compute the log ratio of geometric mean posted buy size to sell size, per market and active minute."""

    def mean_log_size(is_side: Column) -> Column:
        return F.avg(F.when(is_side & (F.col("size") > 0), F.log("size")))

    deduplicated = changes.select("seq", *BOOK_SIDE_KEY, "size", "minute").distinct()
    imbalance = mean_log_size(is_buy()) - mean_log_size(is_sell())
    return deduplicated.groupBy(*MARKET_KEY, "minute").agg(
        imbalance.alias("posted_lean")
    )


def predict_direction(changes: DataFrame, train_before: str) -> DataFrame:
    """Predict `p_up` for each active minute at or after `train_before` whose mid price moves in the next minute.

    The model is a logistic regression on two features: the top-of-book size imbalance at the end of the
    minute and the imbalance in sizes posted during it. It is trained only on minutes whose outcome
    was known before `train_before`. The `went_up` label is included for evaluation.
    """
    replayable = filter_replayable_changes(changes)
    minutes = checkpointed(_posted_size_ratio_per_minute(replayable)).withColumn(
        "tick", F.col("minute") + MINUTE
    )
    # Quotes are computed one minute ahead, so features must use the prior quote to avoid look-ahead bias.
    quotes = compute_quotes_at_ticks(
        replayable, BY_MINUTE, minutes.select(*MARKET_KEY, "tick"), MINUTE
    )
    mid = uncrossed_midpoint("prior_bid", "prior_ask")
    next_mid = uncrossed_midpoint()
    samples = checkpointed(
        quotes.where(mid != next_mid)
        .join(minutes, [*MARKET_KEY, "tick"])
        .select(
            *MARKET_KEY,
            "minute",
            (next_mid > mid).alias("went_up"),
            (F.log("prior_bid_size") - F.log("prior_ask_size")).alias("top_lean"),
            "posted_lean",
        )
    )
    cutoff = epoch_second(timestamp_literal(train_before))
    training = samples.where(F.col("minute") + 2 * MINUTE <= cutoff)
    features = [F.tanh(F.col("top_lean") / 2), bounded(F.col("posted_lean"), 2.0)]
    scored = with_probability(
        samples.where(F.col("minute") >= cutoff), training, features, "went_up", "p_up"
    )
    return scored.select(
        *MARKET_KEY,
        from_epoch_second("minute").alias("minute_start"),
        "went_up",
        "p_up",
    )
