"""Predict the probability that a new price level is removed within a given horizon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.book.levels import MARKET_KEY
from depthline.functions.clock import MINUTE, epoch_second, timestamp_literal
from depthline.functions.prices import BASIS_POINTS, is_buy
from depthline.history.levels import build_level_lifecycles
from depthline.history.quotes import compute_prior_prices, with_prior_prices
from depthline.models.fitting import bounded, with_probability
from depthline.operators.skew import Lookup
from depthline.session import checkpointed

# Linear spline knots, in basis points behind the best price.
_KNOTS_BPS = (0.0, 10.0, 50.0)


def _scaled_distance_bps(buy_ref: str, sell_ref: str) -> Column:
    """Return a level's distance behind a reference price in asinh-scaled bps (linear near 0, then logarithmic)."""
    log_ratio = F.when(is_buy(), F.log(buy_ref) - F.log("price")).otherwise(
        F.log("price") - F.log(sell_ref)
    )
    return F.asinh(BASIS_POINTS * log_ratio)


def _build_samples(changes: DataFrame, horizon: int) -> DataFrame:
    levels = with_prior_prices(
        build_level_lifecycles(changes).where("opened_by_update"),
        "opened",
        compute_prior_prices(changes),
    )
    return levels.select(
        F.col("opened_seq").alias("seq"),
        *MARKET_KEY,
        "opened",
        F.coalesce(F.col("closed") - F.col("opened") <= horizon, F.lit(False)).alias(
            "short_lived"
        ),
        _scaled_distance_bps("bid", "ask").alias("behind_own_side"),
        _scaled_distance_bps("ask", "bid").alias("behind_other_side"),
        F.log("opening_size").alias("log_size"),
    )


def _build_features() -> list[Column]:
    same_side, opposite_side = (
        bounded(F.col(name), 10.0) for name in ("behind_own_side", "behind_other_side")
    )
    hinges = [
        F.greatest(x - F.asinh(F.lit(bps)), F.lit(0.0))
        for x in (same_side, opposite_side)
        for bps in _KNOTS_BPS
    ]
    relative_size = bounded(F.col("log_size") - F.col("usual_log_size"), 6.0)
    return [
        same_side,
        opposite_side,
        *hinges,
        relative_size,
        F.abs(relative_size),
        bounded(F.col("market_log_odds"), 6.0),
    ]


def predict_survival(
    changes: DataFrame, train_before: str, horizon: int = MINUTE
) -> DataFrame:
    """Predict `p_short_lived` for each level opened by an update at or after `train_before`.

    The model is a logistic regression on the level's distance from the previous second's best prices,
    its size relative to the market average, and the market's rate of short-lived levels. The model and
    market statistics use only levels whose `horizon` elapsed before `train_before`. `short_lived` is the label.
    """
    samples = checkpointed(_build_samples(changes, horizon))
    cutoff = epoch_second(timestamp_literal(train_before))
    is_training = F.col("opened") + horizon < cutoff
    market_stats = (
        samples.where(is_training)
        .groupBy(*MARKET_KEY)
        .agg(
            F.avg("log_size").alias("usual_log_size"),
            F.log(
                (F.count_if("short_lived") + 1)
                / (F.count_if(~F.col("short_lived")) + 1)
            ).alias("market_log_odds"),
        )
    )
    enriched = Lookup.of(market_stats).attach_to(samples, MARKET_KEY, "left")
    holdout = enriched.where(F.col("opened") >= cutoff)
    scored = with_probability(
        holdout,
        enriched.where(is_training),
        _build_features(),
        "short_lived",
        "p_short_lived",
    )
    return scored.select("seq", *MARKET_KEY, "short_lived", "p_short_lived")
