"""Match trades to resting levels in the replayed book and compute execution costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.book.levels import PRICE_LEVEL_KEY, MARKET_KEY
from depthline.functions.clock import MINUTE, epoch_second
from depthline.functions.parsing import is_finite
from depthline.functions.prices import (
    BASIS_POINTS,
    BUY,
    SELL,
    SIDES,
    notional,
    uncrossed_midpoint,
)
from depthline.history.levels import build_level_lifecycles
from depthline.history.replay import (
    BY_SECOND,
    get_active_ticks,
    compute_quotes_at_ticks,
    filter_replayable_changes,
)
from depthline.operators.ordered import OrderedGroups, forward_fill
from depthline.session import checkpointed


def _is_valid_trade() -> Column:
    """Check that a trade has a market, a timestamp, a valid side, and a finite, positive price and size."""
    has_valid_numbers = (
        is_finite("price")
        & is_finite("size")
        & (F.col("price") > 0)
        & (F.col("size") > 0)
    )
    has_required_fields = (
        F.col("product_id").isNotNull()
        & F.col("traded_at").isNotNull()
        & F.col("taker_side").isin(*SIDES)
    )
    return F.coalesce(has_required_fields & has_valid_numbers, F.lit(False))


def _is_taker_buying() -> Column:
    return F.col("taker_side") == BUY


def match_trades(changes: DataFrame, trades: DataFrame) -> DataFrame:
    """Return checkpointed level openings and valid trades, each with its matching lifecycle (`spell`), if any.

    A trade executes against the side opposite its taker. It matches the latest lifecycle at its price that opened
    in or before the same second, unless that lifecycle closed in an earlier second. This as-of join uses a union
    and a forward fill per level to avoid a many-to-many join between a busy level's trades and lifecycles.
    """
    lifecycle = F.struct("opened_seq", "closed").alias("spell")
    openings = build_level_lifecycles(changes).select(
        *PRICE_LEVEL_KEY,
        F.col("opened").alias("second"),
        F.lit(False).alias("is_trade"),
        F.col("opened_seq").alias("id"),
        lifecycle,
    )
    trade_events = (
        trades.where(_is_valid_trade())
        .distinct()
        .withColumns(
            {
                "side": F.when(_is_taker_buying(), SELL).otherwise(BUY),
                "second": epoch_second("traded_at"),
                "is_trade": F.lit(True),
                "id": F.col("trade_id"),
            }
        )
    )
    events = checkpointed(openings.unionByName(trade_events, allowMissingColumns=True))
    ordered_events = OrderedGroups.of(
        events, PRICE_LEVEL_KEY, ["second", "is_trade", "id"]
    ).running(last=forward_fill(F.col("spell")))
    is_resting = F.col("last.closed").isNull() | (
        F.col("last.closed") >= F.col("second")
    )
    return checkpointed(
        ordered_events.rows()
        .withColumn("spell", F.when(is_resting, F.col("last")))
        .drop("last", "id")
    )


def compute_fill_outcomes(matched: DataFrame) -> DataFrame:
    """Aggregate the output of `match_trades` into fill totals and an outcome for each lifecycle.

    The outcome is `open` if the level still rests, `filled` if it traded in its closing second, otherwise `cancelled`.
    """
    by_lifecycle = matched.where(F.col("spell").isNotNull()).groupBy(
        "spell.opened_seq", "spell.closed", *PRICE_LEVEL_KEY
    )
    totals = by_lifecycle.agg(
        F.bool_or(F.col("is_trade") & (F.col("second") == F.col("spell.closed"))).alias(
            "hit_at_end"
        ),
        F.count_if("is_trade").alias("fills"),
        F.coalesce(F.sum("size"), F.lit(0.0)).alias("filled_size"),
        F.min("traded_at").alias("first_fill_at"),
    )
    outcome = (
        F.when(F.col("closed").isNull(), "open")
        .when(F.col("hit_at_end"), "filled")
        .otherwise("cancelled")
    )
    return totals.select(
        "opened_seq",
        *PRICE_LEVEL_KEY,
        outcome.alias("outcome"),
        "fills",
        "filled_size",
        "first_fill_at",
    )


def unmatched_trades(trades: DataFrame, matched: DataFrame) -> DataFrame:
    """Return the distinct trades that match no lifecycle, with a `reason` of `unusable` or `no_level`."""
    invalid_trades = (
        trades.where(~_is_valid_trade())
        .distinct()
        .withColumn("reason", F.lit("unusable"))
    )
    unmatched_trades = matched.where(F.col("spell").isNull()).select(
        *trades.columns, F.lit("no_level").alias("reason")
    )
    return invalid_trades.unionByName(unmatched_trades)


def compute_execution_costs(
    trades: DataFrame, changes: DataFrame, horizon: int = MINUTE
) -> DataFrame:
    """Compute each valid trade's effective spread (paid by the taker) and realized spread (earned by the maker).

    Both are twice the signed difference between the trade price and a mid price, in basis points of the mid before
    the trade's second. The effective spread uses that pre-trade mid, and the realized spread uses the mid `horizon`
    seconds after the trade. A single replay provides both.
    """
    valid_trades = trades.where(_is_valid_trade()).withColumn(
        "tick", epoch_second("traded_at") + horizon
    )
    quotes = compute_quotes_at_ticks(
        filter_replayable_changes(changes),
        BY_SECOND,
        get_active_ticks(valid_trades, "tick"),
        lookback=horizon + 1,
    )
    mids = uncrossed_midpoint("prior_bid", "prior_ask").alias(
        "mid_before"
    ), uncrossed_midpoint().alias("mid_after")
    trades_with_mids = valid_trades.distinct().join(
        quotes.select(*MARKET_KEY, "tick", *mids).hint("merge"),
        [*MARKET_KEY, "tick"],
        "left",
    )
    scale = F.when(_is_taker_buying(), 2 * BASIS_POINTS).otherwise(-2 * BASIS_POINTS)
    spreads = [
        (scale * (F.col("price") - F.col(mid)) / F.col("mid_before")).alias(name)
        for name, mid in (
            ("effective_spread_bps", "mid_before"),
            ("realized_spread_bps", "mid_after"),
        )
    ]
    notional_col = notional().alias("notional")
    return trades_with_mids.select(
        "trade_id",
        *MARKET_KEY,
        "taker_side",
        notional_col,
        "mid_before",
        "mid_after",
        *spreads,
    )
