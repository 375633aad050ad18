"""Column expressions for book sides, price ordering and basis-point bands around a quote."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUY = "buy"
SELL = "sell"
SIDES = (BUY, SELL)

BASIS_POINTS = 10_000


def is_buy() -> Column:
    return F.col("side") == BUY


def is_sell() -> Column:
    return F.col("side") == SELL


def best_price_sort_key(price_col: str = "price") -> Column:
    """Return a sort key that puts the best price first: buys descending, sells ascending."""
    return F.when(is_buy(), -F.col(price_col)).otherwise(F.col(price_col))


def notional() -> Column:
    """Return a level's notional value in the quote currency."""
    return F.col("price") * F.col("size")


def midpoint(bid_col: str = "bid", ask_col: str = "ask") -> Column:
    return (F.col(bid_col) + F.col(ask_col)) / 2


def uncrossed_midpoint(bid_col: str = "bid", ask_col: str = "ask") -> Column:
    """Return the midpoint, or null if the book is one-sided, locked or crossed."""
    return F.when(F.col(bid_col) < F.col(ask_col), midpoint(bid_col, ask_col))


def spread_bps(bid_col: str = "bid", ask_col: str = "ask") -> Column:
    """Return the spread in basis points of the midpoint. Assumes positive prices."""
    return BASIS_POINTS * (F.col(ask_col) - F.col(bid_col)) / midpoint(bid_col, ask_col)


def shift_by_bps(price_col: str, bps: Column | int) -> Column:
    """Shift a price by `bps` basis points.

    The factor is computed with a single division of integers, which gives the double nearest to the
    exact value. `1 + bps / 10000` rounds twice and gives a different result for some offsets.
    """
    return F.col(price_col) * ((BASIS_POINTS + bps) / BASIS_POINTS)


def in_dashboard_band(bps: Column | int) -> Column:
    """Check whether a level is in the dashboard's price band, given its market's `bid` and `ask`.

    The best prices are excluded and both outer bounds are relative to the bid, so a spread wider
    than the offset excludes all sells and a market without a bid has no band.
    """
    price = F.col("price")
    in_buy_band = (
        is_buy() & (price < F.col("bid")) & (price >= shift_by_bps("bid", -bps))
    )
    in_sell_band = (
        is_sell() & (price > F.col("ask")) & (price <= shift_by_bps("bid", bps))
    )
    return in_buy_band | in_sell_band


def in_symmetric_band(bps: Column | int) -> Column:
    """Check whether a level is within `bps` of its own side's best price, including the best price itself."""
    price = F.col("price")
    return (is_buy() & (price >= shift_by_bps("bid", -bps))) | (
        is_sell() & (price <= shift_by_bps("ask", bps))
    )


def sum_where(condition: Column, amount: Column | str = "size") -> Column:
    """Sum `amount` over a group's rows that match `condition`, returning 0 if none match."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(F.when(condition, amount).otherwise(0.0))
