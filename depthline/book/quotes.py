"""Best bid and best offer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.book.levels import (
    BOOK_SIDE_KEY,
    PRICE_LEVEL_KEY,
    MARKET_KEY,
    filter_quotable_levels,
)
from depthline.functions.prices import (
    is_buy,
    is_sell,
    midpoint,
    notional,
    best_price_sort_key,
)
from depthline.operators.ranking import first_per_key
from depthline.operators.skew import Lookup
from depthline.sources.schemas import TIME_COLUMN

_QUOTE_FIELDS = {
    "price": "price",
    "size": "size",
    "notional_size": "notional_size",
    "last_updated_at_utc": TIME_COLUMN,
}


def get_best_levels(book: DataFrame, tiebreak_col: str = "message_key") -> DataFrame:
    """Return each market's highest buy and lowest sell level. Price ties are broken by the lowest `tiebreak_col`."""
    levels = filter_quotable_levels(book).select(
        *PRICE_LEVEL_KEY, "size", TIME_COLUMN, tiebreak_col
    )
    best_levels = first_per_key(
        levels, BOOK_SIDE_KEY, [best_price_sort_key(), tiebreak_col]
    )
    return best_levels.select(
        *PRICE_LEVEL_KEY,
        "size",
        notional().alias("notional_size"),
        TIME_COLUMN,
        tiebreak_col,
    )


def nbbo(best_levels: DataFrame) -> DataFrame:
    """Pivot `get_best_levels` output to one row per market, with midpoint and spread. A missing side yields nulls."""
    quotes = best_levels.groupBy(*MARKET_KEY).agg(
        *[
            F.max(F.when(is_side, F.col(source_col))).alias(f"{prefix}_{name}")
            for prefix, is_side in (("nbb", is_buy()), ("nbo", is_sell()))
            for name, source_col in _QUOTE_FIELDS.items()
        ]
    )
    return with_midpoint_and_spread(quotes)


def with_midpoint_and_spread(quotes: DataFrame) -> DataFrame:
    spread = F.col("nbo_price") - F.col("nbb_price")
    return quotes.withColumns(
        {"nbbo_midpoint": midpoint("nbb_price", "nbo_price"), "nbbo_spread": spread}
    )


def get_best_prices(levels: DataFrame) -> DataFrame:
    """Return each market's best `bid` and `ask` in `levels`, with null for an empty side."""
    price = F.col("price")
    return levels.groupBy(*MARKET_KEY).agg(
        F.max(F.when(is_buy(), price)).alias("bid"),
        F.min(F.when(is_sell(), price)).alias("ask"),
    )


def with_best_prices(levels: DataFrame) -> DataFrame:
    """Add the market's best `bid` and `ask` to each level without shuffling the levels."""
    return Lookup.of(get_best_prices(levels)).attach_to(levels, MARKET_KEY)
