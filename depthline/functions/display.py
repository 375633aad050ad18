"""Display formatting for prices and sizes.

Spark's `format_number` zero-pads a double's shortest decimal representation, but a displayed price
must be rounded from the exact binary value. Python's formatting does that, and the UDFs only run on
the few rows per market that are displayed.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def price_text(price: Column | str, decimals: Column | str) -> Column:
    """Format a price like `$1,234.50`, rounding half to even; null if the price or precision is missing."""

    @F.pandas_udf("string")
    def format_prices(prices: pd.Series, decimal_places: pd.Series) -> pd.Series:
        formatted = map(
            "${:,.{}f}".format, prices, decimal_places.fillna(0).astype(int)
        )
        return pd.Series(formatted, dtype="string").where(
            prices.notna() & decimal_places.notna()
        )

    return format_prices(price, decimals)


def size_text(size: Column | str) -> Column:
    """Format a size like `12,345.678`, using the fewest digits that round-trip to the same double."""

    @F.pandas_udf("string")
    def format_sizes(sizes: pd.Series) -> pd.Series:
        return sizes.map(
            lambda number: f"{Decimal(str(number)):,f}", na_action="ignore"
        ).astype("string")

    return format_sizes(size)
