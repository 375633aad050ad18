"""Currency graph analytics, with markets as edges: valuation, conversion routes and arbitrage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.book.levels import MARKET_KEY, filter_tradable_levels
from depthline.book.quotes import get_best_prices, with_best_prices
from depthline.functions.prices import (
    in_symmetric_band,
    is_buy,
    is_sell,
    midpoint,
    notional,
    sum_where,
)
from depthline.operators.graph import find_triangles
from depthline.operators.ranking import first_per_key
from depthline.operators.skew import Lookup
from depthline.session import checkpointed


def _build_currency_edges(book: DataFrame, markets: DataFrame) -> DataFrame:
    """Build two directed edges, base to quote and quote to base, for each listed market with bid < ask."""

    def build_edge(source: str, target: str) -> Column:
        sells_base = F.lit(source == "base_currency")
        return F.struct(
            F.col(source).alias("source"),
            F.col(target).alias("target"),
            sells_base.alias("sells_base"),
        )

    quoted_markets = (
        get_best_prices(filter_tradable_levels(book))
        .where(F.col("bid") < F.col("ask"))
        .join(markets, "product_id")
    )
    edge_pair = F.array(
        build_edge("base_currency", "quote_currency"),
        build_edge("quote_currency", "base_currency"),
    )
    return quoted_markets.select("product_id", "bid", "ask", F.inline(edge_pair))


def compute_direct_rates(book: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute the best single-trade rate, in units of `target` per unit of `source`, from top-of-book quotes."""
    rate = F.when(F.col("sells_base"), F.col("bid")).otherwise(1 / F.col("ask"))
    return (
        _build_currency_edges(book, markets)
        .groupBy("source", "target")
        .agg(F.max(rate).alias("rate"))
    )


def compute_triangular_returns(book: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute the gross return of each currency triangle in both directions. A return above 1 is an arbitrage."""
    rates = Lookup.of(compute_direct_rates(book, markets))
    directions = F.array(
        F.struct("b", "c"), F.struct(F.col("c").alias("b"), F.col("b").alias("c"))
    )
    cycles = find_triangles(
        rates.rows.select("source", "target").toDF("a", "b")
    ).select("a", F.inline(directions))
    for source, target in ("ab", "bc", "ca"):
        leg = rates.select(
            F.col("source").alias(source),
            F.col("target").alias(target),
            F.col("rate").alias(source + target),
        )
        cycles = leg.attach_to(cycles, [source, target])
    return cycles.select(
        *[F.col(vertex).alias(f"currency_{vertex}") for vertex in "abc"],
        (F.col("ab") * F.col("bc") * F.col("ca")).alias("gross_return"),
    )


def compute_currency_valuations(
    book: DataFrame, markets: DataFrame, unit: str = "USD"
) -> DataFrame:
    """Compute each traded currency's `value` in `unit`, using mid prices along the shortest path of markets.

    Runs a breadth-first search from `unit`, with one join per hop and no hop limit. Ties between paths of
    equal length are broken by the lowest market ID. Unreachable currencies get nulls.
    """
    edges = checkpointed(_build_currency_edges(book, markets))
    currencies = edges.select(F.col("source").alias("currency")).distinct()
    root = currencies.where(F.col("currency") == unit).withColumns(
        {
            "hops": F.lit(0),
            "via_product_id": F.lit(None).cast("string"),
            "value": F.lit(1.0),
        }
    )
    layers = [Lookup.of(root)]
    while not layers[-1].is_empty:
        layers.append(Lookup.of(_expand_frontier(edges, layers)))
    valuations = reduce(DataFrame.unionByName, [layer.rows for layer in layers])
    return currencies.join(valuations, "currency", "left")


def _expand_frontier(edges: DataFrame, layers: list[Lookup]) -> DataFrame:
    frontier = layers[-1].select(F.col("currency").alias("target"), "value")
    value = F.col("value")
    neighbors = frontier.attach_to(edges, ["target"]).select(
        F.col("source").alias("currency"),
        F.lit(len(layers)).alias("hops"),
        F.col("product_id").alias("via_product_id"),
        F.when(F.col("sells_base"), value * midpoint())
        .otherwise(value / midpoint())
        .alias("value"),
    )
    # Edges are bidirectional, so an already visited neighbor must be in one of the last two layers.
    candidates = reduce(
        DataFrame.unionByName, [layer.rows for layer in layers[-2:]], neighbors
    )
    return first_per_key(candidates, ["currency"], ["hops", "via_product_id"]).where(
        F.col("hops") == len(layers)
    )


def compute_depth_in_currency(
    book: DataFrame, markets: DataFrame, unit: str = "USD", bps: int = 100
) -> DataFrame:
    """Compute each market's bid and ask notional within `bps` of that side's best price, converted to `unit`.

    This makes markets with different quote currencies comparable. The converted values are null if the market
    is not listed or its quote currency has no path to `unit`.
    """
    band_levels = with_best_prices(filter_tradable_levels(book)).where(
        in_symmetric_band(bps)
    )
    depth = band_levels.groupBy(*MARKET_KEY).agg(
        sum_where(is_buy(), notional()).alias("bid_notional"),
        sum_where(is_sell(), notional()).alias("ask_notional"),
    )
    valuations = Lookup.of(
        compute_currency_valuations(book, markets, unit).select(
            F.col("currency").alias("quote_currency"), "value"
        )
    )
    joined = valuations.attach_to(
        depth.join(markets, "product_id", "left"), ["quote_currency"], "left"
    )
    converted_cols = [
        (F.col(f"{side}_notional") * F.col("value")).alias(f"{side}_worth")
        for side in ("bid", "ask")
    ]
    return joined.select(
        *MARKET_KEY, "quote_currency", "bid_notional", "ask_notional", *converted_cols
    )


def compute_conversion_rates(
    book: DataFrame, markets: DataFrame, unit: str = "USD", max_trades: int = 8
) -> DataFrame:
    """Compute the best rate from every other currency to `unit`, both directly and in up to `max_trades` trades.

    Each iteration prepends one trade to the best routes so far (Bellman-Ford), so routes are never
    enumerated. A route ends when it first reaches `unit`, but may include profitable cycles before that.
    """
    rates = checkpointed(
        compute_direct_rates(book, markets).where(F.col("source") != unit)
    )
    direct_rate = F.when(F.col("target") == unit, F.col("rate"))

    def aggregate_best_rates(routes: DataFrame, rate: Column) -> DataFrame:
        return routes.groupBy(F.col("source").alias("currency")).agg(
            F.max(rate).alias("best_rate"), F.max(direct_rate).alias("direct_rate")
        )

    best_rates = aggregate_best_rates(rates, direct_rate)
    for _ in range(max_trades - 1):
        onward_rates = Lookup.of(
            best_rates.select(
                F.col("currency").alias("target"), F.col("best_rate").alias("onward")
            )
        )
        routes = onward_rates.attach_to(rates, ["target"], "left")
        best_rates = aggregate_best_rates(
            routes, F.coalesce(direct_rate, F.col("rate") * F.col("onward"))
        )
    return best_rates
