"""Per-second best bid and offer, and the market quality metrics derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.book.levels import MARKET_KEY
from depthline.book.quotes import with_midpoint_and_spread
from depthline.functions.clock import (
    HOUR,
    MINUTE,
    epoch_second,
    floor_to_period,
    from_epoch_second,
)
from depthline.functions.prices import (
    midpoint,
    spread_bps,
    sum_where,
    uncrossed_midpoint,
)
from depthline.history.replay import (
    BY_ARRIVAL,
    BY_SECOND,
    QUOTE_COLUMNS,
    get_active_ticks,
    compute_quotes_at_ticks,
    filter_replayable_changes,
)
from depthline.operators.ordered import OrderedGroups, forward_fill, previous
from depthline.session import checkpointed
from depthline.sources.schemas import TIME_COLUMN

_QUOTE_OUTPUT_NAMES = dict(
    zip(QUOTE_COLUMNS, ("nbb_price", "nbb_size", "nbo_price", "nbo_size"))
)


def _quote_struct(prefix: str = "", fields: tuple[str, ...] = QUOTE_COLUMNS) -> Column:
    return F.struct(*[F.col(prefix + name).alias(name) for name in fields])


def _quote_output_columns() -> list[Column]:
    return [
        F.col(name).alias(output_name)
        for name, output_name in _QUOTE_OUTPUT_NAMES.items()
    ]


def compute_quotes_per_second(changes: DataFrame) -> DataFrame:
    """Compute each market's quote just before (`prior_`) and at the end of every `second` in which it has a change."""
    return compute_quotes_at_ticks(
        filter_replayable_changes(changes), BY_SECOND
    ).withColumnRenamed("tick", "second")


def compute_prior_prices(changes: DataFrame) -> DataFrame:
    """Compute each market's `bid` and `ask` just before every `second` in which it has a change."""
    price_cols = F.col("prior_bid").alias("bid"), F.col("prior_ask").alias("ask")
    return compute_quotes_per_second(changes).select(*MARKET_KEY, "second", *price_cols)


def with_prior_prices(
    df: DataFrame, second_col: str, prior_prices: DataFrame
) -> DataFrame:
    """Inner join the `bid` and `ask` from `compute_prior_prices` to `df` on market and `second_col`."""
    return df.join(
        prior_prices.withColumnRenamed("second", second_col).hint("merge"),
        [*MARKET_KEY, second_col],
    )


def build_quote_history(changes: DataFrame) -> DataFrame:
    """Build one row per market and second that ends with changed top-of-book prices or sizes."""
    changed_quotes = compute_quotes_per_second(changes).where(
        _quote_struct() != _quote_struct("prior_")
    )
    return with_midpoint_and_spread(
        changed_quotes.select(
            *MARKET_KEY,
            from_epoch_second("second").alias("quoted_at"),
            *_quote_output_columns(),
        )
    )


def find_price_ticks(changes: DataFrame) -> DataFrame:
    """Find the changes that move their market's best bid or ask price when applied in `seq` order.

    Every row must be a valid level change, and `seq` must be unique.
    """
    quotes = compute_quotes_at_ticks(changes, BY_ARRIVAL)
    price_cols = ("bid", "ask")
    price_ticks = quotes.where(
        _quote_struct("", price_cols) != _quote_struct("prior_", price_cols)
    ).withColumnRenamed("tick", "seq")
    # Force a sort-merge join: IDs and timestamps compress so well that Spark would underestimate their size and broadcast them.
    timestamped = price_ticks.join(
        changes.select("seq", TIME_COLUMN).hint("merge"), "seq"
    )
    return timestamped.select(
        "seq", *MARKET_KEY, TIME_COLUMN, *price_cols
    ).withColumnsRenamed(_QUOTE_OUTPUT_NAMES)


def compute_midpoint_bars(changes: DataFrame) -> DataFrame:
    """Compute one-minute OHLC bars of the mid price, sampled after each second with a change and `bid < ask`."""
    samples = (
        compute_quotes_per_second(changes)
        .withColumn("mid", uncrossed_midpoint())
        .where(F.col("mid").isNotNull())
    )
    bars = samples.groupBy(
        *MARKET_KEY, floor_to_period("second", MINUTE).alias("minute_start")
    ).agg(
        F.min_by("mid", "second").alias("open_mid"),
        F.max("mid").alias("high_mid"),
        F.min("mid").alias("low_mid"),
        F.max_by("mid", "second").alias("close_mid"),
        F.count("*").alias("samples"),
    )
    return bars.withColumn("minute_start", from_epoch_second("minute_start"))


def compute_time_weighted_spread(changes: DataFrame) -> DataFrame:
    """Compute quoted, crossed and unquoted seconds, and the spread while quoted, per market and active hour."""
    second = F.col("second")
    hour = F.col("hour_start")
    # Each window partition (one market and hour) has at most 3600 rows.
    hour_window = Window.partitionBy(*MARKET_KEY, "hour_start").orderBy("second")
    quotes = (
        compute_quotes_per_second(changes)
        .withColumn("hour_start", floor_to_period("second", HOUR))
        .withColumns(
            {
                "held": F.coalesce(F.lead("second").over(hour_window), hour + HOUR)
                - second,
                "prior_held": F.when(
                    F.lag("second").over(hour_window).isNull(), second - hour
                ),
            }
        )
    )
    # The quote before an hour's first change has been in effect since the start of that hour.
    fields = ("bid", "ask", "held")
    intervals = quotes.select(
        *MARKET_KEY,
        "hour_start",
        F.inline(F.array(_quote_struct("", fields), _quote_struct("prior_", fields))),
    )
    duration = F.col("held")
    is_quoted = F.col("bid") < F.col("ask")

    def sum_seconds_where(condition: Column) -> Column:
        return F.sum(F.when(condition, duration).otherwise(0))

    spread = F.when(is_quoted, spread_bps())
    hourly_stats = (
        intervals.where(duration > 0)
        .groupBy(*MARKET_KEY, "hour_start")
        .agg(
            sum_seconds_where(is_quoted).alias("quoted_seconds"),
            sum_seconds_where(~is_quoted).alias("crossed_seconds"),
            sum_seconds_where(is_quoted.isNull()).alias("unquoted_seconds"),
            F.try_divide(F.sum(spread * duration), sum_seconds_where(is_quoted)).alias(
                "mean_spread_bps"
            ),
            F.max(spread).alias("max_spread_bps"),
        )
    )
    return hourly_stats.withColumn("hour_start", from_epoch_second("hour_start"))


def find_crossed_episodes(changes: DataFrame) -> DataFrame:
    """Find intervals in which a market was locked or crossed (`bid >= ask`); `ended_at` is null if ongoing."""
    is_crossed = F.coalesce(F.col("bid") >= F.col("ask"), F.lit(False))
    was_crossed = F.coalesce(F.col("prior_bid") >= F.col("prior_ask"), F.lit(False))
    episode_seconds = (
        compute_quotes_per_second(changes)
        .where(is_crossed | was_crossed)
        .select(
            *MARKET_KEY,
            "second",
            F.when(~was_crossed, F.col("second")).alias("starts"),
            F.when(~is_crossed, F.col("second")).alias("ends"),
            F.when(is_crossed, F.col("bid") - F.col("ask")).alias("overlap"),
        )
    )
    labelled = OrderedGroups.of(
        checkpointed(episode_seconds), MARKET_KEY, ["second"]
    ).running(start=forward_fill(F.col("starts")))
    episodes = (
        labelled.rows()
        .groupBy(*MARKET_KEY, "start")
        .agg(F.max("ends").alias("end"), F.max("overlap").alias("max_overlap"))
    )
    return episodes.select(
        *MARKET_KEY,
        from_epoch_second("start").alias("started_at"),
        from_epoch_second("end").alias("ended_at"),
        (F.col("end") - F.col("start")).alias("duration_seconds"),
        "max_overlap",
    )


def join_quotes_as_of(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """As-of join each request to its market's prevailing quote at request time, with no staleness limit."""
    request_cols = ("request_id", "product_id", "requested_at")
    request_ticks = requests.select(
        *request_cols, epoch_second("requested_at").alias("tick")
    )
    quotes = compute_quotes_at_ticks(
        filter_replayable_changes(changes),
        BY_SECOND,
        get_active_ticks(request_ticks, "tick").dropna(),
    )
    joined = request_ticks.distinct().join(
        quotes.select(*MARKET_KEY, "tick", *QUOTE_COLUMNS).hint("merge"),
        [*MARKET_KEY, "tick"],
        "left",
    )
    return joined.select(
        *request_cols, *_quote_output_columns(), midpoint().alias("nbbo_midpoint")
    )


def compute_top_of_book_flows(quotes: DataFrame) -> DataFrame:
    """Compute the flow between each market's consecutive two-sided quotes from `compute_quotes_per_second`.

    `bid_flow` and `ask_flow` are the net size added at the best level (Cont, Kukanov and Stoikov,
    2014): the full new size if the price improved, and minus the full previous size if it worsened.
    """
    two_sided = checkpointed(
        quotes.select(*MARKET_KEY, "second", *QUOTE_COLUMNS).dropna()
    )
    quote_pairs = (
        OrderedGroups.of(two_sided, MARKET_KEY, ["second"])
        .running(last=previous(_quote_struct()))
        .rows()
    )

    def net_flow(side: str, price_improved: Column) -> Column:
        size = F.col(f"{side}_size")
        previous_size = F.col(f"last.{side}_size")
        return (
            F.when(price_improved, size)
            .when(F.col(side) == F.col(f"last.{side}"), size - previous_size)
            .otherwise(-previous_size)
        )

    return quote_pairs.where(F.col("last").isNotNull()).select(
        *MARKET_KEY,
        "second",
        net_flow("bid", F.col("bid") > F.col("last.bid")).alias("bid_flow"),
        net_flow("ask", F.col("ask") < F.col("last.ask")).alias("ask_flow"),
        (midpoint() - midpoint("last.bid", "last.ask")).alias("mid_change"),
    )


def aggregate_flows_by_minute(flows: DataFrame) -> DataFrame:
    """Sum top-of-book flows per `minute` into buy pressure (bids added, asks removed) and sell pressure (the reverse)."""
    bid_flow = F.col("bid_flow")
    ask_flow = F.col("ask_flow")
    return flows.groupBy(
        *MARKET_KEY, floor_to_period("second", MINUTE).alias("minute")
    ).agg(
        F.count("*").alias("comparisons"),
        (sum_where(bid_flow > 0, bid_flow) + sum_where(ask_flow < 0, -ask_flow)).alias(
            "buy_pressure"
        ),
        (sum_where(bid_flow < 0, -bid_flow) + sum_where(ask_flow > 0, ask_flow)).alias(
            "sell_pressure"
        ),
    )


def compute_order_flow_imbalance(changes: DataFrame) -> DataFrame:
    """Compute top-of-book buy and sell pressure per market and minute."""
    minute_flows = aggregate_flows_by_minute(
        compute_top_of_book_flows(compute_quotes_per_second(changes))
    )
    return minute_flows.withColumn(
        "minute", from_epoch_second("minute")
    ).withColumnRenamed("minute", "minute_start")


def estimate_price_impact(changes: DataFrame, min_samples: int = 30) -> DataFrame:
    """Fit a least-squares regression of mid price change on order flow imbalance for each market."""
    x = F.col("bid_flow") - F.col("ask_flow")
    y = F.col("mid_change")
    fits = (
        compute_top_of_book_flows(compute_quotes_per_second(changes))
        .groupBy(*MARKET_KEY)
        .agg(
            F.count("*").alias("samples"),
            F.regr_slope(y, x).alias("slope"),
            F.regr_r2(y, x).alias("r_squared"),
            ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies"),
        )
    )
    return fits.where((F.col("samples") >= min_samples) & F.col("varies")).drop(
        "varies"
    )
