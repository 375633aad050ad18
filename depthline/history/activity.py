"""Market and level activity: update bursts, late-arriving rows and statistics for sizing and tuning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.book.levels import BOOK_SIDE_KEY, MARKET_KEY, filter_tradable_levels
from depthline.functions.clock import (
    HOUR,
    MINUTE,
    epoch_second,
    floor_to_period,
    seconds_between,
    from_epoch_second,
)
from depthline.functions.prices import notional
from depthline.operators.ordered import OrderedGroups, max_before
from depthline.operators.ranking import top_n_per_group
from depthline.operators.skew import Lookup
from depthline.session import checkpointed
from depthline.sources.schemas import TIME_COLUMN, UPDATE

# 2**14 registers give a standard error of 0.8 percent.
_HLL_PRECISION_BITS = 14


def detect_update_bursts(changes: DataFrame, min_score: float = 5.0) -> DataFrame:
    """Find minutes in which a market's update count exceeds its median by `min_score` median absolute deviations.

    Spark's `median` keeps one counter per distinct value. That is safe here: n rows cannot produce more
    than sqrt(2n) distinct counts.
    """
    minute = floor_to_period(epoch_second(TIME_COLUMN), MINUTE).alias("minute")
    updates = (
        changes.where(F.col("message_type") == UPDATE)
        .dropna(subset=[*MARKET_KEY, TIME_COLUMN])
        .select("seq", *MARKET_KEY, minute)
    )
    counts = checkpointed(
        updates.distinct()
        .groupBy(*MARKET_KEY, "minute")
        .agg(F.count("*").alias("updates"))
    )
    excess = F.col("updates") - F.col("median_updates")
    for name, value in (
        ("median_updates", F.col("updates")),
        ("deviation", F.abs(excess)),
    ):
        counts = Lookup.of(
            counts.groupBy(*MARKET_KEY).agg(F.median(value).alias(name))
        ).attach_to(counts, MARKET_KEY)
    bursts = counts.withColumn(
        "score", excess / F.greatest("deviation", F.lit(1.0))
    ).where(F.col("score") >= min_score)
    return bursts.withColumn("minute", from_epoch_second("minute")).withColumnRenamed(
        "minute", "minute_start"
    )


def late_rows(changes: DataFrame, tolerance_seconds: int = 5) -> DataFrame:
    """Find changes more than `tolerance_seconds` behind the latest event time already seen in their market.

    Every row must have a market and a timestamp, and `seq` must be unique.
    """
    arrivals = OrderedGroups.of(
        changes.select("seq", *MARKET_KEY, "message_key", TIME_COLUMN),
        MARKET_KEY,
        ["seq"],
    )
    with_max_time = arrivals.running(newest_seen=max_before(TIME_COLUMN)).rows()
    with_lateness = with_max_time.withColumn(
        "seconds_late", seconds_between(TIME_COLUMN, "newest_seen").cast("long")
    )
    return with_lateness.where(F.col("seconds_late") > tolerance_seconds)


def estimate_distinct_levels(changes: DataFrame) -> DataFrame:
    """Estimate each market's distinct keys per hour with HyperLogLog, and overall by merging the hourly sketches."""
    hourly_sketches = checkpointed(
        changes.dropna(subset=[*MARKET_KEY, "message_key", TIME_COLUMN])
        .groupBy(
            *MARKET_KEY, floor_to_period(epoch_second(TIME_COLUMN), HOUR).alias("hour")
        )
        .agg(
            F.hll_sketch_agg(F.xxhash64("message_key"), _HLL_PRECISION_BITS).alias(
                "sketch"
            )
        )
    )
    overall = hourly_sketches.groupBy(*MARKET_KEY).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("market_levels")
    )
    hourly = hourly_sketches.select(
        *MARKET_KEY,
        from_epoch_second("hour").alias("hour_start"),
        F.hll_sketch_estimate("sketch").alias("hour_levels"),
    )
    return Lookup.of(overall).attach_to(hourly, MARKET_KEY)


def compute_notional_quantiles(
    changes: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the p50, p90 and p99 of posted notional per market side, with relative rank error at most `rank_error`."""
    notionals = (
        filter_tradable_levels(changes)
        .select("seq", *BOOK_SIDE_KEY, notional().alias("notional"))
        .distinct()
    )
    quantiles = F.percentile_approx("notional", [0.5, 0.9, 0.99], round(1 / rank_error))
    return notionals.groupBy(*BOOK_SIDE_KEY).agg(
        F.count("*").alias("observations"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ],
    )


def find_most_updated_levels(changes: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` most frequently updated keys per market.

    The counts are exact. Deduplicating redelivered rows already requires a full shuffle, after which
    a frequent-items sketch would save very little.
    """
    deduplicated = changes.select("seq", *MARKET_KEY, "message_key").dropna().distinct()
    key_counts = checkpointed(
        deduplicated.groupBy(*MARKET_KEY, "message_key").agg(
            F.count("*").alias("estimated_changes")
        )
    )
    top_keys = top_n_per_group(
        key_counts,
        MARKET_KEY,
        [-F.col("estimated_changes"), "message_key"],
        top_n,
        "rank",
    ).drop("rank")
    totals = key_counts.groupBy(*MARKET_KEY).agg(
        F.sum("estimated_changes").alias("market_rows")
    )
    return Lookup.of(totals).attach_to(top_keys, MARKET_KEY)
