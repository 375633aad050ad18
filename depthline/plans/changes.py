"""Queries over the `level_changes` change log: current state, data quality and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depthline.book import current, quality
from depthline.history import activity
from depthline.jobs.checks import run_check
from depthline.plans.running import run_to_store
from depthline.session import new_scratch_path
from depthline.sources.tables import load
from depthline.streaming.activity import (
    start_refresh_changes,
    start_sessions,
    start_update_rates,
)
from depthline.streaming.sequenced import start_late_rows, start_quote_ticks

_CHANGES_TABLE = "level_changes"


def latest_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per key by event time, including deletes and invalid rows."""
    return current.get_latest_by_event_time(load(spark, data_dir, _CHANGES_TABLE))


def append_only_current_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current book from the latest row per key by event time."""
    return current.build_book_from_history(load(spark, data_dir, _CHANGES_TABLE))


def book_numeric_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current book, treating different string representations of a price as one level."""
    return current.build_book_by_numeric_price(load(spark, data_dir, _CHANGES_TABLE))


def arrival_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find levels whose size is ambiguous because the last change arrived out of order."""
    return current.find_ordering_conflicts(load(spark, data_dir, _CHANGES_TABLE))


def check_history_key(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check that key and event time uniquely identify each history row, and persist the failures."""
    failures = quality.find_timestamp_collisions(load(spark, data_dir, _CHANGES_TABLE))
    return run_check(
        failures, target or new_scratch_path(spark, "checks"), "test_history_key"
    ).failures


def activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a market's update rate spikes far above its baseline."""
    return activity.detect_update_bursts(load(spark, data_dir, _CHANGES_TABLE))


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct levels updated in each market, per hour and overall."""
    return activity.estimate_distinct_levels(load(spark, data_dir, _CHANGES_TABLE))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of level notional per market and side."""
    return activity.compute_notional_quantiles(load(spark, data_dir, _CHANGES_TABLE))


def approx_busiest_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 most frequently updated levels in each market."""
    return activity.find_most_updated_levels(load(spark, data_dir, _CHANGES_TABLE))


def stream_update_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the changes and count them per market over five-minute sliding windows."""
    rates = run_to_store(start_update_rates, spark, data_dir, _CHANGES_TABLE).read(
        "rates"
    )
    return rates.select("product_id", *rates.drop("product_id").columns)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the changes and group them into sessions of continuous activity per market."""
    return (
        run_to_store(start_sessions, spark, data_dir, _CHANGES_TABLE)
        .read("sessions")
        .drop("revision")
    )


def stream_quote_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the changes and emit a tick whenever a best bid or best ask price moves."""
    return run_to_store(start_quote_ticks, spark, data_dir, _CHANGES_TABLE).read(
        "ticks"
    )


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the changes and report late arrivals that lag well behind their market's latest event time."""
    return run_to_store(start_late_rows, spark, data_dir, _CHANGES_TABLE).read(
        "late_rows"
    )


def stream_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests and changes, and count the changes within each dashboard refresh interval."""
    return run_to_store(
        start_refresh_changes, spark, data_dir, "view_requests", _CHANGES_TABLE
    ).read("refreshes")
