"""Scheduled build entry point: write all tables, then report which markets failed data quality tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.book.levels import MARKET_KEY
from depthline.jobs.build import build_models
from depthline.operators.skew import Lookup
from depthline.sources.store import Store

# Maps each failure count to its test result table and the key that joins that table to the book.
_FAILURE_SOURCES = {
    "bad_type_levels": ("tests/test_accepted_values", "message_type"),
    "duplicate_key_levels": ("tests/test_unique", "message_key"),
}


def summarize_checks_by_market(store: Store) -> DataFrame:
    """Summarize a completed build by market: level count, failing levels per test, and market and build pass flags."""
    levels = store.read("models/book")
    all_passed = True
    for name, (table, join_key) in _FAILURE_SOURCES.items():
        failures = Lookup.of(
            store.read(table).select(join_key, F.lit(True).alias(name))
        )
        levels = failures.attach_to(levels, [join_key], "left")
        all_passed = all_passed and failures.is_empty
    markets = levels.groupBy(*MARKET_KEY).agg(
        F.count("*").alias("levels"), *[F.count(n).alias(n) for n in _FAILURE_SOURCES]
    )
    return markets.withColumns(
        {
            "market_passed": F.greatest(*_FAILURE_SOURCES) == 0,
            "build_passed": F.lit(all_passed),
        }
    )


def gated_build(
    spark: SparkSession, source: str, target: str, namespace: str = "depthline"
) -> DataFrame:
    """Run the full build and return test results by market. The CLI exits with status 1 if a data test failed."""
    build_models(spark, source, target, namespace)
    return summarize_checks_by_market(Store(spark, target))
