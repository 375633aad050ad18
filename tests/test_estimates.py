"""Tests that approximate aggregates stay within their documented error bounds."""

import math

from depthline.plans import changes, changes_sql, feed, feed_sql
from tests.support import get_sorted_rows, run_sql

RANK_ERROR = 0.005


def is_near_quantile(estimate, quantile, sorted_values):
    min_rank = max(1, math.floor((quantile - RANK_ERROR) * len(sorted_values)))
    max_rank = min(
        len(sorted_values), math.ceil((quantile + RANK_ERROR) * len(sorted_values)) + 1
    )
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def pair_with_exact_rows(estimates_df, sql, data_dir):
    """Yield the non-key values of each estimated and exact row, asserting that the first two (key) columns match."""
    for approx_row, exact_row in zip(
        get_sorted_rows(estimates_df),
        get_sorted_rows(run_sql(sql, data_dir)),
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        yield approx_row[2:], exact_row[2:]


def test_distinct_levels(spark, data_dir):
    actual_df = changes.approx_distinct_levels(spark, data_dir)
    for estimates, counts in pair_with_exact_rows(
        actual_df, changes_sql.EXACT_DISTINCT_LEVELS, data_dir
    ):
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(estimates, counts)
        )


def test_notional_quantiles(spark, data_dir):
    actual_df = changes.approx_size_quantiles(spark, data_dir)
    for (observation_count, *estimates), (notionals,) in pair_with_exact_rows(
        actual_df, changes_sql.SORTED_NOTIONALS, data_dir
    ):
        assert observation_count == len(notionals)
        assert estimates == sorted(estimates)
        assert all(
            is_near_quantile(*pair, notionals)
            for pair in zip(estimates, (0.5, 0.9, 0.99))
        )


def test_feed_latency(spark, data_dir):
    actual_df = feed.approx_feed_latency(spark, data_dir)
    for (message_count, median, p99, max_delay), (delays,) in pair_with_exact_rows(
        actual_df, feed_sql.SORTED_DELAYS, data_dir
    ):
        assert (message_count, max_delay) == (len(delays), delays[-1])
        assert median <= p99 <= max_delay
        assert is_near_quantile(median, 0.5, delays) and is_near_quantile(
            p99, 0.99, delays
        )
