"""Compare every query that can be expressed in SQL with its reference SQL run in DuckDB."""

import pytest

from depthline.plans import (
    book,
    book_sql,
    changes,
    changes_sql,
    feed,
    feed_sql,
    replay,
    replay_sql,
    topic,
    topic_sql,
)
from tests.support import assert_results_equal, run_sql

REFERENCE_SQL = {
    feed.feed_to_topic: feed_sql.LEVEL_RECORDS,
    feed.feed_to_nbbo: feed_sql.NBBO,
    feed.stream_feed_health: feed_sql.HEALTH_PER_MINUTE,
    feed.explode_levels: feed_sql.LEVEL_ROWS,
    feed.level_rows_json: feed_sql.KEYED_RECORDS,
    feed.feed_archive_backfill: feed_sql.ARCHIVE_SUMMARY,
    feed.feed_quarantine: feed_sql.INVALID_MESSAGES,
    feed.book_snapshot_reset: feed_sql.BOOK_SINCE_LAST_SNAPSHOT,
    feed.snapshot_reconciliation: feed_sql.SNAPSHOT_RECONCILIATION,
    feed.feed_connection_report: feed_sql.CONNECTION_REPORT,
    topic.topic_upsert_source: topic_sql.CURRENT_RECORDS,
    topic.live_book_view: topic_sql.LIVE_BOOK,
    topic.best_quotes_view: topic_sql.BEST_QUOTES,
    topic.nbbo_view: topic_sql.NBBO,
    topic.dashboard_live_refresh: topic_sql.LIVE_DEPTH_CHART,
    topic.dashboard_live_page: topic_sql.LIVE_PANELS,
    topic.scheduled_build_gate: topic_sql.BUILD_VERDICTS,
    topic.topic_append_only_ingest: topic_sql.LEVEL_HISTORY,
    topic.stream_conflated_updates: topic_sql.CONFLATED_RECORDS,
    topic.upsert_current: topic_sql.CURRENT_RECORDS,
    topic.json_fields: topic_sql.LEVEL_TEXTS,
    topic.stage_book: topic_sql.LIVE_BOOK,
    topic.nbbo: topic_sql.NBBO,
    topic.cumulative_size_analysis: topic_sql.CUMULATIVE_SIZE,
    topic.model_build: topic_sql.BUILD_REPORT,
    topic.check_accepted_message_types: topic_sql.UNACCEPTED_MESSAGE_TYPES,
    topic.check_unique_message_keys: topic_sql.DUPLICATE_MESSAGE_KEYS,
    topic.check_key_consistency: topic_sql.INCONSISTENT_KEYS,
    topic.topic_quarantine: topic_sql.INVALID_RECORDS,
    topic.topic_compaction: topic_sql.COMPACTED_TOPIC,
    book.book_merge: book_sql.MERGED_BOOK,
    book.snapshot_export: book_sql.SNAPSHOT_PAGES,
    book.best_quotes_long: book_sql.BEST_LEVELS,
    book.quote_for_product: book_sql.MARKET_QUOTES,
    book.depth_band: book_sql.WIDEST_BAND,
    book.dashboard_depth_chart: book_sql.DEPTH_CHART,
    book.dashboard_ladders: book_sql.LADDERS,
    book.quote_lookup: book_sql.REQUEST_QUOTES,
    book.depth_by_offset: book_sql.DEPTH_BY_OFFSET,
    book.request_depth_totals: book_sql.REQUEST_DEPTH,
    book.crossed_books: book_sql.CROSSED_MARKETS,
    book.stale_levels: book_sql.DISPROVED_LEVELS,
    book.price_bins: book_sql.PRICE_BINS,
    book.cumulative_size: book_sql.CUMULATIVE_SIZE,
    book.cumulative_size_by_tick: book_sql.CUMULATIVE_SIZE_BY_TICK,
    book.depth_band_symmetric: book_sql.SYMMETRIC_BAND,
    book.full_depth_curve: book_sql.DEPTH_CURVE,
    book.book_imbalance: book_sql.IMBALANCE,
    book.sweep_cost: book_sql.SWEEP_COST,
    book.liquidity_walls: book_sql.WALLS,
    book.liquidity_rollup: book_sql.LIQUIDITY_ROLLUP,
    book.triangular_arbitrage: book_sql.TRIANGULAR_RETURNS,
    book.usd_valuation: book_sql.USD_VALUES,
    book.usd_depth: book_sql.USD_DEPTH,
    book.best_conversion_rates: book_sql.CONVERSION_RATES,
    changes.latest_by_time: changes_sql.LATEST_BY_EVENT_TIME,
    changes.append_only_current_book: changes_sql.BOOK_BY_EVENT_TIME,
    changes.book_numeric_keys: changes_sql.BOOK_BY_NUMERIC_PRICE,
    changes.arrival_order_conflicts: changes_sql.ARRIVAL_CONFLICTS,
    changes.check_history_key: changes_sql.AMBIGUOUS_HISTORY,
    changes.activity_anomalies: changes_sql.BURSTS,
    changes.approx_busiest_levels: changes_sql.BUSIEST_LEVELS,
    changes.stream_update_rates: changes_sql.UPDATE_RATES,
    changes.stream_feed_sessions: changes_sql.SESSIONS,
    changes.stream_quote_ticks: changes_sql.PRICE_TICKS,
    changes.stream_late_rows: changes_sql.LATE_ROWS,
    changes.stream_refresh_changes: changes_sql.CHANGES_PER_REFRESH,
    replay.book_as_of: replay_sql.BOOK_AS_OF,
    replay.book_diff: replay_sql.BOOK_DIFF,
    replay.level_versions: replay_sql.LEVEL_VERSIONS,
    replay.level_flow: replay_sql.LEVEL_FLOW,
    replay.level_lifetimes: replay_sql.LEVEL_LIFETIMES,
    replay.ladder_history: replay_sql.LADDER_HISTORY,
    replay.depth_history: replay_sql.BAND_HISTORY,
    replay.depth_heatmap: replay_sql.HEATMAP,
    replay.fleeting_large_levels: replay_sql.FLEETING_LEVELS,
    replay.quote_history: replay_sql.QUOTE_HISTORY,
    replay.midpoint_bars: replay_sql.MIDPOINT_BARS,
    replay.time_weighted_spread: replay_sql.TIME_WEIGHTED_SPREAD,
    replay.crossed_episodes: replay_sql.CROSSED_EPISODES,
    replay.request_quotes_as_of: replay_sql.QUOTES_AT_REQUESTS,
    replay.order_flow_imbalance: replay_sql.ORDER_FLOW_IMBALANCE,
    replay.price_impact_fit: replay_sql.PRICE_IMPACT,
    replay.realized_volatility: replay_sql.REALIZED_VOLATILITY,
    replay.market_correlations: replay_sql.CLOSEST_PEERS,
    replay.comoving_market_groups: replay_sql.COMOVING_GROUPS,
    replay.level_fill_outcomes: replay_sql.FILL_OUTCOMES,
    replay.trade_execution_costs: replay_sql.EXECUTION_COSTS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def sample_results(spark, sample_dir, ahead):
    return ahead(
        test_on_sample_tables, "query", lambda query: query(spark, sample_dir).toArrow()
    )


@pytest.fixture(scope="module")
def odd_results(crowded, odd_dir, ahead):
    return ahead(
        test_on_odd_tables_with_hot_groups,
        "query",
        lambda query: query(crowded, odd_dir).toArrow(),
    )


@parametrize_queries
def test_on_sample_tables(sample_results, sample_dir, query):
    assert_results_equal(
        sample_results[query].result(), run_sql(REFERENCE_SQL[query], sample_dir)
    )


@parametrize_queries
def test_on_odd_tables_with_hot_groups(odd_results, odd_dir, query):
    expected = run_sql(REFERENCE_SQL[query], odd_dir)
    assert expected.num_rows > 0
    assert_results_equal(odd_results[query].result(), expected)
