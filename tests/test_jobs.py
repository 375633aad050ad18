"""Tests for batch jobs that write tables: idempotency, incremental loads and failure recovery."""

import logging

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from depthline.book.current import build_book_from_topic
from depthline.jobs import backfill, build, checks
from depthline.jobs.compaction import compact_topic
from depthline.jobs.export import export_snapshots
from depthline.jobs.merge import merge_changes
from depthline.plans import book_sql, feed_sql, replay, replay_sql, topic_sql
from depthline.sources.schemas import COLUMN_COMMENTS
from depthline.sources.store import Store
from depthline.sources.tables import table_path
from tests.support import (
    BASE_TIME,
    assert_results_equal,
    timestamp_at,
    make_level,
    get_sorted_rows,
    run_sql,
    write_table,
)


def write_filtered_table(data_dir, table, condition, path):
    pq.write_table(pq.read_table(table_path(data_dir, table), filters=condition), path)
    return str(path)


def test_incremental_merge_is_idempotent(spark, odd_dir, tmp_path):
    first_batch_path = write_filtered_table(
        odd_dir, "level_changes", pc.field("seq") < 4000, tmp_path / "early"
    )
    second_batch_path = write_filtered_table(
        odd_dir, "level_changes", pc.field("seq") >= 4000, tmp_path / "late"
    )
    for source in (first_batch_path, second_batch_path, first_batch_path):
        book_df = merge_changes(
            spark, source, str(tmp_path / "book"), table_path(odd_dir, "book_levels")
        )
    assert_results_equal(book_df, run_sql(book_sql.MERGED_BOOK, odd_dir))


def test_backfill_rerun_overwrites_only_affected_date(spark, odd_dir, tmp_path):
    second_day_path = write_filtered_table(
        odd_dir, "feed_messages", pc.field("received_at") >= BASE_TIME, tmp_path / "day"
    )
    for source in (table_path(odd_dir, "feed_messages"), second_day_path):
        summary_df = backfill.backfill(spark, source, str(tmp_path / "archive"))
    assert_results_equal(summary_df, run_sql(feed_sql.ARCHIVE_SUMMARY, odd_dir))


def test_backfill_quarantines_invalid_entries(spark, tmp_path):
    # Both payloads are synthetic test data.
    update = '{"type":"l2update","product_id":"ORE-USD","changes":[["buy","1"],["buy","1","n/a"],["buy","1","2"]]}'
    source = write_table(
        tmp_path,
        "feed_messages",
        [(1, 1, timestamp_at(0), update[:20]), (2, 1, timestamp_at(0), update)],
    )
    backfill.backfill(spark, source, str(tmp_path / "archive"))
    store = Store(spark, tmp_path / "archive")
    assert get_sorted_rows(
        backfill.read_archived_levels(store), "message_id", "entry_no", "size"
    ) == [(2, 2, 2.0)]
    assert get_sorted_rows(
        backfill.read_skipped_entries(store).drop("received_date")
    ) == [
        (1, None, "unreadable", update[:20]),
        (2, 0, "incomplete_entry", '["buy","1",null]'),
        (2, 1, "bad_number", '["buy","1","n/a"]'),
    ]


def test_build_replaces_previous_tables_only_on_success(
    spark, odd_dir, sample_dir, tmp_path, monkeypatch
):
    def build_from(data_dir):
        return build.build_models(
            spark, table_path(data_dir, "level_topic"), str(tmp_path), "desk"
        )

    def simulate_failure(*_):
        raise OSError("stopped on purpose")

    build_from(odd_dir)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        patch.setattr(build, "record_check", simulate_failure)
        build_from(sample_dir)
    assert_results_equal(
        spark.table("desk_models.nbbo"), run_sql(topic_sql.NBBO, odd_dir)
    )

    assert_results_equal(
        build_from(sample_dir), run_sql(topic_sql.BUILD_REPORT, sample_dir)
    )
    assert_results_equal(
        spark.table("desk_models.nbbo"), run_sql(topic_sql.NBBO, sample_dir)
    )
    assert_results_equal(
        spark.table("desk_sources.source"),
        run_sql(topic_sql.CURRENT_RECORDS, sample_dir),
    )
    assert_results_equal(
        spark.table("desk_tests.test_unique"),
        run_sql(topic_sql.DUPLICATE_MESSAGE_KEYS, sample_dir),
    )
    for table in ("book", "best_quotes", "nbbo"):
        comments = get_sorted_rows(
            spark.sql(f"DESCRIBE desk_models.{table}"), "col_name", "comment"
        )
        assert comments == [(column, COLUMN_COMMENTS[column]) for column, _ in comments]


def test_check_reports_result_and_overwrites_previous_failures(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "depthline"):
        results = [
            checks.run_check(spark.range(num_rows), str(tmp_path), "example").passed
            for num_rows in (2, 0)
        ]
    assert results == [False, True]
    assert caplog.messages == ["example failed with 2 rows", "example passed"]
    assert Store(spark, tmp_path).read("tests/example").isEmpty()


def test_repeated_topic_compaction_preserves_book(spark, odd_dir, tmp_path):
    source = table_path(odd_dir, "level_topic")
    expected = run_sql(topic_sql.LIVE_BOOK, odd_dir)
    for cutoff in ("2000-01-01", "2024-03-05", "2030-01-01"):
        compacted_df = compact_topic(spark, source, str(tmp_path), cutoff)
        assert_results_equal(
            build_book_from_topic(compacted_df).select(*expected.column_names), expected
        )
        (source,) = Store(spark, tmp_path).folders("topic")


def test_unmatched_trades_are_quarantined_without_duplicates(spark, odd_dir, tmp_path):
    replay.level_fill_outcomes(spark, odd_dir, str(tmp_path))
    unmatched_df = Store(spark, tmp_path).read("unmatched_trades")
    assert_results_equal(
        unmatched_df.select("trade_id"),
        run_sql(replay_sql.UNMATCHED_TRADE_IDS, odd_dir),
    )
    assert set(get_sorted_rows(unmatched_df, "reason")) == {
        ("unusable",),
        ("no_level",),
    }


def test_export_paginates_merged_levels_best_price_first(spark, tmp_path):
    alternate_key_row = ("ORE-USD-buy-3.00", *make_level("buy", 3, 0.5)[1:])
    source = write_table(
        tmp_path,
        "book_levels",
        [alternate_key_row, *(make_level("buy", price, 1) for price in (1, 2, 3))],
    )
    for page_size in (1, 2):
        pages_df = export_snapshots(spark, source, str(tmp_path / "pages"), page_size)
    assert get_sorted_rows(pages_df, "page_no", "prices", "sizes") == [
        (0, [3.0, 2.0], [1.5, 1.0]),
        (1, [1.0], [1.0]),
    ]
