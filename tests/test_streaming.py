"""Test that streaming jobs match the batch results regardless of micro-batch boundaries and restarts.

The messages and malformed records in this module are synthetic test data.
"""

from __future__ import annotations

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from depthline.plans import feed_sql
from depthline.session import RETENTION_SECONDS, TABLE_FOLDERS
from depthline.sources.store import Store
from depthline.sources.tables import table_path
from depthline.streaming import dashboard, feed, state, topic, views
from depthline.streaming.runner import Pace, drain
from depthline.streaming.state import PruningRanges
from tests.streams import (
    ONE_FILE_PER_BATCH,
    JOBS,
    write_source_file,
    write_source_quarters,
    make_kafka_record,
)
from tests.support import (
    make_arrow_table,
    assert_results_equal,
    timestamp_at,
    make_level,
    make_level_changes,
    get_sorted_rows,
    run_sql,
    create_session,
    write_table,
)


@pytest.fixture(scope="module")
def restarted_jobs(spark, odd_dir, tmp_path_factory, ahead):
    eager_compaction_session = create_session(
        spark, {TABLE_FOLDERS: 2, RETENTION_SECONDS: 0}
    )

    def run_with_restart(name):
        job = JOBS[name]
        job_dir = tmp_path_factory.mktemp(name)
        for quarters in ([0], [2, 1, 3]):
            write_source_quarters(job_dir, job, odd_dir, *quarters)
            job.run(eager_compaction_session, job_dir)
        return job_dir

    return ahead(test_batches_out_of_order_and_a_restart, "name", run_with_restart)


@pytest.mark.parametrize("name", JOBS)
def test_batches_out_of_order_and_a_restart(spark, odd_dir, restarted_jobs, name):
    JOBS[name].check(spark, restarted_jobs[name].result(), odd_dir)


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
@pytest.mark.parametrize("name", ["conflation", "feed_health"])
def test_batch_is_applied_exactly_once_after_crash(
    spark, odd_dir, tmp_path, monkeypatch, name, published
):
    job, original_commit = JOBS[name], Store.commit

    def crash_in_second_batch(store, batch_id):
        if batch_id == 0 or published:
            original_commit(store, batch_id)
        if batch_id == 1:
            raise OSError("stopped on purpose")

    write_source_quarters(tmp_path, job, odd_dir, 0, 1, 2, 3)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(Store, "commit", crash_in_second_batch)
        job.run(spark, tmp_path)
    job.run(spark, tmp_path)
    job.check(spark, tmp_path, odd_dir)


@pytest.mark.parametrize("name", ["best_quotes", "update_rates", "late_rows"])
def test_late_redelivery_is_idempotent(spark, odd_dir, tmp_path, name):
    job = JOBS[name]
    (table_name,) = job.inputs
    write_source_file(
        tmp_path, table_name, pq.read_table(table_path(odd_dir, table_name))
    )
    write_source_quarters(tmp_path, job, odd_dir, 0)
    job.run(spark, tmp_path)
    job.check(spark, tmp_path, odd_dir)


def test_quotes_are_current_after_every_batch(spark, tmp_path):
    batches = [
        (
            [
                make_kafka_record(1, "a", "ORE"),
                make_kafka_record(2, "b", "ORE", price="9"),
                make_kafka_record(3, "c", "TIN"),
            ],
            {"ORE": 10, "TIN": 10},
        ),
        ([make_kafka_record(5, "a")], {"ORE": 9, "TIN": 10}),
        ([make_kafka_record(4, "a", "ORE", price="11")], {"ORE": 9, "TIN": 10}),
        ([make_kafka_record(6, "c", "WAX", price="3")], {"ORE": 9, "WAX": 3}),
        ([(7, b"b", b'{"cut off', timestamp_at(0))], {"WAX": 3}),
        ([make_kafka_record(8, "c", "WAX", size="0.0")], {}),
    ]
    target = str(tmp_path / "target")
    source = write_source_file(
        tmp_path, "level_topic", make_arrow_table("level_topic", [])
    )
    query = topic.start_nbbo(spark, source, target, Pace(refresh_seconds=1))
    try:
        for records, expected_bids in batches:
            write_source_file(
                tmp_path, "level_topic", make_arrow_table("level_topic", records)
            )
            # Wait twice: the first call may return after a trigger that listed the directory just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert (
                dict(
                    get_sorted_rows(
                        Store(spark, target).read("nbbo"), "product_id", "nbb_price"
                    )
                )
                == expected_bids
            )
    finally:
        query.stop()
    assert get_sorted_rows(
        Store(spark, target).read("quarantine"), "record_offset", "reason"
    ) == [(7, "bad_json")]


@pytest.mark.parametrize("quiet", [1497, 10], ids=["few", "many"])
def test_only_changed_markets_are_refreshed(spark, tmp_path, quiet):
    levels_df = spark.range(1500).selectExpr("string(id) AS product_id", "id AS key")
    store = Store(spark, tmp_path)
    for version, changed_df in enumerate(
        (levels_df, levels_df.where(levels_df.key >= quiet))
    ):
        upsert_result = store.upsert(
            "book",
            changed_df.selectExpr("*", f"{version} AS version"),
            ["product_id"],
            "version",
        )
        refresh = views.ViewRefresh.after(store, upsert_result)
        refresh.publish(
            "view",
            refresh.book().selectExpr(
                "product_id", "-key AS key" if version else "key"
            ),
        )
    assert get_sorted_rows(store.read("view"), "key") == [
        (key,) for key in (*range(-1499, 1 - quiet), *range(quiet))
    ]


@pytest.mark.parametrize("name", ["best_quotes", "late_rows"])
def test_handles_batches_exceeding_pruning_limits(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(views, "_MOST_LISTED_MARKETS", 1)
    monkeypatch.setattr(state, "_MOST_KEY_STRETCHES", 1)
    write_source_quarters(tmp_path, JOBS[name], odd_dir, 1)
    write_source_file(
        tmp_path,
        *JOBS[name].inputs,
        pq.read_table(table_path(odd_dir, *JOBS[name].inputs)),
    )
    JOBS[name].run(spark, tmp_path)
    JOBS[name].check(spark, tmp_path, odd_dir)


def test_feed_health_counts_all_messages_despite_clock_skew(
    spark, sample_dir, tmp_path
):
    messages = get_sorted_rows(pq.read_table(table_path(sample_dir, "feed_messages")))
    future_message = (*messages[-1][:2], timestamp_at(86_400), messages[-1][3])
    data_dir = Path(
        write_table(
            tmp_path / "data", "feed_messages", [*messages[:-1], future_message]
        )
    ).parent
    write_source_quarters(tmp_path, JOBS["feed_health"], data_dir, 3, 2, 1, 0)
    JOBS["feed_health"].run(spark, tmp_path)
    JOBS["feed_health"].check(spark, tmp_path, data_dir)


def test_dashboard_page_updates_per_batch_and_supports_any_bps_offset(spark, tmp_path):
    markets_path = write_table(tmp_path, "markets", [("ORE", "ORE", "USD", 1)])
    target = str(tmp_path / "target")

    def run_batch(*records):
        source = write_source_file(
            tmp_path, "level_topic", make_arrow_table("level_topic", records)
        )
        drain(
            dashboard.start_dashboard(
                spark, source, target, ONE_FILE_PER_BATCH, markets=markets_path
            )
        )

    def read_panel_rows(*settings):
        return get_sorted_rows(
            dashboard.read_page(spark, target, *settings).panels,
            "panel",
            "level_no",
            "price_text",
        )

    bids = [
        make_kafka_record(offset, str(offset), "ORE", price=price)
        for offset, price in enumerate(("1000", "999", "970"))
    ]
    run_batch(*bids, make_kafka_record(3, "3", "TIN"))
    assert read_panel_rows(100, "ORE") == [
        ("bid", 0, "$1,000.0"),
        ("bids", 1, "$999.0"),
    ]
    run_batch(
        make_kafka_record(4, "0"), make_kafka_record(5, "5", "ORE", "sell", "1002")
    )
    expected_tiles = [
        ("ask", 0, "$1,002.0"),
        ("bid", 0, "$999.0"),
        ("mid", 0, "$1,000.5"),
    ]
    assert read_panel_rows(100, "ORE") == expected_tiles
    assert read_panel_rows(300, "ORE") == sorted(
        [*expected_tiles, ("bids", 1, "$970.0")]
    )
    assert read_panel_rows() == [
        *expected_tiles[:2],
        ("bid", 0, None),
        expected_tiles[2],
    ]


def test_pruning_ranges_exclude_gaps_between_distant_keys(spark):
    ids = [3, *range(9000, 9010), 2**63 - 1, -(2**63)]
    batch_df = spark.createDataFrame([(row_id,) for row_id in ids], "id long")
    matched_df = spark.range(10_000).where(
        PruningRanges.of(batch_df, batch_df.id).holds("id")
    )
    assert get_sorted_rows(matched_df) == [(row_id,) for row_id in ids[:-2]]


def test_new_bps_offset_applies_to_unchanged_markets_after_restart(spark, tmp_path):
    target = str(tmp_path / "target")
    runs = [
        (
            [
                make_kafka_record(1, "a", "ORE", price="100"),
                make_kafka_record(2, "b", "ORE", price="95"),
            ],
            100,
            [],
        ),
        ([make_kafka_record(3, "c", "TIN")], 500, [(95.0,)]),
    ]
    for records, bps, expected_prices in runs:
        source = write_source_file(
            tmp_path, "level_topic", make_arrow_table("level_topic", records)
        )
        drain(dashboard.start_dashboard(spark, source, target, ONE_FILE_PER_BATCH, bps))
        assert (
            get_sorted_rows(Store(spark, target).read("depth"), "price")
            == expected_prices
        )


def test_late_row_merges_two_sessions(spark, tmp_path):
    first_row, last_row, isolated_row, late_row = make_level_changes(
        make_level("buy", 1, 1, second=second) for second in (0, 60, 91, 30)
    )
    for rows in ([first_row, last_row, isolated_row], [late_row]):
        write_source_file(
            tmp_path, "level_changes", make_arrow_table("level_changes", rows)
        )
    JOBS["sessions"].run(spark, tmp_path)
    sessions_df = Store(spark, tmp_path / "target").read("sessions")
    assert get_sorted_rows(sessions_df, "started_at", "ended_at", "changes") == [
        (timestamp_at(0), timestamp_at(60), 3),
        (timestamp_at(91), timestamp_at(91), 1),
    ]


def test_feed_to_nbbo_pipeline_handles_large_ids_and_logs_skipped_messages(
    spark, odd_dir, tmp_path, caplog
):
    records_path = str(tmp_path / "records")
    quotes_path = str(tmp_path / "quotes")
    messages = get_sorted_rows(pq.read_table(table_path(odd_dir, "feed_messages")))
    source = write_table(
        tmp_path,
        "feed_messages",
        [(2**62 + message_id, *rest) for message_id, *rest in messages],
    )
    with caplog.at_level(logging.INFO, "depthline"):
        drain(feed.start_level_records(spark, source, records_path))
    drain(topic.start_nbbo(spark, records_path, quotes_path))
    assert_results_equal(
        Store(spark, quotes_path).read("nbbo"), run_sql(feed_sql.NBBO, odd_dir)
    )
    unreadable_count = (
        run_sql(feed_sql.INVALID_MESSAGES, odd_dir)["reason"]
        .to_pylist()
        .count("unreadable")
    )
    assert f"'unreadable': {unreadable_count}," in caplog.text


@pytest.mark.parametrize(
    ("seconds", "bps"), [(None, 100), (0, 100), (16, 100), (5, 105)]
)
def test_dashboard_rejects_unsupported_settings(spark, tmp_path, seconds, bps):
    with pytest.raises(ValueError, match="must be"):
        dashboard.start_dashboard(
            spark, str(tmp_path), str(tmp_path / "target"), Pace(seconds), bps
        )
