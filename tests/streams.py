"""Streaming job specs with their reference SQL, and helpers for writing their input one file at a time."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from depthline.plans import changes_sql, feed_sql, topic_sql
from depthline.sources.store import Store
from depthline.sources.tables import table_path
from depthline.streaming import activity, dashboard, feed, sequenced, topic
from depthline.streaming.runner import Pace, drain
from tests.support import assert_results_equal, timestamp_at, run_sql

ONE_FILE_PER_BATCH = Pace(refresh_seconds=1, files_per_batch=1)

FEED = ["feed_messages"]
TOPIC = ["level_topic"]
CHANGES = ["level_changes"]


@dataclass(frozen=True)
class StreamingJobSpec:
    start: Callable
    inputs: Sequence[str]
    output: str | Callable
    sql: str

    def run(self, spark, base_dir: Path) -> None:
        sources = [str(base_dir / table) for table in self.inputs]
        drain(self.start(spark, *sources, str(base_dir / "target"), ONE_FILE_PER_BATCH))

    def check(self, spark, base_dir: Path, data_dir: str) -> None:
        target = str(base_dir / "target")
        expected = run_sql(self.sql, data_dir)
        actual_df = (
            self.output(spark, target)
            if callable(self.output)
            else Store(spark, target).read(self.output)
        )
        assert_results_equal(actual_df.select(*expected.column_names), expected)


JOBS = {
    "level_records": StreamingJobSpec(
        feed.start_level_records, FEED, feed.read_level_records, feed_sql.KEYED_RECORDS
    ),
    "feed_quotes": StreamingJobSpec(
        feed.start_feed_quotes, FEED, "nbbo", feed_sql.NBBO
    ),
    "feed_health": StreamingJobSpec(
        feed.start_feed_health, FEED, "health", feed_sql.HEALTH_PER_MINUTE
    ),
    "upsert_source": StreamingJobSpec(
        topic.start_upsert_source, TOPIC, "source", topic_sql.CURRENT_RECORDS
    ),
    "live_book": StreamingJobSpec(
        topic.start_live_book, TOPIC, "book", topic_sql.LIVE_BOOK
    ),
    "best_quotes": StreamingJobSpec(
        topic.start_best_quotes, TOPIC, "best_quotes", topic_sql.BEST_QUOTES
    ),
    "nbbo": StreamingJobSpec(topic.start_nbbo, TOPIC, "nbbo", topic_sql.NBBO),
    "dashboard": StreamingJobSpec(
        dashboard.start_dashboard, TOPIC, "depth", topic_sql.LIVE_DEPTH_CHART
    ),
    "conflation": StreamingJobSpec(
        topic.start_conflation, TOPIC, "conflated", topic_sql.CONFLATED_RECORDS
    ),
    "level_history": StreamingJobSpec(
        topic.start_level_history,
        TOPIC,
        topic.read_level_history,
        topic_sql.LEVEL_HISTORY,
    ),
    "update_rates": StreamingJobSpec(
        activity.start_update_rates, CHANGES, "rates", changes_sql.UPDATE_RATES
    ),
    "sessions": StreamingJobSpec(
        activity.start_sessions, CHANGES, "sessions", changes_sql.SESSIONS
    ),
    "refresh_changes": StreamingJobSpec(
        activity.start_refresh_changes,
        ["view_requests", *CHANGES],
        "refreshes",
        changes_sql.CHANGES_PER_REFRESH,
    ),
    "quote_ticks": StreamingJobSpec(
        sequenced.start_quote_ticks, CHANGES, "ticks", changes_sql.PRICE_TICKS
    ),
    "late_rows": StreamingJobSpec(
        sequenced.start_late_rows, CHANGES, "late_rows", changes_sql.LATE_ROWS
    ),
}


def write_source_file(base_dir: Path, table: str, rows: pa.Table) -> str:
    """Atomically write `rows` as the newest file in the table's source directory and return that directory."""
    source_dir = base_dir / table
    staging_path = base_dir / "arriving"
    source_dir.mkdir(exist_ok=True)
    file_number = len(list(source_dir.iterdir())) + 1
    pq.write_table(rows, staging_path)
    os.utime(staging_path, (file_number, file_number))
    staging_path.rename(source_dir / f"{file_number}.parquet")
    return str(source_dir)


def write_source_quarters(
    base_dir: Path, job: StreamingJobSpec, data_dir: str, *quarters: int
) -> None:
    """Write the given quarters of each input table, sorted by ID. A second input is sorted in descending order."""
    for table, direction in zip(job.inputs, ("ascending", "descending")):
        rows = pq.read_table(table_path(data_dir, table))
        rows, chunk_size = (
            rows.sort_by([(rows.column_names[0], direction)]),
            len(rows) // 4 + 1,
        )
        for quarter in quarters:
            write_source_file(
                base_dir, table, rows.slice(quarter * chunk_size, chunk_size)
            )


def make_kafka_record(offset, key, market=None, side="buy", price="10", size="1"):
    fields = {"product_id": market, "side": side, "price": price, "size": size}
    return (
        offset,
        key.encode(),
        json.dumps(fields).encode() if market else None,
        timestamp_at(0),
    )
