"""Tests for the Kafka source and sink using a fake connector. The host names are placeholders."""

from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from time import time_ns
from uuid import uuid4
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from depthline.ingest.topic import get_current_records
from depthline.plans import feed_sql
from depthline.sources import kafka
from depthline.sources.store import Store
from depthline.sources.tables import read_stream
from depthline.streaming.feed import start_level_records
from depthline.streaming.runner import Pace, drain
from depthline.streaming.topic import (
    read_level_history,
    start_level_history,
    start_nbbo,
)
from tests.streams import ONE_FILE_PER_BATCH, JOBS, write_source_quarters
from tests.support import assert_results_equal, timestamp_at, get_sorted_rows, run_sql

KAFKA_SCHEMA = (
    "key binary, value binary, partition int, offset long, timestamp timestamp, timestampType int,"
    " headers array<struct<key: string, value: binary>>"
)


def make_fake_kafka_connector():
    """Return a fake data source that uses the Kafka connector's schema and writes each task's output to a file.

    Keys are hashed across two partitions for the first 1000 records, and across three after that.
    """

    class Writer(DataSourceArrowWriter):
        def __init__(self, folder):
            self.folder = folder

        def write(self, iterator):
            self.folder.mkdir(exist_ok=True)
            if batches := list(iterator):
                pq.write_table(
                    pa.Table.from_batches(batches),
                    self.folder / f"{time_ns()}-{uuid4().hex}",
                )
            return WriterCommitMessage()

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, folder):
            self.folder = folder

        def initialOffset(self):
            return {"records": 0}

        def read(self, start):
            rows = []
            offsets = [count(), count(), count()]
            now = datetime.now(timezone.utc)
            for record in (
                row
                for file in sorted(self.folder.iterdir())
                for row in pq.read_table(file).to_pylist()
            ):
                partition = crc32(record["key"]) % (2 if len(rows) < 1000 else 3)
                headers = [
                    (header["key"], header["value"]) for header in record["headers"]
                ]
                rows.append(
                    (
                        record["key"],
                        record["value"],
                        partition,
                        next(offsets[partition]),
                        now,
                        0,
                        headers,
                    )
                )
            return iter(rows[start["records"] :]), {"records": len(rows)}

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return KAFKA_SCHEMA

        def writer(self, schema, overwrite):
            return Writer(Path(self.options["folder"], self.options["topic"]))

        def simpleStreamReader(self, schema):
            assert self.options["includeHeaders"] == "true"
            return Reader(Path(self.options["folder"], self.options["subscribe"]))

    return FakeKafkaDataSource


def test_topic_round_trip_preserves_message_order_and_identity(
    spark, odd_dir, tmp_path, monkeypatch
):
    connector = make_fake_kafka_connector()
    spark.dataSource.register(connector)
    monkeypatch.setattr(kafka, "CONNECTOR", connector.name())
    kafka_uri = f"kafka://one:9092/levels?folder={tmp_path}"
    write_source_quarters(tmp_path, JOBS["level_records"], odd_dir, 3, 1, 2, 0)
    drain(
        start_level_records(
            spark,
            str(tmp_path / "feed_messages"),
            str(tmp_path / "sender"),
            ONE_FILE_PER_BATCH,
            kafka_uri,
        )
    )
    drain(
        start_nbbo(spark, kafka_uri, str(tmp_path / "quotes"), Pace(refresh_seconds=1))
    )
    assert_results_equal(
        Store(spark, tmp_path / "quotes").read("nbbo"), run_sql(feed_sql.NBBO, odd_dir)
    )

    drain(
        start_level_history(
            spark, kafka_uri, str(tmp_path / "history"), Pace(refresh_seconds=1)
        )
    )
    keys = get_sorted_rows(
        read_level_history(spark, str(tmp_path / "history")),
        "partition",
        "record_offset",
    )
    assert (
        len(set(keys)) == len(keys) == run_sql(feed_sql.KEYED_RECORDS, odd_dir).num_rows
    )


@pytest.mark.parametrize(
    ("timestamp_type", "winner"), [(0, b"old partition"), (1, b"new partition")]
)
def test_without_headers_only_log_append_time_overrides_offset_order(
    spark, timestamp_type, winner
):
    records = [
        (b"old partition", 0, 900, timestamp_at(1)),
        (b"new partition", 5, 0, timestamp_at(2)),
    ]
    df = spark.createDataFrame(
        [(b"key", *record, timestamp_type, None) for record in records], KAFKA_SCHEMA
    )
    assert get_sorted_rows(
        get_current_records(kafka.from_kafka_rows(df)), "record_value"
    ) == [(winner,)]


def test_kafka_uri_parsing_and_validation(spark):
    options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "maxOffsetsPerTrigger": "5",
    }
    assert kafka.parse_kafka_uri(
        "kafka://one:9092,two:9092/levels?maxOffsetsPerTrigger=5"
    ) == ("levels", options)
    with pytest.raises(ValueError, match="expected kafka://"):
        kafka.parse_kafka_uri("kafka://one:9092")
    with pytest.raises(ValueError, match="not from Kafka"):
        read_stream(spark, "kafka://one:9092/levels", "level_changes")


def test_broker_timestamps_are_converted_to_utc(session):
    record = (
        b"a",
        b"b",
        2,
        7,
        timestamp_at(1).replace(tzinfo=timezone.utc),
        0,
        [("message_id", b"9"), ("entry_no", b"x")],
    )
    actual_df = kafka.from_kafka_rows(session.createDataFrame([record], KAFKA_SCHEMA))
    assert get_sorted_rows(actual_df) == [
        (7, b"a", b"b", timestamp_at(1), 2, 9, None, None)
    ]
