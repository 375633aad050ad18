"""Read and write the level topic on a Kafka-compatible broker. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONNECTOR = "kafka"

_FEED_POSITION_FIELDS = {"message_id": "long", "entry_no": "int"}
_LOG_APPEND_TIME = 1


def is_kafka_uri(location: str) -> bool:
    return location.startswith("kafka://")


def parse_kafka_uri(address: str) -> tuple[str, dict[str, str]]:
    """Parse `kafka://host:port[,host:port]/topic[?option=value&...]` into a topic and connector options."""
    parts = urlsplit(address)
    topic = parts.path.strip("/")
    if not (is_kafka_uri(address) and parts.netloc and topic):
        raise ValueError(f"expected kafka://host:port/topic, got {address!r}")
    return topic, {
        "kafka.bootstrap.servers": parts.netloc,
        **dict(parse_qsl(parts.query)),
    }


def _extract_header(name: str, kind: str) -> Column:
    values = F.filter("headers", lambda header: header["key"] == name)["value"]
    return F.try_element_at(values, F.lit(-1)).cast("string").try_cast(kind).alias(name)


def from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records, identified by `partition` and `record_offset`.

    Offsets are per partition, so they order a key's records only while the key stays in one partition. Two orderings
    remain valid if partitions are added: the headers written by `to_kafka_rows`, and `logged_at`, the broker
    timestamp, which is available on topics configured with LogAppendTime.
    """
    timestamp_utc = F.convert_timezone(
        None, F.lit("UTC"), F.col("timestamp").cast("timestamp_ntz")
    )
    return rows.select(
        F.col("offset").alias("record_offset"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        timestamp_utc.alias("appended_at"),
        "partition",
        *[
            _extract_header(name, data_type)
            for name, data_type in _FEED_POSITION_FIELDS.items()
        ],
        F.when(F.col("timestampType") == _LOG_APPEND_TIME, timestamp_utc).alias(
            "logged_at"
        ),
    )


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert level records to Kafka sink rows, with the feed position in headers as decimal strings.

    For consumers that ignore headers, one task sends all of a key's records in a batch, in feed order.
    """
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in _FEED_POSITION_FIELDS
    ]
    sorted_records = records.repartition("record_key").sortWithinPartitions(
        *_FEED_POSITION_FIELDS
    )
    return sorted_records.select("record_key", "record_value", F.array(*headers)).toDF(
        "key", "value", "headers"
    )


def read_topic(spark: SparkSession, address: str) -> DataFrame:
    """Read the topic as a stream of records, from the earliest offsets unless the URI overrides them."""
    topic, options = parse_kafka_uri(address)
    reader = spark.readStream.format(CONNECTOR).options(
        startingOffsets="earliest", includeHeaders=True
    )
    return from_kafka_rows(reader.options(**options, subscribe=topic).load())


def send_records(records: DataFrame, address: str) -> None:
    """Write one batch to Kafka. A retry resends it in the same order, so each key's latest value is unchanged."""
    topic, options = parse_kafka_uri(address)
    to_kafka_rows(records).write.format(CONNECTOR).options(**options, topic=topic).mode(
        "append"
    ).save()
