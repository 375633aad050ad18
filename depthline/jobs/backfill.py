"""Load captured raw messages into an archive of typed level rows, partitioned by received date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.ingest.feed import validate_entries
from depthline.sources.schemas import SNAPSHOT
from depthline.sources.store import Store
from depthline.sources.tables import read_batch

_TABLE = "archive"


def backfill(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the messages in `source`, overwrite their received-date partitions, and summarize the archive.

    The load parses each payload once and needs no shuffle: rejected rows are quarantined in the same
    write, in a separate `outcome` partition under the same date.
    """
    outcome = F.when(F.col("reason").isNull(), "archived").otherwise("skipped")
    entries = validate_entries(read_batch(spark, source, "feed_messages"))
    archive_rows = entries.withColumns(
        {"received_date": F.col("received_at").cast("date"), "outcome": outcome}
    )
    store = Store(spark, target)
    store.replace_partitions(_TABLE, archive_rows, "received_date", "outcome")
    store.commit()
    return summarize(read_archived_levels(store))


def read_archived_levels(store: Store) -> DataFrame:
    return (
        store.read(_TABLE)
        .where(F.col("outcome") == "archived")
        .drop("outcome", "reason", "rejected_text")
    )


def read_skipped_entries(store: Store) -> DataFrame:
    """Read the skipped messages and entries. `entry_no` is null when the whole message was skipped."""
    skipped = store.read(_TABLE).where(F.col("outcome") == "skipped")
    return skipped.select(
        "received_date", "message_id", "entry_no", "reason", "rejected_text"
    )


def summarize(levels: DataFrame) -> DataFrame:
    """Compute row counts, price range and time range per received date and market."""
    return levels.groupBy("received_date", "product_id").agg(
        F.count("*").alias("level_rows"),
        F.count_if(F.col("message_type") == SNAPSHOT).alias("snapshot_rows"),
        F.count_if(F.col("size") == 0).alias("removal_rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("message_created_at_utc").alias("first_time"),
        F.max("message_created_at_utc").alias("last_time"),
    )
