"""Merge batches of level changes into a stored order book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.book.current import BOOK_COLUMNS, get_latest_by_arrival
from depthline.book.levels import IS_LIVE
from depthline.functions.prices import notional
from depthline.sources.schemas import with_column_comments
from depthline.sources.store import Store
from depthline.sources.tables import read_batch


def merge_changes(
    spark: SparkSession, source: str, target: str, starting_book: str | None = None
) -> DataFrame:
    """Merge the level changes in `source` into the `book` table under `target` and return the updated book.

    For each `message_key`, the change with the highest `seq` inserts, updates or deletes the level, so the merge is
    idempotent and independent of how changes are batched. If `target` has no book yet, it is initialized from
    `starting_book`; any change takes precedence over those initial levels. The merge is atomic for readers.
    """
    store = Store(spark, target)
    changes = read_batch(spark, source, "level_changes")
    if starting_book is not None and "book" not in store:
        changes = changes.unionByName(
            read_batch(spark, starting_book, "book_levels"), allowMissingColumns=True
        )
    latest_changes = get_latest_by_arrival(changes).withColumn(
        "notional_size", notional()
    )
    levels = latest_changes.select(*BOOK_COLUMNS, F.col("seq").alias("last_seq"))
    store.upsert(
        "book", with_column_comments(levels), ["message_key"], "last_seq", IS_LIVE
    )
    store.commit()
    return store.read("book")
