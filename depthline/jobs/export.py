"""Export a stored book as JSON snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depthline.book.snapshots import paginate_book
from depthline.sources.store import publish
from depthline.sources.tables import read_batch


def export_snapshots(
    spark: SparkSession, source: str, target: str, page_levels: int = 1000
) -> DataFrame:
    """Publish the book in `source` as the table `pages`, in a new directory under `target` with one JSON line per page."""
    return publish(
        paginate_book(read_batch(spark, source, "book_levels"), page_levels),
        target,
        "pages",
        "json",
    )
