"""Write a compacted copy of an archived topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depthline.ingest.topic import compact
from depthline.sources.store import publish
from depthline.sources.tables import read_batch


def compact_topic(
    spark: SparkSession, source: str, target: str, before: str
) -> DataFrame:
    """Publish the topic in `source` as the table `topic`, dropping records superseded or deleted before `before`.

    Each run writes a new directory of plain Parquet files under `target`. Any topic job can use that directory as
    its source and will build the same book as from the original topic.
    """
    return publish(
        compact(read_batch(spark, source, "topic_records"), before), target, "topic"
    )
