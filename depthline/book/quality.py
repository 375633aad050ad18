"""Data quality checks. Each returns its failing rows, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthline.ingest.feed import level_key
from depthline.ingest.topic import extract_level_fields
from depthline.operators.skew import HotGroups
from depthline.sources.schemas import TIME_COLUMN

_KEY_SECOND = ("message_key", TIME_COLUMN)


def _count_values(rows: DataFrame, column: str) -> DataFrame:
    return (
        rows.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n_records"))
    )


def find_unaccepted_values(
    rows: DataFrame, column: str, accepted_values: Sequence[object]
) -> DataFrame:
    """Return values of `column` that are not in `accepted_values`, with their counts. Nulls are ignored."""
    return _count_values(rows.where(~F.col(column).isin(*accepted_values)), column)


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate values of `column`, with their counts. Nulls are ignored."""
    return _count_values(rows, column).where(F.col("n_records") > 1)


def _shared_seconds(rows: DataFrame) -> DataFrame:
    """Compute stats for each (key, second) group with multiple rows, using one shuffle to co-locate each group."""
    # Keys share long prefixes, so a leading hash speeds up comparisons. Add it after the shuffle to save I/O.
    partitioned = rows.repartition(*_KEY_SECOND).withColumn(
        "_hash", F.xxhash64(*_KEY_SECOND)
    )
    ordered_window = Window.partitionBy("_hash", *_KEY_SECOND).orderBy("size", "seq")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = partitioned.select(
        "*",
        F.count("*").over(unbounded_window).alias("_rows"),
        F.row_number().over(ordered_window).alias("_row"),
        F.rank().over(ordered_window).alias("_first_copy"),
        F.lag("size").over(ordered_window).alias("_size_before"),
    )
    group_stats = ranked.where(
        (F.col("_rows") > 1) & (F.col("_row") == F.col("_first_copy"))
    ).select(
        *_KEY_SECOND,
        "_row",
        F.count("*").over(unbounded_window).alias("n_records"),
        F.count(F.nullif("size", "_size_before"))
        .over(unbounded_window)
        .alias("distinct_sizes"),
        F.min("seq").over(unbounded_window).alias("first_seq"),
        F.max("seq").over(unbounded_window).alias("last_seq"),
    )
    return group_stats.where(F.col("_row") == 1).drop("_row")


def _aggregate_skewed_seconds(rows: DataFrame) -> DataFrame:
    """Compute the same stats as `_shared_seconds`, using three shuffles to spread skewed groups across all tasks."""
    grouped = rows.distinct().groupBy(*_KEY_SECOND)
    return grouped.agg(
        F.count("*").alias("n_records"),
        F.count_distinct("size").alias("distinct_sizes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def find_timestamp_collisions(changes: DataFrame) -> DataFrame:
    """Return keys updated multiple times in one second. If sizes differ, event time alone cannot identify the latest."""
    rows = changes.select(*_KEY_SECOND, "seq", "size").dropna(subset=_KEY_SECOND)
    hot_groups = HotGroups.find(rows, _KEY_SECOND, ["seq"])
    if hot_groups is None:
        group_stats = _shared_seconds(rows)
    else:
        group_stats = _shared_seconds(hot_groups.outside(rows)).unionByName(
            _aggregate_skewed_seconds(hot_groups.among(rows))
        )
    return group_stats.where(F.col("n_records") > 1)


def find_inconsistent_keys(topic: DataFrame) -> DataFrame:
    """Return records whose key does not match their payload, causing them to overwrite the wrong level."""
    expected_key = level_key()
    key_checks = extract_level_fields(topic).select(
        "record_offset",
        expected_key.alias("expected_key"),
        F.coalesce(
            F.col("record_key") == expected_key.cast("binary"), F.lit(False)
        ).alias("record_key_ok"),
        F.coalesce(F.col("message_key") == expected_key, F.lit(False)).alias(
            "message_key_ok"
        ),
    )
    return key_checks.where(~(F.col("record_key_ok") & F.col("message_key_ok")))
