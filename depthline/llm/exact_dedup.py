"""Exact deduplication that never shuffles the copies of a frequent text. It runs no Python on the executors.

Texts are equal if they agree once spaces, tabs and line breaks (U+0020, U+0009 to U+000D) are deleted, which is
judged by SHA-256. Of equal texts, the row with the most code points stays, then the one with the smallest id.

A Misra-Gries summary names the digests that may be frequent. Their counts and winners are verified exactly and
broadcast, so their rows are settled where they are read. All other groups are small and take an ordinary shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.llm.frames import (
    deduplicate_by_key,
    materialize,
    temp_column_name,
    text_or_empty,
)
from depthline.session import get_shuffle_partitions

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_MIN_COUNTERS = 1024
_COUNTERS_PER_PARTITION = 8
# Spark's sketch decrements by the median count, so it needs more counters for the same error. Its limit is 1,000,000.
_TRACKED_PER_COUNTER = 6
_MAX_COUNTERS = 1_000_000 // _TRACKED_PER_COUNTER - 1


def _digest() -> Column:
    return F.sha2(
        reduce(
            lambda text, char: F.replace(text, F.lit(char)),
            _WHITE_SPACE,
            text_or_empty(),
        ),
        256,
    )


def _dedup_sort_key() -> Column:
    """Return a sort key that puts the row to keep first: longest text, then smallest `doc_id` with nulls last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        (-F.length(text_or_empty())).alias("brevity"),
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Return one narrow digest row per document, materialized so that `row` ids are stable across task retries."""
    bucket = F.spark_partition_id() % get_shuffle_partitions(docs.sparkSession)
    digests = docs.select(
        _digest(), _dedup_sort_key(), F.monotonically_increasing_id(), bucket
    )
    return materialize(digests.toDF("digest", "rank", "row", "stretch"), "digests")


def misra_gries(digests: DataFrame, counters: int) -> DataFrame:
    """Return at most `counters` rows `(digest, count)`, including every digest in over 2 / (counters + 1) of the rows.

    Uses Spark's `approx_top_k` (Anderson et al., 2017): each task makes a single pass with a fixed number of
    counters, decrements them all when none is free, and shuffles only those that remain. The summaries in each
    bucket (the `stretch` column) are merged and decremented again, by the (counters + 1)-th largest count or their
    error bound, whichever is greater. Their sum (Agarwal et al., 2012) undercounts by at most 1 / (counters + 1) of
    the rows, and at most `counters` digests can still exceed that fraction.
    """
    top_k = counters + 1
    max_tracked = _TRACKED_PER_COUNTER * (counters + 1)
    summary = F.call_function(
        "approx_top_k", F.col("digest"), F.lit(top_k), F.lit(max_tracked)
    )
    decrement = F.greatest(
        F.get("summary.count", counters), F.floor(F.col("rows") / (2 * top_k))
    )
    return (
        digests.groupBy("stretch")
        .agg(summary.alias("summary"), F.count("*").alias("rows"))
        .select(decrement.alias("decrement"), F.inline("summary"))
        .where(F.col("count") > F.col("decrement"))
        .groupBy(F.col("item").alias("digest"))
        .agg(F.sum(F.col("count") - F.col("decrement")).alias("count"))
        .where(F.col("count") > digests.count() / top_k)
    )


def _find_frequent_groups(digests: DataFrame, counters: int | None) -> DataFrame:
    """Return exact `(digest, size, winner)` rows for up to `counters` candidate heavy hitters that have duplicates."""
    counters = counters or max(
        _MIN_COUNTERS,
        _COUNTERS_PER_PARTITION * get_shuffle_partitions(digests.sparkSession),
    )
    candidates = digests.join(
        F.broadcast(misra_gries(digests, min(counters, _MAX_COUNTERS))),
        "digest",
        "left_semi",
    )
    groups = candidates.groupBy("digest").agg(
        F.count("*").alias("size"), F.min(F.struct("rank", "row")).alias("winner")
    )
    return materialize(
        groups.where(F.col("size") > 1).repartition(1), "frequent-digests"
    )


def mark_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return `(doc_id, keep_id, group_size, kept, text_sha256)` for every input row, including duplicates.

    No shuffled group contains more than 2 / `counters` of the rows. With the default setting and up to 20,000
    partitions, that is at most a quarter of the average partition size. `counters` does not affect the result.

    Null text is treated as empty, so all blank texts form one group. Null ids sort last when breaking ties. Exactly
    one row per group is `kept`, even if rows tie on both id and length. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    digests = _compute_digests(docs)
    joined = digests.join(
        F.broadcast(_find_frequent_groups(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    infrequent = joined.where(F.col("size").isNull()).withColumns(
        {
            "size": F.count("*").over(digest_window),
            "winner": F.min(F.struct("rank", "row")).over(digest_window),
        }
    )
    return infrequent.unionByName(joined.where(F.col("size").isNotNull())).select(
        "rank.doc_id",
        F.col("winner.rank.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the rows that `mark_duplicates` keeps, preserving all input columns regardless of their names."""
    digest_col = temp_column_name("digest")
    best_rank_col = temp_column_name("best")
    best_ranks = (
        _find_frequent_groups(_compute_digests(docs), counters)
        .select("digest", "winner.rank")
        .toDF(digest_col, best_rank_col)
    )
    candidates = (
        docs.withColumn(digest_col, _digest())
        .join(F.broadcast(best_ranks), digest_col, "left")
        .where(
            F.col(best_rank_col).isNull() | (F.col(best_rank_col) == _dedup_sort_key())
        )
    )
    return deduplicate_by_key(
        candidates.drop(best_rank_col), digest_col, _dedup_sort_key()
    ).drop(digest_col)
