"""Streaming jobs that consume the keyed level topic.

Each job maintains the tables named in its docstring under `target`. Read them with `Store(spark, target).read(name)`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depthline.book.levels import IS_LIVE
from depthline.functions.clock import epoch_second, floor_to_period, from_epoch_second
from depthline.ingest import topic
from depthline.ingest.topic import ORDER_COLUMN
from depthline.session import cached
from depthline.sources.schemas import LEVEL_FIELDS, with_column_comments
from depthline.sources.store import Store
from depthline.streaming.runner import CATCH_UP, Pace, start_incremental_job
from depthline.streaming.state import PruningRanges, merge_aggregates
from depthline.streaming.views import ViewRefresh, partition_by_market

_BOOK_KEY = ("product_id", "record_key")

_RECORD_ID_COLUMNS = ("partition", "record_offset", "message_id", "entry_no")
_HISTORY_SCHEMA = (
    "partition int, record_offset long, message_id long, entry_no int, message_type string, message_key string,"
    " product_id string, side string, price double, size double, message_created_at_utc timestamp_ntz,"
    " record_value binary, outcome string"
)


def read_records(spark: SparkSession, source: str, pace: Pace) -> DataFrame:
    """Read the topic records in `source` as a stream."""
    return pace.read(spark, source, "topic_records")


def _with_tombstones(levels_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add the tombstones needed to upsert `levels_df` into `existing_df` by market and key.

    A delete has no market, and an update may move its key to another market. Both get an extra tombstone row in the
    market where the key last had a live level. A level superseded by an earlier batch becomes a tombstone itself.
    """
    candidates_df = existing_df.where(
        PruningRanges.of_keys(levels_df, "record_key").holds("record_key")
    )
    previous_df = (
        candidates_df.join(levels_df, "record_key", "left_semi")
        .groupBy("record_key")
        .agg(
            F.max(ORDER_COLUMN).alias("last_order"),
            F.max_by("product_id", F.when(F.expr(IS_LIVE), F.col(ORDER_COLUMN))).alias(
                "home"
            ),
        )
    )
    is_current = F.col("last_order").isNull() | (
        F.col(ORDER_COLUMN) >= F.col("last_order")
    )
    previous_market = F.col("home")
    needs_tombstone = (
        is_current
        & previous_market.isNotNull()
        & ~previous_market.eqNullSafe(F.col("product_id"))
    )
    exploded_df = levels_df.join(previous_df, "record_key", "left").withColumn(
        "is_departure",
        F.explode(
            F.when(needs_tombstone, F.lit([False, True])).otherwise(F.lit([False]))
        ),
    )
    is_original = ~F.col("is_departure")
    column_updates = {
        "product_id": F.when(is_original, F.col("product_id")).otherwise(
            previous_market
        ),
        "size": F.when(is_original & is_current, F.col("size")),
        "_fault": F.when(is_original, F.col("_fault")),
    }
    return exploded_df.withColumns(column_updates).select(*levels_df.columns)


def _upsert_levels(store: Store, levels_df: DataFrame) -> DataFrame:
    # Keys are normally prefixed with their market, so one sort order serves lookups by either. The few others sort separately.
    flagged_df = levels_df.withColumn(
        "_is_stray", ~F.startswith("record_key", F.col("product_id").cast("binary"))
    )
    partitioned_df = partition_by_market(with_column_comments(flagged_df))
    return store.upsert(
        "book",
        partitioned_df,
        _BOOK_KEY,
        ORDER_COLUMN,
        IS_LIVE,
        sorted_by=["_is_stray", *_BOOK_KEY],
    )


def update_book(store: Store, records_df: DataFrame) -> DataFrame:
    """Upsert a batch into `book`, quarantine its invalid records, and return a row for each upserted or deleted level."""
    # Errors are written with the levels and read back from there, so the batch is parsed only once.
    levels_df = topic.get_staged_levels(
        topic.stage_topic(records_df).withColumn(
            "_fault", F.struct("record_value", "reason")
        )
    )
    if "book" in store:
        with cached(levels_df):
            changed_df = _upsert_levels(
                store, _with_tombstones(levels_df, store.read_written("book"))
            )
    else:
        changed_df = _upsert_levels(store, levels_df)
    store.append(
        "quarantine", topic.get_staged_errors(changed_df.select("*", "_fault.*"))
    )
    return changed_df


def start_upsert_source(
    spark: SparkSession, source: str, target: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain the `source` table: the latest raw value for each key. A null value deletes its key."""

    def process_batch(store: Store, records_df: DataFrame) -> None:
        store.upsert(
            "source",
            topic.get_latest_records(records_df),
            ["record_key"],
            ORDER_COLUMN,
            "record_value IS NOT NULL",
        )

    return start_incremental_job(
        read_records(spark, source, pace), target, pace, process_batch
    )


def start_live_book(
    spark: SparkSession, source: str, target: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain `book`: the typed live levels. A key's latest record in a batch goes to `quarantine` if it is invalid."""

    def process_batch(store: Store, records_df: DataFrame) -> None:
        update_book(store, records_df)
        # Invalidate any views that another job wrote under this target, since they are now stale.
        store.settings = None

    return start_incremental_job(
        read_records(spark, source, pace), target, pace, process_batch
    )


def start_best_quotes(
    spark: SparkSession, source: str, target: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain `best_quotes`: each market's best bid row and best ask row.

    The full `book` is maintained too, since any level can become the best once better levels are removed.
    """

    def process_batch(store: Store, records_df: DataFrame) -> None:
        refresh = ViewRefresh.after(
            store, update_book(store, records_df), views="best_quotes"
        )
        refresh.best_quotes(refresh.book(), "record_key")

    return start_incremental_job(
        read_records(spark, source, pace), target, pace, process_batch
    )


def start_nbbo(
    spark: SparkSession, source: str, target: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain `nbbo`: the best bid, best offer, midpoint and spread of each market that has a level.

    Its upstream tables, `book` and `best_quotes`, are committed with it.
    """

    def process_batch(store: Store, records_df: DataFrame) -> None:
        refresh = ViewRefresh.after(store, update_book(store, records_df), views="nbbo")
        refresh.nbbo(refresh.book(), "record_key")

    return start_incremental_job(
        read_records(spark, source, pace), target, pace, process_batch
    )


def start_conflation(
    spark: SparkSession,
    source: str,
    target: str,
    pace: Pace = CATCH_UP,
    period: int = 15,
) -> StreamingQuery:
    """Maintain `conflated`: the latest record and the record count per key in each tumbling window of `period` seconds."""
    agg_exprs = [
        F.max(ORDER_COLUMN).alias(ORDER_COLUMN),
        F.max_by("record_offset", ORDER_COLUMN).alias("record_offset"),
        F.max_by("record_value", ORDER_COLUMN).alias("record_value"),
        F.sum("records").alias("records"),
    ]

    def process_batch(store: Store, records_df: DataFrame) -> None:
        merge_aggregates(
            store,
            "conflated",
            records_df,
            ["period_start", "record_key"],
            agg_exprs,
            "records",
        )

    period_start = from_epoch_second(
        floor_to_period(epoch_second("appended_at"), period)
    )
    keyed_df = topic.with_record_order(
        read_records(spark, source, pace).where(F.col("record_key").isNotNull())
    )
    windowed_df = keyed_df.select(
        *topic.RECORD_COLUMNS,
        ORDER_COLUMN,
        period_start.alias("period_start"),
        F.lit(1).alias("records"),
    )
    return start_incremental_job(windowed_df, target, pace, process_batch)


def start_level_history(
    spark: SparkSession, source: str, target: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Append every version of every level to the Parquet table `target`, as a typed row.

    Malformed values are quarantined to separate partitions in the same pass. Use `read_level_history`
    and `read_quarantined_values` to read the two outputs. A row is identified by `partition` and `record_offset`,
    or by `message_id` and `entry_no` if it did not come through a broker.
    """
    decoded_df = topic.decode(
        read_records(spark, source, pace).where(F.col("record_value").isNotNull())
    )
    history_df = decoded_df.select(
        *_RECORD_ID_COLUMNS,
        *LEVEL_FIELDS,
        F.when(F.col("level").isNull(), F.col("record_value")).alias("record_value"),
        F.coalesce(topic.unreadable_reason(), F.lit("level")).alias("outcome"),
    )
    return (
        pace.writer(history_df, target)
        .partitionBy("outcome")
        .format("parquet")
        .start(target)
    )


def read_level_history(spark: SparkSession, target: str) -> DataFrame:
    """Read the typed rows written by `start_level_history`."""
    history_df = spark.read.schema(_HISTORY_SCHEMA).parquet(target)
    return history_df.where(F.col("outcome") == "level").select(
        *_RECORD_ID_COLUMNS, *LEVEL_FIELDS
    )


def read_quarantined_values(spark: SparkSession, target: str) -> DataFrame:
    """Read the values quarantined by `start_level_history`, each with its rejection reason."""
    history_df = (
        spark.read.schema(_HISTORY_SCHEMA)
        .parquet(target)
        .withColumnRenamed("outcome", "reason")
    )
    return history_df.where(F.col("reason") != "level").select(
        *_RECORD_ID_COLUMNS, "record_value", "reason"
    )
