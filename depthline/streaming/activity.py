"""Streaming jobs that count level changes by event time. Late rows are included and duplicates are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depthline.book.dashboard import REFRESH_PERIODS
from depthline.book.levels import MARKET_KEY
from depthline.functions.clock import (
    MINUTE,
    epoch_second,
    floor_to_period,
    from_epoch_second,
)
from depthline.functions.prices import is_buy, is_sell
from depthline.operators.ordered import OrderedGroups, forward_fill, max_before
from depthline.operators.skew import Lookup
from depthline.session import cached
from depthline.sources.schemas import SNAPSHOT, TIME_COLUMN
from depthline.sources.store import Store
from depthline.streaming.runner import CATCH_UP, Pace, start_incremental_job
from depthline.streaming.state import PruningRanges, merge_aggregates, append_new_rows


def _read_timestamped_changes(
    spark: SparkSession, source: str, pace: Pace, **flags: Column
) -> DataFrame:
    changes = pace.read(spark, source, "level_changes").dropna(
        subset=[*MARKET_KEY, TIME_COLUMN]
    )
    flag_cols = [
        F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()
    ]
    return changes.select(
        "seq", *MARKET_KEY, epoch_second(TIME_COLUMN).alias("second"), *flag_cols
    )


def start_update_rates(
    spark: SparkSession,
    source: str,
    target: str,
    pace: Pace = CATCH_UP,
    minutes: int = 5,
) -> StreamingQuery:
    """Maintain `rates`: change counts per market over sliding windows of `minutes`, with a one-minute slide."""
    flags = {
        "buy_changes": is_buy(),
        "sell_changes": is_sell(),
        "removals": F.col("size") == 0,
        "snapshot_rows": F.col("message_type") == SNAPSHOT,
    }
    sum_exprs = [F.sum(name).alias(name) for name in ("changes", *flags)]

    def apply_batch(store: Store, batch: DataFrame) -> None:
        minute_counts = (
            append_new_rows(store, "seen_changes", batch, "seq")
            .groupBy(*MARKET_KEY, floor_to_period("second", MINUTE).alias("minute"))
            .agg(
                F.count("*").alias("changes"),
                *[F.count_if(name).alias(name) for name in flags],
            )
        )
        window = F.window(from_epoch_second("minute"), f"{minutes} minutes", "1 minute")
        partial_counts = minute_counts.withColumn("window_start", window["start"])
        merge_aggregates(
            store,
            "rates",
            partial_counts,
            ["window_start", *MARKET_KEY],
            sum_exprs,
            "changes",
        )

    return start_incremental_job(
        _read_timestamped_changes(spark, source, pace, **flags),
        target,
        pace,
        apply_batch,
    )


def start_sessions(
    spark: SparkSession, source: str, target: str, pace: Pace = CATCH_UP, gap: int = 30
) -> StreamingQuery:
    """Maintain `sessions`: each market's activity sessions, split by more than `gap` seconds of inactivity.

    Each batch is pre-aggregated into buckets of `gap` seconds, which cannot span a session boundary. The buckets
    are then merged with each other and with nearby stored sessions, so a late row can merge two sessions.
    """

    def apply_batch(store: Store, batch: DataFrame) -> None:
        new_changes = append_new_rows(store, "seen_changes", batch, "seq")
        partial_sessions = _aggregate_time_buckets(new_changes, gap).withColumn(
            "revision", F.lit(store.version)
        )
        if "sessions" in store:
            pruning_ranges = PruningRanges.of(new_changes, F.col("second")).widened(
                gap, gap
            )
            partial_sessions = partial_sessions.unionByName(
                store.read("sessions").where(
                    pruning_ranges.overlaps("started_at", "ended_at")
                )
            )
        with cached(partial_sessions):
            updates = _compute_session_updates(partial_sessions, gap, store.version)
            store.upsert(
                "sessions",
                updates,
                ["started_at", *MARKET_KEY],
                "revision",
                "changes > 0",
            )

    changes = _read_timestamped_changes(
        spark, source, pace, has_snapshot=F.col("message_type") == SNAPSHOT
    )
    return start_incremental_job(changes, target, pace, apply_batch)


def _merge_partial_sessions(
    partial_sessions: DataFrame, group_key: Column
) -> DataFrame:
    merged = partial_sessions.groupBy(*MARKET_KEY, group_key.alias("piece")).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("changes").alias("changes"),
        F.bool_or("has_snapshot").alias("has_snapshot"),
    )
    return merged.drop("piece")


def _aggregate_time_buckets(changes: DataFrame, gap: int) -> DataFrame:
    events = changes.withColumns(
        {
            "started_at": from_epoch_second("second"),
            "ended_at": from_epoch_second("second"),
            "changes": F.lit(1),
        }
    )
    return _merge_partial_sessions(events, floor_to_period("second", gap))


def _compute_session_updates(
    partial_sessions: DataFrame, gap: int, revision: int
) -> DataFrame:
    """Return merged sessions, plus tombstones (0 changes) for stored sessions merged into an earlier one."""
    sessionized = _with_session_start(partial_sessions, gap)
    sessions = _merge_partial_sessions(sessionized, F.col("session_start"))
    superseded = sessionized.where(
        (F.col("revision") < revision) & (F.col("started_at") > F.col("session_start"))
    )
    tombstones = superseded.withColumn("changes", F.lit(0)).select(*sessions.columns)
    return sessions.unionByName(tombstones).withColumn("revision", F.lit(revision))


def _with_session_start(partial_sessions: DataFrame, gap: int) -> DataFrame:
    idle_seconds = epoch_second("started_at") - epoch_second("heard_until")
    return (
        OrderedGroups.of(partial_sessions, MARKET_KEY, ["started_at", "revision"])
        .running(heard_until=max_before("ended_at"))
        .running(
            session_start=forward_fill(
                F.when(
                    idle_seconds.isNull() | (idle_seconds > gap), F.col("started_at")
                )
            )
        )
        .rows()
    )


def start_refresh_changes(
    spark: SparkSession,
    requests_source: str,
    changes_source: str,
    target: str,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Maintain `refreshes`: for each dashboard request, its market's change counts during its refresh period.

    Changes are pre-aggregated per market and second, so a request joins at most 15 rows regardless of market
    activity. Each batch processes its new requests and recomputes stored ones that its changes can affect.
    """
    max_period = REFRESH_PERIODS[-1]
    raw_requests = pace.read(spark, requests_source, "view_requests").dropna(
        subset=[*MARKET_KEY, "requested_at"]
    )
    requests = raw_requests.where(
        F.col("refresh_seconds").between(REFRESH_PERIODS[0], max_period)
    ).select(
        "request_id",
        *MARKET_KEY,
        epoch_second("requested_at").alias("second"),
        "refresh_seconds",
    )
    changes = _read_timestamped_changes(
        spark, changes_source, pace, is_removal=F.col("size") == 0
    )

    def apply_batch(store: Store, batch: DataFrame) -> None:
        is_change = F.col("seq").isNotNull()
        second = F.col("second")
        new_changes = append_new_rows(
            store,
            "seen_changes",
            batch.where(is_change).select(*changes.columns),
            "seq",
        )
        _update_per_second_counts(store, new_changes)

        seen_requests = (
            store.read("seen_requests") if "seen_requests" in store else None
        )
        pending_requests = append_new_rows(
            store,
            "seen_requests",
            batch.where(~is_change).select(*requests.columns),
            "request_id",
        )
        if seen_requests is not None:
            pending_requests = pending_requests.unionByName(
                seen_requests.where(
                    PruningRanges.of(new_changes, second)
                    .widened(0, max_period)
                    .holds("second")
                )
            )
        counts = store.read("counts").where(
            PruningRanges.of(pending_requests, second)
            .widened(max_period, 0)
            .overlaps(TIME_COLUMN, TIME_COLUMN)
        )
        store.upsert(
            "refreshes",
            _count_changes_per_request(pending_requests, counts),
            ["request_id"],
            "changes",
        )

    return start_incremental_job(
        requests.unionByName(changes, allowMissingColumns=True),
        target,
        pace,
        apply_batch,
    )


def _update_per_second_counts(store: Store, changes: DataFrame) -> None:
    count_cols = {"changes": F.lit(1), "removals": F.col("is_removal").cast("int")}
    partial_counts = changes.withColumns(
        {TIME_COLUMN: from_epoch_second("second"), **count_cols}
    )
    merge_aggregates(
        store,
        "counts",
        partial_counts,
        [TIME_COLUMN, *MARKET_KEY],
        [F.sum(name).alias(name) for name in count_cols],
        "changes",
    )


def _count_changes_per_request(requests: DataFrame, counts: DataFrame) -> DataFrame:
    period_key = [*MARKET_KEY, "second", "refresh_seconds"]
    seconds_in_period = F.sequence(
        F.col("second") - F.col("refresh_seconds") + 1, F.col("second")
    )
    period_counts = (
        requests.select(*period_key)
        .distinct()
        .withColumn("changed_at", F.explode(seconds_in_period))
        .join(
            counts.withColumn("changed_at", epoch_second(TIME_COLUMN)),
            [*MARKET_KEY, "changed_at"],
        )
        .groupBy(*period_key)
        .agg(
            F.sum("changes").alias("changes"),
            F.sum("removals").alias("removals"),
            F.max(TIME_COLUMN).alias("last_change_at"),
        )
    )
    request_counts = (
        Lookup.of(period_counts)
        .attach_to(requests, period_key, "left")
        .fillna(0, ["changes", "removals"])
    )
    return request_counts.select(
        "request_id", *MARKET_KEY, "changes", "removals", "last_change_at"
    )
