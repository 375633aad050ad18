"""Streaming jobs whose output for a level change depends on the changes with a smaller `seq`.

Batches normally arrive in `seq` order and are evaluated against a compact state table. If a batch contains
rows that precede a market's already processed rows, the job reprocesses only that market from that point
and corrects its output, so the result does not depend on batch boundaries or arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depthline.book.levels import BOOK_SIDE_KEY, PRICE_LEVEL_KEY, MARKET_KEY
from depthline.functions.prices import best_price_sort_key
from depthline.history.activity import late_rows
from depthline.history.quotes import find_price_ticks
from depthline.history.replay import is_valid_level_change
from depthline.operators.ranking import first_per_key, latest_per_key
from depthline.operators.skew import Lookup
from depthline.session import checkpointed
from depthline.sources.schemas import TIME_COLUMN
from depthline.sources.store import Store
from depthline.streaming.runner import CATCH_UP, Pace, start_incremental_job
from depthline.streaming.state import append_new_rows
from depthline.streaming.views import MarketFilter, partition_by_market

BatchEvaluator = Callable[[DataFrame, DataFrame | None], DataFrame]


def _make_sequenced_handler(
    output_table: str, evaluate: BatchEvaluator, key: Sequence[str], order_column: str
) -> Callable[[Store, DataFrame], None]:
    """Build a batch handler that appends `evaluate(rows, state_df)` to `output_table`.

    `state_df` summarizes all changes before `rows`: the row with the greatest `order_column` for each `key`.
    """

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        history_df = store.read("history") if "history" in store else None
        new_df = append_new_rows(store, "history", batch_df, "seq", by_market=True)
        if history_df is None:
            store.revise(
                output_table, evaluate(new_df, None), None, "product_id", "seq"
            )
        else:
            update_output(store, history_df, new_df)
        store.upsert(
            "past",
            partition_by_market(latest_per_key(new_df, key, [order_column])),
            key,
            order_column,
        )

    def update_output(store: Store, history_df: DataFrame, new_df: DataFrame) -> None:
        start_seqs = Lookup.of(
            new_df.groupBy(*MARKET_KEY).agg(F.min("seq").alias("start"))
        )
        if start_seqs.is_empty:
            return

        def filter_by_start_seq(rows: DataFrame, at_or_after: bool) -> DataFrame:
            joined_df = start_seqs.attach_to(rows, MARKET_KEY)
            return joined_df.where(
                (F.col("seq") >= F.col("start")) == at_or_after
            ).select(*rows.columns)

        is_affected, (min_seq,) = (
            MarketFilter.of(start_seqs.rows).condition,
            start_seqs.rows.agg(F.min("start")).first(),
        )
        replay_df = filter_by_start_seq(
            history_df.where(is_affected & (F.col("seq") >= min_seq)), at_or_after=True
        )
        replay_markets = MarketFilter.of(replay_df)
        rebuilt_state_df = latest_per_key(
            filter_by_start_seq(
                history_df.where(replay_markets.condition), at_or_after=False
            ),
            key,
            [order_column],
        )
        state_df = checkpointed(
            store.read("past", is_affected & ~replay_markets.condition).unionByName(
                rebuilt_state_df
            )
        )
        rows = new_df.unionByName(replay_df.where(replay_markets.condition))
        retract_from_df = start_seqs.rows.where(
            replay_markets.condition
        ).withColumnRenamed("start", "seq")
        store.revise(
            output_table,
            filter_by_start_seq(evaluate(rows, state_df), at_or_after=True),
            retract_from_df,
            "product_id",
            "seq",
        )

    return process_batch


def _compute_incremental_ticks(rows: DataFrame, levels: DataFrame | None) -> DataFrame:
    if levels is None:
        return find_price_ticks(rows)
    # Among the unchanged levels, only the best on each side can reach the top of the book.
    book_df = levels.where(F.col("size") > 0)
    changed_keys_df = rows.select(*PRICE_LEVEL_KEY).distinct()
    affected_df = book_df.join(changed_keys_df, list(PRICE_LEVEL_KEY), "left_semi")
    best_unchanged_df = first_per_key(
        book_df.join(changed_keys_df, list(PRICE_LEVEL_KEY), "left_anti"),
        BOOK_SIDE_KEY,
        [best_price_sort_key()],
    )
    return find_price_ticks(
        rows.unionByName(checkpointed(affected_df.unionByName(best_unchanged_df)))
    )


def start_quote_ticks(
    spark: SparkSession, source: str, target: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain `ticks`: one row for every change that moves its market's best bid or best ask price."""
    changes_df = (
        pace.read(spark, source, "level_changes")
        .where(is_valid_level_change())
        .select("seq", *PRICE_LEVEL_KEY, "size", TIME_COLUMN)
    )
    return start_incremental_job(
        changes_df,
        target,
        pace,
        _make_sequenced_handler(
            "ticks", _compute_incremental_ticks, PRICE_LEVEL_KEY, "seq"
        ),
    )


def start_late_rows(
    spark: SparkSession,
    source: str,
    target: str,
    pace: Pace = CATCH_UP,
    tolerance: int = 5,
) -> StreamingQuery:
    """Maintain `late_rows`: changes that arrive more than `tolerance` seconds behind their market's latest event time."""

    def evaluate(rows: DataFrame, latest_df: DataFrame | None) -> DataFrame:
        return late_rows(
            rows if latest_df is None else rows.unionByName(latest_df), tolerance
        )

    changes_df = pace.read(spark, source, "level_changes").dropna(
        subset=[*MARKET_KEY, TIME_COLUMN]
    )
    events_df = changes_df.select("seq", *MARKET_KEY, "message_key", TIME_COLUMN)
    return start_incremental_job(
        events_df,
        target,
        pace,
        _make_sequenced_handler("late_rows", evaluate, MARKET_KEY, TIME_COLUMN),
    )
