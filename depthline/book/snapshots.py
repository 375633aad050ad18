"""Exchange snapshots: rebuild the book from them, reconcile against them and publish new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.book.levels import (
    BOOK_SIDE_KEY,
    MARKET_KEY,
    filter_live_levels,
    merge_equal_prices,
    filter_tradable_levels,
)
from depthline.functions.prices import SIDES, best_price_sort_key
from depthline.ingest.feed import (
    explode_entries,
    get_level_messages,
    parse_messages,
    skip_reason,
    with_numeric_columns,
)
from depthline.operators.ordered import OrderedGroups, min_before, position
from depthline.operators.ranking import latest_per_key
from depthline.operators.skew import Lookup
from depthline.session import checkpointed
from depthline.sources.schemas import MESSAGE_HEADER_SCHEMA, SNAPSHOT, TIME_COLUMN


def _get_snapshot_ids(messages: DataFrame) -> DataFrame:
    # Snapshots are rare, so prefilter before parsing. JSON can only encode their type literally or with \u escapes.
    candidates = messages.where(
        F.col("payload").contains(SNAPSHOT) | F.col("payload").contains("\\u")
    )
    headers = parse_messages(candidates, MESSAGE_HEADER_SCHEMA).where(
        skip_reason().isNull()
    )
    return headers.where(F.col("message.type") == SNAPSHOT).select(
        "message.product_id", "message_id"
    )


def build_book_since_last_snapshot(messages: DataFrame) -> DataFrame:
    """Build the live book, with each snapshot replacing all of its market's levels.

    A plain upsert keeps a level forever if its delete was missed during an outage. Here, the snapshot
    sent on reconnect clears it.
    """
    latest_snapshots = Lookup.of(
        _get_snapshot_ids(messages)
        .groupBy(*MARKET_KEY)
        .agg(F.max("message_id").alias("reset_at"))
    )
    since_snapshot = latest_snapshots.attach_to(
        get_level_messages(parse_messages(messages)), MARKET_KEY, "left"
    ).where(F.col("reset_at").isNull() | (F.col("message_id") >= F.col("reset_at")))
    entries = explode_entries(since_snapshot).select(
        *BOOK_SIDE_KEY, "price", "size", "message_id", "entry_no", "message_type"
    )
    latest_entries = latest_per_key(
        entries, [*BOOK_SIDE_KEY, "price"], ["message_id", "entry_no"]
    )
    return filter_live_levels(with_numeric_columns(latest_entries)).select(
        *BOOK_SIDE_KEY, "price_text", "price", "size", "message_id", "message_type"
    )


def reconcile_snapshots(messages: DataFrame) -> DataFrame:
    """Compare each reconnect snapshot with the book replayed from the previous snapshot.

    The counts measure data loss during an outage: levels that were `resized`, `missed` by the replay or `stale` in it.
    """
    parsed = get_level_messages(parse_messages(messages)).drop(
        "received_at", TIME_COLUMN
    )
    feed = checkpointed(parsed).withColumn(
        "is_snapshot", F.col("message_type") == SNAPSHOT
    )
    snapshot_size = F.col("stated")
    replay_size = F.col("replayed")
    outcomes = {
        "matching": (snapshot_size != 0) & (snapshot_size == replay_size),
        "resized": (snapshot_size != 0)
        & (replay_size != 0)
        & (snapshot_size != replay_size),
        "missed": (snapshot_size != 0) & (replay_size == 0),
        "stale": (snapshot_size == 0) & (replay_size != 0),
    }
    counts = (
        _get_snapshot_and_replay_sizes(_with_next_snapshot(feed))
        .groupBy(F.col("snapshot_id").alias("message_id"))
        .agg(
            *[F.count_if(condition).alias(name) for name, condition in outcomes.items()]
        )
    )
    return (
        _get_reconnect_snapshots(feed)
        .join(counts, "message_id", "left")
        .fillna(0, list(outcomes))
    )


def _with_next_snapshot(feed: DataFrame) -> DataFrame:
    """Add the ID of the market's next snapshot to each message, using a running minimum in reverse message order."""
    newest_first = OrderedGroups.of(feed, MARKET_KEY, [F.bitwise_not("message_id")])
    return newest_first.running(
        next_snapshot=min_before(F.when(F.col("is_snapshot"), F.col("message_id")))
    ).rows()


def _get_snapshot_and_replay_sizes(feed: DataFrame) -> DataFrame:
    """Return each level's size in each snapshot and in the replay leading up to it, or 0 where it is absent."""
    message_id = F.col("message_id")
    is_snapshot = F.col("is_snapshot")
    entries = with_numeric_columns(
        explode_entries(feed.where(is_snapshot | F.col("next_snapshot").isNotNull()))
    )
    # A snapshot is used in two comparisons: it ends one replay and starts the next.
    snapshot_ids = F.explode(F.array(F.when(is_snapshot, message_id), "next_snapshot"))
    is_target_snapshot = message_id == F.col("snapshot_id")
    arrival_order = F.struct("message_id", "entry_no")
    return (
        entries.where(F.col("side").isin(*SIDES))
        .withColumn("snapshot_id", snapshot_ids)
        .dropna(subset=["snapshot_id", "price", "size"])
        .groupBy("snapshot_id", "side", "price")
        .agg(
            F.coalesce(
                F.max_by("size", F.when(is_target_snapshot, arrival_order)), F.lit(0.0)
            ).alias("stated"),
            F.coalesce(
                F.max_by("size", F.when(~is_target_snapshot, arrival_order)), F.lit(0.0)
            ).alias("replayed"),
        )
    )


def _get_reconnect_snapshots(feed: DataFrame) -> DataFrame:
    snapshots = feed.where("is_snapshot").select("message_id", *MARKET_KEY)
    initial_snapshots = snapshots.groupBy(*MARKET_KEY).agg(
        F.min("message_id").alias("message_id")
    )
    return snapshots.join(initial_snapshots, "message_id", "left_anti")


def paginate_book(book: DataFrame, page_size: int = 1000) -> DataFrame:
    """Split each market side into pages of up to `page_size` levels, as price and size arrays ordered best first."""
    levels = filter_tradable_levels(book)
    ranked_levels = (
        OrderedGroups.of(
            merge_equal_prices(levels),
            BOOK_SIDE_KEY,
            [best_price_sort_key()],
            sized_by=levels,
        )
        .running(level_no=position())
        .rows()
    )
    page_no = F.floor((F.col("level_no") - 1) / page_size).cast("int")
    pages = ranked_levels.groupBy(*BOOK_SIDE_KEY, page_no.alias("page_no")).agg(
        F.sort_array(F.collect_list(F.struct("level_no", "price", "size"))).alias(
            "page"
        )
    )
    return pages.select(
        *BOOK_SIDE_KEY,
        "page_no",
        F.col("page.price").alias("prices"),
        F.col("page.size").alias("sizes"),
    )
