"""The dashboard's streaming job, and a reader that loads a page from its tables while it runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depthline.book.dashboard import OFFSETS, REFRESH_PERIODS, require_setting
from depthline.book.levels import filter_by_market
from depthline.book.page import build_depth_chart, panels
from depthline.session import cached
from depthline.sources.schemas import TABLE_SCHEMAS
from depthline.sources.store import Store
from depthline.sources.tables import read_batch
from depthline.streaming.runner import Pace, start_incremental_job
from depthline.streaming.topic import read_records, update_book
from depthline.streaming.views import ViewRefresh


def start_dashboard(
    spark: SparkSession,
    source: str,
    target: str,
    pace: Pace,
    bps: int = 100,
    product_id: str | None = None,
    markets: str | None = None,
) -> StreamingQuery:
    """Maintain the dashboard's `nbbo`, `depth` chart and `panels` (tiles and ladders) for one or all markets.

    All derive from the same snapshot of `book` and are committed atomically every 1 to 15 seconds. `markets` is the
    path of the market reference table, which provides price precision; it is read at job startup.
    """
    require_setting("the refresh period", pace.refresh_seconds, REFRESH_PERIODS)
    require_setting("the offset", bps, OFFSETS)
    markets_df = (
        read_batch(spark, markets, "markets")
        if markets
        else spark.read.schema(TABLE_SCHEMAS["markets"]).parquet()
    )
    markets_hash = markets_df.agg(
        F.bit_xor(F.xxhash64("product_id", "price_decimals"))
    ).first()[0]

    def apply_batch(store: Store, records: DataFrame) -> None:
        refresh = ViewRefresh.after(
            store,
            update_book(store, records),
            bps=bps,
            product_id=product_id,
            listing=markets_hash,
        )
        if refresh.stale is None:
            store.replace("markets", markets_df)
        with cached(filter_by_market(refresh.book(), product_id)) as book:
            quotes = refresh.nbbo(book, "record_key")
            depth = refresh.publish("depth", build_depth_chart(book, quotes, bps))
        refresh.publish("panels", panels(quotes, depth, store.read("markets")))

    return start_incremental_job(
        read_records(spark, source, pace), target, pace, apply_batch
    )


@dataclass(frozen=True)
class Page:
    """The data for a dashboard page, read from a single version of the job's tables."""

    quotes: DataFrame
    depth: DataFrame
    panels: DataFrame


def read_page(
    spark: SparkSession, target: str, bps: int = 100, product_id: str | None = None
) -> Page:
    """Read the latest page committed by `start_dashboard` under `target`, for one or all of the job's markets.

    Quotes always come from the materialized table, as do depth and panels if `bps` matches the job's offset.
    Otherwise, depth and panels are recomputed from the stored book.
    """
    require_setting("the offset", bps, OFFSETS)
    store = Store(spark, target)
    market_filter = None if product_id is None else F.col("product_id") == product_id
    quotes = store.read("nbbo", market_filter)
    markets = store.read("markets", market_filter)
    if store.settings["bps"] == bps:
        return Page(
            quotes,
            store.read("depth", market_filter),
            store.read("panels", market_filter),
        )
    depth = build_depth_chart(store.read("book", market_filter), quotes, bps)
    return Page(quotes, depth, panels(quotes, depth, markets))
