"""Incremental per-market refresh of views derived from the book, without reading or writing unchanged markets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.book.quotes import get_best_levels, nbbo
from depthline.session import checkpointed
from depthline.sources.schemas import with_column_comments
from depthline.sources.store import Store

_MOST_LISTED_MARKETS = 1000


def partition_by_market(rows: DataFrame) -> DataFrame:
    """Rebalance rows before a write so that each market goes to one file, or to several if it is large."""
    return rows.hint("rebalance", "product_id")


@dataclass(frozen=True)
class MarketFilter:
    """A set of markets, as a DataFrame of `product_id` values (`rows`) and a predicate on that column (`condition`)."""

    rows: DataFrame
    condition: Column

    @classmethod
    def of(cls, rows: DataFrame) -> MarketFilter:
        """Build a filter for the distinct markets in `rows`.

        For a small set the condition is an IN list, which is pushed down to the table scan to skip
        the other markets. Otherwise it is a subquery, which Spark runs as a join.
        """
        markets_df = rows.select("product_id").dropna().distinct()
        product_ids = [
            product_id for (product_id,) in markets_df.take(_MOST_LISTED_MARKETS + 1)
        ]
        if len(product_ids) <= _MOST_LISTED_MARKETS:
            product_id_column = F.explode(
                F.lit(product_ids).cast("array<string>")
            ).alias("product_id")
            return cls(
                rows.sparkSession.range(1, numPartitions=1).select(product_id_column),
                F.col("product_id").isin(product_ids),
            )
        markets_df = checkpointed(markets_df)
        # Without the alias, Spark would resolve `product_id` through the rename to `markets_df`, not to the outer query.
        subquery = (
            markets_df.toDF("touched")
            .alias("markets")
            .where(F.col("touched") == F.col("product_id").outer())
        )
        return cls(markets_df, subquery.exists())


@dataclass(frozen=True)
class ViewRefresh:
    """A single batch's refresh of the views in `store` for the `stale` markets, or for all markets if `stale` is None."""

    store: Store
    stale: MarketFilter | None

    @classmethod
    def after(
        cls, store: Store, changed_df: DataFrame, **settings: object
    ) -> ViewRefresh:
        """Create a refresh for the markets in `changed_df`, or a full refresh if the views were built with other `settings`."""
        settings_match, store.settings = store.settings == settings, settings
        return cls(store, MarketFilter.of(changed_df) if settings_match else None)

    def book(self) -> DataFrame:
        """Read the live levels of the markets being refreshed."""
        return self.store.read("book", self.stale and self.stale.condition)

    def publish(self, view: str, rows: DataFrame) -> DataFrame:
        """Overwrite the stale markets in `view` with `rows` and return the stored rows."""
        return self.store.revise(
            view,
            with_column_comments(rows),
            self.stale and self.stale.rows,
            "product_id",
        )

    def best_quotes(self, book_df: DataFrame, tie_break: str) -> DataFrame:
        return self.publish("best_quotes", get_best_levels(book_df, tie_break))

    def nbbo(self, book_df: DataFrame, tie_break: str) -> DataFrame:
        """Refresh `best_quotes`, then refresh `nbbo` from the result."""
        return self.publish("nbbo", nbbo(self.best_quotes(book_df, tie_break)))
