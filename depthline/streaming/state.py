"""State that streaming jobs persist between micro-batches.

Late and duplicate rows can arrive with unbounded delay, so no watermark could ever expire this state. It is
stored in the job's Parquet tables, where old state adds no processing cost: a batch reads only the ID or
time ranges that it affects.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.functions.clock import epoch_second, from_epoch_second
from depthline.session import cached
from depthline.sources.store import Store
from depthline.streaming.views import MarketFilter, partition_by_market

_MOST_KEY_STRETCHES = 64


@dataclass(frozen=True)
class PruningRanges:
    """A small set of inclusive `(lower, upper)` ranges covering all IDs, keys, seconds or timestamps in a batch.

    The predicates compare against literals, so Parquet predicate pushdown skips data outside the ranges. A single
    range would suffice for most batches, but one very late row would extend it over the whole history.
    """

    stretches: Sequence[tuple]

    @classmethod
    def of(cls, batch_df: DataFrame, number: Column) -> PruningRanges:
        """Build one range per order of magnitude of distance from the median, on either side (at most 41)."""
        numbers_df = batch_df.select(number.alias("number"))
        offset = (
            F.col("number").cast("double")
            - numbers_df.agg(F.percentile_approx("number", 0.5, 100)).scalar()
        )
        binned_df = numbers_df.withColumn(
            "band", F.signum(offset) * F.floor(F.log10(F.abs(offset) + 1))
        )
        return cls(
            binned_df.groupBy("band")
            .agg(F.min("number"), F.max("number"))
            .drop("band")
            .collect()
        )

    @classmethod
    def of_keys(cls, batch_df: DataFrame, key: str) -> PruningRanges:
        """Build one key range per market prefix, or a single range if the batch has too many markets."""
        bounds = F.min(key), F.max(key)
        market_ranges_df = batch_df.groupBy(
            F.substring_index(F.col(key).cast("string"), "-", 2).alias("market")
        ).agg(*bounds)
        ranges = market_ranges_df.drop("market").take(_MOST_KEY_STRETCHES + 1)
        return cls(
            ranges
            if len(ranges) <= _MOST_KEY_STRETCHES
            else batch_df.agg(*bounds).collect()
        )

    def widened(self, before: int, after: int) -> PruningRanges:
        return PruningRanges(
            [(lower - before, upper + after) for lower, upper in self.stretches]
        )

    def holds(self, column: str) -> Column:
        """Return a predicate that checks whether an integer or key column falls within any range."""
        return self._any(F.col(column).between)

    def overlaps(self, start: str, end: str) -> Column:
        """Return a predicate that checks whether the timestamp interval `[start, end]` overlaps any epoch-second range."""
        return self._any(
            lambda lower, upper: (F.col(end) >= from_epoch_second(lower))
            & (F.col(start) <= from_epoch_second(upper))
        )

    def _any(self, condition: Callable[[Column, Column], Column]) -> Column:
        conditions = [
            condition(F.lit(lower), F.lit(upper)) for lower, upper in self.stretches
        ]
        return reduce(operator.or_, conditions, F.lit(False))


def append_new_rows(
    store: Store,
    table: str,
    batch_df: DataFrame,
    id_column: str,
    by_market: bool = False,
) -> DataFrame:
    """Deduplicate `batch_df`, then append and return the rows not yet in `table`. Rows with the same ID must be identical.

    `by_market` clusters the files by market, so that reading one market can skip the others.
    """

    def append(df: DataFrame) -> DataFrame:
        if by_market:
            return store.append(
                table, partition_by_market(df), sorted_by=["product_id", id_column]
            )
        return store.append(table, df)

    if table not in store:
        return append(batch_df.distinct())
    with cached(batch_df.distinct()) as deduplicated_df:
        existing_df = store.read(
            table, MarketFilter.of(deduplicated_df).condition if by_market else None
        )
        existing_df = existing_df.where(
            PruningRanges.of(deduplicated_df, F.col(id_column)).holds(id_column)
        )
        return append(
            deduplicated_df.join(existing_df, id_column, "left_anti").select(
                *batch_df.columns
            )
        )


def merge_aggregates(
    store: Store,
    table: str,
    partials_df: DataFrame,
    key: Sequence[str],
    agg_exprs: Sequence[Column],
    count: str,
) -> DataFrame:
    """Merge partial aggregates into an aggregate table and return the rows that changed.

    `agg_exprs` must give the same result on the table's rows as on the partial aggregates they came from. The first
    column of `key` is a whole-second timestamp, and the `count` column increases with every update to a row.
    """
    batch_agg_df = partials_df.groupBy(*key).agg(*agg_exprs)
    if table not in store:
        return store.upsert(table, batch_agg_df, key, count)
    with cached(batch_agg_df):
        time_column = key[0]
        candidates_df = store.read(table).where(
            PruningRanges.of(batch_agg_df, epoch_second(time_column)).overlaps(
                time_column, time_column
            )
        )
        matched_df = candidates_df.join(batch_agg_df, list(key), "left_semi")
        return store.upsert(
            table,
            batch_agg_df.unionByName(matched_df).groupBy(*key).agg(*agg_exprs),
            key,
            count,
        )
