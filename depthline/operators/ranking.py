"""Select rows and values by their rank within a group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.operators.ordered import (
    OrderedGroups,
    group_sum,
    position,
    cumulative_sum,
)
from depthline.operators.skew import Order


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*[name for name in df.columns if name not in keys])
    # Spark uses a sort-based aggregate here. Keys share long prefixes, so a leading hash speeds up comparisons.
    selected = df.groupBy(F.xxhash64(*keys), *keys).agg(
        agg_fn(payload, F.struct(*order)).alias("_row")
    )
    return selected.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the last row for each key, sorted by `order` with nulls first.

    Partial aggregation means each task shuffles only one row per key, however often the key occurs.
    """
    return _select_row_per_key(df, keys, order, F.max_by)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row for each key, sorted by `order`."""
    return _select_row_per_key(df, keys, order, F.min_by)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, n: int, rank_col: str
) -> DataFrame:
    """Return each group's first `n` rows in ascending `order`, with a 1-based row number in `rank_col`.

    Up to `windowGroupLimitThreshold`, Spark applies the limit before the shuffle. Above it, Spark would
    sort each entire group in a single task, so the rows are numbered in slices instead.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = (
            OrderedGroups.of(df, keys, order).running(**{rank_col: position()}).rows()
        )
    return ranked.where(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median of a non-null `value_col`, averaging the middle two values for even counts.

    Spark's built-in `median` holds all of a group's distinct values in one task's memory. This
    implementation counts each value and locates the median from the cumulative counts instead.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_count"))
    ranked = (
        OrderedGroups.of(counts, keys, [value_col], sized_by=df)
        .running(_through=cumulative_sum("_count"), _total=group_sum("_count"))
        .rows()
    )
    cumulative_count = F.col("_through")
    total = F.col("_total")
    middle_rows = ranked.where(
        (2 * cumulative_count >= total)
        & (2 * (cumulative_count - F.col("_count")) <= total)
    )
    return middle_rows.groupBy(*keys).agg(F.avg(value_col).alias(output_col))
