"""Exact correlation search over sparse time series, given as `(series, step, value)` rows.

Each pair is correlated over its own overlapping steps, so no index can prune pairs. To avoid materializing
a row per pair, series are hashed into blocks and time is split into chunks. Each task multiplies two blocks
as matrices for one chunk, and the moments are then merged across chunks. The number of blocks is
independent of the history length, so shuffle volume grows linearly with that length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from depthline.operators import tiles
from depthline.operators.graph import connected_components
from depthline.operators.ranking import top_n_per_group
from depthline.operators.skew import Lookup
from depthline.session import checkpointed, get_shuffle_partitions

_BLOCK_SERIES = 256
_MIN_BLOCKS = 4
_CHUNK_STEPS = 8192


def _map_block_pairs(
    points: DataFrame,
    block_series: int,
    tile_fn: Callable[[tiles.Tile], pa.Table],
    schema: str,
) -> DataFrame:
    """Compute each block pair's moments per time chunk, merge them, and apply `tile_fn` to the resulting tile."""
    spark = points.sparkSession
    (num_series,) = points.agg(F.approx_count_distinct("series")).first()
    num_blocks = max(math.ceil(num_series / block_series), _MIN_BLOCKS)
    chunks = (
        points.groupBy("series", F.floor(F.col("step") / _CHUNK_STEPS).alias("chunk"))
        .agg(F.collect_list(F.struct("step", "value")).alias("points"))
        .withColumn("block", F.pmod(F.hash("series"), F.lit(num_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )

    def compute_moments(chunk: pa.Table) -> pa.Table:
        return pa.table(
            {"low": chunk["low"][:1], "high": chunk["high"][:1]}
            | tiles.Tile.of_points(chunk).to_columns()
        )

    def finalize_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from tile_fn(tiles.Tile.of_parts(batches)).to_batches()

    # Repartition explicitly: tiles are small but compute-intensive, so Spark would coalesce them into too few tasks.
    def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
        return df.repartition(get_shuffle_partitions(spark), *keys).groupBy(*keys)

    partial_moments = repartition_and_group(
        chunks, "low", "high", "chunk"
    ).applyInArrow(
        compute_moments,
        "low int, high int, left array<string>, right array<string>, moments binary",
    )
    return repartition_and_group(partial_moments, "low", "high").applyInArrow(
        finalize_tile, schema
    )


def find_most_correlated(
    points: DataFrame,
    n: int,
    min_overlap: int,
    decimals: int = 6,
    block_series: int = _BLOCK_SERIES,
) -> DataFrame:
    """Return each series' `n` most correlated peers. Ties at `decimals` decimal places are broken by peer name."""
    candidates = _map_block_pairs(
        checkpointed(points),
        block_series,
        lambda tile: tiles.find_top_peers(tile, n, min_overlap, decimals),
        "series string, peer string, correlation double, score double, common long",
    )
    return top_n_per_group(
        candidates, ["series"], [-F.col("score"), "peer"], n, "rank"
    ).drop("score")


def find_correlated_groups(
    points: DataFrame,
    threshold: float,
    min_overlap: int,
    block_series: int = _BLOCK_SERIES,
) -> DataFrame:
    """Group series into connected components linked by correlations of at least `threshold`.

    Each series is returned with its component id (`group`) and the component's size (`members`).
    """
    points = checkpointed(points)
    edges = _map_block_pairs(
        points,
        block_series,
        lambda tile: tiles.find_spanning_edges(tile, threshold, min_overlap),
        "a string, b string",
    )
    assignments = (
        points.select("series")
        .distinct()
        .join(connected_components(edges).toDF("series", "group"), "series", "left")
        .withColumn("group", F.coalesce("group", "series"))
    )
    group_sizes = Lookup.of(
        assignments.groupBy("group").agg(F.count("*").alias("members"))
    )
    return group_sizes.attach_to(assignments, ["group"]).select(
        "series", "group", "members"
    )
