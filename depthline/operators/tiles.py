"""Executor-side array operations for Pearson correlations between two blocks of series.

A tile covers two blocks over one time range. Its moments are computed per pair over their common time steps: the
count, both means, and the sums of squares and products of deviations. Moments can be merged across time ranges.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with the job so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ILL_CONDITIONED = 1e-6
_MAX_CELLS_PER_BATCH = 1_000_000
_NUM_MOMENTS = 6


def _rowwise_moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute moments for corresponding rows of `x` and `y`. Constant rows get an exact mean and zero variance."""
    is_common = ~np.isnan(x + y)
    count = is_common.sum(axis=1)
    first = (np.arange(len(x)), is_common.argmax(axis=1))
    means = [
        row[first]
        + np.where(is_common, row - row[first][:, None], 0).sum(axis=1) / count
        for row in (x, y)
    ]
    dx, dy = (
        np.where(is_common, row - mean[:, None], 0) for row, mean in zip((x, y), means)
    )
    return np.stack(
        [
            count,
            *means,
            (dx * dx).sum(axis=1),
            (dy * dy).sum(axis=1),
            (dx * dy).sum(axis=1),
        ]
    )


def pairwise_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute moments for each row of `left` against each row of `right`. NaN marks a missing value."""
    left_mask = (~np.isnan(left)).astype(float)
    right_mask = (~np.isnan(right)).astype(float)
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    count = left_mask @ right_mask.T
    mean_x = x @ right_mask.T / count.clip(1)
    mean_y = left_mask @ y.T / count.clip(1)
    sum_sq_x = (x * x) @ right_mask.T
    sum_sq_y = left_mask @ (y * y).T
    m2_x = sum_sq_x - count * mean_x**2
    m2_y = sum_sq_y - count * mean_y**2
    moments = np.stack(
        [count, mean_x, mean_y, m2_x, m2_y, x @ y.T - count * mean_x * mean_y]
    )
    # Raw sums cannot distinguish constant from near-constant series, so recompute those pairs from deviations.
    rows, columns = np.nonzero(
        (m2_x < _ILL_CONDITIONED * sum_sq_x) | (m2_y < _ILL_CONDITIONED * sum_sq_y)
    )
    for batch in np.array_split(
        np.arange(len(rows)), len(rows) * left.shape[1] // _MAX_CELLS_PER_BATCH + 1
    ):
        moments[:, rows[batch], columns[batch]] = _rowwise_moments(
            left[rows[batch]], right[columns[batch]]
        )
    return moments


@dataclass(frozen=True)
class Tile:
    """Pairwise `moments` between the series named in `left` and `right`, each sorted in byte order."""

    left: pa.Array
    right: pa.Array
    moments: np.ndarray

    @classmethod
    def of_points(cls, chunks: pa.Table) -> Tile:
        """Build a tile from `(series, block, points)` rows with the same `low`, `high` and time range."""
        chunks = chunks.sort_by("series")
        point_lists = chunks["points"].combine_chunks()
        points = point_lists.flatten()
        steps, step_indices = np.unique(
            points.field("step").to_numpy(), return_inverse=True
        )
        values = np.full((len(point_lists), len(steps)), np.nan)
        values[pc.list_parent_indices(point_lists).to_numpy(), step_indices] = (
            points.field("value").to_numpy()
        )
        is_left, is_right = (
            chunks["block"].to_numpy() == chunks[side].to_numpy()
            for side in ("low", "high")
        )
        names = chunks["series"].combine_chunks()
        return cls(
            names.filter(is_left),
            names.filter(is_right),
            pairwise_moments(values[is_left], values[is_right]),
        )

    @classmethod
    def of_parts(cls, batches: Iterable[pa.RecordBatch]) -> Tile:
        """Deserialize and incrementally merge the partial tiles that `to_columns` produced for a pair of blocks."""

        def deserialize(row: dict) -> Tile:
            moments = np.frombuffer(row["moments"]).reshape(
                _NUM_MOMENTS, len(row["left"]), len(row["right"])
            )
            return cls(
                pa.array(row["left"], pa.string()),
                pa.array(row["right"], pa.string()),
                moments,
            )

        return reduce(
            cls.merged,
            (deserialize(row) for batch in batches for row in batch.to_pylist()),
        )

    def to_columns(self) -> dict[str, pa.Array]:
        left, right = (
            pa.array([names.to_pylist()], pa.list_(pa.string()))
            for names in (self.left, self.right)
        )
        return {
            "left": left,
            "right": right,
            "moments": pa.array([self.moments.tobytes()]),
        }

    def merged(self, other: Tile) -> Tile:
        """Merge tiles from two time ranges using the update formula of Chan, Golub and LeVeque (1979)."""
        left = _union_names(self.left, other.left)
        right = _union_names(self.right, other.right)
        a = self._laid_out(left, right)
        b = other._laid_out(left, right)
        weight, (dx, dy) = b[0] / (a[0] + b[0]).clip(1), b[1:3] - a[1:3]
        centered_sums = (
            a[3:] + b[3:] + np.stack([dx * dx, dy * dy, dx * dy]) * a[0] * weight
        )
        return Tile(
            left,
            right,
            np.stack(
                [a[0] + b[0], a[1] + dx * weight, a[2] + dy * weight, *centered_sums]
            ),
        )

    def correlation(self, min_overlap: int) -> np.ndarray:
        """Return the Pearson correlation matrix.

        Entries are NaN for self-pairs, pairs with fewer than `min_overlap` common points, and pairs
        where either series is constant over those points.
        """
        count, _, _, m2_x, m2_y, comoment = self.moments
        self_idx = pc.index_in(self.left, self.right).fill_null(-1).to_numpy()
        is_defined = (
            (count >= min_overlap)
            & (m2_x > 0)
            & (m2_y > 0)
            & (self_idx[:, None] != range(len(self.right)))
        )
        denominator = np.sqrt(m2_x) * np.sqrt(m2_y)
        return np.divide(
            comoment, denominator, out=np.full(count.shape, np.nan), where=is_defined
        ).clip(-1.0, 1.0)

    def _laid_out(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        rows = pc.index_in(self.left, left).to_numpy()
        columns = pc.index_in(self.right, right).to_numpy()
        moments = np.zeros((_NUM_MOMENTS, len(left), len(right)))
        moments[:, rows[:, None], columns] = self.moments
        return moments


def _union_names(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.concat_arrays([left, right]).unique().sort()


def find_top_peers(tile: Tile, top_k: int, min_overlap: int, decimals: int) -> pa.Table:
    """Return each series' `top_k` peers within a tile by `score`, the correlation rounded to `decimals` places."""
    correlation = tile.correlation(min_overlap)
    overlap = tile.moments[0].astype(np.int64)
    orientations = [(tile.left, tile.right, correlation, overlap)]
    if tile.left != tile.right:
        orientations.append((tile.right, tile.left, correlation.T, overlap.T))
    peer_tables = []
    for series, peers, correlation, overlap in orientations:
        score = np.round(correlation, decimals)
        top_indices = np.argsort(-score, axis=1, kind="stable")[:, :top_k]
        rows, ranks = np.nonzero(
            ~np.isnan(np.take_along_axis(score, top_indices, axis=1))
        )
        pairs = rows, top_indices[rows, ranks]
        names = {"series": series.take(rows), "peer": peers.take(pairs[1])}
        metrics = {
            "correlation": correlation[pairs],
            "score": score[pairs],
            "common": overlap[pairs],
        }
        peer_tables.append(pa.table(names | metrics))
    return pa.concat_tables(peer_tables)


def label_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component. Each column of `edges` is one edge."""
    root = np.arange(num_nodes)
    while np.ptp(root[edges], axis=0).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root


def find_spanning_edges(tile: Tile, threshold: float, min_overlap: int) -> pa.Table:
    """Return at most one edge per series, preserving the connected components formed by correlations >= `threshold`."""
    names = _union_names(tile.left, tile.right)
    sides = zip(
        (tile.left, tile.right), np.nonzero(tile.correlation(min_overlap) >= threshold)
    )
    root = label_components(
        np.stack([pc.index_in(side, names).to_numpy()[idx] for side, idx in sides]),
        len(names),
    )
    non_root_nodes = np.flatnonzero(root != np.arange(len(root)))
    return pa.table(
        {"a": names.take(non_root_nodes), "b": names.take(root[non_root_nodes])}
    )
