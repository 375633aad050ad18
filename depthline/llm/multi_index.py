"""NumPy routines for the inverted multi-index (Babenko and Lempitsky, 2012), run on a sample or inside tasks.

Each half of a vector is quantised independently, and the pair of centroids identifies the vector's cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

_KMEANS_ITERATIONS = 12
_ROW_BATCH_SIZE = 4096
_TILE_SIZE = 32


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _ROW_BATCH_SIZE + 1)
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, count: int) -> np.ndarray:
    centroids = points[
        np.random.default_rng(0).choice(len(points), count, replace=count > len(points))
    ]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        cluster_sizes = np.bincount(labels, minlength=count)[:, None]
        centroids = np.where(cluster_sizes > 0, sums / cluster_sizes.clip(1), centroids)
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Two equally sized sets of centroids, one for each half of the vector dimensions."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, count: int) -> Codebooks:
        return cls(
            *(
                _fit_kmeans(half, count)
                for half in np.array_split(np.unique(sample, axis=0), 2, axis=1)
            )
        )

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.array_split(vectors, 2, axis=1)
        return (
            _find_nearest_centroids(first, self.first) * len(self.second)
            + _find_nearest_centroids(second, self.second)
        ).astype(np.int32)

    def half_distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = np.array_split(query, 2)
        return _squared_distances(first, self.first), _squared_distances(
            second, self.second
        )

    def nearest_cells(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells in ascending order of the summed distance from `query` to their two centroids.

        A heap holds the frontier, one square tile per row. With both halves sorted by distance, a tile's first cell
        is a lower bound for the tile. Cells from expanded tiles are buffered until they are nearer than every tile
        on the frontier. Ties are broken by row, then column.
        """
        first_dists, second_dists = self.half_distances(query)
        rows = np.argsort(first_dists, kind="stable")
        columns = np.argsort(second_dists, kind="stable")
        row_dists = first_dists[rows]
        col_dists = second_dists[columns]
        width = len(columns)
        frontier = [(row_dists[0] + col_dists[0], 0, 0)]
        distances = np.empty(0)
        positions = np.empty(0, np.int64)
        tile_offsets = np.add.outer(
            np.arange(_TILE_SIZE) * width, np.arange(_TILE_SIZE)
        )
        while frontier:
            _, row, column = heappop(frontier)
            if column + _TILE_SIZE < len(col_dists):
                heappush(
                    frontier,
                    (
                        row_dists[row] + col_dists[column + _TILE_SIZE],
                        row,
                        column + _TILE_SIZE,
                    ),
                )
            if column == 0 and row + _TILE_SIZE < len(row_dists):
                heappush(
                    frontier,
                    (row_dists[row + _TILE_SIZE] + col_dists[0], row + _TILE_SIZE, 0),
                )
            tile = np.add.outer(
                row_dists[row : row + _TILE_SIZE],
                col_dists[column : column + _TILE_SIZE],
            )
            distances = np.append(distances, tile)
            positions = np.append(
                positions,
                row * width + column + tile_offsets[: tile.shape[0], : tile.shape[1]],
            )
            is_ready = (
                distances < frontier[0][0]
                if frontier
                else np.full(len(distances), True)
            )
            ready_positions = positions[is_ready][
                np.lexsort((positions[is_ready], distances[is_ready]))
            ]
            yield from (
                rows[ready_positions // width] * width
                + columns[ready_positions % width]
            ).tolist()
            distances = distances[~is_ready]
            positions = positions[~is_ready]

    def probe(self, query: np.ndarray, sizes: list[int], entries: int) -> np.ndarray:
        """Select the nearest non-empty cells until their total size reaches `entries`, and return their sorted ids."""
        probed_cells = []
        for cell in self.nearest_cells(query):
            if sizes[cell]:
                probed_cells.append(cell)
                entries -= sizes[cell]
                if entries <= 0:
                    break
        return np.sort(np.array(probed_cells, np.int32))

    def depths(
        self, query: np.ndarray, sizes: np.ndarray, cells: np.ndarray
    ) -> list[int]:
        """Return the minimum search depth, in entries, at which `probe` reaches each of `cells`."""
        distances = np.add.outer(*self.half_distances(query)).ravel()
        return [
            int(sizes[distances <= distances[cell]].sum() - sizes[cell]) + 1
            for cell in cells
        ]


def shortlist_candidates(
    queries: np.ndarray, vectors: np.ndarray, is_candidate: np.ndarray, count: int
) -> np.ndarray:
    """Prune the query-by-vector mask `is_candidate` to vectors that may be among each query's `count` nearest.

    One matrix product estimates all distances. A vector is pruned only if `count` others are nearer by more than the
    combined rounding error of the estimated and exact distances. If that margin overflows, all candidates are kept.
    """
    if len(vectors) <= count:
        return is_candidate
    with np.errstate(over="ignore", invalid="ignore"):
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        estimates = np.where(is_candidate, squared_norms, np.inf)
        estimates -= 2 * queries @ vectors.T
        scale = 8 * ((queries**2).sum(axis=1) + squared_norms.max())
        margin = (
            scale * (queries.shape[1] + 4) * np.finfo(float).eps + np.finfo(float).tiny
        )
        threshold = np.partition(estimates, count - 1, axis=1)[:, count - 1] + margin
    return is_candidate & ~(estimates > threshold[:, None])


def nearest_entries(
    query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and exact Euclidean distances of the `count` nearest `vectors`, breaking ties by lowest id."""
    differences = vectors - query
    distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
    threshold = (
        np.partition(distances, count - 1)[count - 1]
        if len(distances) > count
        else np.inf
    )
    candidate_idx = np.flatnonzero(distances <= threshold)
    nearest_idx = candidate_idx[
        np.lexsort((ids[candidate_idx], distances[candidate_idx]))[:count]
    ]
    return nearest_idx, distances[nearest_idx]
