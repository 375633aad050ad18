"""Approximate nearest neighbour search by Euclidean distance, using a sharded inverted multi-index on Spark.

The codebooks are fitted on a bounded sample, and every vector is indexed. Cells are concatenated and split into
equal-sized shards, so a skewed cell spans several. Each query probes its nearest cells until it has enough
candidates, is routed to the shards that contain those cells, and reranks the candidates by exact distance.

The search depth (candidates per query) is calibrated against brute-force results for a small sample of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.llm import arrays
from depthline.llm.frames import broadcast_model, materialize
from depthline.llm.multi_index import Codebooks, nearest_entries, shortlist_candidates
from depthline.operators.ranking import top_n_per_group
from depthline.operators.skew import Lookup
from depthline.session import get_shuffle_partitions

_ENTRIES_PER_CELL = 4
_MAX_CENTROIDS = 1024
_SKEWED_CELL_ROWS = 256
_QUERIES_PER_BLOCK = 256
_QUERY_BATCH_SIZE = 32
_CALIBRATION_QUERIES = 128
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double, cell int"
_NO_NEIGHBOURS = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "cell": pa.int32(),
    }
)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).toDF("id", "vector")
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return rows.where(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _deduplicate_by_id(valid_vectors: DataFrame, dimension: int) -> DataFrame:
    return (
        valid_vectors.where(F.size("vector") == dimension)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _sample(rows: DataFrame, total: int, count: int) -> pa.Table:
    """Sample up to `count` of the `total` rows by id hash, prefiltering to limit how many reach a single task."""
    prefiltered = rows.where(
        F.pmod(F.xxhash64("id"), F.lit(max(1, total))) < 2 * count + 100
    )
    return prefiltered.orderBy(F.hash("id"), "id").limit(count).toArrow()


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["vector"])).reshape(rows.num_rows, -1)


class _Entries:
    """Indexed vectors held in memory by one task."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        self._ids = np.asarray(rows["id"])
        self._cells = np.asarray(rows["cell"])
        self._vectors = _to_matrix(rows)
        self._occupied, self._cell_numbers = np.unique(self._cells, return_inverse=True)

    def rerank(self, queries: pa.Table, count: int) -> Iterator[pa.RecordBatch]:
        """Yield each query's nearest entries in its `cells` (all if that column is absent), excluding self-matches."""
        for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            query_vectors = _to_matrix(batch)
            is_candidate = self._wanted(batch)
            candidate_idx = np.flatnonzero(is_candidate.any(axis=0))
            neighbours, scores = [], []
            for query, mask in zip(
                query_vectors,
                shortlist_candidates(
                    query_vectors,
                    self._vectors[candidate_idx],
                    is_candidate[:, candidate_idx],
                    count,
                ),
            ):
                shortlist = candidate_idx[mask]
                nearest_idx, distances = nearest_entries(
                    query, self._vectors[shortlist], self._ids[shortlist], count
                )
                neighbours.append(shortlist[nearest_idx])
                scores.append(distances)
            query_ids = np.repeat(np.asarray(batch["id"]), list(map(len, neighbours)))
            entry_idx = np.concatenate(neighbours)
            columns = [
                query_ids,
                self._ids[entry_idx],
                np.concatenate(scores),
                self._cells[entry_idx],
            ]
            yield pa.record_batch(columns, _NO_NEIGHBOURS)

    def _wanted(self, queries: pa.Table) -> np.ndarray:
        """Return a query-by-entry boolean mask of the candidates to rank."""
        is_not_self = np.asarray(queries["id"])[:, None] != self._ids
        if "cells" not in queries.column_names:
            return is_not_self
        cells, offsets = arrays.flatten_lists(queries["cells"].combine_chunks())
        # Cells with no entries in this task map to a trailing sentinel column.
        column_idx = np.asarray(
            pc.index_in(cells, pa.array(self._occupied)).fill_null(-1)
        )
        is_probed = np.zeros((queries.num_rows, len(self._occupied) + 1), bool)
        is_probed[arrays.offsets_to_row_indices(offsets), column_idx] = True
        return is_not_self & is_probed.take(self._cell_numbers, axis=1)


def _rank_neighbours(candidates: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(candidates, ["query_id"], ["score", "vec_id"], count, "rank")


def _compute_cell_sizes(entries: DataFrame, codebooks: Codebooks) -> np.ndarray:
    counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(codebooks.cell_count, np.int64)
    sizes[np.asarray(counts["cell"])] = counts["count"]
    return sizes


@dataclass(frozen=True)
class MultiIndex:
    """Materialized `entries` `(id, vector, cell)`, with the codebooks and the `sizes` of up to 1024 * 1024 cells."""

    entries: DataFrame
    dimension: int
    codebooks: Codebooks
    sizes: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, sample_rows: int = 32_768) -> MultiIndex | None:
        """Index `(vec_id, embedding)` rows, fitting codebooks on up to `sample_rows`. Return None if no row is valid.

        A row is skipped if its id is null, or its vector is null, all zeros, has a null or non-finite component, or
        does not have the most common dimension. Duplicate ids keep the lexicographically smallest vector.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        dimension_counts = valid_vectors.groupBy(F.size("vector").alias("size")).agg(
            F.count("*").alias("rows"), F.count_distinct("id")
        )
        most_common = dimension_counts.orderBy(F.desc("rows"), "size").first()
        if most_common is None:
            return None
        dimension, row_count, id_count = most_common
        deduplicated = _deduplicate_by_id(valid_vectors, dimension)
        sample = _to_matrix(_sample(deduplicated, id_count, sample_rows))
        codebooks = Codebooks.fit(
            sample,
            min(_MAX_CENTROIDS, math.ceil(math.sqrt(row_count / _ENTRIES_PER_CELL))),
        )

        def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "cell", pa.array(codebooks.cells(_to_matrix(batch)))
                )

        entries = materialize(
            deduplicated.mapInArrow(
                quantise, "id long, vector array<double>, cell int"
            ),
            "multi-index",
        )
        return cls(
            entries, dimension, codebooks, _compute_cell_sizes(entries, codebooks)
        )

    def for_nearest(self, count: int) -> MultiIndex:
        """Return a view for finding up to `count` neighbours, with duplicate vectors capped to bound search cost.

        Ties are broken by lowest id and a query excludes only its own id, so only the `count + 1` lowest ids of a
        duplicated vector can appear in a result. The view drops the remaining duplicates from skewed cells.
        """
        if self.sizes.max() <= _SKEWED_CELL_ROWS:
            return self
        with_ranges = self._with_stretches()
        is_skewed = F.col("size") > _SKEWED_CELL_ROWS
        columns = self.entries.columns
        capped = top_n_per_group(
            with_ranges.where(is_skewed), ["vector"], ["id"], count + 1, "copy"
        ).select(columns)
        entries = (
            with_ranges.where(~is_skewed)
            .select(columns)
            .unionByName(materialize(capped, "first-copies"))
        )
        return replace(
            self, entries=entries, sizes=_compute_cell_sizes(entries, self.codebooks)
        )

    def search(
        self, queries: DataFrame, count: int, depth: int, shard_rows: int = 4096
    ) -> DataFrame:
        """Return `(query_id, rank, vec_id, score)` for each query's `count` nearest candidates, excluding self-matches.

        Each query ranks at least `depth` entries, or all if there are fewer. `score` is the exact distance, and ties
        are broken by lowest id. Queries are `(vec_id, embedding)` rows, validated and deduplicated like indexed rows.
        """
        partition_count = get_shuffle_partitions(queries.sparkSession)
        valid_queries = _deduplicate_by_id(
            _filter_valid_vectors(queries), self.dimension
        ).repartition(partition_count, F.xxhash64("id"))
        probes = materialize(self._visits(valid_queries, depth, shard_rows), "visits")
        block_counts = Lookup.of(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / _QUERIES_PER_BLOCK).alias("blocks")
            )
        )
        salted_probes = block_counts.attach_to(probes, ["shard"]).withColumn(
            "block", F.pmod(F.xxhash64("id"), F.col("blocks"))
        )
        shards = block_counts.attach_to(
            self._sharded(shard_rows), ["shard"]
        ).withColumn("block", _explode_range(F.col("blocks")))

        def rerank(entries: pa.Table, block_queries: pa.Table) -> pa.Table:
            if not entries.num_rows or not block_queries.num_rows:
                return _NO_NEIGHBOURS.empty_table()
            return pa.Table.from_batches(
                _Entries(entries).rerank(block_queries, count)
            ).combine_chunks()

        # Repartition explicitly: blocks are small but compute-heavy, and Spark would coalesce them into too few tasks.
        block_key = ["shard", "block"]
        shards, salted_probes = (
            df.repartition(partition_count, *block_key).groupBy(*block_key)
            for df in (shards, salted_probes)
        )
        ranked = _rank_neighbours(
            shards.cogroup(salted_probes).applyInArrow(rerank, _NEIGHBOURS_SCHEMA),
            count,
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def depth_for(
        self, queries: DataFrame | MultiIndex, count: int, recall: float
    ) -> int:
        """Estimate the search depth needed to reach `recall`, using brute-force search on up to 128 sampled queries.

        If `queries` is an index, its entries are used, as they are already validated, deduplicated and counted.
        """
        if isinstance(queries, MultiIndex):
            valid_queries = queries.entries.drop("cell")
            total = int(queries.sizes.sum())
        else:
            valid_queries = _deduplicate_by_id(
                _filter_valid_vectors(queries), self.dimension
            )
            total = valid_queries.count()
        sample = _sample(valid_queries, total, _CALIBRATION_QUERIES)
        vectors_by_id = (
            dict(zip(sample["id"].to_pylist(), _to_matrix(sample)))
            if sample.num_rows
            else {}
        )

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries in map(_Entries, batches):
                yield from entries.rerank(sample, count)

        ground_truth = _rank_neighbours(
            self.entries.mapInArrow(brute_force_search, _NEIGHBOURS_SCHEMA), count
        )
        depths = [
            depth
            for query_id, cells in ground_truth.groupBy("query_id")
            .agg(F.collect_list("cell"))
            .collect()
            for depth in self.codebooks.depths(
                vectors_by_id[query_id], self.sizes, cells
            )
        ]
        return max(count + 1, int(np.quantile(depths or [0], recall, method="higher")))

    def _with_stretches(self) -> DataFrame:
        """Join each entry with the `start` offset and `size` of its cell in the concatenation of all cells."""
        cells = np.flatnonzero(self.sizes).astype(np.int32)
        layout = {
            "cell": cells,
            "start": arrays.lengths_to_offsets(self.sizes)[cells],
            "size": self.sizes[cells],
        }
        return self.entries.join(
            F.broadcast(self.entries.sparkSession.createDataFrame(pa.table(layout))),
            "cell",
        )

    def _sharded(self, shard_rows: int) -> DataFrame:
        """Assign each entry a `shard` by hashing its id to a position within its cell's offset range."""
        with_ranges = self._with_stretches()
        position = F.col("start") + F.pmod(F.xxhash64("id"), F.col("size"))
        return with_ranges.select(
            "id",
            "vector",
            "cell",
            F.call_function("div", position, F.lit(shard_rows)).alias("shard"),
        )

    def _visits(self, queries: DataFrame, depth: int, shard_rows: int) -> DataFrame:
        """Return `(id, vector, shard, cells)` rows listing the cells that each query probes in each shard."""
        get_index = broadcast_model(queries.sparkSession, (self.codebooks, self.sizes))

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codebooks, sizes = get_index()
            offsets = arrays.lengths_to_offsets(sizes)
            size_list = sizes.tolist()
            for batch in batches:
                for row_idx, query in enumerate(_to_matrix(batch)):
                    cells = codebooks.probe(query, size_list, depth)
                    first_shards = offsets[cells] // shard_rows
                    shards_per_cell = (
                        (offsets[cells + 1] - 1) // shard_rows - first_shards + 1
                    )
                    shards, counts = np.unique(
                        arrays.concat_ranges(first_shards, shards_per_cell),
                        return_counts=True,
                    )
                    cell_lists = pa.ListArray.from_arrays(
                        arrays.lengths_to_offsets(counts),
                        np.repeat(cells, shards_per_cell),
                    )
                    replicated = batch.take(np.full(len(shards), row_idx))
                    yield replicated.append_column(
                        "shard", pa.array(shards)
                    ).append_column("cells", cell_lists)

        return queries.mapInArrow(
            route_queries, "id long, vector array<double>, shard long, cells array<int>"
        )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = 10, recall: float = 0.98
) -> DataFrame:
    """Build a `MultiIndex` over `vectors` and find the approximate nearest neighbours of `queries`.

    Queries distributed like the indexed vectors reach roughly the target `recall`. All candidates are returned if
    there are fewer than `count`. Other columns are ignored. The result is empty if either input has no valid rows.
    """
    index = MultiIndex.build(vectors)
    if index is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    view = index.for_nearest(count)
    return view.search(queries, count, view.depth_for(index, count, recall))
