"""Test the inverted multi-index against brute-force nearest neighbour search."""

import math
from heapq import heappop

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from depthline.llm import multi_index, neighbours, queries
from depthline.llm.multi_index import Codebooks, nearest_entries
from depthline.llm.neighbours import MultiIndex, find_nearest_neighbours
from tests.llm.corpus import collect_rows, read_sample_rows


def create_vectors_df(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return vectors_df.withColumns(
        {
            name: F.lit("own")
            for name in ("id", "vector", "cell", "score", "rank", "shard")
        }
    )


def brute_force_neighbours(vectors, query_ids, k=10):
    results = []
    for query_id in query_ids:
        nearest = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, pytest.approx(score))
            for rank, (score, vec_id) in enumerate(nearest[:k], 1)
        ]
    return results


def recall(actual, expected):
    return len(
        {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
        & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_nearest_cells_yields_all_cells_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(200, 7)), 9)
    query = rng.normal(size=7)
    assert (
        list(codebooks.nearest_cells(query))
        == np.add.outer(*codebooks.half_distances(query)).argsort(None).tolist()
    )


@pytest.mark.parametrize("centroids", [1, 32, 33, 100])
@pytest.mark.parametrize("values", [1, 3, 1000])
def test_tied_cells_have_stable_order_across_tiles(centroids, values):
    rng = np.random.default_rng(0)
    codebooks = Codebooks(*rng.integers(values, size=(2, centroids, 3)).astype(float))
    query = np.ones(6)
    halves = [
        sorted(zip(distances, range(centroids)))
        for distances in codebooks.half_distances(query)
    ]
    expected = sorted(
        (
            first_distance + second_distance,
            row,
            column,
            first_centroid * centroids + second_centroid,
        )
        for row, (first_distance, first_centroid) in enumerate(halves[0])
        for column, (second_distance, second_centroid) in enumerate(halves[1])
    )
    assert list(codebooks.nearest_cells(query)) == [cell for *_, cell in expected]


def test_probe_expands_only_nearby_tiles_with_few_heap_pops(monkeypatch):
    popped = []

    def heappop_spy(frontier):
        popped.append(frontier[0])
        return heappop(frontier)

    monkeypatch.setattr(multi_index, "heappop", heappop_spy)
    rng = np.random.default_rng(0)
    codebooks = Codebooks(*rng.normal(size=(2, 512, 8)))
    assert (
        len(codebooks.probe(rng.normal(size=16), [1] * codebooks.cell_count, 5000))
        == 5000
    )
    assert 0 < len(popped) < 50


def create_index_entries(points):
    ids = np.random.default_rng(0).permutation(len(points))
    return pa.table(
        {"id": ids, "vector": list(points), "cell": (ids % 7 * 2).astype(np.int32)}
    )


@pytest.mark.parametrize("by_cell", [False, True])
@pytest.mark.parametrize(
    ("centre", "step"),
    [(0, 1), (0.3, 0.1), (1e6, 0.1), (1e9, 1e-3), (0, 1e-162), (0, 1e154)],
)
def test_rerank_matches_exact_search_over_all_candidates(centre, step, by_cell):
    rng = np.random.default_rng(0)
    points = centre + step * rng.integers(-2, 3, size=(400, 5)).astype(float)
    entries = create_index_entries(points)
    ids = np.asarray(entries["id"])
    cells = np.asarray(entries["cell"])
    query_table = entries[:70].drop_columns("cell")
    probed_cells = [
        rng.permutation(15)[: row % 15 if by_cell else 15].tolist()
        for row in range(len(query_table))
    ]
    expected = []
    for query_id, query, query_cells in zip(ids, points, probed_cells):
        candidates = np.flatnonzero(np.isin(cells, query_cells) & (ids != query_id))
        top_k, distances = nearest_entries(
            query, points[candidates], ids[candidates], 10
        )
        expected += zip(
            [query_id] * 10, ids[candidates[top_k]], distances, cells[candidates[top_k]]
        )
    batches = neighbours._Entries(entries).rerank(
        query_table.append_column("cells", [probed_cells]) if by_cell else query_table,
        10,
    )
    assert [
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    ] == expected


def test_rerank_computes_exact_distances_only_for_close_entries(monkeypatch):
    candidate_counts = []

    def nearest_entries_spy(query, vectors, ids, count):
        candidate_counts.append(len(vectors))
        return nearest_entries(query, vectors, ids, count)

    monkeypatch.setattr(neighbours, "nearest_entries", nearest_entries_spy)
    entries = create_index_entries(np.random.default_rng(0).normal(size=(1000, 8)))
    assert sum(map(len, neighbours._Entries(entries).rerank(entries[:50], 10))) == 500
    assert candidate_counts == [10] * 50


def test_clustered_vectors_reach_high_recall_at_low_search_depth(session):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=3000)] + rng.normal(
        scale=0.2, size=(3000, 16)
    )
    vectors_df = create_vectors_df(session, list(enumerate(points.tolist())))
    index = MultiIndex.build(vectors_df, sample_rows=1000)
    queries_df = vectors_df.where("vec_id % 5 = 0")
    assert index.sizes.sum() == 3000
    depth = index.depth_for(queries_df, 10, 0.97)
    assert depth < 300
    expected = brute_force_neighbours(
        dict(enumerate(points.tolist())), range(0, 3000, 5)
    )
    assert (
        recall(
            collect_rows(index.search(queries_df, 10, depth, shard_rows=1500)), expected
        )
        >= 0.93
    )


def test_search_handles_many_duplicate_vectors_and_breaks_ties_by_lowest_id(spark):
    points = np.random.default_rng(0).normal(size=(600, 4))
    points[::3] = points[0]
    vectors_df = create_vectors_df(spark, list(enumerate(points.tolist())))
    result_df = MultiIndex.build(vectors_df).search(
        vectors_df.where("vec_id IN (0, 300)"), 10, depth=11, shard_rows=16
    )
    assert sorted(collect_rows(result_df)) == brute_force_neighbours(
        dict(enumerate(points.tolist())), [0, 300]
    )


def test_for_nearest_prunes_duplicates_that_cannot_reach_top_k(spark):
    points = np.random.default_rng(0).normal(size=(1200, 4))
    points[::3], points[1] = points[0], points[0] + 1e-3
    vectors_df = create_vectors_df(spark, list(enumerate(points.tolist())))
    pruned_index = MultiIndex.build(vectors_df).for_nearest(10)
    assert pruned_index.sizes.sum() == 800 + 11
    result_df = pruned_index.search(
        vectors_df.where("vec_id IN (0, 1, 2, 30, 900)"), 10, depth=811, shard_rows=200
    )
    assert sorted(collect_rows(result_df)) == brute_force_neighbours(
        dict(enumerate(points.tolist())), [0, 1, 2, 30, 900]
    )


@pytest.mark.parametrize(
    "padding", [[], [0.0, 0.0]], ids=["one_dimension", "three_dimensions"]
)
def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, padding
):
    valid_vectors = {
        vec_id: [value, *padding]
        for vec_id, value in {1: 1.0, 2: 2.0, 3: 3.0, -4: -50.0}.items()
    }
    invalid_vectors = [
        None,
        [],
        [1.0] * 9,
        *([value, *padding] for value in (0.0, None, math.nan, -math.inf)),
    ]
    invalid_id_rows = [
        (1, valid_vectors[1]),
        (1, valid_vectors[3]),
        (None, valid_vectors[1]),
    ]
    vectors_df = create_vectors_df(
        spark,
        [*valid_vectors.items(), *invalid_id_rows, *enumerate(invalid_vectors, 5)],
    )
    assert sorted(
        collect_rows(find_nearest_neighbours(vectors_df, vectors_df))
    ) == brute_force_neighbours(valid_vectors, sorted(valid_vectors))


def test_search_depth_is_equal_for_index_and_source_vectors(spark):
    points = np.random.default_rng(0).normal(size=(1500, 6)).tolist()
    invalid_rows = [
        (None, points[0]),
        (2000, None),
        (2001, [0.0] * 6),
        (2002, [math.nan] * 6),
        (2003, [1.0]),
        (7, [1.0]),
    ]
    vectors_df = create_vectors_df(
        spark,
        [*((row % 1000, point) for row, point in enumerate(points)), *invalid_rows],
    )
    index = MultiIndex.build(vectors_df, sample_rows=200)
    assert index.sizes.sum() == 1000
    assert index.depth_for(index, 10, 0.9) == index.depth_for(vectors_df, 10, 0.9)


def test_vectors_are_scanned_only_for_counting_sampling_and_indexing(spark):
    vectors_df = create_vectors_df(
        spark, list(enumerate(np.random.default_rng(0).normal(size=(100, 4)).tolist()))
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        len(
            collect_rows(
                find_nearest_neighbours(
                    vectors_df.mapInArrow(count_rows, vectors_df.schema),
                    vectors_df.limit(1),
                )
            )
        )
        == 10
    )
    assert rows_read.value == 3 * 100


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1.0, 2.0])])
    assert [
        collect_rows(find_nearest_neighbours(*inputs))
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [[], [], []]


def test_sample_neighbours_meet_recall_target_with_exact_scores(
    spark, large_sample_dir
):
    vectors = dict(
        read_sample_rows(large_sample_dir, "vec_id", "embedding", table="embeddings")
    )
    actual = collect_rows(queries.embedding_neighbours(spark, large_sample_dir))
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert all(
        score == pytest.approx(math.dist(vectors[a], vectors[b]), rel=1e-14)
        for a, _, b, score in actual
    )
