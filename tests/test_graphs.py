"""Tests for graph and correlation operators against brute-force reference implementations."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from depthline.operators.correlation import find_correlated_groups, find_most_correlated
from depthline.operators.graph import connected_components, find_triangles
from tests.support import get_sorted_rows, work_of

MIN_COMMON = 12


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_finds_triangles_with_high_degree_node(session):
    random = Random(0)
    edges = [(7, node) for node in range(30)] + [
        (random.randrange(30), random.randrange(30)) for _ in range(70)
    ]
    undirected_edges = {tuple(sorted(edge)) for edge in edges}
    expected = [
        nodes
        for nodes in combinations(range(30), 3)
        if undirected_edges.issuperset(combinations(nodes, 2))
    ]
    assert (
        get_sorted_rows(find_triangles(session.createDataFrame(edges, "a int, b int")))
        == expected
    )


def test_connected_components_of_path_star_and_cycle(spark):
    nodes = Random(0).sample(range(60), 60)
    edges = [
        *pairwise(nodes[:40]),
        *((nodes[40], leaf) for leaf in nodes[41:55]),
        *pairwise([*nodes[55:], nodes[55]]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges + edges[:5], "a int, b int")
    )
    assert get_sorted_rows(components_df) == sorted(
        find_connected_components(nodes, edges).items()
    )


@pytest.fixture(scope="module")
def series():
    """Generate series with gaps that follow three trends, plus a duplicate, a constant and a too-short series."""
    random = np.random.default_rng(0)
    values = random.normal(size=(3, 30))[np.arange(18) % 3] + random.normal(
        scale=0.8, size=(18, 30)
    )
    values[random.random(values.shape) < 0.25] = np.nan
    values[15], values[16], values[17, 5:] = values[0], 0.1, np.nan
    return {f"s{index:02}": row for index, row in enumerate(values)}


@pytest.fixture(scope="module")
def points(spark, series):
    rows = [
        (name, 1000 * n, float(value))
        for name, values in series.items()
        for n, value in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "series string, step long, value double"
    ).dropna()


@pytest.fixture(scope="module")
def correlations(series):
    coefficients = {}
    for a, b in combinations(series, 2):
        overlap_mask = ~np.isnan(series[a] + series[b])
        x = series[a][overlap_mask]
        y = series[b][overlap_mask]
        if overlap_mask.sum() >= MIN_COMMON and np.ptp(x) and np.ptp(y):
            coefficients[a, b] = coefficients[b, a] = np.corrcoef(x, y)[0, 1]
    return coefficients


@pytest.mark.parametrize("block_series", [5, 100])
def test_most_correlated_peers_are_independent_of_block_size(
    series, points, correlations, block_series
):
    expected = []
    for name in series:
        peers = sorted(
            (-round(value, 6), peer)
            for (source, peer), value in correlations.items()
            if source == name
        )
        for rank, (_, peer) in enumerate(peers[:3], 1):
            expected.append((name, rank, peer, pytest.approx(correlations[name, peer])))
    actual_df = find_most_correlated(points, 3, MIN_COMMON, block_series=block_series)
    assert (
        get_sorted_rows(actual_df, "series", "rank", "peer", "correlation") == expected
    )


def test_correlated_groups_span_blocks(series, points, correlations):
    labels = find_connected_components(
        series, [pair for pair, value in correlations.items() if value >= 0.65]
    )
    expected = [
        (name, group, list(labels.values()).count(group))
        for name, group in labels.items()
    ]
    assert 1 < len(set(labels.values())) < len(series)
    assert (
        get_sorted_rows(
            find_correlated_groups(points, 0.65, MIN_COMMON, block_series=5)
        )
        == expected
    )


def test_shuffle_size_scales_linearly_with_history_length(spark):
    def measure_shuffle_bytes(num_steps):
        df = spark.range(24 * num_steps).selectExpr(
            "string(id % 24) AS series", "id div 24 AS step", "rand(0) AS value"
        )
        with work_of(spark) as metrics:
            find_most_correlated(df, 3, MIN_COMMON).collect()
        return metrics["shuffleWriteBytes"]

    assert measure_shuffle_bytes(4 * 8192) < 4.4 * measure_shuffle_bytes(8192)
