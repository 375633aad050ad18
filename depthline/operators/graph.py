"""Graph operators over `(a, b)` edges that avoid enumerating the neighbour pairs of high-degree nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.operators.skew import Lookup
from depthline.session import checkpointed


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges so that `a > b`, and deduplicate them."""
    without_loops = edges.where(F.col("a") != F.col("b"))
    return without_loops.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def find_triangles(edges: DataFrame) -> DataFrame:
    """Return each triangle once, with its nodes ordered as `a < b < c`.

    Edges are directed from the lower-degree to the higher-degree endpoint, and each triangle is found
    only from its lowest-degree node (Suri and Vassilvitskii, 2011). High-degree nodes have very few
    outgoing edges, so the total work is O(edges ** 1.5).
    """
    graph = checkpointed(_canonicalize_edges(edges))
    degrees = Lookup.of(
        graph.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    )
    ranked = graph
    for endpoint in ("a", "b"):
        rank = degrees.select(
            F.col("node").alias(endpoint),
            F.struct("count", "node").alias(f"rank_{endpoint}"),
        )
        ranked = rank.attach_to(ranked, [endpoint])
    directed = ranked.select(
        F.least("rank_a", "rank_b").alias("tail"),
        F.greatest("rank_a", "rank_b").alias("head"),
    )
    triangles = (
        directed.toDF("low", "middle")
        .join(directed.toDF("low", "high"), "low")
        .where(F.col("middle") < F.col("high"))
        .join(directed.toDF("middle", "high"), ["middle", "high"], "left_semi")
    )
    nodes = F.array_sort(F.array("low.node", "middle.node", "high.node"))
    return triangles.select(
        *[nodes[index].alias(name) for index, name in enumerate("abc")]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for each non-isolated node. A component's id is its smallest node.

    Large-star and small-star steps (Kiveris et al., 2014) rewire the graph until each component is a
    star centred on its smallest node. Even a long chain converges in a logarithmic number of steps.
    """
    graph = checkpointed(_canonicalize_edges(edges))
    while not _is_forest_of_stars(graph):
        graph = checkpointed(_small_star(checkpointed(_large_star(graph))))
    roots = graph.select(F.col("b").alias("a"), "b").distinct()
    return graph.unionByName(roots).toDF("node", "component")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("a", "b")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or(F.col("end") == 0).alias("points")
    )
    return nodes.where(F.col("points") & (F.col("links") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame) -> Lookup:
    return Lookup.of(edges.groupBy("a").agg(F.min("b").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).select(F.col("a").alias("b"), "least")
    return min_neighbours.attach_to(edges, ["b"], "left").select(
        "a", F.coalesce("least", "b").alias("b")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
    with_min_neighbour = _min_neighbours(edges).attach_to(edges, ["a"])
    return with_min_neighbour.select(
        source.alias("a"), F.col("least").alias("b")
    ).distinct()
