"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.operators.joins import salted_join
from trailshelf.sources.scratch import materialize, release


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, parent``, mapping each node to the smallest node in its component. Roots get no row.

    ``input_edges`` has two columns of node ids. Each iteration shortens all paths by a constant factor
    and never increases the edge count, so long chains and large components both converge quickly.
    """
    edges = input_edges.toDF("one", "other").filter("one != other")
    edges = edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        previous_edges = edges
        large_star_edges = materialize(_large_star(edges), "edges")
        edges = materialize(_small_star(large_star_edges), "edges")
        release(previous_edges, large_star_edges)
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) AS degree"), F.expr("min(neighbour) AS smallest"))
    )
    return nodes.filter("smallest < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    adjacency = _symmetrize_edges(edges)
    min_neighbours = adjacency.groupBy("node").agg(
        F.expr("min(least(node, neighbour)) AS smallest")
    )
    joined = salted_join(adjacency.filter("neighbour > node"), min_neighbours, ["node"])
    return joined.selectExpr("neighbour AS node", "smallest AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.expr("min(parent) AS smallest"))
    joined = salted_join(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()
