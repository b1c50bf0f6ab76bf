"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wryscope.execution import stored, aggregate_for_skew_join


def find_connected_components(
    edges: DataFrame, store: Callable[[DataFrame], DataFrame] = stored
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its connected component.

    ``edges`` has two columns of node ids. The number of iterations is logarithmic in the longest path, and the
    edge count never increases. Neighbours are only aggregated and joined, so the edges of a high-degree node
    do not need to fit in a single task.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("neighbour"),
    )
    edges = store(edges.filter(F.col("node") != F.col("neighbour")).distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(
        edges, ["node"], F.min("neighbour").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if the neighbour is smaller."""
    joined = edges.join(
        _find_min_neighbours(edges).toDF("neighbour", "smallest"), "neighbour", "left"
    )
    return joined.select("node", F.coalesce("smallest", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    larger_endpoint = F.when(
        F.col("neighbour") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("neighbour"))
    joined = edges.join(_find_min_neighbours(edges), "node", "left")
    return joined.select(
        larger_endpoint.alias("node"), F.col("smallest").alias("neighbour")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("n"), F.min("neighbour").alias("smallest"))
    )
    return nodes.filter(
        (F.col("smallest") < F.col("node")) & (F.col("n") > 1)
    ).isEmpty()
