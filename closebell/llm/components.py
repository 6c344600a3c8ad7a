"""Connected components of a graph represented as a DataFrame of edges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.skew import join_skewed
from closebell.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Root nodes have no output row.

    Each edge has a ``node`` and a smaller ``parent``. The small-star and large-star steps of Kiveris et al. (2014)
    alternate until every component is a star. Neither step increases the edge count, and both use min aggregations
    instead of collecting adjacency lists.
    """
    edges = materialize(
        edges.select("node", "parent").distinct().withColumn("moved", F.lit(True))
    )
    while not edges.filter("moved").isEmpty():
        edges = _large_star(_small_star(edges))
        edges = materialize(
            edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
        )
    return edges.select("node", F.col("parent").alias("root"))


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to at most one per node, preserving connectivity. Return the nodes and their smaller parents."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's smallest parent."""
    joined = join_skewed(
        edges, edges.groupBy("node").agg(F.min("parent").alias("least")), "node"
    )
    moved = F.col("parent") != F.col("least")
    node = F.when(moved, F.col("parent")).otherwise(F.col("node"))
    return joined.select(
        node.alias("node"), F.col("least").alias("parent"), moved.alias("moved")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to the node's smallest parent."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("least"))
        .withColumnRenamed("node", "parent")
    )
    joined = join_skewed(edges, min_parents, "parent", "left")
    moved = F.col("moved") | F.col("least").isNotNull()
    return joined.select(
        "node", F.coalesce("least", "parent").alias("parent"), moved.alias("moved")
    )
