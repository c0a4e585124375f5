"""Connected components using the large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The iteration count grows with the logarithm of a component's size, not its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from tickvault.execution import materialize
from tickvault.operators.joins import join_summary


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``(node, peer)`` edges, return ``(node, root)`` rows, where ``root`` is the component's minimum node.

    Root nodes do not get a row of their own.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("peer", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "peer").alias("node"), least("node", "peer").alias(
        "peer"
    )
    return edges.where(col("node") != col("peer")).select(*endpoints).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("peer", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("peer"), col("node")).alias("least")
    )
    return join_summary(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        col("peer") > col("node")
    )
    return _canonicalize_edges(
        larger_neighbours.select(col("peer").alias("node"), col("least").alias("peer"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    endpoints = explode(array("node", "peer")).alias("node")
    return _canonicalize_edges(
        _with_min_neighbour(edges).select(endpoints, col("least").alias("peer"))
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("peers"), F.min("peer").alias("least"))
    )
    return node_stats.where((col("peers") > 1) & (col("least") < col("node"))).isEmpty()
