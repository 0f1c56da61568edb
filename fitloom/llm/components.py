"""Distributed connected components using alternating large-star/small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from fitloom.runtime.workspace import Store


def connected_components(pairs: DataFrame, store: Store) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    ``pairs`` has two columns of node ids. Each step computes a minimum with partial aggregation
    before the shuffle, then joins two materialized tables so Spark can split skewed partitions.
    """
    larger = greatest(*pairs.columns)
    smaller = least(*pairs.columns)
    edges = pairs.where(larger > smaller).select(
        larger.alias("node"), smaller.alias("root")
    )
    edges = store(edges.distinct())
    while not _is_forest_of_stars(edges):
        edges = store(_small_star(store(_large_star(edges, store)), store))
    return edges


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour must have degree one."""
    nodes = edges.select(posexplode(array("root", "node")).alias("is_leaf", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("n")
    )
    return degrees.where((col("is_leaf") == 1) & (col("n") > 1)).count() == 0


def _min_neighbours(edges: DataFrame, store: Store) -> DataFrame:
    return store(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame, store: Store) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _min_neighbours(edges, store).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, store), "node")
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()
