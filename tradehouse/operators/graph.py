"""Connected components by alternating star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a
per-node minimum and a join, so no task holds a node's adjacency list in memory. The number of
iterations is logarithmic in the path length.
"""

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

from tradehouse.operators.joins import join_skewed
from tradehouse.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edge_list`` has two columns, one per endpoint. Self-loops are ignored.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    ).where("high != low")
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            roots = edges.select("low", "low").distinct()
            return edges.union(roots).toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if any."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_skewed(edges, parents, "low", how="left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        join_skewed(edges, _min_neighbours(edges), "high")
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.where("is_high = 1 AND edges > 1").isEmpty()
