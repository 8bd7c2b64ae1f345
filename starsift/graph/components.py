"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never increases, and the number of iterations is logarithmic in component size, so long
chains also converge. Each step is an aggregation and a join; no adjacency lists are built.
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

from starsift.operators.joins import lookup_join
from starsift.storage.scratch import Scratch


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
    child = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(child.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return nodes.filter("points = 1 AND edges > 1").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` for an edge list with columns ``a`` and ``b``.

    A component is identified by its smallest node id. Nodes with only self-loops are excluded.
    """
    scratch = Scratch(input_edges.sparkSession)
    edges = scratch.store(
        input_edges.filter(col("a") != col("b")).select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        )
    )
    while True:
        edges = scratch.supersede(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            break
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")
