"""A block-partitioned graph for jobs that iterate over its edges many times.

Edges are partitioned into blocks once and cached, so iterations never shuffle them. Instead, each
node's state is sent once to every block that has an edge to that node.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sort_array,
    when,
)

from starsift.operators.columns import union_by_name
from starsift.operators.joins import lookup_join
from starsift.storage.scratch import Scratch

EDGES_PER_BLOCK = 2_000_000

# A node is a hub if its edges would fill more than this fraction of a block.
_HUB_SHARE = 0.25


def join_copartitioned(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join two DataFrames that are co-partitioned by block, without shuffling either."""
    right = right.withColumnsRenamed({"block": "_block", key: "_key"}).hint(
        "shuffle_hash"
    )
    conditions = [col("block") == col("_block"), col(key).eqNullSafe(col("_key"))]
    return left.join(right, conditions).drop("_block", "_key")


class BlockedGraph:
    """Weighted edges from ``node`` to ``neighbour``, cached for the duration of a ``with`` block.

    ``edges`` holds each edge with its node's ``degree``. Edges are assigned to a ``block`` by node,
    or by neighbour if the node is a ``hub``. Input self-loops only count toward the degree; in
    their place, every node gets one zero-weight self-loop flagged ``own``. ``routes`` is the
    routing table, listing the ``blocks`` in which each node appears as a neighbour.
    """

    def __init__(
        self, edges: DataFrame, scratch: Scratch, edges_per_block: int = EDGES_PER_BLOCK
    ):
        aggregates = F.sum("weight").alias("degree"), count("*").alias("edges")
        nodes = scratch.store(edges.groupBy("node").agg(*aggregates))
        total_weight, num_edges, max_edges = nodes.agg(
            F.sum("degree"), F.sum("edges"), F.max("edges")
        ).first()
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        hub_threshold = _HUB_SHARE * edges_per_block
        self._blocks = max(parallelism, math.ceil((num_edges or 0) / edges_per_block))
        self.total_weight = total_weight or 1
        self.has_hubs = (max_edges or 0) > hub_threshold

        hubs = nodes.filter(col("edges") > hub_threshold).select("node", "degree")
        self_loops = nodes.selectExpr(
            "node", "node AS neighbour", "0 AS weight", "true AS own"
        )
        all_edges = lookup_join(
            union_by_name([edges, self_loops]), broadcast(hubs), ["node"]
        )
        is_hub = col("degree").isNotNull()
        partition_key = when(is_hub, col("neighbour")).otherwise(col("node"))
        degree = coalesce(
            "degree", F.sum("weight").over(Window.partitionBy("block", "node"))
        )
        self.edges = (
            self._dealt(all_edges, self._block_of(partition_key))
            .withColumns({"hub": is_hub, "degree": degree})
            .filter("own OR node <> neighbour")
        )
        node_blocks = self.edges.select(
            "block", col("neighbour").alias("node")
        ).distinct()
        routes = node_blocks.repartition("node").groupBy("node")
        routes = routes.agg(sort_array(collect_list("block")).alias("blocks"))
        self.routes = self._dealt(routes, self._block_of(col("node")))

    def __enter__(self) -> "BlockedGraph":
        for df in (self.edges, self.routes):
            # Spark only uses a cached DataFrame's partitioning after it has been materialized.
            df.persist().count()
        return self

    def __exit__(self, *exc_info) -> None:
        for df in (self.routes, self.edges):
            df.unpersist()

    def nodes(self) -> DataFrame:
        """Return each ``node`` with its ``degree`` and the ``blocks`` that need its state."""
        degrees = self.edges.filter("own").select("block", "node", "degree")
        return join_copartitioned(degrees, self.routes, "node").drop("block")

    def with_neighbours(self, states: DataFrame) -> DataFrame:
        """Join each edge to its neighbour's state. ``states`` must have ``node`` and ``blocks``."""
        messages = states.withColumn("block", explode("blocks")).drop("blocks")
        messages = self._dealt(
            messages.withColumnRenamed("node", "neighbour"), col("block")
        )
        return join_copartitioned(self.edges, messages, "neighbour")

    def _block_of(self, node: Column) -> Column:
        return pmod(F.hash(node), lit(self._blocks))

    def _dealt(self, df: DataFrame, block: Column) -> DataFrame:
        return df.withColumn("block", block).repartitionById(self._blocks, "block")
