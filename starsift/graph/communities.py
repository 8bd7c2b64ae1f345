"""Detect market segments as communities of product families with shared authors.

Uses the Louvain method from Blondel et al., "Fast unfolding of communities in large networks"
(2008): nodes move to the neighbouring community with the highest modularity gain, then communities
are merged the same way. Modularity discounts edges expected from degree alone, so a best seller
does not pull every family into one community.

Simultaneous moves can cancel out each other's gains, so each iteration is evaluated and accepted
only if it increases modularity.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from starsift.graph.blocks import EDGES_PER_BLOCK, BlockedGraph, join_copartitioned
from starsift.operators.authors import filter_known_authors
from starsift.operators.joins import lookup_join, with_group_size
from starsift.storage.scratch import Scratch, materialize

# An iteration or level with a modularity gain below this threshold is considered stalled.
MIN_MODULARITY_GAIN = 0.005

# Percentage of nodes allowed to move per iteration. If all moved, neighbours would just swap
# communities. A stalled iteration advances to the next percentage; the level ends after the last.
_MOVE_PERCENTAGES = (70, 35)

# Tie-breaker for equal gains: prefer the current community, then the one with the highest hash.
_CURRENT_COMMUNITY_BONUS = 1e-6


def _score_candidate_communities(
    edges: DataFrame, keys: list[str], total_weight: int
) -> DataFrame:
    """Score each node's candidate communities by modularity gain. ``keys`` identify a node."""
    candidates = edges.groupBy(*keys, "degree", "community", "volume").agg(
        F.sum("weight").alias("weight"), count("own").alias("stays")
    )

    degree = col("degree")
    is_current = col("stays")
    gain = col("weight") - degree * (
        (col("volume") - is_current * degree) / total_weight
    )
    tie_break = _CURRENT_COMMUNITY_BONUS * (is_current + F.hash("community") / 2.0**32)
    return candidates.groupBy(*keys, "degree").agg(
        max_by("community", is_current).alias("community"),
        max_by("community", gain + tie_break).alias("best"),
        F.sum(is_current * gain / total_weight).alias("worth"),
    )


def _find_best_communities(graph: BlockedGraph, nodes: DataFrame) -> DataFrame:
    """Add each node's ``best`` community and its current modularity contribution, ``worth``.

    The contributions sum to the modularity, up to an additive constant.
    """
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    # A sort-merge join keeps each community's rows adjacent, so they compress well.
    members = lookup_join(
        nodes.drop("degree"), volumes.hint("merge"), ["community"], "inner"
    )
    edges = graph.with_neighbours(members)
    non_hub_scores = _score_candidate_communities(
        edges.filter("NOT hub"), ["block", "node"], graph.total_weight
    )
    scored_nodes = join_copartitioned(non_hub_scores, graph.routes, "node").drop(
        "block"
    )
    if not graph.has_hubs:
        return scored_nodes
    hub_scores = broadcast(
        _score_candidate_communities(edges.filter("hub"), ["node"], graph.total_weight)
    )
    return scored_nodes.unionByName(
        lookup_join(graph.routes.drop("block"), hub_scores, ["node"], "inner")
    )


def _move_nodes(scored_nodes: DataFrame, percent: int, iteration: int) -> DataFrame:
    """Move a hash-sampled percentage of nodes to their best community."""
    should_move = pmod(xxhash64("node", lit(iteration)), lit(100)) < percent
    community = when(should_move, col("best")).otherwise(col("community"))
    return scored_nodes.select("node", "degree", "blocks", community.alias("community"))


def _run_local_moving(
    graph: BlockedGraph, min_gain: float, scratch: Scratch
) -> tuple[DataFrame, float]:
    """Run the local moving phase until it stalls.

    Returns each node's ``community`` and the modularity gain over singleton communities.
    """

    def evaluate(nodes: DataFrame) -> tuple[DataFrame, float]:
        scored_nodes = scratch.store(_find_best_communities(graph, nodes))
        return scored_nodes, scored_nodes.agg(F.sum("worth")).first()[0] or 0.0

    # The hub and non-hub branches reuse one shuffle only if node states are read from storage.
    initial_nodes = scratch.store(graph.nodes()) if graph.has_hubs else graph.nodes()
    best_nodes, initial_modularity = evaluate(
        initial_nodes.withColumn("community", col("node"))
    )
    best_modularity = initial_modularity
    iterations = itertools.count()
    for percent in _MOVE_PERCENTAGES:
        gain = min_gain
        while gain >= min_gain:
            updated_nodes, modularity = evaluate(
                _move_nodes(best_nodes, percent, next(iterations))
            )
            if (gain := modularity - best_modularity) > 0:
                best_nodes = updated_nodes
                best_modularity = modularity
    return best_nodes.select("node", "community"), best_modularity - initial_modularity


def _coarsen_graph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collapse each community into one node; intra-community edges become a self-loop."""
    for endpoint in ("node", "neighbour"):
        labels = nodes.select(col("node").alias(endpoint), "community")
        edges = (
            lookup_join(edges, labels, [endpoint], "inner")
            .drop(endpoint)
            .withColumnRenamed("community", endpoint)
        )
    return edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))


def modularity_communities(
    input_edges: DataFrame,
    min_gain: float = MIN_MODULARITY_GAIN,
    edges_per_block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Assign a ``community`` to each ``node`` in a (``source``, ``target``, ``weight``) edge list.

    Edges are treated as undirected. Communities are merged until a level improves modularity by
    less than ``min_gain``. The result does not depend on ``edges_per_block``.
    """
    if min_gain <= 0:
        raise ValueError("The least gain must be above 0, or the search could not end")
    forward_edges = input_edges.select("source", "target", "weight").toDF(
        "node", "neighbour", "weight"
    )
    with Scratch(input_edges.sparkSession) as scratch:

        def run_level(edges: DataFrame) -> tuple[DataFrame, float]:
            with BlockedGraph(edges, scratch, edges_per_block) as graph:
                return _run_local_moving(graph, min_gain, scratch)

        forward_edges = scratch.store(forward_edges)
        edges = forward_edges.union(forward_edges.select("neighbour", "node", "weight"))
        level_assignment, gain = run_level(edges)
        assignment = level_assignment
        while gain >= min_gain:
            edges = scratch.store(_coarsen_graph(edges, level_assignment))
            level_assignment, gain = run_level(edges)
            members = lookup_join(
                assignment.toDF("member", "node"), level_assignment, ["node"]
            )
            assignment = members.select(col("member").alias("node"), "community")
        return materialize(assignment)


def family_communities(
    reviews: DataFrame, min_gain: float = MIN_MODULARITY_GAIN
) -> DataFrame:
    """Return each family's community id (the member with the most authors) and community size.

    Detection runs on the bipartite author-family graph, which connects all families with a common
    author using only one edge per (author, family) pair. A family with no shared authors forms a
    singleton community.
    """
    # Use hashes as node ids because they aggregate much faster than strings. A hash collision
    # only puts the two nodes in the same community.
    endpoints = [xxhash64("user_id", lit("author")), xxhash64("parent_asin")]
    author_families = (
        filter_known_authors(reviews)
        .select(*endpoints)
        .toDF("source", "target")
        .distinct()
    )
    edges = with_group_size(author_families, ["source"], "families").filter(
        "families > 1"
    )
    communities = modularity_communities(edges.withColumn("weight", lit(1)), min_gain)
    reviewer_counts = (
        reviews.groupBy("parent_asin")
        .agg(count_distinct("user_id").alias("reviewer_count"))
        .withColumn("node", xxhash64("parent_asin"))
    )
    families = lookup_join(reviewer_counts, communities, ["node"]).withColumn(
        "community", coalesce("community", "node")
    )
    most_authors_first = struct(-col("reviewer_count"), "parent_asin")
    summaries = families.groupBy("community").agg(
        min_by("parent_asin", most_authors_first).alias("community_id"),
        count("*").alias("community_size"),
    )
    return lookup_join(families, summaries, ["community"]).select(
        "parent_asin", "community_id", "community_size", "reviewer_count"
    )
