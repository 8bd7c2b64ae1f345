"""Weighted PageRank and the product family influence scores derived from it."""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from starsift.errors import NotConvergedError
from starsift.graph.journeys import author_journeys, count_family_transitions
from starsift.operators.columns import union_by_name
from starsift.operators.joins import lookup_join
from starsift.storage.scratch import Scratch, materialize

# Iterations within one job reuse a single shuffle of the edges and need no intermediate checkpoint.
_ITERATIONS_PER_JOB = 4
_MAX_JOBS = 100

# Adjacency lists longer than this are split across multiple rows.
_LINKS_PER_ROW = 4096


def _index_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each node a numeric ``id`` as a cheaper join key, and sum its edge weights."""
    endpoints = [
        nodes.select("node"),
        edges.select(col("source").alias("node"), col("weight").alias("outgoing")),
        edges.select(col("target").alias("node"), col("weight").alias("incoming")),
    ]
    return (
        union_by_name(endpoints)
        .groupBy("node")
        .agg(
            coalesce(F.sum("incoming"), lit(0)).alias("incoming_weight"),
            F.sum("outgoing").alias("outgoing_weight"),
            ceil(count("outgoing") / _LINKS_PER_ROW).alias("parts"),
        )
        .withColumn("id", monotonically_increasing_id())
    )


def _build_transitions(indexed_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Build adjacency lists of ``receiver`` and transition probability (``share``) per ``id``.

    Every node also gets a zero-weight self-loop. This keeps the node and its previous score in
    the output of each iteration without a second join.
    """
    targets = indexed_nodes.select(
        col("node").alias("target"), col("id").alias("receiver")
    )
    sources = indexed_nodes.withColumnRenamed("node", "source")
    transitions = lookup_join(
        lookup_join(edges, targets, ["target"]), sources, ["source"]
    ).select(
        "id",
        pmod(xxhash64("receiver"), "parts").alias("part"),
        "receiver",
        (col("weight") / col("outgoing_weight")).alias("share"),
    )
    return (
        transitions.union(indexed_nodes.select("id", lit(0), "id", lit(0.0)))
        .groupBy("id", "part")
        .agg(collect_list(struct("receiver", "share")).alias("shares"))
        .drop("part")
    )


def _run_pagerank_iteration(
    transitions: DataFrame, scores: DataFrame, base_score: float, damping: float
) -> DataFrame:
    contributions = lookup_join(
        transitions, scores.select("id", "score"), ["id"], "inner"
    ).select(col("id").alias("sender"), "score", inline("shares"))
    return contributions.groupBy(col("receiver").alias("id")).agg(
        (base_score + damping * F.sum(col("share") * col("score"))).alias("score"),
        F.max(when(col("sender") == col("receiver"), col("score"))).alias("earlier"),
    )


def _iterate_until_converged(
    transitions: DataFrame,
    node_ids: DataFrame,
    num_nodes: int,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Run PageRank to convergence and return the normalized ``score`` for each ``id``."""
    score = col("score")
    previous_score = col("earlier")
    # A relative change can propagate for this many iterations before damping reduces it below the
    # smallest score. Half the tolerance is reserved for normalizing the scores to sum to 1.
    error_factor = math.log(num_nodes / (1 - damping)) / -math.log(damping) + 1 / (
        1 - damping
    )
    checkpoints = Scratch(node_ids.sparkSession)
    scores = node_ids.withColumn("score", lit(1.0))
    base_score = 1 - damping
    for _ in range(_MAX_JOBS):
        for _ in range(_ITERATIONS_PER_JOB):
            scores = _run_pagerank_iteration(transitions, scores, base_score, damping)
        metrics = Observation()
        scores = checkpoints.supersede(
            scores.observe(
                metrics,
                F.sum(score).alias("total"),
                avg(previous_score - score).alias("lost"),
                F.max(F.abs(score / previous_score - 1)).alias("change"),
            )
        )
        if metrics.get["change"] * error_factor <= tolerance / 2:
            return scores.select("id", (score / metrics.get["total"]).alias("score"))
        # Redistribute the score lost at dangling nodes evenly in subsequent iterations.
        base_score += metrics.get["lost"]
    raise NotConvergedError(
        f"PageRank did not settle in {_MAX_JOBS * _ITERATIONS_PER_JOB} steps"
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the ``incoming_weight`` and PageRank ``score`` of each ``node``.

    ``edges`` has ``source``, ``target`` and ``weight`` columns. Scores sum to 1, and a dangling
    node distributes its score evenly across all nodes. Iteration continues until every score is
    within the relative ``tolerance`` of the fixed point.
    """
    with Scratch(nodes.sparkSession) as scratch:
        edges = scratch.store(edges)
        indexed_nodes = materialize(_index_nodes(nodes, edges))
        num_nodes = indexed_nodes.count()
        if num_nodes == 0:
            return indexed_nodes.select(
                "node", "incoming_weight", lit(0.0).alias("score")
            )
        transitions = scratch.store(_build_transitions(indexed_nodes, edges))
        scores = _iterate_until_converged(
            transitions, indexed_nodes.select("id"), num_nodes, damping, tolerance
        )
    return indexed_nodes.join(scores, "id").select("node", "incoming_weight", "score")


def family_influence(reviews: DataFrame) -> DataFrame:
    """Score each product family by PageRank over authors' transitions between families."""
    families = reviews.select(col("parent_asin").alias("node"))
    ranked = pagerank(families, count_family_transitions(author_journeys(reviews)))
    return ranked.withColumnRenamed("node", "parent_asin")
