"""Detect account rings that repeatedly give the same products the same rating on the same day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from starsift.functions.dates import to_utc_date
from starsift.functions.fingerprints import set_fingerprint
from starsift.graph.components import connected_components
from starsift.graph.overlaps import TILE_SIZE, candidate_pairs, common_elements
from starsift.operators.authors import filter_known_authors
from starsift.operators.joins import lookup_join
from starsift.storage.scratch import Scratch, materialize


def _find_shared_ratings(reviews: DataFrame) -> DataFrame:
    """Return each account's distinct (family, day, rating) tuples shared with another account."""
    rating_key = struct(
        "parent_asin", to_utc_date("review_date").alias("day"), "rating"
    )
    ratings = (
        filter_known_authors(reviews)
        .select("user_id", rating_key.alias("element"))
        .distinct()
    )
    shared_keys = ratings.groupBy("element").count().filter(col("count") > 1)
    return lookup_join(ratings, shared_keys, ["element"], "left_semi")


def _find_candidate_accounts(shared_ratings: DataFrame, min_families: int) -> DataFrame:
    """Return the accounts with shared ratings for at least ``min_families`` families.

    Accounts with identical rating sets are all linked to each other and counted in ``twins``.
    The lowest id (``owner``) represents them in the search, so duplicates add no search cost.
    """
    accounts = (
        shared_ratings.groupBy("user_id")
        .agg(
            set_fingerprint("element").alias("verdicts"),
            count_distinct("element.parent_asin").alias("families"),
        )
        .filter(col("families") >= min_families)
    )
    representatives = accounts.groupBy("verdicts").agg(
        F.min("user_id").alias("owner"), count("*").alias("twins")
    )
    return lookup_join(accounts, representatives, ["verdicts"]).select(
        "user_id", "owner", "twins"
    )


def account_rings(
    reviews: DataFrame, min_families: int = 3, crowd: int = TILE_SIZE
) -> DataFrame:
    """Return the ``ring_id``, ``ring_size`` and ``link_count`` of each linked account.

    Two accounts are linked if they gave the same rating on the same day to at least
    ``min_families`` families. A ring is a connected component, identified by its lowest account id.
    """
    with Scratch(reviews.sparkSession) as scratch:
        shared_ratings = scratch.store(_find_shared_ratings(reviews))
        candidates = materialize(_find_candidate_accounts(shared_ratings, min_families))
        representatives = candidates.filter("user_id = owner").select("owner", "twins")
        members = scratch.store(
            lookup_join(
                shared_ratings.toDF("owner", "element"),
                representatives,
                ["owner"],
                "left_semi",
            )
        )
        edges = materialize(
            common_elements(candidate_pairs(members, min_families, crowd), members)
            .groupBy("a", "b")
            .agg(count_distinct("element.parent_asin").alias("families"))
            .filter(col("families") >= min_families)
            .select("a", "b")
        )

    neighbors = edges.union(edges.select("b", "a")).toDF("node", "owner")
    node_stats = (
        lookup_join(neighbors, representatives, ["owner"])
        .groupBy("node")
        .agg(F.sum("twins").alias("partners"))
        .join(connected_components(edges), "node")
        .withColumnRenamed("node", "owner")
    )
    accounts = (
        lookup_join(candidates, node_stats, ["owner"])
        .select(
            "user_id",
            coalesce("component", "owner").alias("ring_id"),
            (coalesce("partners", lit(0)) + col("twins") - 1).alias("link_count"),
        )
        .filter(col("link_count") > 0)
    )
    ring_sizes = accounts.groupBy("ring_id").agg(count("*").alias("ring_size"))
    return lookup_join(accounts, ring_sizes, ["ring_id"]).select(
        "user_id", "ring_id", "ring_size", "link_count"
    )
