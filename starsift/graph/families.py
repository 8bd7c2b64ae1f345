"""Merge product families that share variants into product groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least

from starsift.graph.components import connected_components
from starsift.operators.joins import lookup_join
from starsift.storage.scratch import materialize


def merge_families(reviews: DataFrame) -> DataFrame:
    """Return each asin with its group's lowest id and variant, family and review counts.

    A variant in a single family adds no connections, so connected components only processes
    families and the few variants that moved between families or are families themselves.
    """
    pair_counts = materialize(reviews.groupBy("asin", "parent_asin").count())
    variants = pair_counts.groupBy("asin").agg(
        F.min("parent_asin").alias("node"), F.sum("count").alias("reviews")
    )
    families = pair_counts.select(col("parent_asin").alias("node")).distinct()

    # Treat each family as a member of itself, so a variant is linked to a family with the same id.
    memberships = pair_counts.select("asin", "parent_asin").union(
        families.select("node", "node")
    )
    edges = lookup_join(memberships, variants, ["asin"], "inner").select(
        "node", "parent_asin"
    )
    components = connected_components(edges.toDF("a", "b"))

    def with_component(nodes: DataFrame) -> DataFrame:
        joined = lookup_join(nodes, components, ["node"])
        return joined.withColumn("component", coalesce("component", "node"))

    variants = with_component(variants)
    groups = (
        variants.unionByName(with_component(families), allowMissingColumns=True)
        .groupBy("component")
        .agg(
            least(F.min("asin"), col("component")).alias("group_id"),
            count("asin").alias("variant_count"),
            count_if(col("asin").isNull()).alias("family_count"),
            F.sum("reviews").alias("group_review_count"),
        )
    )
    return lookup_join(
        variants.select("asin", "component"), groups, ["component"]
    ).drop("component")
