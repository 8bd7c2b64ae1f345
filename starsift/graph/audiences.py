"""Find related product families by the exact overlap of their reviewers.

The number of family pairs grows much faster than the number of reviews, so the full set is never
shuffled or stored. Families are hash-partitioned into blocks, and each pair of blocks forms a tile.
An author's families in the two blocks are sent to that tile as two short arrays. Each tile can then
count its pairs locally, and returns only the top matches for each family.
"""

import math

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from starsift.graph import tiles
from starsift.operators.authors import filter_known_authors
from starsift.operators.joins import lookup_join
from starsift.operators.windows import top_per_group
from starsift.storage.scratch import materialize

# Pickle by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(tiles)

# Authors who reviewed more than this many families in one block are treated as prolific.
PROLIFIC_AUTHOR_THRESHOLD = 256

# Approximate maximum number of (author, family) pairs per block, which bounds memory per tile.
MEMBERS_PER_BLOCK = 4_000_000

_MIN_BLOCKS = 8


def _index_families(members: DataFrame, num_blocks: int) -> DataFrame:
    """Return candidate families with their ``size``, ``block`` and in-block index ``number``."""
    block_window = Window.partitionBy("block").orderBy("family")
    return (
        members.groupBy("family")
        .agg(count("*").alias("size"))
        .filter(col("size") >= tiles.MIN_SHARED_AUTHORS)
        .withColumn("block", pmod(xxhash64("family"), lit(num_blocks)))
        .withColumn("number", row_number().over(block_window) - 1)
    )


def _tile_index() -> Column:
    """Return the zero-based tile index for the block pair (``block``, ``other``)."""
    low = least("block", "other")
    high = greatest("block", "other")
    return (high * (high + 1) / 2 + low).cast("int").alias("tile")


def _build_tile_strips(members: DataFrame, families: DataFrame) -> DataFrame:
    """List each author's families in both blocks of every ``tile`` where they have a pair."""
    strips = materialize(
        lookup_join(members, families, ["family"], "inner")
        .groupBy("user_id", "block")
        .agg(collect_list("number").alias("low"))
    )
    other_strips = strips.toDF("user_id", "other", "high")
    return (
        strips.join(other_strips.hint("merge"), "user_id")
        .filter("block < other OR block = other AND size(low) > 1")
        .select(_tile_index(), "low", "high")
    )


def _build_tile_families(families: DataFrame, num_blocks: int) -> DataFrame:
    """Return the families in each ``tile``, with flags for low and high block membership."""
    block, other = col("block"), col("other")
    block_flags = (block <= other).alias("low"), (block >= other).alias("high")
    replicated = families.withColumn(
        "other", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    return replicated.select(_tile_index(), "family", "size", "number", *block_flags)


def co_reviewed_families(
    reviews: DataFrame,
    top_k: int = 10,
    ordinary_families: int = PROLIFIC_AUTHOR_THRESHOLD,
    members_per_block: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return each family's ``top_k`` related families by Jaccard similarity of their authors.

    Related families must share at least two authors. All authors are counted, and the result does
    not depend on ``ordinary_families`` or ``members_per_block``.
    """
    author_families = filter_known_authors(reviews).select(
        "user_id", col("parent_asin").alias("family")
    )
    members = materialize(author_families.dropna().distinct())
    num_blocks = max(_MIN_BLOCKS, math.ceil(members.count() / members_per_block))
    families = materialize(_index_families(members, num_blocks))

    def group_by_tile(df: DataFrame) -> GroupedData:
        return df.repartitionById(math.comb(num_blocks + 1, 2), "tile").groupBy("tile")

    candidates = (
        group_by_tile(_build_tile_strips(members, families))
        .cogroup(group_by_tile(_build_tile_families(families, num_blocks)))
        .applyInArrow(
            lambda strips, tile_families: tiles.find_top_partners(
                strips, tile_families, top_k, ordinary_families
            ),
            tiles.PARTNERS_SCHEMA,
        )
    )
    return top_per_group(candidates, ["a"], [desc("jaccard"), "b"], top_k).select(
        col("a").alias("parent_asin"),
        "position",
        col("b").alias("related_asin"),
        col("shared").alias("shared_reviewers"),
        "jaccard",
    )
