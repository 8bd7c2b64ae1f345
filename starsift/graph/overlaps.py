"""Set overlap join that uses prefix filtering to avoid pairing all sets with a common element.

A ``members`` table has one distinct row per set ``owner`` and ``element``. The search is exact;
the thresholds below only select the cheapest strategy for finding each pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starsift.operators.columns import union_by_name
from starsift.operators.joins import lookup_join, tiled_join, with_group_size
from starsift.operators.windows import top_per_group
from starsift.storage.scratch import materialize

# Maximum number of owners paired with each other in one task.
TILE_SIZE = 256


def _generate_tiled_pairs(grouped: DataFrame, tile_size: int) -> DataFrame:
    """Self-join the owners of each ``group`` in tiles of about ``tile_size`` owners per side."""
    num_tiles = ceil(col("group_size") / tile_size)
    owner_tile = pmod(xxhash64("owner"), num_tiles)
    all_tiles = explode(sequence(lit(0).cast("long"), num_tiles - 1))
    owner = col("owner")
    left = grouped.select("group", owner, owner_tile, all_tiles).toDF(
        "group", "a", "row", "column"
    )
    right = left.toDF("group", "b", "column", "row")
    return left.join(right, ["group", "row", "column"]).filter("a < b").select("a", "b")


def _add_frequency_order(members: DataFrame, shared: int) -> DataFrame:
    """Compute each element's frequency sort key (``rarity``) and its rank within the owner's set.

    The rank, ``commoner``, counts the owner's more frequent elements. It is capped at
    ``shared - 1``, which is all the prefix filter needs.
    """
    ranked = with_group_size(members, ["element"], "holders").select(
        "owner", struct("holders", "element").alias("rarity")
    )
    most_frequent = top_per_group(ranked, ["owner"], [desc("rarity")], shared - 1)
    num_more_frequent = coalesce("position", lit(shared)) - 1
    return lookup_join(ranked, most_frequent, ["owner", "rarity"]).select(
        "owner", "rarity", num_more_frequent.alias("commoner")
    )


def candidate_pairs(
    members: DataFrame, shared: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return distinct owner pairs ``a < b``, including all with an overlap of at least ``shared``.

    A matching pair is joined on its rarest common element, which both sets follow with
    ``shared - 1`` more frequent ones. An owner's most frequent elements, the hot keys, are
    therefore excluded from the initial join keys. Oversized groups are split by an additional
    common element until they are small or all their pairs are true matches. The occasional owner
    in very many oversized groups would make that split quadratic, so it is joined to those groups
    directly instead.
    """
    ranked = _add_frequency_order(members, shared)
    prefixes = ranked.filter(col("commoner") >= shared - 1).select(
        "owner", "rarity", xxhash64("rarity").alias("group")
    )
    grouped, pair_dfs = prefixes, []
    for remaining in reversed(range(shared)):
        grouped = materialize(with_group_size(grouped, ["group"], "group_size"))
        needs_split = (col("group_size") > tile_size) & lit(remaining > 0)
        pair_dfs.append(_generate_tiled_pairs(grouped.filter(~needs_split), tile_size))
        oversized = grouped.filter(needs_split)
        if oversized.isEmpty():
            break

        with_counts = with_group_size(oversized, ["owner"], "crowds")
        hot_owners = with_counts.filter(col("crowds") > tile_size).select(
            "group", col("owner").alias("other")
        )
        pair_dfs.append(
            tiled_join(
                oversized.select("group", "owner"), hot_owners, "group", tile_size
            )
            .filter("owner <> other")
            .select(
                least("owner", "other").alias("a"),
                greatest("owner", "other").alias("b"),
            )
        )
        extensions = ranked.filter(col("commoner") >= remaining - 1).select(
            "owner", col("rarity").alias("further")
        )
        grouped = (
            lookup_join(
                with_counts.filter(col("crowds") <= tile_size),
                extensions,
                ["owner"],
                "inner",
            )
            .filter(col("further") > col("rarity"))
            .withColumn("group", xxhash64("group", "further"))
            .select("owner", col("further").alias("rarity"), "group")
        )
    return union_by_name(pair_dfs).distinct()


def common_elements(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per pair ``a``, ``b`` and ``element`` in the intersection of their sets.

    The smaller set probes the larger one, so a very large set adds no cost per pair.
    """
    sizes = members.groupBy("owner").count()
    for side in ("a", "b"):
        pairs = lookup_join(pairs, sizes.toDF(side, f"size_{side}"), [side], "inner")
    a = col("a")
    b = col("b")
    a_is_smaller = col("size_a") <= col("size_b")
    oriented = pairs.select(
        a,
        b,
        when(a_is_smaller, a).otherwise(b).alias("owner"),
        when(a_is_smaller, b).otherwise(a).alias("larger"),
    )
    probes = lookup_join(oriented, members, ["owner"], "inner").select(
        a, b, "element", col("larger").alias("owner")
    )
    return lookup_join(probes, members, ["owner", "element"], "left_semi").drop("owner")
