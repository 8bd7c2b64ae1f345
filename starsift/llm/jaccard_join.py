"""An exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

Pairwise document overlaps are the product of the incidence matrix with its transpose. Identical
matrix rows, such as exact duplicates, collapse into one *node*. Nodes are partitioned into blocks
of bounded size, with similar nodes colocated. Two blocks form a tile only if their prefixes share
a column, and a tile receives only the rows with such a column. Each pair belongs to one tile,
where its overlap is accumulated and compared with the minimum implied by the two set sizes.

Pairs are never materialized as rows: each tile returns link counts and a spanning forest.
"""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starsift.functions.fingerprints import fingerprint
from starsift.graph.components import connected_components
from starsift.llm.block_product import LINKS_SCHEMA, link_tiles
from starsift.llm.exchange import Exchange
from starsift.llm.incidence import incidence_matrix
from starsift.llm.jobs import with_row_key, deduplicate_by_key, store
from starsift.operators.joins import lookup_join

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75

# Approximate limit on matrix entries per block; each row adds an overhead of 128 entries.
_BLOCK_ENTRIES, _ROW_ENTRIES = 2**17, 128
_MIN_BLOCK_ROWS = 64

# Each column's list of blocks is split into shards of at most roughly this size.
_LISTED_BLOCKS = 8192


def _build_nodes(candidates: DataFrame, tasks: int) -> DataFrame:
    """Deduplicate matrix rows and assign each a ``node`` ID, ``copies`` count and ``block``.

    The smallest ID among a row's more frequent columns is a MinHash, which near-duplicates tend to
    share. Rows with the same MinHash (a ``family``) are split into enough blocks that each fits in
    a task and every task gets a tile.
    """
    pattern_cols = ["n_shingles", "n_shared", "columns", "weights", "prefix"]
    nodes = candidates.groupBy("pattern").agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
        *[first(name).alias(name) for name in pattern_cols],
    )
    min_hash = array_min(F.slice("columns", size("prefix"), size("columns")))
    nodes = nodes.withColumn("family", min_hash)
    blocks_for_size = F.sum(size("columns") + _ROW_ENTRIES) / _BLOCK_ENTRIES
    blocks_for_parallelism = least(
        count("*") / _MIN_BLOCK_ROWS, lit(math.sqrt(2 * tasks))
    )
    block_counts = nodes.groupBy("family").agg(
        ceil(greatest(blocks_for_size, blocks_for_parallelism)).alias("blocks")
    )
    return lookup_join(nodes, block_counts, ["family"], "inner").withColumns(
        {
            "block": xxhash64("family", pmod(xxhash64("pattern"), "blocks")),
            "node": monotonically_increasing_id(),
        }
    )


def _replicate_to_tiles(nodes: DataFrame) -> DataFrame:
    """Replicate each node once per block that may contain a match, including its own block."""
    postings = nodes.select("node", "block", inline("prefix"))
    shard = pmod("block", ceil(col("frequency") / _LISTED_BLOCKS))
    block_lists = (
        postings.groupBy("column", "frequency", shard)
        .agg(
            sort_array(collect_set("block")).alias("partners"),
            count("*").alias("nodes"),
        )
        .filter((col("nodes") > 1) | (col("frequency") > _LISTED_BLOCKS))
        .select("column", "partners")
    )
    # Most of a node's columns have the same block list, so deduplicate the lists before exploding.
    candidate_blocks = (
        lookup_join(postings, block_lists, ["column"], "inner")
        .select("node", "partners")
        .distinct()
    )
    candidate_blocks = candidate_blocks.select(
        "node", explode("partners").alias("partner")
    ).distinct()
    return nodes.join(candidate_blocks, "node").select(
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        *["block", "node", "copies", "n_shingles", "columns", "weights"],
    )


def _compute_node_components(
    nodes: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each pattern whose documents have any links."""
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    external_link_counts = links.groupBy("node").agg(F.sum("n_links").alias("outside"))
    # Documents in one node have the same shared shingles, but each may also have unique ones.
    p, q = threshold.as_integer_ratio()
    meets_threshold = col("n_shared") * (p + q) >= col("n_shingles") * 2 * p
    internal_link_count = when(meets_threshold, col("copies") - 1).otherwise(0)
    linked_nodes = (
        nodes.join(components, "node", "left")
        .join(external_link_counts, "node", "left")
        .select(
            "pattern",
            "first_id",
            coalesce("component", "node").alias("component"),
            (internal_link_count + coalesce("outside", lit(0))).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_nodes = lookup_join(linked_nodes, component_ids, ["component"], "inner")
    return labeled_nodes.select("pattern", "component_id", "n_links")


def _assign_components(
    docs: DataFrame, shingle_words: int, similarity: float
) -> DataFrame:
    threshold = Fraction(similarity).limit_denominator(10**6)
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the similarity must be above 0 and at most 1"
        )
    exchange = Exchange.sized_for(docs)
    matrix = incidence_matrix(docs, exchange, shingle_words, threshold)
    is_candidate = col("doc_id").isNotNull() & (size("prefix") > 0)
    row_fingerprint = fingerprint(struct("n_shingles", "columns"))
    candidates = matrix.filter(is_candidate).withColumn("pattern", row_fingerprint)

    nodes = store(_build_nodes(candidates, exchange.tasks))
    tiles = _replicate_to_tiles(nodes).repartition(exchange.tasks, "low", "high")
    tiles = tiles.sortWithinPartitions("low", "high", "node")
    links = store(tiles.mapInArrow(partial(link_tiles, threshold), LINKS_SCHEMA))

    labeled_candidates = lookup_join(
        candidates, _compute_node_components(nodes, links, threshold), ["pattern"]
    )
    return labeled_candidates.unionByName(
        matrix.filter(~is_candidate), allowMissingColumns=True
    ).select(
        "doc_id",
        "key",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Each document is ASCII-lowercased and represented as a set of ``shingle_words``-word shingles;
    a shorter text is a single shingle. Two rows are linked when their Jaccard similarity is at
    least ``similarity``. ``component_id`` is the smallest ``doc_id`` in the connected component.
    Shingles are compared by hash, each with a collision probability of about 1e-13.

    Null texts and texts without words have no shingles or links; long texts are not truncated. A
    row with a null ``doc_id`` has no links and a null component. Duplicate rows are treated like
    any other exact copies. Empty input produces empty output, and other columns are ignored.
    """
    return _assign_components(docs, shingle_words, similarity).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each :func:`jaccard_groups` cluster.

    All columns are preserved, and documents without links are kept. Rows with the same ``doc_id``
    and text are deduplicated.
    """
    duplicates = _assign_components(docs, shingle_words, similarity).filter(
        "doc_id <> component_id"
    )
    return (
        deduplicate_by_key(with_row_key(docs, "text"))
        .join(duplicates, "key", "left_anti")
        .select("doc.*")
    )
