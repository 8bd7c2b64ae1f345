"""Graph queries over products and reviewers."""

from pyspark.sql import DataFrame, SparkSession

from starsift.graph.audiences import co_reviewed_families
from starsift.graph.communities import family_communities
from starsift.graph.families import merge_families
from starsift.graph.influence import family_influence
from starsift.graph.rings import account_rings
from starsift.queries.common import CLEAN_CTE
from starsift.sources.tables import read_clean, read_valid

# Label each node in the symmetric edge list ``links (a, b)`` with its minimum reachable node ID.
_CONNECTED_COMPONENTS_CTE = """reach (node, reached) AS (
    SELECT a, a FROM links
    UNION SELECT b, reached FROM reach JOIN links ON node = a WHERE reached < b
), components AS (
    SELECT node, min(reached) AS component FROM reach GROUP BY node
)"""


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 related families per product family by Jaccard similarity of reviewers."""
    return co_reviewed_families(read_valid(spark, data_dir))


CO_REVIEWED_PRODUCTS_SQL = f"""
WITH {CLEAN_CTE}, audiences AS (
    SELECT parent_asin, user_id, count(*) OVER (PARTITION BY parent_asin) AS size
    FROM (SELECT DISTINCT parent_asin, user_id FROM clean WHERE user_id IS NOT NULL)
), pairs AS (
    SELECT a.parent_asin, b.parent_asin AS related_asin, count(*) AS shared_reviewers,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.parent_asin <> b.parent_asin
    GROUP BY a.parent_asin, b.parent_asin, a.size, b.size HAVING count(*) >= 2
)
SELECT parent_asin,
       row_number() OVER (PARTITION BY parent_asin ORDER BY jaccard DESC, related_asin)::INT
           AS position,
       related_asin, shared_reviewers, jaccard
FROM pairs QUALIFY position <= 10
"""


def merge_product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each variant to a product group by merging families connected by shared variants."""
    return merge_families(read_clean(spark, data_dir, "asin", "parent_asin"))


MERGE_PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE {CLEAN_CTE}, links (a, b) AS (
    FROM (SELECT asin, parent_asin FROM clean UNION SELECT parent_asin, asin FROM clean)
), {_CONNECTED_COMPONENTS_CTE}, members AS (
    SELECT asin, parent_asin, component AS group_id FROM clean JOIN components ON node = asin
), totals AS (
    SELECT group_id, count(DISTINCT asin) AS variant_count,
           count(DISTINCT parent_asin) AS family_count, count(*) AS group_review_count
    FROM members GROUP BY group_id
)
SELECT DISTINCT asin, totals.* FROM members JOIN totals USING (group_id)
"""


def reviewer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect account groups that repeatedly rate the same products identically on the same day."""
    return account_rings(read_valid(spark, data_dir))


REVIEWER_RINGS_SQL = f"""
WITH RECURSIVE {CLEAN_CTE}, links AS (
    SELECT one.user_id AS a, other.user_id AS b
    FROM clean one JOIN clean other USING (parent_asin, review_day, rating)
    WHERE one.user_id <> other.user_id GROUP BY ALL HAVING count(DISTINCT parent_asin) >= 3
), {_CONNECTED_COMPONENTS_CTE}
SELECT node AS user_id, component AS ring_id, count(*) OVER (PARTITION BY component) AS ring_size,
       count(*) AS link_count
FROM components JOIN links ON node = a GROUP BY node, component
"""


def product_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of reviewer transitions between product families."""
    return family_influence(read_valid(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect product family communities from shared reviewers, without using the catalog."""
    return family_communities(read_valid(spark, data_dir))
