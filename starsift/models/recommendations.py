"""Recommend the product families that an author is likely to review next.

A family's score is the number of authors who transitioned to it from the author's latest family,
plus a prior proportional to its reviewer count. Transition counts dominate where there is enough
data, and popularity dominates where they are sparse.

For an author with ``n`` reviewed families, the ``top_k`` unseen ones are always among the top
``n + top_k`` successors and the ``n + top_k`` most popular families. The results are therefore
exact, and the cost is linear in the size of the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from starsift.graph.journeys import author_journeys, count_family_transitions
from starsift.operators.joins import lookup_join
from starsift.operators.sliced_window import SlicedWindow
from starsift.operators.windows import top_per_group
from starsift.storage.scratch import materialize

# Authors with at most this many families are served from a shortlist that fits in one row.
SHORTLIST_HISTORY_LIMIT = 20

# Weight of the popularity prior, expressed as a number of observed transitions.
_PRIOR_TRANSITIONS = 100

# Subtracted from every transition count, since a single transition is mostly noise.
_TRANSITION_DISCOUNT = 0.8

# Maximum length of the rank array generated in a single row.
_RANKS_PER_ROW = 4096

_RANKING_ORDER = ("negated_score", "target")


def _score_transitions(journeys: DataFrame) -> DataFrame:
    """Score observed (``source``, ``target``) pairs. Null-source rows hold the prior alone."""
    popularity = materialize(
        journeys.groupBy(col("parent_asin").alias("target")).count()
    )
    prior = _PRIOR_TRANSITIONS * col("count") / popularity.agg(F.sum("count")).scalar()
    transitions = lookup_join(
        count_family_transitions(journeys), popularity, ["target"]
    )
    discounted_count = coalesce(col("weight") - _TRANSITION_DISCOUNT, lit(0))
    candidates = transitions.unionByName(popularity, allowMissingColumns=True)
    return materialize(
        candidates.select(
            "source", "target", (-prior - discounted_count).alias("negated_score")
        )
    )


def _build_shortlists(scores: DataFrame, length: int) -> DataFrame:
    """Build a ranked ``shortlist`` of the top-scoring families for each ``latest`` family."""
    popularity = scores.filter("source IS NULL")
    entries = collect_list(struct(*_RANKING_ORDER))
    most_popular = (
        popularity.orderBy(*_RANKING_ORDER).limit(length).agg(entries).scalar()
    )
    successors = (
        top_per_group(
            scores.filter("source IS NOT NULL"), ["source"], _RANKING_ORDER, length
        )
        .groupBy(col("source").alias("latest"))
        .agg(entries.alias("followers"))
    )
    merged = sort_array(concat(coalesce("followers", array()), most_popular))["target"]
    families = popularity.select(col("target").alias("latest")).join(
        successors, "latest", "left"
    )
    shortlist = F.slice(array_distinct(merged), 1, length)
    return families.select("latest", shortlist.alias("shortlist"))


def _recommend_from_shortlists(
    journeys: DataFrame, scores: DataFrame, top_k: int, history_limit: int
) -> DataFrame:
    """Recommend unseen shortlist entries to authors with at most ``history_limit`` families."""
    interaction = struct("first_reviewed", "parent_asin")
    # Keeping one extra family is enough to detect authors who exceed the limit.
    authors = (
        top_per_group(journeys, ["user_id"], ["parent_asin"], history_limit + 1)
        .groupBy("user_id")
        .agg(
            sort_array(collect_list(interaction), asc=False)["parent_asin"].alias(
                "known"
            )
        )
        .filter(array_size("known") <= history_limit)
        .withColumn("latest", get("known", 0))
    )
    unseen = F.slice(array_except("shortlist", "known"), 1, top_k)
    return (
        lookup_join(
            authors, _build_shortlists(scores, history_limit + top_k), ["latest"]
        )
        .select("user_id", posexplode(unseen).alias("position", "parent_asin"))
        .withColumn("position", col("position") + 1)
    )


def _recommend_for_long_histories(
    journeys: DataFrame, scores: DataFrame, top_k: int, history_limit: int
) -> DataFrame:
    """Recommend families to authors above ``history_limit``, spreading candidates across tasks."""
    score_window = SlicedWindow(["source"], _RANKING_ORDER)
    ranking = score_window.totals_before(score_window.slice(scores), {"rank": lit(1)})

    latest = F.max(struct("first_reviewed", "parent_asin"))["parent_asin"]
    start = col("start")
    max_rank = col("families") + top_k - 1
    candidate_ranks = (
        journeys.groupBy("user_id")
        .agg(count("*").alias("families"), latest.alias("latest"))
        .filter(col("families") > history_limit)
        .withColumn("source", explode(array("latest", lit(None))))
        .withColumn("start", explode(sequence(lit(0), max_rank, lit(_RANKS_PER_ROW))))
        .repartition("user_id", "start")
        .withColumn(
            "rank",
            explode(sequence(start, least(max_rank, start + _RANKS_PER_ROW - 1))),
        )
    )
    # Spark underestimates the size of exploded rows. A left join prevents it from broadcasting them.
    candidates = (
        lookup_join(candidate_ranks, ranking, ["source", "rank"])
        .groupBy("user_id", col("target").alias("parent_asin"))
        .agg(F.min("negated_score").alias("negated_score"))
    )
    unseen = lookup_join(candidates, journeys, ["user_id", "parent_asin"], "left_anti")
    sort_order = [asc_nulls_last("negated_score"), "parent_asin"]
    recommendations = top_per_group(unseen, ["user_id"], sort_order, top_k)
    return recommendations.select("user_id", "position", "parent_asin").dropna()


def recommend_families(
    history: DataFrame, top_k: int = 10, history_limit: int = SHORTLIST_HISTORY_LIMIT
) -> DataFrame:
    """Return the ``top_k`` families that each author has not reviewed, ranked by ``position``.

    ``history_limit`` only affects the query plan; the result is the same for any value.
    """
    journeys = author_journeys(history)
    args = journeys, _score_transitions(journeys), top_k, history_limit
    return _recommend_from_shortlists(*args).union(_recommend_for_long_histories(*args))
