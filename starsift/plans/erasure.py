"""Process erasure requests by deleting authors' reviews and recomputing product aggregates."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count_distinct, struct

from starsift.operators.authors import filter_known_authors
from starsift.operators.joins import lookup_join
from starsift.operators.summaries import product_performance
from starsift.plans.layout import OutputLayout
from starsift.plans.maintenance import product_bucket
from starsift.sinks.reports import write_report
from starsift.sinks.tables import YEAR_COLUMN
from starsift.storage.keyed_table import KeyedTable
from starsift.storage.scratch import Scratch, materialize
from starsift.storage.year_table import FILE_BYTES, YearTable, in_years

_PRODUCT_SCHEMA = "asin string, review_count bigint, average_rating double, average_helpful_votes double"


@dataclass(frozen=True)
class ErasureReport:
    """Counts of distinct requests, requests with no matching review, and deleted reviews."""

    requests: int
    requests_without_review: int
    erased_reviews: int


def product_table(spark: SparkSession, layout: OutputLayout) -> KeyedTable:
    """Return the per-asin aggregate table, initializing it from stored reviews on first use."""
    products = KeyedTable(
        spark, layout.product_table, _PRODUCT_SCHEMA, ["asin"], product_bucket()
    )
    reviews = YearTable(spark, layout.clean_reviews).read()
    products.initialize(product_performance(reviews, "variant"))
    return products


def erase_authors(
    requests: DataFrame, layout: OutputLayout
) -> tuple[ErasureReport, DataFrame]:
    """Delete all reviews for each ``user_id`` in ``requests`` from a year-partitioned table.

    Returns the saved report and the ``erased_count`` of each affected asin. Only partitions with
    matching reviews are rewritten, and the reviews are physically removed from the table's files.
    Null, duplicate and unmatched requests have no effect.

    Product aggregates are recomputed first, from the remaining reviews. This makes an interrupted
    run safe to retry: until the reviews are deleted, it finds the same products to update.
    """
    spark = requests.sparkSession
    table = YearTable(spark, layout.clean_reviews)
    products = product_table(spark, layout)
    reviews = table.read()
    with Scratch(spark) as scratch:
        authors = scratch.store(
            filter_known_authors(requests).select("user_id").distinct()
        )
        matched_reviews = lookup_join(reviews, authors, ["user_id"], "left_semi")
        match_counts = scratch.store(
            matched_reviews.groupBy("user_id", "asin", YEAR_COLUMN).count()
        )
        erased_by_asin = materialize(
            match_counts.groupBy("asin").agg(F.sum("count").alias("erased_count"))
        )
        erased_count, matched_author_count, affected_years = match_counts.agg(
            F.sum("count"), count_distinct("user_id"), collect_set(struct(YEAR_COLUMN))
        ).first()
        if affected_years:
            remaining = lookup_join(reviews, authors, ["user_id"], "left_anti")
            aggregates = product_performance(
                lookup_join(remaining, erased_by_asin, ["asin"], "semi"), "variant"
            )
            products.commit(
                lookup_join(erased_by_asin, aggregates, ["asin"]).fillna(
                    {"review_count": 0}
                )
            )
            file_stats = table.files()
            files_per_year = {
                year: math.ceil(file_stats[year][1] / FILE_BYTES)
                for (year,) in affected_years
            }
            table.rewrite(remaining.filter(in_years(files_per_year)), files_per_year)
        request_count = authors.count()
    report = ErasureReport(
        request_count, request_count - matched_author_count, erased_count or 0
    )
    write_report(spark, layout.report("erasure"), report)
    return report, erased_by_asin
