"""Cleaning rules: drop exact duplicates, invalid ratings and blank text, and fill null votes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from starsift.functions.fingerprints import row_fingerprint
from starsift.functions.labels import FEWEST_STARS, MOST_STARS, is_valid_rating
from starsift.functions.names import quoted
from starsift.functions.text import has_content
from starsift.operators.columns import require_columns
from starsift.operators.derive import (
    TIME_COLUMNS,
    derive_review_length,
    derive_review_time,
)

REQUIRED_COLUMNS = ("rating", "text", "helpful_vote", "timestamp")
COPY_COUNT_COLUMN = "_copies"


def has_valid_rating() -> Column:
    """Return whether a row passes the rating rule; never null."""
    return col("rating").isNotNull() & is_valid_rating(col("rating"))


def has_valid_text() -> Column:
    """Return whether a row passes the text rule; never null."""
    return col("text").isNotNull() & has_content(col("text"))


def is_valid_review() -> Column:
    """Return whether a row passes both the rating rule and the text rule; never null."""
    return has_valid_rating() & has_valid_text()


def drop_exact_duplicates(reviews: DataFrame) -> DataFrame:
    """Deduplicate on all columns, treating null as equal to null and NaN as equal to NaN."""
    return reviews.dropDuplicates()


def deduplicate_with_counts(
    df: DataFrame, keep: Sequence[Column] | None = None
) -> DataFrame:
    """Drop exact duplicates and record each row's occurrence count in ``_copies``.

    If ``keep`` is given, only those named expressions are returned with the count, and a
    fingerprint is shuffled in place of the rest of each row.
    """
    if keep is None:
        return df.groupBy(*map(quoted, df.columns)).agg(
            count("*").alias(COPY_COUNT_COLUMN)
        )
    fingerprint = row_fingerprint(df.schema)
    projected = df.select(
        *keep, *[expr.alias(name) for name, expr in fingerprint.items()]
    )
    return deduplicate_with_counts(projected).drop(*fingerprint)


def filter_ratings(
    reviews: DataFrame, minimum: float | None = None, maximum: float | None = None
) -> DataFrame:
    """Keep the reviews rated within the given inclusive bounds."""
    require_columns(reviews, ["rating"], "The rating filter")
    if minimum is not None:
        reviews = reviews.filter(col("rating") >= minimum)
    if maximum is not None:
        reviews = reviews.filter(col("rating") <= maximum)
    return reviews


def keep_valid_ratings(reviews: DataFrame) -> DataFrame:
    """Drop reviews whose rating is null, NaN or outside 1 to 5."""
    return filter_ratings(reviews, FEWEST_STARS, MOST_STARS)


def drop_blank_text(reviews: DataFrame, strict: bool = False) -> DataFrame:
    """Drop reviews whose text is null, empty or only spaces (any whitespace if ``strict``)."""
    return reviews.filter(has_content(col("text"), strict))


def keep_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a valid rating and non-blank text."""
    require_columns(reviews, REQUIRED_COLUMNS, "Cleaning")
    return reviews.filter(is_valid_review())


def fill_helpful_votes(reviews: DataFrame, value: int = 0) -> DataFrame:
    """Replace null votes with ``value``, leaving negative votes unchanged."""
    return reviews.withColumn("helpful_vote", coalesce("helpful_vote", lit(value)))


def fill_and_derive_columns(reviews: DataFrame) -> DataFrame:
    """Fill null votes in validated reviews and add the length and time columns."""
    return derive_review_time(derive_review_length(fill_helpful_votes(reviews)))


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Apply all cleaning rules and derive length and time; other columns pass through.

    Votes are filled after deduplication, so rows that differ only in null versus 0 votes are
    both kept.
    """
    return fill_and_derive_columns(drop_exact_duplicates(keep_valid_reviews(raw)))


def build_clean_view(raw: DataFrame) -> DataFrame:
    """Return the same rows as ``clean_reviews(raw)``, deduplicating on a raw row fingerprint.

    A query on this view shuffles only the columns it uses. In streaming, where a duplicate can
    arrive arbitrarily late, the state store holds 24 bytes per review instead of the full row.
    """
    fingerprint = row_fingerprint(raw.schema)
    fingerprinted = fill_and_derive_columns(
        keep_valid_reviews(raw).withColumns(fingerprint)
    )
    return fingerprinted.dropDuplicates(["timestamp", *fingerprint]).drop(*fingerprint)


def select_clean_columns(
    raw: DataFrame, *columns: str, **computed: Column
) -> DataFrame:
    """Clean raw reviews and return only the columns an analysis needs.

    The rows match ``clean_reviews(raw)``. Full-row deduplication would shuffle all review text;
    this shuffles only the requested columns, the timestamp and a fingerprint of the raw row.
    ``computed`` adds expressions over the review's own columns, evaluated before the shuffle.
    """
    fingerprint = row_fingerprint(raw.schema)
    fingerprinted = keep_valid_reviews(raw).withColumns(fingerprint)
    projection = dict.fromkeys(
        name for name in ("timestamp", *columns) if name not in TIME_COLUMNS
    )
    deduplicated = (
        derive_review_length(fill_helpful_votes(fingerprinted))
        .select(
            *projection,
            *[expr.alias(name) for name, expr in computed.items()],
            *fingerprint
        )
        .distinct()
    )
    if any(name in TIME_COLUMNS for name in columns):
        deduplicated = derive_review_time(deduplicated)
    return deduplicated.select(*columns, *computed)
