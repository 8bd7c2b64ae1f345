"""Labels used to group reviews in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    bit_count,
    coalesce,
    element_at,
    grouping_id,
    lit,
    nullif,
    when,
)

FEWEST_STARS, MOST_STARS = 1, 5
HIGH_RATING = 4
NEUTRAL_RATING = 3
LOW_RATING = 2

# Sentiment labels.
POSITIVE = "Positive"
NEUTRAL = "Neutral"
NEGATIVE = "Negative"

# Customer type labels.
VERIFIED = "Verified Purchase"
NON_VERIFIED = "Non-Verified Purchase"

# Length categories in ascending order, mapped to their minimum text length.
LENGTH_CATEGORIES = {
    "Very Short (<50)": 0,
    "Short (50-199)": 50,
    "Medium (200-499)": 200,
    "Long (500-999)": 500,
    "Very Long (1000+)": 1000,
}


def is_valid_rating(rating: Column) -> Column:
    """Check that a rating is from 1 to 5, fractions included. NaN is invalid; null returns null."""
    return rating.between(FEWEST_STARS, MOST_STARS)


def sentiment(rating: Column) -> Column:
    """Return Positive for 4+ stars, Neutral for exactly 3, otherwise Negative (including 3.5)."""
    return (
        when(rating >= HIGH_RATING, POSITIVE)
        .when(rating == NEUTRAL_RATING, NEUTRAL)
        .otherwise(NEGATIVE)
    )


def rating_band(rating: Column) -> Column:
    """Return 'high' for 4 or more stars, 'low' for 2 or fewer, otherwise 'middle'."""
    return (
        when(rating >= HIGH_RATING, "high")
        .when(rating <= LOW_RATING, "low")
        .otherwise("middle")
    )


def is_verified(flag: Column) -> Column:
    """Check for boolean true or the string 'true' (case-insensitive, not trimmed); never null."""
    return flag.cast("string").rlike(r"(?i)\Atrue\z").eqNullSafe(True)


def customer_type(verified: Column) -> Column:
    """Map a boolean verified flag to a customer type; null counts as not verified."""
    return when(verified, VERIFIED).otherwise(NON_VERIFIED)


def length_category_ordinal(length: Column) -> Column:
    """Return the length category ordinal (1 to 5); a null length maps to the last category."""
    upper_bounds = list(LENGTH_CATEGORIES.values())[1:]
    cases = [
        when(length < bound, ordinal)
        for ordinal, bound in enumerate(upper_bounds, start=1)
    ]
    return coalesce(*cases, lit(len(LENGTH_CATEGORIES)))


def length_category(ordinal: Column) -> Column:
    """Return the length category label for a 1-based ``ordinal``."""
    return element_at(lit(list(LENGTH_CATEGORIES)), ordinal)


def length_label_to_ordinal(label: Column) -> Column:
    """Return the ordinal (1 to 5) of a length category label, or null for an unknown label."""
    ordinal = array_position(lit(list(LENGTH_CATEGORIES)), label)
    return nullif(ordinal, lit(0)).cast("int")


def rollup_level(*levels: str) -> Column:
    """Return a row's level name within a rollup. Pass ``levels`` from finest to grand total."""
    return element_at(lit(list(levels)), bit_count(grouping_id()) + 1)
