"""Year-ahead forecast of monthly reviews per category from level, damped growth and seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when

from starsift.operators.categories import count_by_category
from starsift.operators.joins import lookup_join
from starsift.storage.scratch import materialize

# Fraction of last year's log growth that is expected to continue.
_GROWTH_DAMPING = 0.5

# Review count above which a category's own seasonality and growth outweigh the pooled estimates.
_POOLING_REVIEWS = 500


def forecast_volume(
    reviews: DataFrame,
    metadata: DataFrame,
    year: int,
    season_years: int = 3,
    max_growth: float = 2.0,
) -> DataFrame:
    """Return actual and forecast monthly counts in ``year`` for each category with prior reviews.

    The forecast uses prior years only. It scales last year's total by a damped growth factor and
    applies the monthly seasonality of the last ``season_years``. For small categories, both shrink
    toward the pooled estimates. ``max_growth`` caps the factor, because growth from a near-zero
    baseline is unreliable.
    """
    counts = materialize(
        count_by_category(reviews, metadata, "review_year", "review_month")
    )
    years_ago = year - col("review_year")
    count = col("review_count")
    periods = {
        "actual_count": years_ago == 0,
        "last_year": years_ago == 1,
        "year_before": years_ago == 2,
        "recent": years_ago.between(1, season_years),
    }
    by_month = counts.groupBy("category", "review_month").agg(
        *[
            F.sum(when(in_period, count)).alias(name)
            for name, in_period in periods.items()
        ]
    )
    calendar = (
        counts.filter(years_ago > 0)
        .select("category")
        .distinct()
        .withColumn("review_month", explode(sequence(lit(1), lit(12))))
    )
    monthly = lookup_join(calendar, by_month, ["category", "review_month"]).fillna(0)

    pooled_growth = monthly.agg(
        (F.sum("last_year") + 1) / (F.sum("year_before") + 1)
    ).scalar()
    pooled_recent = monthly.agg(F.sum("recent") + 12).scalar()
    pooled_monthly = monthly.groupBy("review_month").agg(
        (F.sum("recent") + 1).alias("pooled")
    )

    category_window = Window.partitionBy("category")
    last_year, year_before, recent = (
        F.sum(name).over(category_window)
        for name in ("last_year", "year_before", "recent")
    )
    growth = (last_year + _POOLING_REVIEWS * pooled_growth) / (
        year_before + _POOLING_REVIEWS
    )
    pseudo_count = _POOLING_REVIEWS * col("pooled") / pooled_recent
    seasonality = (col("recent") + pseudo_count) / (recent + _POOLING_REVIEWS)
    forecast = (
        last_year * least(F.pow(growth, _GROWTH_DAMPING), lit(max_growth)) * seasonality
    )
    return lookup_join(monthly, pooled_monthly, ["review_month"]).select(
        "category", "review_month", "actual_count", forecast.alias("forecast_count")
    )
