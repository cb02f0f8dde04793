"""Validated ratings and their monthly totals, used as input for analyses and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import month_index
from starmill.functions.ratings import is_valid_rating
from starmill.operators.cleaning import add_canonical_keys
from starmill.operators.marts import aggregate_ratings


def filter_valid_ratings(reviews: DataFrame, *required_cols: str) -> DataFrame:
    """Add canonical keys and keep reviews with an in-range star rating and no nulls in ``required_cols``."""
    valid_df = add_canonical_keys(reviews).filter(is_valid_rating(F.col("star_rating")))
    for name in required_cols:
        valid_df = valid_df.filter(F.col(name).isNotNull())
    return valid_df


def monthly_series(reviews: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate valid ratings by ``asin`` and ``month`` index. Months with no valid ratings are omitted."""
    dated_df = filter_valid_ratings(reviews, "asin", "review_date").withColumn(
        "month", month_index(F.col("review_date"))
    )
    return aggregate_ratings(dated_df, ["asin", "month"], *extra_aggs).drop(
        "first_date", "last_date"
    )
