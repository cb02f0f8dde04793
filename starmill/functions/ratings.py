"""Business rules for star ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating range, the highest rating that counts as a rejection, and the minimum ratings to evaluate a product.
LOWEST_RATING = 1
HIGHEST_RATING = 5
REJECTION_THRESHOLD = 2
MIN_REVIEWS = 15

# A product needs an audit once this percentage of its ratings are rejections.
AUDIT_PCT = 25


def is_valid_rating(rating: Column) -> Column:
    """Return whether a rating or mean rating is within the valid range."""
    return rating.between(LOWEST_RATING, HIGHEST_RATING)


def is_rejection(rating: Column, threshold: int = REJECTION_THRESHOLD) -> Column:
    """Return whether a rating is at or below the rejection threshold."""
    return rating <= threshold


def rejection_pct(rejection_count: Column, rating_count: Column) -> Column:
    """Return the rejection rate as a percentage rounded to two decimal places; null if there are no ratings.

    The published metric divides before multiplying by 100, in double precision: 23 of 160 gives 14.37.
    """
    return F.round(F.try_divide(rejection_count, rating_count) * 100.0, 2)
