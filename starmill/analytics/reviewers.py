"""Reviewer analyses: leniency, activity distribution, cohort retention and rating revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.arithmetic import floor_div
from starmill.functions.dates import has_plausible_date
from starmill.functions.ratings import HIGHEST_RATING
from starmill.operators.cleaning import add_canonical_keys
from starmill.operators.joins import salted_join
from starmill.operators.marts import aggregate_ratings
from starmill.operators.series import filter_valid_ratings
from starmill.serving.reviewers import activity_distribution
from starmill.sources.scratch import materialize

MIN_COMPARED_RATINGS = 3
STANCE_MARGIN = 0.5


def reviewer_leniency(
    reviews: DataFrame,
    min_ratings: int = MIN_COMPARED_RATINGS,
    margin: float = STANCE_MARGIN,
) -> DataFrame:
    """Label reviewers ``lenient``, ``severe`` or ``neutral`` relative to other reviewers of the same products.

    The leave-one-out baseline subtracts the reviewer's totals from the product's, avoiding a self-join of reviews.
    """
    ratings = filter_valid_ratings(reviews, "asin", "reviewerID")
    product_totals = ratings.groupBy("asin").agg(
        F.count("*").alias("product_ratings"), F.sum("star_rating").alias("product_sum")
    )
    reviewer_products = salted_join(
        aggregate_ratings(ratings, ["asin", "reviewerID"]),
        materialize(product_totals, "product-totals"),
        key="asin",
        size="product_ratings",
        spread_by="reviewerID",
    )
    others_count = F.col("product_ratings") - F.col("ratings")
    baseline = (F.col("product_sum") - F.col("rating_sum")) / others_count
    reviewers = (
        reviewer_products.filter(others_count > 0)
        .groupBy("reviewerID")
        .agg(
            F.sum("ratings").alias("ratings"),
            (F.sum("rating_sum") / F.sum("ratings")).alias("own_mean"),
            (F.sum(baseline * F.col("ratings")) / F.sum("ratings")).alias(
                "others_mean"
            ),
        )
    )
    # Round so that floating-point error cannot misclassify a reviewer who is exactly on the margin.
    bias = F.round(F.col("own_mean") - F.col("others_mean"), 6)
    stance = (
        F.when(bias >= margin, "lenient")
        .when(bias <= -margin, "severe")
        .otherwise("neutral")
    )
    return reviewers.filter(F.col("ratings") >= min_ratings).withColumn(
        "stance", stance
    )


def reviewer_long_tail(reviewers: DataFrame) -> DataFrame:
    """Compute the cumulative share of reviewers and ratings by activity level from the reviewer mart."""
    activity_levels = activity_distribution(
        reviewers.filter(F.col("reviewerID").isNotNull())
    ).filter(F.col("value") > 0)
    cumulative_window = Window.orderBy("value")
    global_window = Window.partitionBy()
    reviewer_count = F.sum("reviewers")
    rating_count = F.sum(F.col("reviewers") * F.col("value"))
    return activity_levels.select(
        F.col("value").alias("ratings_written"),
        "reviewers",
        (
            reviewer_count.over(cumulative_window) / reviewer_count.over(global_window)
        ).alias("reviewer_share"),
        (rating_count.over(cumulative_window) / rating_count.over(global_window)).alias(
            "rating_share"
        ),
    )


def reviewer_cohorts(reviews: DataFrame) -> DataFrame:
    """Compute yearly active reviewers and retention for cohorts defined by year of first review."""
    reviewer_years = (
        add_canonical_keys(reviews)
        .filter(F.col("reviewerID").isNotNull() & has_plausible_date())
        .select("reviewerID", F.year("review_date").alias("active_year"))
        .distinct()
    )
    cohorts = (
        reviewer_years.withColumn(
            "cohort_year", F.min("active_year").over(Window.partitionBy("reviewerID"))
        )
        .groupBy("cohort_year", "active_year")
        .agg(F.count("*").alias("active_reviewers"))
    )
    # Every reviewer is active in their first year, so the maximum count is the cohort size.
    cohort_size = F.max("active_reviewers").over(Window.partitionBy("cohort_year"))
    return cohorts.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": F.col("active_reviewers") / cohort_size,
        }
    )


def rating_revisions(reviews: DataFrame) -> DataFrame:
    """Count reviews ingested in multiple runs, grouped by their first and last rating.

    ``share`` is the fraction of such reviews with the same first rating. Versions from the same run are
    ordered by rating ascending.
    """
    # Pack timestamp and rating into one integer: min/max on a struct would require a sort-based aggregation.
    radix = HIGHEST_RATING + 1
    version = F.unix_micros("ingestion_timestamp") * radix + F.col("star_rating")
    first, last = F.col("first"), F.col("last")
    transitions = (
        filter_valid_ratings(reviews, "review_id")
        .groupBy("review_id")
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .filter(floor_div(first, radix) < floor_div(last, radix))
        .groupBy(
            F.pmod(first, radix).cast("int").alias("first_rating"),
            F.pmod(last, radix).cast("int").alias("last_rating"),
        )
        .agg(F.count("*").alias("reviews"))
    )
    return transitions.withColumn(
        "share",
        F.col("reviews") / F.sum("reviews").over(Window.partitionBy("first_rating")),
    )
