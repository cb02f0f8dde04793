"""Product rating analyses: polarization, volume versus rating, and rejection rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.arithmetic import exact_stddev, floor_div
from starmill.functions.ratings import MIN_REVIEWS, is_rejection
from starmill.operators.cleaning import add_canonical_keys
from starmill.operators.marts import product_metrics, aggregate_ratings
from starmill.operators.numbering import rank_top_k
from starmill.operators.series import filter_valid_ratings
from starmill.serving.products import TOP_REJECTED, top_rejected_products

MIN_POSITIVE_RATING = 4
POLARIZED_PCT = 30
RATING_STEP = 25
AUDIT_REVIEWS = 3

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96


def polarized_products(
    reviews: DataFrame, min_reviews: int = MIN_REVIEWS, side_pct: int = POLARIZED_PCT
) -> DataFrame:
    """Summarize the rating distribution of each product with at least ``min_reviews`` ratings.

    A product is ``polarized`` if rejections and positive ratings each make up at least ``side_pct`` percent of them.
    """
    rating = F.col("star_rating")
    products = (
        filter_valid_ratings(reviews, "asin")
        .groupBy("asin")
        .agg(
            F.count("*").alias("ratings"),
            F.count_if(is_rejection(rating)).alias("low_ratings"),
            F.count_if(rating >= MIN_POSITIVE_RATING).alias("high_ratings"),
            F.avg(rating).alias("mean_rating"),
            exact_stddev(rating).alias("rating_stddev"),
        )
    )
    is_polarized = 100 * F.least("low_ratings", "high_ratings") >= side_pct * F.col(
        "ratings"
    )
    return products.filter(F.col("ratings") >= min_reviews).withColumn(
        "polarized", is_polarized
    )


def volume_rating_relation(
    reviews: DataFrame, min_reviews: int = MIN_REVIEWS, step: int = RATING_STEP
) -> DataFrame:
    """Bucket products with enough ratings by volume (powers of two) and mean rating (``step`` hundredths of a star)."""
    rating_count = F.col("ratings")
    products = aggregate_ratings(add_canonical_keys(reviews), ["asin"]).filter(
        rating_count >= max(min_reviews, 1)
    )
    volume_bucket = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(rating_count)) - 1
    )
    rating_bucket = step * floor_div(100 * F.col("rating_sum"), step * rating_count)
    return products.groupBy(
        volume_bucket.alias("volume_from"), rating_bucket.alias("rating_from")
    ).agg(
        F.count("*").alias("products"),
        F.sum(rating_count).alias("ratings"),
        (F.sum("rejections") / F.sum(rating_count)).alias("rejection_share"),
    )


def confident_rejections(
    reviews: DataFrame, k: int = TOP_REJECTED, z: float = CONFIDENCE_Z
) -> DataFrame:
    """Return the top ``k`` products by the lower confidence bound of their rejection rate.

    A ranking by raw rate is dominated by small-sample noise. Ranking by ``share_at_least``, the lower bound
    of the Wilson score interval, removes the need for a minimum rating count.
    """
    rating_count = F.col("ratings")
    rejection_count = F.col("rejections")
    rejection_rate = rejection_count / rating_count
    margin = z * F.sqrt(rejection_count * (1 - rejection_rate) + z**2 / 4)
    products = aggregate_ratings(
        filter_valid_ratings(reviews, "asin"), ["asin"]
    ).filter(rejection_count > 0)
    scored = products.select(
        "asin",
        rating_count,
        rejection_count,
        rejection_rate.alias("rejection_share"),
        ((rejection_count + z**2 / 2 - margin) / (rating_count + z**2)).alias(
            "share_at_least"
        ),
    )
    return rank_top_k(scored, [F.desc("share_at_least"), F.asc("asin")], k)


def rejection_audit_reviews(
    reviews: DataFrame,
    products: DataFrame | None = None,
    min_reviews: int = MIN_REVIEWS,
    k: int = TOP_REJECTED,
    per_product: int = AUDIT_REVIEWS,
) -> DataFrame:
    """Return the most helpful negative reviews for each of the ``k`` most rejected products.

    ``products`` is the product mart, which is computed from ``reviews`` if not provided.
    Review versions are deduplicated, taking the maximum votes and minimum rating. Each task keeps only its
    local top reviews per product, so a product with many negative reviews does not skew a single partition.
    """
    products = product_metrics(reviews) if products is None else products
    top_rejected = top_rejected_products(products, min_reviews, k).select(
        "place", "asin"
    )
    candidates = (
        add_canonical_keys(reviews)
        .filter(is_rejection(F.col("star_rating")))
        .join(F.broadcast(top_rejected), "asin")
        .groupBy("place", "asin", "review_id")
        .agg(
            F.min("star_rating").alias("star_rating"),
            F.max("helpful_votes").alias("helpful_votes"),
        )
    )
    helpfulness_window = Window.partitionBy("place").orderBy(
        F.desc_nulls_last("helpful_votes"), "review_id"
    )
    return (
        candidates.withColumn("review_place", F.row_number().over(helpfulness_window))
        .filter(F.col("review_place") <= per_product)
        .select(
            "place", "asin", "review_place", "review_id", "star_rating", "helpful_votes"
        )
    )
