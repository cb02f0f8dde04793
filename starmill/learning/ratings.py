"""Predicting the rating a reviewer will give a product.

Most reviewers have a single review, so the data is too sparse for latent factors. The model is therefore the
global mean plus a product effect plus a reviewer effect, each shrunk toward zero when based on few ratings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.ratings import HIGHEST_RATING, LOWEST_RATING
from starmill.learning import DEFAULT_CUTOFF
from starmill.learning.effects import L2_PENALTY
from starmill.operators.joins import salted_join
from starmill.operators.series import filter_valid_ratings
from starmill.sources.scratch import materialize


def predict_ratings(
    reviews: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, penalty: float = L2_PENALTY
) -> DataFrame:
    """Return the actual and predicted rating for each reviewer-product pair rated on or after ``cutoff``.

    Cold-start reviewers and products have an effect of zero, so the prediction falls back to the mean.
    """
    is_train = F.col("review_date") < cutoff
    rating = F.col("star_rating")
    train_aggs = (
        F.count_if(is_train).alias("ratings"),
        F.sum(F.when(is_train, rating).otherwise(0)).alias("rating_sum"),
    )
    ratings = filter_valid_ratings(reviews, "asin", "reviewerID", "review_date")
    products = materialize(
        ratings.groupBy("asin").agg(F.count("*").alias("rows"), *train_aggs), "products"
    )
    mean = products.agg(F.try_divide(F.sum("rating_sum"), F.sum("ratings"))).first()[0]
    mean = F.lit((LOWEST_RATING + HIGHEST_RATING) / 2 if mean is None else mean)

    def residual_sum(expected: Column) -> Column:
        return F.col("rating_sum") - expected * F.col("ratings")

    quality = mean + residual_sum(mean) / (F.col("ratings") + penalty)
    pairs = ratings.groupBy("asin", "reviewerID").agg(
        *train_aggs, F.avg(F.when(~is_train, rating)).alias("actual_rating")
    )
    pairs = salted_join(
        pairs,
        products.select("asin", "rows", quality.alias("quality")),
        "asin",
        "rows",
        "reviewerID",
    )
    pairs = materialize(pairs, "pairs")

    reviewers = pairs.groupBy("reviewerID").agg(
        F.count("actual_rating").alias("rows"),
        (F.sum(residual_sum(F.col("quality"))) / (F.sum("ratings") + penalty)).alias(
            "leniency"
        ),
    )
    reviewers = materialize(reviewers.filter(F.col("rows") > 0), "reviewers")
    holdout_df = salted_join(
        pairs.filter(F.col("actual_rating").isNotNull()),
        reviewers,
        "reviewerID",
        "rows",
        "asin",
    )
    predicted = F.least(
        F.greatest(F.col("quality") + F.col("leniency"), F.lit(LOWEST_RATING)),
        F.lit(HIGHEST_RATING),
    )
    return holdout_df.select(
        "reviewerID", "asin", "actual_rating", predicted.alias("predicted_rating")
    )
