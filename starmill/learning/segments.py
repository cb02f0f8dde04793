"""Behavioural segmentation of reviewers using k-means on rating count and mean rating."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.series import filter_valid_ratings
from starmill.sources.scratch import materialize

SEGMENTS = 5

_INIT_SAMPLE_ROWS = 2_000
_MAX_ATTEMPTS = 8


def reviewer_segments(
    reviews: DataFrame, segments: int = SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each reviewer's ``ratings``, ``mean_rating`` and ``segment``, numbered by ascending mean rating.

    The features are the log rating count and the mean rating, both standardized. Many reviewers share a
    feature vector, so k-means runs on the distinct points, weighted by frequency, instead of on every reviewer.
    """
    reviewers = (
        filter_valid_ratings(reviews, "reviewerID")
        .groupBy("reviewerID")
        .agg(F.count("*").alias("ratings"), F.avg("star_rating").alias("mean_rating"))
    )
    reviewers = materialize(reviewers, "reviewers")
    points = materialize(reviewers.groupBy("ratings", "mean_rating").count(), "points")
    raw_features = (F.col("mean_rating"), F.log("ratings"))
    moments = [
        F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in raw_features
    ]
    reviewer_count, *stats = reviewers.agg(F.count("*"), *moments).first()
    segments = min(segments, points.count())
    if segments < 2:
        return reviewers.withColumn("segment", F.lit(0))

    features = [
        (feature - mean) / std if std else F.lit(0.0)
        for feature, (mean, std) in zip(raw_features, stats)
    ]
    centers = _fit_centers(points, features, reviewer_count, segments, seed)
    distances = F.array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, center))
            for center in centers
        )
    )
    return reviewers.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _fit_centers(
    points: DataFrame,
    features: list[Column],
    reviewer_count: int,
    segments: int,
    seed: int,
) -> list[list[float]]:
    # MLlib ignores weights during initialization, so split each high-weight point into several lower-weight rows.
    copies = F.ceil(F.col("count") * _INIT_SAMPLE_ROWS / reviewer_count).cast("int")
    train_df = points.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.explode(F.array_repeat(F.col("count") / copies, copies)).alias("weight"),
    )
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=segments, weightCol="weight", seed=seed + attempt, initSteps=2 + attempt
        ).fit(train_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == segments:
            return sorted(center.tolist() for center in model.clusterCenters())
    raise ArithmeticError(f"k-means left a segment empty in {_MAX_ATTEMPTS} attempts")
