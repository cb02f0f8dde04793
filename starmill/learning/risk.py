"""Predicting from rating history which products will be poorly rated in the next year."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.arithmetic import floor_div
from starmill.functions.dates import first_month_index, month_index
from starmill.functions.ratings import AUDIT_PCT, MIN_REVIEWS, is_rejection
from starmill.learning import DEFAULT_CUTOFF
from starmill.operators.series import filter_valid_ratings
from starmill.sources.scratch import materialize

HALF_LIFE_MONTHS = 12
REGULARIZATION = 0.01


def predict_rejection_risk(
    reviews: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Predict the ``risk`` of needing an audit next year for each product with enough ratings before ``cutoff``.

    An audit is needed if at least a quarter of the year's ratings are rejections. ``rejected_next_year`` is the
    observed label, or null if the year has no ratings. A logistic regression is trained on snapshots at each
    earlier anniversary of ``cutoff``, so all training labels come from before the cutoff.
    """
    snapshots = materialize(
        _build_product_snapshots(reviews, first_month_index(cutoff), min_reviews),
        "histories",
    )
    train_df = snapshots.filter(
        (F.col("years_back") > 0) & F.col("rejected_next_year").isNotNull()
    )
    risk = _fit_logistic(train_df, _features(), F.col("rejected_next_year"))
    current_snapshots = snapshots.filter(F.col("years_back") == 0)
    return current_snapshots.select(
        "asin", "past_ratings", "rejected_next_year", risk.alias("risk")
    )


def _build_product_snapshots(
    reviews: DataFrame, cutoff_month: int, min_reviews: int
) -> DataFrame:
    """Build point-in-time product snapshots ``years_back`` before the cutoff, labelled with the next year's outcome."""
    offset = month_index(F.col("review_date")) - cutoff_month
    rating = F.col("star_rating")
    rejection = is_rejection(rating).cast("int")
    recency_weight = F.pow(2.0, F.pmod(offset, F.lit(12)) / HALF_LIFE_MONTHS)
    # Year 0 starts at the cutoff. Recency weights are relative to the start of each rating's own year.
    yearly_totals = (
        filter_valid_ratings(reviews, "asin", "review_date")
        .filter(offset < 12)
        .groupBy("asin", floor_div(offset, 12).alias("year"))
        .agg(
            F.count("*").alias("ratings"),
            F.sum(rating).alias("rating_sum"),
            F.sum(rejection).alias("rejections"),
            F.sum(recency_weight).alias("faded_ratings"),
            F.sum(recency_weight * rejection).alias("faded_rejections"),
        )
    )
    # Snapshot each product at the cutoff and at the start of each year in which it was rated.
    rated_years = yearly_totals.withColumn(
        "rated", F.collect_list(-F.col("year")).over(Window.partitionBy("asin"))
    )
    snapshot_years = rated_years.withColumn(
        "years_back", F.explode(F.array_union("rated", F.array(F.lit(0))))
    )
    age = -F.col("year") - F.col("years_back")
    is_past = age > 0
    is_next_year = age == 0
    decay = F.pow(0.5, 12 * age / HALF_LIFE_MONTHS)

    def sum_if(name: str, condition: Column, weight: Column | int = 1) -> Column:
        return F.sum(F.when(condition, F.col(name) * weight))

    needs_audit = 100 * sum_if("rejections", is_next_year) >= AUDIT_PCT * sum_if(
        "ratings", is_next_year
    )
    snapshots = snapshot_years.groupBy("asin", "years_back").agg(
        *(
            sum_if(name, is_past).alias(f"past_{name}")
            for name in ("ratings", "rating_sum", "rejections")
        ),
        *(
            sum_if(f"faded_{name}", is_past, decay).alias(f"recent_{name}")
            for name in ("ratings", "rejections")
        ),
        needs_audit.alias("rejected_next_year"),
    )
    return snapshots.filter(F.col("past_ratings") >= min_reviews)


def _features() -> list[Column]:
    def rejection_log_odds(period: str) -> Column:
        rejections = F.col(f"{period}_rejections")
        return F.log((rejections + 1) / (F.col(f"{period}_ratings") - rejections + 1))

    return [
        rejection_log_odds("past"),
        rejection_log_odds("recent"),
        F.col("past_rating_sum") / F.col("past_ratings"),
        F.log1p("recent_ratings"),
    ]


def _fit_logistic(train_df: DataFrame, features: list[Column], label: Column) -> Column:
    """Fit the model and return its probability expression, or the smoothed base rate if either class is missing."""
    total_count, positive_count = train_df.agg(F.count("*"), F.count_if(label)).first()
    if positive_count in (0, total_count):
        return F.lit((positive_count + 1) / (total_count + 2))
    assembled_df = train_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARIZATION).fit(assembled_df)
    margin = sum(
        (
            float(weight) * feature
            for weight, feature in zip(model.coefficients, features)
        ),
        model.intercept,
    )
    return 1 / (1 + F.exp(-margin))
