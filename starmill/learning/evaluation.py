"""Evaluating the predictive models against naive baselines, using reviews on or after the cutoff as the holdout set."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.dates import first_month_index, year_and_month
from starmill.functions.ratings import is_valid_rating, is_rejection
from starmill.learning import DEFAULT_CUTOFF
from starmill.learning.forecast import forecast_monthly_reviews
from starmill.learning.ratings import predict_ratings
from starmill.learning.risk import predict_rejection_risk
from starmill.learning.wording import predict_rejection_from_text
from starmill.operators.drift import union_all
from starmill.operators.series import monthly_series, filter_valid_ratings
from starmill.session import run_concurrently

# Probabilities are bucketed into this many bins, so that ranking them does not require sorting every row.
PROBABILITY_BINS = 10_000

# Standard errors by which a model must beat its baseline: a one-sided test at the 1% significance level.
MARGIN = 2.33


def model_scorecard(reviews: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Return each model's ``score`` on the holdout ``cases`` and whether it ``passed`` by beating its ``baseline``.

    The baselines are a random classifier, the mean training rating, and the same month of the previous year. The
    improvement must exceed ``MARGIN`` standard errors, so a model with few or no cases does not pass.
    """
    models = {
        "rejection_risk": _evaluate_risk,
        "rejection_from_text": _evaluate_text_model,
        "ratings": _evaluate_ratings,
        "monthly_reviews": _evaluate_forecast,
    }
    reports = run_concurrently(
        reviews.sparkSession,
        *(partial(evaluate, reviews, cutoff) for evaluate in models.values()),
    )
    labelled = (
        report.select(F.lit(model).alias("model"), "*")
        for model, report in zip(models, reports)
    )
    return union_all(*labelled).fillna({"passed": False})


def compute_roc_auc(
    predictions: DataFrame, probability_col: str, label: Column
) -> DataFrame:
    """Compute the area under the ROC curve: the probability that a positive example ranks above a negative one."""
    bins = predictions.groupBy(
        F.floor(F.col(probability_col) * PROBABILITY_BINS).alias("step")
    ).agg(F.count_if(label).alias("positives"), F.count_if(~label).alias("negatives"))
    positives = F.col("positives")
    negatives = F.col("negatives")
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    auc = F.try_divide(F.sum(positives * F.col("outranked")), pair_count)
    # Standard error of the AUC under the null hypothesis of a random ranking (Mann and Whitney, 1947).
    standard_error = F.sqrt(
        F.try_divide(F.sum(positives + negatives) + 1, 12 * pair_count)
    )
    return bins.withColumn("outranked", negatives_below).agg(
        F.lit("area_under_roc").alias("measure"),
        F.coalesce(F.sum(positives + negatives), F.lit(0)).alias("cases"),
        auc.alias("score"),
        F.lit(0.5).alias("baseline"),
        (auc > 0.5 + MARGIN * standard_error).alias("passed"),
    )


def compute_rmse(
    predictions: DataFrame, prediction_col: str, label_col: str, baseline: Column
) -> DataFrame:
    """Compare the root mean squared error of the predictions with that of a ``baseline`` prediction."""
    squared_errors = [
        (prediction - F.col(label_col)) ** 2
        for prediction in (F.col(prediction_col), baseline)
    ]
    model_rmse, baseline_rmse = (
        F.sqrt(F.avg(squared_error)) for squared_error in squared_errors
    )
    # Errors grow with the predicted magnitude. Normalize by it so a few large cases cannot dominate the test.
    improvement = (squared_errors[1] - squared_errors[0]) / (
        1 + F.abs(prediction_col) + F.abs(baseline)
    )
    is_significant = F.avg(improvement) * F.sqrt(
        F.count(improvement)
    ) > MARGIN * F.stddev(improvement)
    return predictions.agg(
        F.lit("root_mean_squared_error").alias("measure"),
        F.count("*").alias("cases"),
        model_rmse.alias("score"),
        baseline_rmse.alias("baseline"),
        ((model_rmse < baseline_rmse) & is_significant).alias("passed"),
    )


def _evaluate_risk(reviews: DataFrame, cutoff: dt.date) -> DataFrame:
    return compute_roc_auc(
        predict_rejection_risk(reviews, cutoff), "risk", F.col("rejected_next_year")
    )


def _evaluate_text_model(reviews: DataFrame, cutoff: dt.date) -> DataFrame:
    rating = F.col("star_rating")
    scored = predict_rejection_from_text(
        reviews.filter(is_valid_rating(rating)), cutoff
    )
    return compute_roc_auc(scored, "probability", is_rejection(rating))


def _evaluate_ratings(reviews: DataFrame, cutoff: dt.date) -> DataFrame:
    train_df = filter_valid_ratings(reviews, "asin", "reviewerID").filter(
        F.col("review_date") < cutoff
    )
    mean = F.lit(train_df.agg(F.avg("star_rating")).first()[0]).cast("double")
    return compute_rmse(
        predict_ratings(reviews, cutoff), "predicted_rating", "actual_rating", mean
    )


def _evaluate_forecast(reviews: DataFrame, cutoff: dt.date) -> DataFrame:
    month = F.col("month")
    cutoff_month = first_month_index(cutoff)
    last_year = monthly_series(reviews).filter(
        month.between(cutoff_month - 12, cutoff_month - 1)
    )
    forecasts = forecast_monthly_reviews(reviews, cutoff).join(
        last_year.select("asin", *year_and_month(month), "ratings"),
        ["asin", "review_month"],
        "left",
    )
    return compute_rmse(
        forecasts, "forecast", "actual_ratings", F.coalesce("ratings", F.lit(0))
    )
