"""Tests for the predictive models: holdout accuracy, temporal data leakage and edge cases."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.learning.evaluation import model_scorecard, compute_rmse, compute_roc_auc
from starmill.learning.forecast import forecast_monthly_reviews
from starmill.learning.ratings import predict_ratings
from starmill.learning.risk import predict_rejection_risk
from starmill.learning.wording import predict_rejection_from_text
from starmill.sources.parquet import read_reviews
from tests.helpers import assert_rows_equal, collect_rows, silver
from tests.learning.scores import area_under_roc, to_pandas, root_mean_square


def collect_dated_ratings(reviews_df: DataFrame) -> pd.DataFrame:
    pdf = to_pandas(
        reviews_df.select("product_id", "customer_id", "star_rating", "review_date")
    )
    pdf = pdf[pdf.star_rating.between(1, 5)].dropna(
        subset=["product_id", "review_date"]
    )
    return pdf.assign(
        year=[date.year for date in pdf.review_date],
        month=[date.month for date in pdf.review_date],
    )


def count_past_ratings(ratings_pdf: pd.DataFrame) -> pd.Series:
    counts = ratings_pdf[ratings_pdf.year < 2023].groupby("product_id").size()
    return counts[counts >= 15]


def test_risk_model_meets_auc_and_calibration_thresholds(many_reviews):
    labeled_pdf = to_pandas(predict_rejection_risk(many_reviews)).dropna(
        subset="rejected_next_year"
    )
    assert (
        len(labeled_pdf) >= 1_000
        and area_under_roc(labeled_pdf.risk, labeled_pdf.rejected_next_year) >= 0.7
    )
    assert labeled_pdf.risk.mean() == pytest.approx(
        labeled_pdf.rejected_next_year.mean(), abs=0.05
    )


def test_text_model_meets_auc_and_calibration_thresholds(many_reviews):
    scored_pdf = to_pandas(
        predict_rejection_from_text(many_reviews).select("star_rating", "probability")
    )
    rated_pdf = scored_pdf[scored_pdf.star_rating.between(1, 5)]
    assert area_under_roc(rated_pdf.probability, rated_pdf.star_rating <= 2) >= 0.85
    assert rated_pdf.probability.mean() == pytest.approx(
        (rated_pdf.star_rating <= 2).mean(), abs=0.02
    )


def test_rating_model_beats_mean_baseline(many_reviews):
    ratings_pdf = collect_dated_ratings(many_reviews).dropna()
    scored_pdf = to_pandas(predict_ratings(many_reviews))
    baseline_rmse = root_mean_square(
        scored_pdf.actual_rating
        - ratings_pdf[ratings_pdf.year < 2023].star_rating.mean()
    )
    assert (
        root_mean_square(scored_pdf.actual_rating - scored_pdf.predicted_rating)
        <= 0.99 * baseline_rmse
    )


def test_forecast_beats_seasonal_naive_baseline(many_reviews):
    ratings_pdf = collect_dated_ratings(many_reviews)
    forecast_pdf = to_pandas(forecast_monthly_reviews(many_reviews))
    forecast_pdf = forecast_pdf.set_index(["asin", "review_month"])
    last_year_counts = (
        ratings_pdf[ratings_pdf.year == 2022].groupby(["product_id", "month"]).size()
    )
    baseline_rmse = root_mean_square(
        forecast_pdf.actual_ratings
        - last_year_counts.reindex(forecast_pdf.index, fill_value=0)
    )
    assert (
        root_mean_square(forecast_pdf.actual_ratings - forecast_pdf.forecast)
        < baseline_rmse
    )


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (predict_rejection_risk, ["asin", "risk"]),
        (
            predict_rejection_from_text,
            ["review_headline", "review_body", "probability"],
        ),
        (predict_ratings, ["reviewerID", "asin", "predicted_rating"]),
        (forecast_monthly_reviews, ["asin", "review_month", "forecast"]),
    ],
    ids=["risk", "wording", "ratings", "forecast"],
)
def test_holdout_ratings_do_not_leak_into_predictions(two_futures, model, columns):
    assert_rows_equal(
        *(model(reviews_df).select(*columns).distinct() for reviews_df in two_futures),
        tolerance=1e-6,
    )


def test_risk_model_handles_edge_case_rows(spark, awkward_folder):
    reviews_df = read_reviews(spark, awkward_folder)
    ratings_pdf = collect_dated_ratings(reviews_df)
    risk_df = predict_rejection_risk(reviews_df)
    holdout_pdf = ratings_pdf[ratings_pdf.year == 2023]
    labels = (
        (holdout_pdf.star_rating <= 2).groupby(holdout_pdf.product_id).mean() >= 0.25
    ).to_dict()
    assert_rows_equal(
        risk_df.drop("risk"),
        [
            (asin, n, labels.get(asin))
            for asin, n in count_past_ratings(ratings_pdf).items()
        ],
    )
    assert to_pandas(risk_df).risk.between(0, 1).all()


def test_rating_model_handles_edge_case_rows(spark, awkward_folder):
    reviews_df = read_reviews(spark, awkward_folder)
    ratings_pdf = collect_dated_ratings(reviews_df)
    scored_df = predict_ratings(reviews_df)
    holdout_means = (
        ratings_pdf[ratings_pdf.year >= 2023]
        .groupby(["customer_id", "product_id"])
        .star_rating.mean()
    )
    assert_rows_equal(
        scored_df.drop("predicted_rating"),
        [(*key, mean) for key, mean in holdout_means.items()],
    )
    assert to_pandas(scored_df).predicted_rating.between(1, 5).all()


def test_forecast_handles_edge_case_rows(spark, awkward_folder):
    reviews_df = read_reviews(spark, awkward_folder)
    ratings_pdf = collect_dated_ratings(reviews_df)
    forecast_df = forecast_monthly_reviews(reviews_df)
    holdout_counts = (
        ratings_pdf[ratings_pdf.year == 2023]
        .groupby(["product_id", "month"])
        .size()
        .to_dict()
    )
    keys = [
        (asin, month)
        for asin in count_past_ratings(ratings_pdf).index
        for month in range(1, 13)
    ]
    assert_rows_equal(
        forecast_df.drop("forecast"),
        [(*key, holdout_counts.get(key, 0)) for key in keys],
    )
    assert to_pandas(forecast_df).forecast.between(0, len(ratings_pdf)).all()


def test_scorecard_matches_pandas_reference_metrics(two_futures):
    reviews_df, _ = two_futures
    ratings_pdf = collect_dated_ratings(reviews_df)
    scored_pdf = to_pandas(predict_ratings(reviews_df))
    risk_pdf = to_pandas(predict_rejection_risk(reviews_df)).dropna()
    text_pdf = to_pandas(
        predict_rejection_from_text(reviews_df).where("star_rating BETWEEN 1 AND 5")
    )
    forecast_pdf = to_pandas(forecast_monthly_reviews(reviews_df)).set_index(
        ["asin", "review_month"]
    )
    last_year_counts = (
        ratings_pdf[ratings_pdf.year == 2022].groupby(["product_id", "month"]).size()
    )
    rating_preds = (
        scored_pdf.predicted_rating,
        ratings_pdf[ratings_pdf.year < 2023].dropna().star_rating.mean(),
    )
    volume_preds = (
        forecast_pdf.forecast,
        last_year_counts.reindex(forecast_pdf.index, fill_value=0),
    )
    expected = [
        (
            "rejection_risk",
            len(risk_pdf),
            area_under_roc(risk_pdf.risk, risk_pdf.rejected_next_year),
            0.5,
        ),
        (
            "rejection_from_text",
            len(text_pdf),
            area_under_roc(text_pdf.probability, text_pdf.star_rating <= 2),
            0.5,
        ),
        (
            "ratings",
            len(scored_pdf),
            *(
                root_mean_square(scored_pdf.actual_rating - pred)
                for pred in rating_preds
            ),
        ),
        (
            "monthly_reviews",
            len(forecast_pdf),
            *(
                root_mean_square(forecast_pdf.actual_ratings - pred)
                for pred in volume_preds
            ),
        ),
    ]
    assert_rows_equal(
        model_scorecard(reviews_df).where("passed").drop("measure", "passed"),
        expected,
        tolerance=1e-3,
    )


def test_scorecard_fails_models_when_holdout_ratings_are_inverted(two_futures):
    passed = dict(
        collect_rows(model_scorecard(two_futures[1]).select("model", "passed"))
    )
    assert not any(
        passed[model] for model in ("rejection_risk", "rejection_from_text", "ratings")
    )


def test_random_predictions_fail_evaluation(spark):
    report_dfs = []
    for seed in range(6):
        random_columns = {
            name: F.pmod(F.xxhash64(F.lit(f"{name}{seed}"), "id"), F.lit(1_000)) / 1_000
            for name in "abc"
        }
        random_df = spark.range(2_000).withColumns(random_columns)
        report_dfs += [
            compute_roc_auc(random_df, "a", F.col("b") < 0.3),
            compute_rmse(random_df, "a", "b", F.col("c")),
        ]
    assert not any(report_df.first().passed for report_df in report_dfs)


def test_forecast_uses_old_ratings_and_tolerates_outlier_dates(spark):
    steady_rows = [
        {"review_date": f"{year}-{month:02d}-09"}
        for year in range(2015, 2023)
        for month in range(1, 13)
    ] * 10
    old_rows = [
        {"product_id": f"old{n}", "review_date": "2016-05-01"}
        for n in (20, 480)
        for _ in range(n)
    ]
    outlier_rows = [{"review_date": date} for date in ("0001-01-01", "1970-01-01")]
    forecast_df = forecast_monthly_reviews(
        silver(spark, steady_rows + old_rows + outlier_rows)
    )
    annual_totals = dict(collect_rows(forecast_df.groupBy("asin").sum("forecast")))
    assert 0 < annual_totals["old20"] == pytest.approx(annual_totals["old480"] / 24)
    assert annual_totals["000000001X"] == pytest.approx(120, rel=0.5)


def test_forecast_preserves_seasonality_with_mid_year_cutoff(spark):
    volumes = {month: 30 if month == 12 else 10 for month in range(1, 13)}
    dates = [
        f"{year}-{month:02d}-09"
        for year in range(2015, 2023)
        for month, n in volumes.items()
        for _ in range(n)
    ]
    forecast_df = forecast_monthly_reviews(
        silver(spark, [{"review_date": date} for date in dates]), dt.date(2022, 7, 1)
    )
    assert dict(
        collect_rows(forecast_df.select("review_month", "forecast"))
    ) == pytest.approx(volumes, rel=0.05)


def test_predictions_are_neutral_without_training_data(spark):
    reviews_df = silver(spark, [{"review_date": "2023-05-01", "star_rating": 1}])
    assert_rows_equal(predict_ratings(reviews_df).select("predicted_rating"), [(3.0,)])
    assert_rows_equal(
        predict_rejection_from_text(reviews_df).select("probability"), [(0.5,)]
    )
