"""Queries that run each model on the reviews in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.learning import (
    anomalies,
    effects,
    evaluation,
    forecast,
    ratings,
    risk,
    segments,
    wording,
)
from starmill.sources.parquet import read_reviews


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate product quality and reviewer bias, each controlling for the other."""
    return effects.bias_adjusted_ratings(read_reviews(spark, data_dir))


def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reviewers into five behavioural segments."""
    return segments.reviewer_segments(read_reviews(spark, data_dir))


def predict_rejection_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's risk of being poorly rated in the year after the cutoff."""
    return risk.predict_rejection_risk(read_reviews(spark, data_dir))


def predict_rejection_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rejection probability of each review outside the training set from its text."""
    scored = wording.predict_rejection_from_text(read_reviews(spark, data_dir))
    return scored.select("review_id", "review_date", "star_rating", "probability")


def contradicting_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews whose text contradicts their star rating."""
    contradictions = wording.contradicting_ratings(read_reviews(spark, data_dir))
    return contradictions.select(
        "review_id", "product_id", "star_rating", "review_headline", "probability"
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ratings for reviewer-product pairs rated on or after the cutoff."""
    return ratings.predict_ratings(read_reviews(spark, data_dir))


def forecast_monthly_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve months of forecast and actual rating volume per product."""
    return forecast.forecast_monthly_reviews(read_reviews(spark, data_dir))


def satisfaction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and rank anomalous product-months."""
    return anomalies.satisfaction_anomalies(read_reviews(spark, data_dir))


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each predictive model beats a naive baseline on the holdout reviews."""
    return evaluation.model_scorecard(read_reviews(spark, data_dir))
