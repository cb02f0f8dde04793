"""Named queries that run the analyses on the reviews in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.analytics import (
    complaints,
    estimates,
    families,
    products,
    related,
    reviewers,
    trends,
)
from starmill.operators import marts
from starmill.operators.cleaning import loads_to_silver
from starmill.sources.parquet import read_reviews, read_table


def polarized_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag polarized products among those that meet the minimum rating count."""
    return products.polarized_products(read_reviews(spark, data_dir))


def volume_rating_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket products that meet the minimum rating count by volume and mean rating."""
    return products.volume_rating_relation(read_reviews(spark, data_dir))


def confident_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products by the Wilson lower bound of their rejection rate."""
    return products.confident_rejections(read_reviews(spark, data_dir))


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five complaint terms for each product that meets the minimum rating count."""
    return complaints.complaint_terms(read_reviews(spark, data_dir))


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ten most similar products by reviewer overlap."""
    return related.related_products(read_reviews(spark, data_dir))


def rejection_audit_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most helpful negative reviews of the most rejected products."""
    return products.rejection_audit_reviews(read_reviews(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's family of editions with family-level rating metrics."""
    return families.product_families(read_reviews(spark, data_dir))


def rating_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility of each product's monthly mean rating."""
    return trends.rating_volatility(read_reviews(spark, data_dir))


def rating_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a product's mean rating fell at least one star below its historical mean."""
    return trends.rating_drops(read_reviews(spark, data_dir))


def rolling_product_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's 12-month rolling and cumulative mean ratings."""
    return trends.rolling_product_rating(read_reviews(spark, data_dir))


def review_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog-wide rating volume and mean rating by month."""
    return trends.review_seasonality(read_reviews(spark, data_dir))


def decompose_product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the most reviewed products' volume into trend and seasonal factors."""
    return trends.decompose_product_trends(read_reviews(spark, data_dir))


def reviewer_leniency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify reviewers by leniency relative to other reviewers of the same products."""
    return reviewers.reviewer_leniency(read_reviews(spark, data_dir))


def reviewer_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of reviewers and ratings by activity level."""
    return reviewers.reviewer_long_tail(
        marts.reviewer_metrics(read_reviews(spark, data_dir))
    )


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reviewer retention by yearly cohort."""
    return reviewers.reviewer_cohorts(read_reviews(spark, data_dir))


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating transitions between the first and last version of each review, across Silver and new loads."""
    new_reviews = loads_to_silver(read_table(spark, data_dir, "bronze_reviews"))
    return reviewers.rating_revisions(
        read_reviews(spark, data_dir).unionByName(new_reviews)
    )


def approx_unique_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewer and product counts by month, by year and overall."""
    return estimates.approx_unique_reviewers(read_reviews(spark, data_dir))


def approx_reviewer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of reviewer activity and mean rating."""
    return estimates.approx_reviewer_quantiles(
        marts.reviewer_metrics(read_reviews(spark, data_dir))
    )


def approx_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products estimated to account for at least 0.1% of all ratings."""
    return estimates.approx_popular_products(read_reviews(spark, data_dir))
