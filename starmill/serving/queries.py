"""Dashboard queries over the reviews in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.analytics.estimates import estimate_distinct
from starmill.operators import marts
from starmill.operators.drift import union_all
from starmill.serving import dashboard, indicators, products, reviewers
from starmill.sources.gold import register_marts, write_mart, write_marts
from starmill.sources.parquet import read_reviews
from starmill.sources.scratch import new_scratch_path


def _compute_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.product_metrics(read_reviews(spark, data_dir))


def _compute_reviewer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.reviewer_metrics(read_reviews(spark, data_dir))


def serve_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts, register them as views and build the overview page from those views."""
    root = new_scratch_path(spark, "gold")
    write_marts(read_reviews(spark, data_dir), root)
    return dashboard.build_overview_page(register_marts(spark, root))


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five global KPIs."""
    return indicators.global_kpis(marts.GoldMarts.of(read_reviews(spark, data_dir)))


def weighted_global_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of all ratings."""
    return indicators.weighted_global_rating(_compute_product_metrics(spark, data_dir))


def significant_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that meet the minimum rating count."""
    return products.significant_products(_compute_product_metrics(spark, data_dir))


def top_rejected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top significant products by rejection rate."""
    return products.top_rejected_products(_compute_product_metrics(spark, data_dir))


def most_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products by rating count."""
    return products.most_reviewed_products(_compute_product_metrics(spark, data_dir))


def product_totals_from_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly mart by product and return the top products by rating count."""
    return products.product_totals_from_monthly(
        marts.monthly_product_metrics(read_reviews(spark, data_dir))
    )


def monthly_trends(
    spark: SparkSession, data_dir: str, asin: str | None = None
) -> DataFrame:
    """Return the monthly rating count and mean for ``asin``, or for each of the most reviewed products if omitted."""
    reviews = read_reviews(spark, data_dir)
    asins = [asin]
    if asin is None:
        asins = [
            row.asin
            for row in products.most_reviewed_products(
                marts.product_metrics(reviews)
            ).collect()
        ]
    return products.monthly_trends(marts.monthly_product_metrics(reviews), asins)


def sample_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of the significant products."""
    return products.sample_products(_compute_product_metrics(spark, data_dir))


def sample_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of reviewers, prefiltered at scan time so most reviews are never shuffled."""
    reviews = read_reviews(spark, data_dir)
    population = estimate_distinct(reviews, "customer_id")
    return reviewers.sample_reviewers(
        marts.reviewer_metrics(reviews), population=population
    )


def sampled_reviewer_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the activity and mean rating distributions from the reviewer sample."""
    return reviewers.fixed_bin_shares(sample_reviewers(spark, data_dir))


def preview_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of each mart in a common schema."""
    gold = marts.GoldMarts.of(read_reviews(spark, data_dir))
    pages = (
        marts.to_common_schema(mart, dashboard.preview_mart(gold, mart.name))
        for mart in marts.MARTS
    )
    return union_all(*pages).select(
        "mart", "place", "entity_id", *marts.MONTH_COLUMNS, "ratings", "avg_rating"
    )


def activity_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count above which a reviewer is treated as a high-activity outlier."""
    return reviewers.activity_cutoff(_compute_reviewer_metrics(spark, data_dir))


def trim_heavy_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviewers at or below the activity cutoff. The mart is materialized because it is read twice."""
    mart_df = write_mart(
        marts.REVIEWERS,
        _compute_reviewer_metrics(spark, data_dir),
        new_scratch_path(spark, "gold"),
    )
    return reviewers.trim_heavy_reviewers(mart_df)


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of ratings per reviewer, up to the activity cutoff."""
    return reviewers.activity_histogram(_compute_reviewer_metrics(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of reviewers' mean ratings."""
    return reviewers.rating_histogram(_compute_reviewer_metrics(spark, data_dir))
