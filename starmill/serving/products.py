"""Product rankings, samples and trends. Ties are broken by ID in ascending code point order, nulls last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.arithmetic import round_div, to_hundredths
from starmill.functions.dates import period_label
from starmill.functions.ratings import MIN_REVIEWS
from starmill.operators.marts import MONTH_COLUMNS
from starmill.operators.numbering import rank_top_k
from starmill.operators.sampling import draw_sample

# Default row limits for the dashboard's lists.
TOP_REJECTED = 20
MOST_REVIEWED = 30
TOP_TOTALS = 100
PRODUCT_SAMPLE_SIZE = 1_000


def _top_k_by_metric(products: DataFrame, metric: str, k: int) -> DataFrame:
    return rank_top_k(
        products, [F.desc_nulls_last(metric), F.asc_nulls_last("asin")], k
    )


def significant_products(
    products: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return the rating count, mean and rejection rate of products with at least ``min_reviews`` ratings."""
    significant_df = products.filter(F.col("total_reviews") >= min_reviews)
    return significant_df.select(
        "asin", "total_reviews", "avg_rating", "rejection_rate_pct"
    )


def top_rejected_products(
    products: DataFrame, min_reviews: int = MIN_REVIEWS, k: int = TOP_REJECTED
) -> DataFrame:
    """Return the top ``k`` significant products by rejection rate."""
    return _top_k_by_metric(
        significant_products(products, min_reviews), "rejection_rate_pct", k
    )


def most_reviewed_products(products: DataFrame, k: int = MOST_REVIEWED) -> DataFrame:
    """Return the top ``k`` products by rating count."""
    return _top_k_by_metric(
        products.select("asin", "total_reviews"), "total_reviews", k
    )


def product_totals_from_monthly(monthly: DataFrame, k: int = TOP_TOTALS) -> DataFrame:
    """Return the top ``k`` products by count of dated ratings, with the unweighted mean of their monthly means."""
    rated_months = F.count("monthly_avg_rating")
    mean_of_means = (
        round_div(F.sum(to_hundredths(F.col("monthly_avg_rating"))), rated_months) / 100
    )
    totals = monthly.groupBy("asin").agg(
        F.sum("monthly_reviews").alias("total_reviews"),
        F.when(rated_months > 0, mean_of_means).alias("general_avg"),
    )
    return _top_k_by_metric(totals, "total_reviews", k)


def sample_products(
    products: DataFrame,
    min_reviews: int = MIN_REVIEWS,
    size: int = PRODUCT_SAMPLE_SIZE,
    seed: int = 0,
    sample_first: bool = False,
) -> DataFrame:
    """Return a deterministic sample of ``size`` significant products, for comparing review volume with rating.

    With ``sample_first``, sampling runs before the ``min_reviews`` filter, so the result is usually smaller.
    """
    if sample_first:
        return significant_products(
            draw_sample(products, "asin", size, seed), min_reviews
        )
    return draw_sample(significant_products(products, min_reviews), "asin", size, seed)


def product_months(monthly: DataFrame, *asins: str | None) -> DataFrame:
    """Filter the monthly mart to the given products. Predicate pushdown lets the scan skip most of a stored mart."""
    return monthly.filter(
        F.col("asin").isin([asin for asin in asins if asin is not None])
    )


def monthly_trends(monthly: DataFrame, asins: Sequence[str | None]) -> DataFrame:
    """Return the given products' monthly metrics, labelled and numbered chronologically. Gaps are not filled."""
    return product_months(monthly, *asins).select(
        "asin",
        period_label(*map(F.col, MONTH_COLUMNS)).alias("periodo"),
        F.row_number()
        .over(Window.partitionBy("asin").orderBy(*MONTH_COLUMNS))
        .alias("point_no"),
        "monthly_reviews",
        "monthly_avg_rating",
    )


def monthly_trend(monthly: DataFrame, asin: str | None) -> DataFrame:
    """Return one product's monthly time series, sorted chronologically for charting."""
    return monthly_trends(monthly, [asin]).orderBy("point_no")
