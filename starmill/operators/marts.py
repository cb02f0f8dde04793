"""Gold marts aggregated from Silver.

Counts include all non-null ratings, even out-of-range ones, while first and last dates cover all rows.
Duplicates are counted and null IDs form their own group. Every metric derives from totals that are partially
aggregated before the shuffle, so even a product that holds a third of the table causes no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill import schemas
from starmill.functions.arithmetic import rounded_mean
from starmill.functions.ratings import REJECTION_THRESHOLD, is_rejection, rejection_pct
from starmill.operators.cleaning import (
    add_calendar_columns,
    add_canonical_keys,
    filter_dated_reviews,
)
from starmill.operators.drift import union_all

MONTH_COLUMNS = ("review_year", "review_month")
SEGMENT_DIMENSIONS = ("marketplace", "vine", "verified_purchase", "review_year")


def aggregate_ratings(
    reviews: DataFrame,
    group_cols: Sequence[str],
    *extra_aggs: Column,
    threshold: int = REJECTION_THRESHOLD,
) -> DataFrame:
    """Compute each group's rating count and sum, rejection count, first and last date, and ``extra_aggs``."""
    return reviews.groupBy(*group_cols).agg(
        F.count("star_rating").alias("ratings"),
        F.sum("star_rating").alias("rating_sum"),
        F.count_if(is_rejection(F.col("star_rating"), threshold)).alias("rejections"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
        *extra_aggs,
    )


def merge_totals(totals_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge partial totals from :func:`aggregate_ratings` into one row per group."""
    return totals_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in ("ratings", "rating_sum", "rejections")),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def _mean_rating() -> Column:
    return rounded_mean(F.col("rating_sum"), F.col("ratings"))


def _rating_metrics() -> dict[str, Column]:
    return {
        "total_reviews": F.col("ratings"),
        "avg_rating": _mean_rating(),
        "rejection_rate_pct": rejection_pct(F.col("rejections"), F.col("ratings")),
    }


def with_product_metrics(totals_df: DataFrame) -> DataFrame:
    """Add the product mart columns to per-``asin`` totals."""
    return totals_df.withColumns(
        _rating_metrics()
        | {
            "sum_rating": F.col("rating_sum"),
            "first_review_date": F.col("first_date"),
            "last_review_date": F.col("last_date"),
        }
    )


def product_totals(products_df: DataFrame) -> DataFrame:
    """Recover the rating totals from product mart rows that include ``rejections``."""
    return products_df.select(
        "asin",
        F.col("total_reviews").alias("ratings"),
        F.col("sum_rating").alias("rating_sum"),
        "rejections",
        F.col("first_review_date").alias("first_date"),
        F.col("last_review_date").alias("last_date"),
    )


def product_metrics_with_rejections(totals_df: DataFrame) -> DataFrame:
    """Build the product mart from per-``asin`` totals, keeping ``rejections`` because the rounded rate is lossy."""
    return with_product_metrics(totals_df).select(
        *schemas.PRODUCT_METRICS.names, "rejections"
    )


def exact_product_metrics(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews by product and apply :func:`product_metrics_with_rejections`."""
    return product_metrics_with_rejections(
        aggregate_ratings(add_canonical_keys(reviews), ["asin"])
    )


def product_metrics(reviews: DataFrame) -> DataFrame:
    """Compute each product's rating count, mean and sum, rejection rate, and first and last review date."""
    return exact_product_metrics(reviews).drop("rejections")


def monthly_product_metrics(reviews: DataFrame) -> DataFrame:
    """Compute the rating count and mean per product and calendar month. Months with no reviews are omitted."""
    group_cols = ["asin", *MONTH_COLUMNS]
    return aggregate_ratings(
        filter_dated_reviews(add_canonical_keys(reviews)), group_cols
    ).select(
        *group_cols,
        F.col("ratings").alias("monthly_reviews"),
        _mean_rating().alias("monthly_avg_rating"),
    )


def reviewer_metrics(reviews: DataFrame) -> DataFrame:
    """Compute each reviewer's rating count (also under its legacy name), mean, and first and last active date."""
    return aggregate_ratings(add_canonical_keys(reviews), ["reviewerID"]).select(
        "reviewerID",
        F.col("ratings").alias("total_reviews_written"),
        F.col("ratings").alias("total_reviews_by_reviewer"),
        _mean_rating().alias("avg_rating_given"),
        F.col("first_date").alias("first_active_date"),
        F.col("last_date").alias("last_active_date"),
    )


def title_metrics(reviews: DataFrame) -> DataFrame:
    """Compute each product's minimum title by code point, rating count, mean rating and mean helpful votes.

    ``min`` on a string forces a sort-based aggregation, so rows are pre-aggregated by product and title first.
    """
    vote_aggs = (
        F.count("helpful_votes").alias("voted"),
        F.sum("helpful_votes").alias("votes"),
    )
    return (
        aggregate_ratings(reviews, ["product_id", "product_title"], *vote_aggs)
        .groupBy("product_id")
        .agg(
            F.min("product_title").alias("product_title"),
            F.sum("ratings").alias("total_reviews"),
            rounded_mean(F.sum("rating_sum"), F.sum("ratings")).alias("avg_rating"),
            rounded_mean(F.sum("votes"), F.sum("voted")).alias("avg_helpful_votes"),
        )
    )


def rejection_rate(
    reviews: DataFrame, group_cols: Sequence[str], threshold: int = REJECTION_THRESHOLD
) -> DataFrame:
    """Compute each group's rating count, mean, and percentage of ratings at or below ``threshold``."""
    metrics = _rating_metrics()
    return (
        aggregate_ratings(reviews, group_cols, threshold=threshold)
        .withColumns(metrics)
        .select(*group_cols, *metrics)
    )


def rejection_rate_by_segment(
    reviews: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Compute :func:`rejection_rate` for every value of each dimension in a single scan."""
    segments = [
        F.struct(
            F.lit(name).alias("dimension"), F.col(name).cast("string").alias("segment")
        )
        for name in dimensions
    ]
    totals_df = aggregate_ratings(add_calendar_columns(reviews), dimensions).select(
        "*", F.inline(F.array(*segments))
    )
    group_cols = ["dimension", "segment"]
    metrics = _rating_metrics()
    return (
        merge_totals(totals_df, group_cols)
        .withColumns(metrics)
        .select(*group_cols, *metrics)
    )


@dataclass(frozen=True, eq=False)
class Mart:
    """A mart definition: its view, schema, transform, partition columns, and ID, count and mean columns."""

    name: str
    view: str
    schema: StructType
    compute: Callable[[DataFrame], DataFrame]
    id_column: str
    count_column: str
    mean_column: str
    folders: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[str, ...]:
        return (self.id_column, *self.folders)


PRODUCTS = Mart(
    name="product_metrics",
    view="v_products",
    schema=schemas.PRODUCT_METRICS,
    compute=product_metrics,
    id_column="asin",
    count_column="total_reviews",
    mean_column="avg_rating",
)
MONTHLY = Mart(
    name="monthly_product_metrics",
    view="v_monthly",
    schema=schemas.MONTHLY_PRODUCT_METRICS,
    compute=monthly_product_metrics,
    id_column="asin",
    count_column="monthly_reviews",
    mean_column="monthly_avg_rating",
    folders=MONTH_COLUMNS,
)
REVIEWERS = Mart(
    name="reviewer_metrics",
    view="v_reviewers",
    schema=schemas.REVIEWER_METRICS,
    compute=reviewer_metrics,
    id_column="reviewerID",
    count_column="total_reviews_written",
    mean_column="avg_rating_given",
)
MARTS = (PRODUCTS, MONTHLY, REVIEWERS)


class GoldMarts(NamedTuple):
    """The DataFrames of the three marts, either read from storage or lazily computed."""

    products: DataFrame
    monthly: DataFrame
    reviewers: DataFrame

    @classmethod
    def of(cls, reviews: DataFrame) -> GoldMarts:
        """Build the marts from a Silver table without writing them."""
        return cls(*(mart.compute(reviews) for mart in MARTS))

    def by_mart(self) -> dict[Mart, DataFrame]:
        return dict(zip(MARTS, self))

    def stacked(self) -> DataFrame:
        """Union all three marts using :func:`to_common_schema`, filling missing metrics with null."""
        metric_cols = (
            "ratings",
            "avg_rating",
            "sum_rating",
            "rejection_rate_pct",
            "first_date",
            "last_date",
        )
        combined_df = union_all(
            *(to_common_schema(*mart_and_df) for mart_and_df in self.by_mart().items())
        )
        return combined_df.select("mart", "entity_id", *MONTH_COLUMNS, *metric_cols)


def to_common_schema(mart: Mart, df: DataFrame) -> DataFrame:
    """Rename a mart's columns to the shared names and add a ``mart`` label, so that marts can be unioned."""
    column_mapping = {
        mart.id_column: "entity_id",
        mart.count_column: "ratings",
        mart.mean_column: "avg_rating",
        "first_review_date": "first_date",
        "first_active_date": "first_date",
        "last_review_date": "last_date",
        "last_active_date": "last_date",
    }
    return df.withColumnsRenamed(column_mapping).withColumn("mart", F.lit(mart.name))
