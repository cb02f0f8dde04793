"""Global KPIs for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.arithmetic import to_hundredths
from starmill.operators.drift import union_all
from starmill.operators.marts import GoldMarts


def global_kpis(marts: GoldMarts) -> DataFrame:
    """Return one row with product, rating, product-month and reviewer counts and the unweighted mean of product means.

    Null IDs are not counted, but their ratings are. KPIs with no input data default to 0.
    """
    mean_of_means = F.try_divide(
        F.sum(to_hundredths(F.col("avg_rating"))), 100 * F.count("avg_rating")
    )
    kpis = union_all(
        marts.products.agg(
            F.count("asin").alias("products"),
            F.sum("total_reviews").alias("reviews"),
            mean_of_means.alias("rating"),
        ),
        marts.monthly.agg(F.count("asin").alias("monthly")),
        marts.reviewers.agg(F.count("reviewerID").alias("reviewers")),
    )
    return kpis.agg(
        *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in kpis.columns)
    )


def weighted_global_rating(products: DataFrame) -> DataFrame:
    """Return one row with the global mean rating, weighting each product by its rating count."""
    totals = products.agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("total_reviews", "sum_rating")
        )
    )
    return totals.withColumn(
        "weighted_rating", F.try_divide("sum_rating", "total_reviews")
    )
