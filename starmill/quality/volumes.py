"""Row counts and reconciliation checks across layers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.arithmetic import to_hundredths
from starmill.operators.cleaning import add_canonical_keys
from starmill.operators.drift import union_all
from starmill.operators.marts import GoldMarts


def table_volumes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each named table. Stored Parquet tables are counted from footer metadata."""
    return union_all(*(_aggregate_volume(name, df) for name, df in tables.items()))


def layer_volumes(silver: DataFrame, marts: GoldMarts) -> DataFrame:
    """Return row counts, rating counts and checksums for Silver and each mart, to compare a rebuild with the original.

    The checksum ``rating_hundredths`` is the exact sum of Silver's ratings or of a mart's rounded means.
    """
    volumes = [
        _aggregate_volume(
            "silver",
            silver,
            ratings=F.count("star_rating"),
            rating_hundredths=100 * F.sum("star_rating"),
        )
    ]
    for mart, df in marts.by_mart().items():
        checksum = F.sum(to_hundredths(F.col(mart.mean_column)))
        volumes.append(
            _aggregate_volume(
                mart.name,
                df,
                ratings=F.sum(mart.count_column),
                rating_hundredths=checksum,
            )
        )
    return union_all(*volumes)


def _aggregate_volume(
    table_name: str, df: DataFrame, **aggregates: Column
) -> DataFrame:
    totals = (
        F.coalesce(expr, F.lit(0)).alias(name) for name, expr in aggregates.items()
    )
    return df.agg(
        F.lit(table_name).alias("table_name"), F.count("*").alias("row_count"), *totals
    )


def reconcile_marts(
    silver: DataFrame, products: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Return products whose rating counts differ between the two marts after accounting for undated ratings.

    Marts are committed separately, so an interrupted run can leave them built from different Silver snapshots.
    The result is empty for marts from the same run. The three counts are unioned and aggregated once, which
    makes key matching null-safe.
    """
    undated_df = add_canonical_keys(silver).filter(
        F.col("review_date").isNull() & F.col("star_rating").isNotNull()
    )
    counts = union_all(
        products.select("asin", "total_reviews"),
        monthly.select("asin", F.col("monthly_reviews").alias("monthly_total")),
        undated_df.select("asin", F.lit(1).alias("undated_reviews")),
    )
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in counts.columns
        if name != "asin"
    )
    difference = (
        F.col("total_reviews") - F.col("monthly_total") - F.col("undated_reviews")
    )
    return (
        counts.groupBy("asin")
        .agg(*sums)
        .withColumn("difference", difference)
        .filter(difference != 0)
    )
