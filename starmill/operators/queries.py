"""Queries that apply the mart and schema drift operators to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators import cleaning, drift, marts
from starmill.sources.gold import write_mart
from starmill.sources.parquet import read_reviews, read_table
from starmill.sources.scratch import new_scratch_path


def _stored(mart: marts.Mart, spark: SparkSession, data_dir: str) -> DataFrame:
    return write_mart(
        mart,
        mart.compute(read_reviews(spark, data_dir)),
        new_scratch_path(spark, "gold"),
    )


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product mart and read it back."""
    return _stored(marts.PRODUCTS, spark, data_dir)


def monthly_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly mart partitioned by year and month, and read it back."""
    return _stored(marts.MONTHLY, spark, data_dir)


def reviewer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviewer mart and read it back."""
    return _stored(marts.REVIEWERS, spark, data_dir)


def title_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one title per product with its rating count, mean rating and mean helpful votes."""
    return marts.title_metrics(read_reviews(spark, data_dir))


def rejection_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejection rates and mean ratings by marketplace, Vine status, verified purchase and year."""
    return marts.rejection_rate_by_segment(read_reviews(spark, data_dir))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both feed batch layouts into one DataFrame."""
    return drift.union_batches(
        *(
            read_table(spark, data_dir, name)
            for name in ("feed_batches", "feed_batches_v2")
        )
    )


def canonical_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart grouping keys for each row of the three review layouts."""
    keyed_dfs = (
        cleaning.add_canonical_keys(read_table(spark, data_dir, name)).withColumn(
            "source_table", F.lit(name)
        )
        for name in ("reviews", "feed_batches", "feed_batches_v2")
    )
    columns = (
        "source_table",
        "review_id",
        "asin",
        "reviewerID",
        "product_id",
        "customer_id",
    )
    id_dfs = (
        df.select(*(name for name in columns if name in df.columns)) for df in keyed_dfs
    )
    return drift.union_all(*id_dfs).select(*columns)
