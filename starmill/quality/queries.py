"""Data quality checks for the tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import schemas
from starmill.operators.drift import union_all
from starmill.operators.marts import MARTS, MONTHLY, PRODUCTS
from starmill.quality import (
    keys,
    profiling,
    rules,
    stability,
    structure,
    suites,
    volumes,
)
from starmill.sources.gold import read_marts, write_marts
from starmill.sources.parquet import read_reviews, read_table
from starmill.sources.scratch import new_scratch_path

_REVIEW_TABLES = ("reviews", "bronze_reviews", "feed_batches")


def _union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        *(
            report.select(F.lit(name).alias("table_name"), "*")
            for name, report in reports.items()
        )
    )


def check_silver_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Silver rows that violate each data contract rule."""
    return rules.check_silver_contract(read_reviews(spark, data_dir))


def profile_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing, distinct, min/max and most frequent values of each review column."""
    return profiling.profile_silver(read_reviews(spark, data_dir))


def check_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in the new loads that would become null in Silver."""
    return rules.check_parse_failures(read_table(spark, data_dir, "bronze_reviews"))


def check_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each new load's rating distribution relative to Silver."""
    return stability.check_rating_drift(
        read_table(spark, data_dir, "bronze_reviews"), read_reviews(spark, data_dir)
    )


def check_gold_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product and monthly marts, then count rule violations in the written tables."""
    mart_dfs = write_marts(
        read_reviews(spark, data_dir),
        new_scratch_path(spark, "gold"),
        (PRODUCTS, MONTHLY),
    )
    return rules.check_gold_integrity(*mart_dfs)


def audit_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all three marts, then validate their stored schemas, keys and row-level rules in one report."""
    root = new_scratch_path(spark, "gold")
    write_marts(read_reviews(spark, data_dir), root)
    return suites.audit_marts(read_marts(spark, root))


def misspelled_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed product IDs that prevent ratings from being attributed to a known product."""
    return keys.misspelled_product_ids(read_reviews(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and conflicting ``review_id`` keys in Silver and both Bronze sources."""
    return _union_table_reports(
        {
            name: keys.check_unique_key(
                read_table(spark, data_dir, name), ["review_id"]
            )
            for name in _REVIEW_TABLES
        }
    )


def check_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored schemas of Silver and both Bronze sources with the declared Silver schema."""
    return _union_table_reports(
        {
            name: structure.check_schema(
                read_table(spark, data_dir, name), schemas.SILVER
            )
            for name in _REVIEW_TABLES
        }
    ).drop("passed")


def quarantine_invalid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split Silver into valid and quarantine tables, and return the quarantined rows."""
    root = new_scratch_path(spark, "screening")
    _, quarantined_df = rules.quarantine_reviews(
        read_reviews(spark, data_dir), f"{root}/valid", f"{root}/quarantine"
    )
    return quarantined_df


def table_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts and return row counts for Silver and each mart."""
    reviews = read_reviews(spark, data_dir)
    mart_dfs = write_marts(reviews, new_scratch_path(spark, "gold"))
    return volumes.table_volumes(
        {"silver": reviews} | {mart.name: df for mart, df in zip(MARTS, mart_dfs)}
    )
