"""Jobs that rebuild Gold tables from Silver."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.cleaning import cast_integers, feed_to_silver, parse_review_date
from starmill.operators.drift import union_all
from starmill.operators.marts import (
    MONTHLY,
    PRODUCTS,
    REVIEWERS,
    GoldMarts,
    exact_product_metrics,
    aggregate_ratings,
    with_product_metrics,
)
from starmill.plans.silver import FEED_SOURCE
from starmill.session import run_concurrently
from starmill.sources import filesystem
from starmill.sources.gold import mart_table, rejections_path, write_mart, write_marts
from starmill.sources.parquet import scan_table_layouts, write_table
from starmill.sources.scratch import materialize
from starmill.sources.versioned import PLAIN_TABLE_VERSION, VersionedTable, read_current

log = logging.getLogger(__name__)

SILVER_KEY = ("review_id",)

_SILVER_VERSION = "_SILVER_VERSION"


class GoldJobResult(NamedTuple):
    """Input row count and output marts of the Gold job."""

    silver_rows: int
    marts: GoldMarts


def silver_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the Silver directory as a versioned table keyed by ``review_id``."""
    return VersionedTable(spark, path, SILVER_KEY)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read the current Silver snapshot, whether it was written by overwrite, append or merge."""
    return read_current(spark, path, SILVER_KEY)


def build_gold(spark: SparkSession, silver_path: str, gold_root: str) -> GoldJobResult:
    """Rebuild the product, monthly and reviewer marts from one Silver table.

    Ratings and dates are cast on read to support feed batches appended to Silver untyped. Also writes the state
    that incremental jobs need: exact rejection counts, the Silver version and its load IDs.
    """
    table = silver_table(spark, silver_path)
    silver_df = read_silver(spark, silver_path)
    version = table.latest_version()
    typed_df = parse_review_date(cast_integers(silver_df, ["star_rating"]))
    loads = table.loads() if version else []
    silver_rows, marts = run_concurrently(
        spark, silver_df.count, lambda: _write_gold_marts(typed_df, gold_root, loads)
    )
    write_silver_checkpoint(spark, gold_root, version)
    log.info("built the marts in %s from %d Silver rows", gold_root, silver_rows)
    return GoldJobResult(silver_rows, marts)


def build_gold_from_batches(
    spark: SparkSession, silver_path: str, gold_root: str
) -> GoldMarts:
    """Rebuild the marts from a directory of appended feed batches, conforming each batch schema to Silver."""
    return _write_gold_marts(
        union_all(*map(feed_to_silver, scan_table_layouts(spark, silver_path))),
        gold_root,
        loads=[],
    )


def write_silver_checkpoint(spark: SparkSession, gold_root: str, version: int) -> None:
    """Record the Silver version that all three marts reflect."""
    filesystem.write_marker(spark, f"{gold_root}/{_SILVER_VERSION}", str(version))


def read_silver_checkpoint(spark: SparkSession, gold_root: str) -> int | None:
    """Return the checkpointed Silver version, if any. A marker left empty by a crash only causes reprocessing."""
    checkpoint = filesystem.read_marker(spark, f"{gold_root}/{_SILVER_VERSION}")
    return None if checkpoint is None else int(checkpoint or PLAIN_TABLE_VERSION)


def _write_gold_marts(
    reviews: DataFrame, gold_root: str, loads: list[int]
) -> GoldMarts:
    product_mart, other_marts = run_concurrently(
        reviews.sparkSession,
        lambda: write_product_mart(reviews, gold_root, loads),
        lambda: write_marts(reviews, gold_root, (MONTHLY, REVIEWERS)),
    )
    return GoldMarts(product_mart, *other_marts)


def write_product_mart(
    reviews: DataFrame, gold_root: str, loads: Sequence[int] = ()
) -> DataFrame:
    """Overwrite the product mart and its incremental refresh state. ``loads`` lists the load IDs in ``reviews``."""
    metrics_df = materialize(exact_product_metrics(reviews), "products")
    mart_df = write_mart(PRODUCTS, metrics_df.drop("rejections"), gold_root)
    if loads:
        mart_table(reviews.sparkSession, gold_root, PRODUCTS).declare_loads(loads)
    write_table(
        metrics_df.filter(F.col("rejections") > 0).select("asin", "rejections"),
        rejections_path(gold_root),
    )
    return mart_df


def build_combined_product_summary(silver_df: DataFrame, path: str) -> DataFrame:
    """Rebuild the product summary from combined file and feed Silver data, with a separate count of feed ratings."""
    feed_rating_count = F.count_if(
        (F.col("route") == FEED_SOURCE) & F.col("star_rating").isNotNull()
    )
    totals_df = aggregate_ratings(
        silver_df, ["product_id"], feed_rating_count.alias("feed_reviews")
    )
    summary_df = with_product_metrics(totals_df).select(
        F.col("product_id").alias("asin"),
        "total_reviews",
        "feed_reviews",
        "avg_rating",
        "rejection_rate_pct",
        "first_review_date",
        "last_review_date",
    )
    return write_table(summary_df, path)
