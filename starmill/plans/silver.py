"""Jobs that rebuild the Silver table from one or both Bronze sources."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill import schemas
from starmill.operators.cleaning import feed_to_silver, to_silver
from starmill.operators.drift import union_all
from starmill.sources.batches import read_batch_layouts
from starmill.sources.bronze import read_bronze_reviews
from starmill.sources.feed import scan_json_lines
from starmill.sources.parquet import write_table

FILE_SOURCE = "files"
FEED_SOURCE = "feed"


def build_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    at: dt.datetime | None = None,
    schema: StructType | None = schemas.BRONZE,
    **options: str,
) -> DataFrame:
    """Rebuild Silver from Bronze TSV files in a single shuffle-free stage and return the stored table.

    ``at`` sets the ingestion timestamp; ``schema`` and ``options`` are passed to :func:`read_bronze_reviews`.
    """
    return write_table(
        to_silver(read_bronze_reviews(spark, bronze_path, schema, **options), at),
        silver_path,
    )


def batches_to_silver(
    spark: SparkSession,
    batch_paths: Sequence[str],
    silver_path: str,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild Silver from feed batches with varying schemas, so that the Gold job can consume feed data."""
    batch_dfs = (
        feed_to_silver(df, at)
        for path in batch_paths
        for df in read_batch_layouts(spark, path)
    )
    return write_table(union_all(*batch_dfs), silver_path)


def build_silver_from_both_routes(
    spark: SparkSession,
    bronze_path: str,
    feed_path: str,
    silver_path: str,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild Silver from both the TSV files and the raw feed, recording each row's source in ``route``."""
    files_df = to_silver(read_bronze_reviews(spark, bronze_path), at)
    feed_df = feed_to_silver(scan_json_lines(spark, feed_path, numbered=False), at)
    df = union_all(
        files_df.withColumn("route", F.lit(FILE_SOURCE)),
        feed_df.withColumn("route", F.lit(FEED_SOURCE)),
    )
    return write_table(df, silver_path)
