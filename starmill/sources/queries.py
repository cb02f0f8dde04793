"""Queries that run the readers and writers on a data directory. Output goes to the checkpoint directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill import schemas
from starmill.sources import feed, tsv
from starmill.sources.parquet import read_reviews, table_path
from starmill.sources.scratch import new_scratch_path


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's JSON records into typed, flattened rows."""
    return feed.flatten_reviews(
        feed.scan_json_lines(spark, table_path(data_dir, "feed_lines"))
    )


def recover_literal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed records serialized as Python literals into typed, flattened rows."""
    return feed.flatten_reviews(
        feed.scan_literal_lines(spark, table_path(data_dir, "feed_lines"))
    )


def export_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews as TSV files and read them back."""
    export_dir = new_scratch_path(spark, "export")
    tsv.write_tsv(
        read_reviews(spark, data_dir).select(*schemas.REVIEW_COLUMNS), export_dir
    )
    return tsv.read_tsv_export(spark, export_dir, schemas.REVIEW_COLUMNS)
