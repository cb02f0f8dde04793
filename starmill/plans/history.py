"""SCD Type 2 review history for point-in-time reads of Silver.

The table also retains unchanged redeliveries, with a null version number. A late-arriving load may land just
before one of them, turning it into the start of a new version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill import schemas
from starmill.operators.joins import semi_join, anti_join
from starmill.plans.gold import silver_table
from starmill.plans.refresh import find_hot_ids, get_latest_versions

_DELIVERY_KEY = ("review_id", "ingestion_timestamp")


def merge_history(reviews: DataFrame, history_path: str) -> None:
    """Merge Silver rows into the history table, rewriting only the affected reviews.

    Handles duplicate and out-of-order input: late-arriving rows are placed by ingestion timestamp.
    """
    table = silver_table(reviews.sparkSession, history_path)
    incoming_df = reviews.select(*schemas.SILVER.names)
    # Deduplicate hot keys to one row per run first, to avoid skewed tasks.
    hot_keys = F.broadcast(find_hot_ids(incoming_df))
    deduped_hot_df = get_latest_versions(
        semi_join(incoming_df, hot_keys, table.key), per=_DELIVERY_KEY
    )
    deliveries = anti_join(incoming_df, hot_keys, table.key).unionByName(deduped_hot_df)
    if table.exists():
        deliveries = deliveries.unionByName(
            table.read(keys=incoming_df).select(*schemas.SILVER.names)
        )
    table.upsert(
        deliveries,
        settle=lambda df: _number_versions(get_latest_versions(df, per=_DELIVERY_KEY)),
    )


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Return review versions with ``version_no``, ``valid_from`` and an exclusive ``valid_to`` (null if current)."""
    versions = (
        silver_table(spark, history_path).read().filter(F.col("version_no").isNotNull())
    )
    valid_from = F.col("ingestion_timestamp").alias("valid_from")
    return versions.select(
        *schemas.REVIEW_COLUMNS, "version_no", valid_from, "valid_to"
    )


def reviews_as_of(history_df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Return the Silver snapshot at ``as_of``, using each version's start time as its ingestion timestamp."""
    is_active = (F.col("valid_from") <= as_of) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    )
    return history_df.filter(is_active).select(
        *schemas.REVIEW_COLUMNS, F.col("valid_from").alias("ingestion_timestamp")
    )


def _number_versions(deliveries: DataFrame) -> DataFrame:
    """Add ``version_no`` and ``valid_to``. The input must already be deduplicated to one row per review and run."""
    window = Window.partitionBy("review_id").orderBy("ingestion_timestamp")
    fields = F.struct(*schemas.REVIEW_COLUMNS)
    is_new_version = F.col("starts")
    next_start = F.expr(
        "lead(CASE WHEN starts THEN ingestion_timestamp END) IGNORE NULLS"
    )
    return (
        deliveries.withColumn("starts", ~fields.eqNullSafe(F.lag(fields).over(window)))
        .withColumn(
            "version_no",
            F.when(is_new_version, F.count_if(is_new_version).over(window).cast("int")),
        )
        .withColumn("valid_to", next_start.over(window))
        .drop("starts")
    )
