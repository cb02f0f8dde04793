"""Incremental jobs that merge new loads into existing tables. Cost scales with the new rows, not the history."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starmill import schemas
from starmill.functions.dates import month_index
from starmill.operators import marts
from starmill.operators.cleaning import add_canonical_keys, loads_to_silver
from starmill.operators.drift import union_all
from starmill.operators.joins import (
    MAX_HOT_KEYS,
    MIN_ROWS_PER_SALT,
    semi_join,
    anti_join,
)
from starmill.plans.gold import SILVER_KEY, silver_table
from starmill.quality.structure import has_columns
from starmill.session import TIMESTAMP_STATISTICS_CONF, temporary_settings
from starmill.sources import filesystem
from starmill.sources.gold import mart_table, rejections_path, write_mart
from starmill.sources.parquet import check_not_streaming_sink, scan_parquet, write_table
from starmill.sources.scratch import materialize
from starmill.sources.versioned import CHANGED, PLAIN_TABLE_VERSION, VersionedTable

log = logging.getLogger(__name__)

# Above this many disjoint month ranges, only the overall start and end dates are pushed down to the scan.
_MAX_DATE_RANGES = 64


def get_latest_versions(
    reviews: DataFrame, *tiebreakers: Column, per: Sequence[str] = ("review_id",)
) -> DataFrame:
    """Return the latest ingested row for each ``per`` key, breaking ties by total votes, then the other columns.

    The ordering is total, so the result does not depend on arrival order. Each task keeps only its top-ranked
    row per key before the shuffle, regardless of the number of duplicates.
    """
    window = Window.partitionBy(*per).orderBy(*_latest_first_order(), *tiebreakers)
    return (
        reviews.withColumn("_age", F.row_number().over(window))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def _latest_first_order() -> list[Column]:
    priority_columns = ["ingestion_timestamp", "total_votes"]
    other_columns = [
        name
        for name in schemas.SILVER.names
        if name not in (*priority_columns, "review_id")
    ]
    return [F.desc_nulls_last(name) for name in priority_columns + other_columns]


def find_hot_ids(reviews: DataFrame) -> DataFrame:
    """Return the most frequent review IDs that would skew a task, capped so that the result can be broadcast."""
    hot_keys = (
        reviews.groupBy(*SILVER_KEY).count().filter(F.col("count") > MIN_ROWS_PER_SALT)
    )
    return hot_keys.orderBy(F.desc("count"), *SILVER_KEY).limit(MAX_HOT_KEYS)


def upsert_silver(
    reviews: DataFrame, silver_path: str, load_ids: Iterable[int] = ()
) -> None:
    """Upsert ``reviews``, the rows of ``load_ids``, into Silver, keeping the latest version of each ``review_id``.

    Only new or newer rows are written, so the upsert is idempotent. The first merge into a table written by
    the Silver job also deduplicates its existing rows and buckets it by ID.
    """
    table = silver_table(reviews.sparkSession, silver_path)
    check_not_streaming_sink(table.spark, silver_path)
    incoming_df = reviews.select(*schemas.SILVER.names)
    with temporary_settings(table.spark, TIMESTAMP_STATISTICS_CONF):
        if not table.exists():
            table.upsert(get_latest_versions(incoming_df), loads=load_ids)
        elif table.latest_version() == PLAIN_TABLE_VERSION:
            _initial_merge(table, incoming_df, load_ids)
        else:
            table.upsert(
                _select_upserts(table.read(keys=incoming_df), incoming_df),
                loads=load_ids,
            )
        if not table.is_bucketed():
            table.fold()


def merge_loads(bronze_df: DataFrame, silver_path: str) -> None:
    """Cast Bronze loads and merge them with :func:`upsert_silver`, recording their load IDs for downstream marts."""
    upsert_silver(loads_to_silver(bronze_df), silver_path, _load_ids(bronze_df))


def _load_ids(bronze_df: DataFrame) -> set[int]:
    return {row.load_id for row in bronze_df.select("load_id").distinct().collect()}


def _initial_merge(
    table: VersionedTable, incoming_df: DataFrame, load_ids: Iterable[int]
) -> None:
    """Deduplicate incoming and existing reviews in the same shuffle that buckets the table."""
    existing_df = table.read()
    if not has_columns(existing_df, schemas.SILVER):
        raise ValueError(
            "only a table with the columns and types of Silver can be merged into"
        )
    versions = union_all(
        existing_df.withColumn(CHANGED, F.lit(False)),
        incoming_df.withColumn(CHANGED, F.lit(True)),
    )

    # Deduplicate hot keys first to avoid skewed tasks.
    hot_keys = F.broadcast(materialize(find_hot_ids(versions), "common"))
    deduped_hot_df = get_latest_versions(
        semi_join(versions, hot_keys, table.key)
    ).withColumn(CHANGED, F.lit(True))
    table.rewrite(
        union_all(anti_join(versions, hot_keys, table.key), deduped_hot_df),
        _deduplicate_versions,
        load_ids,
    )


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest version of each review, flagging it as changed if it is incoming or supersedes another row."""
    has_duplicate = (
        F.lead(CHANGED)
        .over(Window.partitionBy(*SILVER_KEY).orderBy(*_latest_first_order()))
        .isNotNull()
    )
    return get_latest_versions(
        versions.withColumn(CHANGED, F.col(CHANGED) | has_duplicate)
    )


def _select_upserts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming rows that supersede all other versions of their review, existing or incoming."""
    # Existing rows older than every incoming row cannot affect the result, so this prunes nearly all history.
    min_micros = incoming_df.agg(F.unix_micros(F.min("ingestion_timestamp"))).first()[0]
    recent_df = existing_df.filter(
        F.col("ingestion_timestamp")
        >= F.timestamp_micros(F.lit(min_micros).cast("long"))
    )
    versions = union_all(
        recent_df.withColumn("_stored", F.lit(True)),
        incoming_df.withColumn("_stored", F.lit(False)),
    )
    return (
        get_latest_versions(versions, F.desc("_stored"))
        .filter(~F.col("_stored"))
        .drop("_stored")
    )


def product_table(spark: SparkSession, gold_root: str) -> VersionedTable:
    """Return the product mart table, backfilling exact ``rejections`` so updates don't accumulate rounding error."""
    table = mart_table(spark, gold_root, marts.PRODUCTS)
    if table.exists() and "rejections" not in table.read().columns:
        if not filesystem.exists(spark, f"{rejections_path(gold_root)}/_SUCCESS"):
            raise FileNotFoundError(
                f"{table.path} has no exact rejections; build it with the Gold job"
            )
        key = F.struct("asin").alias("key")
        counts = scan_parquet(spark, rejections_path(gold_root)).select(
            key, "rejections"
        )
        table.replace(
            table.read()
            .select("*", key)
            .join(counts, "key", "left")
            .drop("key")
            .fillna({"rejections": 0})
        )
    return table


def refresh_product_mart(bronze_df: DataFrame, gold_root: str) -> list[int]:
    """Apply unprocessed Bronze loads to the product mart and return their load IDs.

    Only affected products are written. The applied load IDs are committed atomically with each table version,
    so every load is applied exactly once even if the job is interrupted.
    """
    table = product_table(bronze_df.sparkSession, gold_root)
    new_load_ids = sorted(_load_ids(bronze_df).difference(table.loads()))
    if new_load_ids:
        new_reviews = add_canonical_keys(
            loads_to_silver(bronze_df.filter(F.col("load_id").isin(new_load_ids)))
        )
        totals_df = marts.aggregate_ratings(new_reviews, table.key)
        if table.exists():
            existing_totals_df = marts.product_totals(table.read(keys=new_reviews))
            totals_df = marts.merge_totals(
                totals_df.unionByName(existing_totals_df), table.key
            )
        table.upsert(
            marts.product_metrics_with_rejections(totals_df), loads=new_load_ids
        )
    log.info("applied loads %s to %s", new_load_ids, table.path)
    return new_load_ids


def refresh_months(
    silver_df: DataFrame, changed_df: DataFrame, gold_root: str
) -> list[int]:
    """Overwrite the monthly mart partitions affected by ``changed_df`` and return their month indexes.

    ``silver_df`` must be the full current snapshot. Affected months are recomputed from it, so the refresh is
    idempotent and a retry repairs a partial run. Partitions with no remaining reviews are emptied.
    """
    spark = silver_df.sparkSession
    table = mart_table(spark, gold_root, marts.MONTHLY)
    if table.latest_version():
        raise FileExistsError(
            f"{table.path} belongs to a stream, which would hide the refreshed months"
        )
    months = _collect_months(changed_df, F.col("review_date"))
    if months:
        metrics_df = marts.monthly_product_metrics(
            silver_df.filter(_build_month_filter(months))
        )
        observation = Observation()
        nonempty_months = F.collect_set(
            month_index(F.make_date(*marts.MONTH_COLUMNS, F.lit(1)))
        ).alias("months")
        refreshed_df = materialize(
            metrics_df.observe(observation, nonempty_months), "months"
        )
        write_mart(marts.MONTHLY, refreshed_df, gold_root, keep_other_folders=True)
        for month in set(months).difference(observation.get["months"]):
            partition_path = (
                f"{table.path}/review_year={month // 12}/review_month={month % 12 + 1}"
            )
            if filesystem.exists(spark, partition_path):
                write_table(
                    refreshed_df.drop(*marts.MONTH_COLUMNS).limit(0), partition_path
                )
    log.info("refreshed %d months in %s", len(months), gold_root)
    return months


def _collect_months(df: DataFrame, date: Column) -> list[int]:
    return sorted(
        row[0] for row in df.select(month_index(date)).dropna().distinct().collect()
    )


def _build_month_filter(months: list[int]) -> Column:
    """Build a filter for reviews in the sorted ``months``, using date ranges to allow predicate pushdown."""
    date = F.col("review_date")
    spans = [
        [month for _, month in span]
        for _, span in groupby(enumerate(months), lambda pair: pair[1] - pair[0])
    ]
    if len(spans) > _MAX_DATE_RANGES:
        spans = [months]

    def first_day(month: int) -> Column:
        return F.lit(dt.date(month // 12, month % 12 + 1, 1).isoformat()).cast("date")

    in_spans = reduce(
        or_,
        (
            date.between(first_day(span[0]), F.last_day(first_day(span[-1])))
            for span in spans
        ),
    )
    return in_spans & month_index(date).isin(months)
