"""Streaming jobs for load monitoring and alerting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill import schemas
from starmill.functions.dates import utc_date
from starmill.functions.parsing import text_to_date, text_to_int
from starmill.functions.ratings import AUDIT_PCT, MIN_REVIEWS
from starmill.operators.cleaning import add_canonical_keys, to_silver
from starmill.operators.marts import aggregate_ratings
from starmill.sources.versioned import VersionedTable
from starmill.streaming.runner import Stream

LATE_AFTER_DAYS = 45


def compute_load_metrics(
    loads: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count total rows, missing IDs, unparseable ratings and dates, and late-arriving rows per load."""

    def count_parse_failures(column_name: str, parsed: Column) -> Column:
        return F.count(column_name) - F.count(parsed)

    review_date = text_to_date(F.col("review_date"))
    return loads.groupBy("load_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("review_id").isNull()).alias("missing_ids"),
        count_parse_failures("star_rating", text_to_int(F.col("star_rating"))).alias(
            "bad_ratings"
        ),
        count_parse_failures("review_date", review_date).alias("bad_dates"),
        F.count_if(
            F.datediff(utc_date(F.col("landed_at")), review_date) > late_after_days
        ).alias("late_rows"),
    )


def monitor_loads(
    stream: Stream, late_after_days: int = LATE_AFTER_DAYS
) -> StreamingQuery:
    """Upsert :func:`compute_load_metrics` into a versioned table, one row per load even if it spans micro-batches."""
    table = VersionedTable(stream.spark, stream.target, ["load_id"])
    return stream.each_batch(
        compute_load_metrics(stream.read_loads(), late_after_days), table.upsert
    )


def rejection_alerts(
    stream: Stream, min_reviews: int = MIN_REVIEWS, alert_pct: int = AUDIT_PCT
) -> StreamingQuery:
    """Append one alert per product, at the first load after which its rejection rate reaches ``alert_pct`` percent.

    Running counts are stored in a versioned table in the checkpoint directory, one version per micro-batch.
    Unlike a per-product stateful function, this pre-aggregates each load to one row per product before the shuffle.
    """
    counts_table = VersionedTable(
        stream.spark, f"{stream.checkpoint}/running_counts", ["asin"]
    )
    ratings = F.col("ratings")
    needs_audit = (ratings >= min_reviews) & (
        100 * F.col("rejections") >= alert_pct * ratings
    )

    def process_batch(reviews: DataFrame, batch_number: int) -> None:
        previous_counts = (
            counts_table.read(batch_number - 1, keys=reviews)
            if batch_number > 1
            else None
        )
        updated_counts = counts_table.upsert(
            _update_product_counts(reviews, previous_counts, needs_audit), batch_number
        )
        alerts = updated_counts.filter(F.col("alert").isNotNull()).select(
            "asin", "alert.*"
        )
        stream.append_batch(
            alerts.select(*schemas.REJECTION_ALERTS.names), batch_number
        )

    reviews = add_canonical_keys(to_silver(stream.read_loads(whole=True))).filter(
        F.col("asin").isNotNull()
    )
    return stream.each_batch(
        reviews.select("asin", "load_id", "star_rating", "review_date"), process_batch
    )


def _update_product_counts(
    reviews: DataFrame, previous_counts: DataFrame | None, needs_audit: Column
) -> DataFrame:
    """Return updated counts for the products in ``reviews`` with no prior alert, setting ``alert`` if triggered.

    The condition is evaluated after each load, so the alerts do not depend on how loads are batched.
    """
    load_counts = aggregate_ratings(reviews, ["asin", "load_id"])
    cumulative_window = Window.partitionBy("asin").orderBy("load_id")
    running_totals = {
        name: F.sum(name).over(cumulative_window) for name in ("ratings", "rejections")
    }
    if previous_counts is not None:
        load_counts = load_counts.join(
            previous_counts.select(
                "asin", F.struct(*running_totals, "alert").alias("before")
            ),
            "asin",
            "left",
        )
        load_counts = load_counts.filter(F.col("before.alert").isNull())
        running_totals = {
            name: count + F.coalesce(f"before.{name}", F.lit(0))
            for name, count in running_totals.items()
        }
    return (
        load_counts.withColumns(running_totals)
        .groupBy("asin")
        .agg(
            *(F.max(name).alias(name) for name in running_totals),
            F.min(F.when(needs_audit, F.struct("load_id", *running_totals))).alias(
                "alert"
            ),
        )
    )
