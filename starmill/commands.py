"""CLI commands: path-based wrappers around the library's DataFrame functions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmill import schemas
from starmill.analytics import complaints, estimates, families, related, trends
from starmill.analytics import products as product_analytics
from starmill.analytics import reviewers as reviewer_analytics
from starmill.catalog import named_queries
from starmill.learning import (
    anomalies,
    effects,
    evaluation,
    forecast,
    ratings,
    risk,
    segments,
    wording,
)
from starmill.operators import marts
from starmill.operators.cleaning import loads_to_silver
from starmill.plans import history, propagation, publish, refresh, release
from starmill.plans.gold import read_silver
from starmill.quality import (
    keys,
    profiling,
    rules,
    stability,
    structure,
    suites,
    tracing,
    volumes,
)
from starmill.serving import dashboard, indicators, products, reviewers
from starmill.sources import batches, tsv
from starmill.sources.bronze import read_landed_lines, read_loads
from starmill.sources.gold import read_mart, read_marts, register_marts
from starmill.sources.parquet import scan_table
from starmill.sources.versioned import VersionedTable
from starmill.streaming import ingest, monitoring
from starmill.streaming.marts import maintain_mart
from starmill.streaming.runner import Stream

Parameters = Sequence[tuple[str, object]]

# Reports that read a single mart, grouped by that mart.
_REPORTS_BY_MART = {
    marts.PRODUCTS: (
        indicators.weighted_global_rating,
        products.significant_products,
        products.top_rejected_products,
        products.most_reviewed_products,
        products.sample_products,
    ),
    marts.MONTHLY: (products.product_totals_from_monthly,),
    marts.REVIEWERS: (
        reviewers.sample_reviewers,
        reviewers.activity_cutoff,
        reviewers.trim_heavy_reviewers,
        reviewers.activity_histogram,
        reviewers.rating_histogram,
        reviewers.fixed_bin_shares,
        reviewer_analytics.reviewer_long_tail,
        estimates.approx_reviewer_quantiles,
    ),
}
REPORTS = {
    report.__name__: (mart, report)
    for mart, reports in _REPORTS_BY_MART.items()
    for report in reports
}

# Analyses and models that take Silver as input.
ANALYSES = {
    analysis.__name__: analysis
    for analysis in (
        marts.title_metrics,
        marts.rejection_rate_by_segment,
        keys.misspelled_product_ids,
        profiling.profile_silver,
        product_analytics.polarized_products,
        product_analytics.volume_rating_relation,
        product_analytics.confident_rejections,
        product_analytics.rejection_audit_reviews,
        complaints.complaint_terms,
        related.related_products,
        families.product_families,
        trends.rating_volatility,
        trends.rating_drops,
        trends.rolling_product_rating,
        trends.review_seasonality,
        trends.decompose_product_trends,
        reviewer_analytics.reviewer_leniency,
        reviewer_analytics.reviewer_cohorts,
        reviewer_analytics.rating_revisions,
        estimates.approx_unique_reviewers,
        estimates.approx_popular_products,
        effects.bias_adjusted_ratings,
        segments.reviewer_segments,
        risk.predict_rejection_risk,
        wording.predict_rejection_from_text,
        wording.contradicting_ratings,
        ratings.predict_ratings,
        forecast.forecast_monthly_reviews,
        anomalies.satisfaction_anomalies,
        evaluation.model_scorecard,
    )
}

STREAMS: dict[str, Callable[[Stream], StreamingQuery]] = {
    "batches": ingest.ingest_new_batches,
    "silver": ingest.bronze_to_silver,
    "distinct": ingest.distinct_reviews,
    "monitor": monitoring.monitor_loads,
    "alerts": monitoring.rejection_alerts,
    **{mart.name: partial(maintain_mart, mart=mart) for mart in marts.MARTS},
}


def cut_batches(
    spark: SparkSession,
    table_path: str,
    bronze_path: str,
    **layout: int | Sequence[str],
) -> None:
    """Split a Parquet table into numbered batches in a new Bronze store, ordered by a unique sort key."""
    if batches.list_batches(spark, bronze_path):
        raise FileExistsError(f"{bronze_path} holds batches already")
    batches.write_batches(scan_table(spark, table_path), bronze_path, **layout)


def upsert(spark: SparkSession, loads_path: str, silver_path: str) -> None:
    """Upsert Bronze loads into Silver, keeping the latest version of each review."""
    refresh.merge_loads(read_loads(spark, loads_path), silver_path)


def propagate(
    spark: SparkSession, loads_path: str, silver_path: str, gold_root: str
) -> None:
    """Upsert Bronze loads into Silver and propagate new and updated reviews to all three marts."""
    propagation.propagate_loads(read_loads(spark, loads_path), silver_path, gold_root)


def refresh_products(spark: SparkSession, loads_path: str, gold_root: str) -> None:
    """Incrementally refresh the product mart with unprocessed Bronze loads."""
    refresh.refresh_product_mart(read_loads(spark, loads_path), gold_root)


def record_history(
    spark: SparkSession,
    loads_path: str,
    history_path: str,
    start_from: str | None = None,
) -> None:
    """Merge Bronze loads into the review history table."""
    if start_from:
        history.merge_history(read_silver(spark, start_from), history_path)
    history.merge_history(loads_to_silver(read_loads(spark, loads_path)), history_path)


def as_of(spark: SparkSession, history_path: str, instant: dt.datetime) -> DataFrame:
    """Show the reviews as of a timestamp, interpreted as UTC if it has no offset."""
    instant = instant if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)
    return history.reviews_as_of(history.read_history(spark, history_path), instant)


def release_gold(spark: SparkSession, silver_path: str, serving_root: str) -> DataFrame:
    """Build the marts as a new release, and publish it only if the integrity checks pass."""
    return release.release_marts(
        read_silver(spark, silver_path), serving_root
    ).withColumnRenamed("accepted", "passed")


def refresh_months(
    spark: SparkSession, loads_path: str, silver_path: str, gold_root: str
) -> None:
    """Recompute the monthly mart for the months affected by the loads. Silver must already contain the loads."""
    new_reviews = loads_to_silver(read_loads(spark, loads_path))
    refresh.refresh_months(read_silver(spark, silver_path), new_reviews, gold_root)


def export(spark: SparkSession, silver_path: str, folder: str) -> None:
    """Export Silver as TSV files that round-trip without data loss."""
    tsv.write_tsv(
        read_silver(spark, silver_path).select(*schemas.REVIEW_COLUMNS), folder
    )


def publish_titles(
    spark: SparkSession, silver_path: str, url: str, table: str
) -> DataFrame:
    """Load the title mart into a relational table, and show the products that do not fit the target schema."""
    target = publish.title_table(url, table, publish.connection_properties(spark))
    return publish.publish_titles(read_silver(spark, silver_path), target).set_aside


def describe(spark: SparkSession, path: str) -> DataFrame:
    """List the columns and types of a stored table."""
    versioned = VersionedTable(spark, path, key=())
    return structure.describe_table(
        versioned.snapshot() if versioned.latest_version() else scan_table(spark, path)
    )


def check_loads(spark: SparkSession, loads_path: str) -> DataFrame:
    """Count the values in Bronze loads that fail to parse and would become null in Silver."""
    return rules.check_parse_failures(read_loads(spark, loads_path))


def check_drift(spark: SparkSession, loads_path: str, silver_path: str) -> DataFrame:
    """Check each Bronze load's rating distribution for drift against Silver."""
    return stability.check_rating_drift(
        read_loads(spark, loads_path), read_silver(spark, silver_path)
    )


def check_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Validate Silver's schema, key and row-level rules."""
    return suites.audit_silver(read_silver(spark, silver_path))


def check_gold(spark: SparkSession, gold_root: str) -> DataFrame:
    """Validate the stored marts' schemas, keys and row-level rules."""
    return suites.audit_marts(read_marts(spark, gold_root))


def quarantine(
    spark: SparkSession, silver_path: str, valid_path: str, quarantine_path: str
) -> None:
    """Split Silver into valid rows and quarantined rows that fail at least one rule."""
    rules.quarantine_reviews(
        read_silver(spark, silver_path), valid_path, quarantine_path
    )


def trace(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    gold_root: str,
    report_path: str,
) -> DataFrame:
    """Report the outcome of every landed line, and reconcile the totals with Silver and the marts."""
    line_outcomes = tracing.trace_lines(
        read_landed_lines(spark, bronze_path), report_path
    )
    return tracing.check_line_totals(
        line_outcomes, read_silver(spark, silver_path), read_marts(spark, gold_root)
    )


def count_layers(spark: SparkSession, silver_path: str, gold_root: str) -> DataFrame:
    """Count the rows and ratings in Silver and in each mart."""
    return volumes.layer_volumes(
        read_silver(spark, silver_path), read_marts(spark, gold_root)
    )


def reconcile(spark: SparkSession, silver_path: str, gold_root: str) -> DataFrame:
    """List the products with mismatches between the product and monthly marts."""
    stored_marts = read_marts(spark, gold_root)
    return volumes.reconcile_marts(
        read_silver(spark, silver_path), stored_marts.products, stored_marts.monthly
    )


def opening_page(
    spark: SparkSession, gold_root: str, **choices: int | str
) -> DataFrame:
    """Build the dashboard's overview page from the stored marts."""
    return dashboard.build_overview_page(register_marts(spark, gold_root), **choices)


def trend(spark: SparkSession, gold_root: str, asin: str) -> DataFrame:
    """Show one product's monthly rating count and mean rating."""
    return products.monthly_trend(read_mart(spark, gold_root, marts.MONTHLY), asin)


def preview(spark: SparkSession, gold_root: str, mart: str, page: int = 1) -> DataFrame:
    """Show a page of one mart."""
    return dashboard.preview_mart(read_marts(spark, gold_root), mart, page=page)


def report(
    spark: SparkSession, name: str, gold_root: str, parameters: Parameters = ()
) -> DataFrame:
    """Compute a ranking, sample or distribution from the stored marts."""
    mart, report_fn = REPORTS[name]
    return report_fn(read_mart(spark, gold_root, mart), **dict(parameters))


def sql(
    spark: SparkSession, gold_root: str, statement: str, values: Sequence[str] = ()
) -> DataFrame:
    """Run SQL on v_products, v_monthly and v_reviewers, binding the values to ``?`` placeholders."""
    register_marts(spark, gold_root)
    return spark.sql(statement, args=list(values))


def analyze(
    spark: SparkSession, name: str, silver_path: str, parameters: Parameters = ()
) -> DataFrame:
    """Run an analysis or a model on a Silver table."""
    return ANALYSES[name](read_silver(spark, silver_path), **dict(parameters))


def stream(spark: SparkSession, name: str, **settings: int | str) -> None:
    """Run a streaming job on the available data or, with a trigger interval, until it is stopped."""
    STREAMS[name](Stream(spark, **settings)).awaitTermination()


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query on a directory of Parquet tables."""
    return named_queries()[name](spark, data_dir)
