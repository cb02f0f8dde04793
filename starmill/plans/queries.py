"""Run the batch jobs on the tables in a data directory, writing output to the checkpoint directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.dates import month_index
from starmill.operators import marts
from starmill.operators.cleaning import loads_to_silver
from starmill.plans import (
    feed,
    gold,
    history,
    propagation,
    publish,
    refresh,
    silver,
    workflow,
)
from starmill.quality import tracing
from starmill.quality.rules import require_passed
from starmill.sources.batches import MissingBatchError
from starmill.sources.gold import read_mart, read_marts, write_mart
from starmill.sources.parquet import (
    read_reviews,
    read_table,
    scan_table,
    table_path,
    write_table,
)
from starmill.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

JDBC_URL_CONF_KEY = f"{publish.JDBC_CONF_PREFIX}.url"


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the feed lines that strict JSON parsing skips and return them with their rejection reasons."""
    return feed.quarantine_feed(
        spark, table_path(data_dir, "feed_lines"), new_scratch_path(spark, "quarantine")
    )


def infer_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of the feed records, their types and how often they are populated."""
    return feed.profile_feed(
        spark, table_path(data_dir, "feed_lines"), new_scratch_path(spark, "profile")
    )


def append_batch_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the default batch range to a new Silver table, stopping at the first missing batch, and return it."""
    silver_path = new_scratch_path(spark, "silver")
    try:
        feed.append_batches(spark, table_path(data_dir, "feed_batches"), silver_path)
    except MissingBatchError as error:
        log.error("appending stopped: %s", error)
    return scan_table(spark, silver_path)


def batches_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one Silver table from feed batches of both schema versions."""
    batch_paths = [
        table_path(data_dir, name) for name in ("feed_batches", "feed_batches_v2")
    ]
    return silver.batches_to_silver(
        spark, batch_paths, new_scratch_path(spark, "silver")
    )


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Gold job and return the union of all three stored marts under common column names."""
    return gold.build_gold(
        spark, table_path(data_dir, "reviews"), new_scratch_path(spark, "gold")
    ).marts.stacked()


def gold_from_both_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one product summary from the TSV files and the JSON feed."""
    paths = workflow.LayerPaths(new_scratch_path(spark, "both-routes"))
    source_paths = table_path(data_dir, "tsv_lines"), table_path(data_dir, "feed_lines")
    reviews = silver.build_silver_from_both_routes(spark, *source_paths, paths.silver)
    return gold.build_combined_product_summary(reviews, f"{paths.gold}/product_summary")


def run_raw_to_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw input to Silver, resume from there, and rank the most rejected products."""
    source = table_path(data_dir, "tsv_lines")
    root = new_scratch_path(spark, "layers")
    workflow.run_stages(spark, source, root, until="silver")
    return workflow.run_to_ranking(spark, source, root)


def upsert_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new loads into a copy of Silver and return it, with one row per review."""
    silver_path = new_scratch_path(spark, "silver")
    write_table(read_reviews(spark, data_dir), silver_path)
    refresh.merge_loads(read_table(spark, data_dir, "bronze_reviews"), silver_path)
    return gold.read_silver(spark, silver_path)


def propagate_review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the new loads through a copy of Silver and return all three updated marts."""
    paths = workflow.LayerPaths(new_scratch_path(spark, "layers"))
    write_table(read_reviews(spark, data_dir), paths.silver)
    gold.build_gold(spark, paths.silver, paths.gold)
    propagation.propagate_loads(
        read_table(spark, data_dir, "bronze_reviews"), paths.silver, paths.gold
    )
    return read_marts(spark, paths.gold).stacked()


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each review in Silver and the new loads, with its validity interval."""
    history_path = new_scratch_path(spark, "history")
    history.merge_history(read_reviews(spark, data_dir), history_path)
    history.merge_history(
        loads_to_silver(read_table(spark, data_dir, "bronze_reviews")), history_path
    )
    return history.read_history(spark, history_path)


def trace_lines_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input lines by file and outcome. Raises if the totals do not reconcile with Silver and Gold."""
    paths = workflow.LayerPaths(new_scratch_path(spark, "layers"))
    reviews = silver.build_silver(
        spark, table_path(data_dir, "tsv_lines"), paths.silver
    )
    gold_marts = gold.build_gold(spark, paths.silver, paths.gold).marts
    outcomes_df = tracing.trace_lines(
        read_table(spark, data_dir, "tsv_lines"), f"{paths.root}/trace"
    )
    require_passed(tracing.check_line_totals(outcomes_df, reviews, gold_marts))
    return outcomes_df


def refresh_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product mart, incrementally apply the new loads and return the result."""
    root = new_scratch_path(spark, "gold")
    gold.write_product_mart(read_reviews(spark, data_dir), root)
    refresh.refresh_product_mart(read_table(spark, data_dir, "bronze_reviews"), root)
    return read_mart(spark, root, marts.PRODUCTS)


def refresh_monthly_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mart after applying the new loads; ``refreshed`` flags the overwritten partitions."""
    root = new_scratch_path(spark, "gold")
    reviews = read_reviews(spark, data_dir)
    write_mart(marts.MONTHLY, marts.monthly_product_metrics(reviews), root)
    new_reviews = loads_to_silver(read_table(spark, data_dir, "bronze_reviews"))
    months = refresh.refresh_months(reviews.unionByName(new_reviews), new_reviews, root)
    is_refreshed = month_index(F.make_date(*marts.MONTH_COLUMNS, F.lit(1))).isin(months)
    return read_mart(spark, root, marts.MONTHLY).withColumn("refreshed", is_refreshed)
