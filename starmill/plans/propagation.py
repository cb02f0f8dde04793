"""Incremental propagation of new and updated reviews through Silver into all three marts."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators import marts
from starmill.operators.cleaning import add_canonical_keys
from starmill.operators.joins import anti_join
from starmill.plans import refresh
from starmill.plans.gold import (
    write_silver_checkpoint,
    read_silver_checkpoint,
    silver_table,
)
from starmill.session import run_concurrently
from starmill.sources.gold import mart_table
from starmill.sources.scratch import materialize
from starmill.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def propagate_loads(bronze_df: DataFrame, silver_path: str, gold_root: str) -> None:
    """Merge Bronze loads into Silver and incrementally update the marts built by the Gold job.

    Recomputes the current and former groups of each changed review, so superseded versions no longer contribute
    to any aggregate, including first and last dates. The checkpoint advances only after all marts are updated,
    so a retry reprocesses the same groups and any earlier upserts are picked up as well.
    """
    spark = bronze_df.sparkSession
    silver = silver_table(bronze_df.sparkSession, silver_path)
    checkpoint_version = read_silver_checkpoint(spark, gold_root)
    if checkpoint_version is None or checkpoint_version > silver.latest_version():
        raise ValueError(
            f"{gold_root} was not built from {silver_path} as it stands; run the Gold job first"
        )
    refresh.merge_loads(bronze_df, silver_path)
    version = silver.latest_version()
    reviews = silver.read()
    affected_groups = materialize(
        _get_affected_groups(silver, checkpoint_version), "touched"
    )
    products = refresh.product_table(spark, gold_root)
    reviewers = mart_table(spark, gold_root, marts.REVIEWERS)
    run_concurrently(
        spark,
        lambda: _recompute_groups(
            products,
            marts.exact_product_metrics,
            reviews,
            affected_groups,
            silver.loads(),
        ),
        lambda: _recompute_groups(
            reviewers, marts.reviewer_metrics, reviews, affected_groups, silver.loads()
        ),
        lambda: refresh.refresh_months(reviews, affected_groups, gold_root),
    )
    write_silver_checkpoint(spark, gold_root, version)
    log.info(
        "carried versions %d to %d of Silver into %s",
        checkpoint_version + 1,
        version,
        gold_root,
    )


def _get_affected_groups(silver: VersionedTable, since_version: int) -> DataFrame:
    """Return every product, reviewer and date combination that changed reviews have had since ``since_version``."""
    changes = silver.changes_since(since_version)
    preimages = silver.read(since_version, keys=changes)
    old_df, new_df = (
        add_canonical_keys(df).select("asin", "reviewerID", "review_date")
        for df in (preimages, changes)
    )
    return old_df.union(new_df)


def _recompute_groups(
    table: VersionedTable,
    compute_metrics: Callable[[DataFrame], DataFrame],
    reviews: DataFrame,
    affected_groups: DataFrame,
    load_ids: list[int],
) -> None:
    (key,) = table.key
    keys_df = materialize(affected_groups.select(key).distinct(), "keys")
    # Spark pushes the join below the aggregation if the keys can be broadcast; otherwise both share one shuffle.
    # A null-safe join would reshuffle all aggregates, so encode the null key as a sentinel instead.
    metrics_df = compute_metrics(_encode_null_key(add_canonical_keys(reviews), key))
    updates = materialize(
        _decode_null_key(
            metrics_df.join(_encode_null_key(keys_df, key), key, "left_semi"), key
        ),
        "groups",
    )
    table.upsert(
        updates, deleted=anti_join(keys_df, updates, table.key), loads=load_ids
    )


def _encode_null_key(df: DataFrame, key: str) -> DataFrame:
    """Encode null keys as the empty string, prefixing all other keys to avoid collisions."""
    return df.withColumn(key, F.coalesce(F.concat(F.lit("="), key), F.lit("")))


def _decode_null_key(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(key, F.when(F.col(key) != "", F.substr(key, F.lit(2))))
