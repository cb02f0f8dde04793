"""Write-audit-publish: release all three marts atomically once they pass the integrity checks.

Each release is written to its own immutable directory. A single commit marker, written last, switches readers
to it, so they never see marts from different releases even if a run is interrupted.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.drift import union_all
from starmill.operators.marts import MONTHLY, PRODUCTS, GoldMarts
from starmill.quality.rules import monthly_rules, product_rules
from starmill.sources import filesystem, gold
from starmill.sources.parquet import write_table
from starmill.sources.scratch import materialize

log = logging.getLogger(__name__)


def release_marts(reviews: DataFrame, serving_root: str) -> DataFrame:
    """Build the next release of the marts from ``reviews`` and publish it if validation passes.

    Returns the stored validation report, one row per mart: ``release_no``, ``offered_rows``, ``violations`` and
    whether the release as a whole was ``accepted``. A rejected release stays in its directory for inspection.
    """
    spark = reviews.sparkSession
    release_no = gold.get_latest_release(spark, serving_root) + 1
    release_dir = gold.release_path(serving_root, release_no)
    results_df = materialize(
        _validate_candidate_marts(GoldMarts(*gold.write_marts(reviews, release_dir))),
        "findings",
    )
    accepted = results_df.filter(F.col("violations") > 0).isEmpty()
    report_df = results_df.select(
        F.lit(release_no).alias("release_no"), "*", F.lit(accepted).alias("accepted")
    )
    report_df = write_table(report_df, f"{release_dir}/verdict")
    if accepted:
        filesystem.write_marker(spark, f"{release_dir}/{gold.ACCEPTED_MARKER}")
    log.info(
        "%s release %d in %s",
        "accepted" if accepted else "refused",
        release_no,
        serving_root,
    )
    return report_df


def served_volumes(spark: SparkSession, serving_root: str) -> DataFrame:
    """Return ``served_release``, ``served_rows`` and ``served_ratings`` for each currently published mart."""
    release_no = gold.served_release(spark, serving_root)
    if not release_no:
        raise FileNotFoundError(f"{serving_root} has no accepted release")
    return union_all(
        *(
            df.agg(
                F.lit(mart.name).alias("mart"),
                F.lit(release_no).alias("served_release"),
                F.count("*").alias("served_rows"),
                F.coalesce(F.sum(mart.count_column), F.lit(0)).alias("served_ratings"),
            )
            for mart, df in gold.read_marts(
                spark, gold.release_path(serving_root, release_no)
            )
            .by_mart()
            .items()
        )
    )


def _validate_candidate_marts(candidate_marts: GoldMarts) -> DataFrame:
    rules = {PRODUCTS: product_rules(), MONTHLY: monthly_rules()}
    return union_all(
        *(
            df.agg(
                F.lit(mart.name).alias("mart"),
                F.count("*").alias("offered_rows"),
                sum(
                    map(F.count_if, rules.get(mart, {}).values()), F.lit(0).cast("long")
                ).alias("violations"),
            )
            for mart, df in candidate_marts.by_mart().items()
        )
    )
