"""Approximate aggregations using mergeable sketches, for metrics whose exact computation would shuffle every id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.cleaning import add_calendar_columns, add_canonical_keys
from starmill.operators.drift import union_all
from starmill.operators.marts import MONTH_COLUMNS
from starmill.serving.reviewers import resolve_reviewer_columns

PERCENTILES = (10, 25, 50, 90, 99)

# 2**14 registers give a standard error of 0.8%; the quantile sketch has a relative rank error of at most 1/10,000.
HLL_LG_CONFIG_K = 14
QUANTILE_ACCURACY = 10_000

# A product is popular if it accounts for at least 1/N of all ratings.
POPULAR_SHARE_DENOMINATOR = 1_000

_TRACKED_ITEMS_FACTOR = 10
_MERGE_GROUPS = 256


def _merge_group_id() -> Column:
    """Bucket partitions for a two-stage merge, so that no single task has to merge every partition's sketch."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_LG_CONFIG_K
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # The self-union forces an estimate from the registers alone, which makes it independent of row order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_distinct(df: DataFrame, column: str) -> int:
    """Estimate a column's distinct count in a single scan, without shuffling its values."""
    return df.agg(F.approx_count_distinct(column)).first()[0]


def approx_unique_reviewers(reviews: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct reviewers and products by ``month``, ``year`` and ``all``.

    HyperLogLog sketches are built once at monthly grain, then merged for the yearly and overall rollups.
    """
    monthly_sketches = (
        add_calendar_columns(add_canonical_keys(reviews))
        .groupBy(*MONTH_COLUMNS, _merge_group_id())
        .agg(
            F.count("*").alias("row_count"),
            _hll_sketch("reviewerID").alias("reviewers"),
            _hll_sketch("asin").alias("products"),
        )
    )
    # Add an undated, zero-count placeholder so that empty input still produces the overall row.
    monthly_sketches = union_all(
        monthly_sketches,
        reviews.sparkSession.range(1, numPartitions=1).toDF("row_count"),
    )
    grain, year = F.col("grain"), F.col("review_year")
    return (
        monthly_sketches.withColumn(
            "grain", F.explode(F.array(*map(F.lit, ("month", "year", "all"))))
        )
        .filter(year.isNotNull() | (grain == "all"))
        .groupBy(
            grain,
            F.when(grain != "all", year).alias("review_year"),
            F.when(grain == "month", F.col("review_month")).alias("review_month"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                _estimate_cardinality(F.hll_union_agg(name)).alias(name)
                for name in ("reviewers", "products")
            ),
        )
    )


def approx_reviewer_quantiles(
    reviewers: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of rating count and mean rating across the reviewer mart."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("population"),
            F.percentile_approx(
                F.col(name).cast("double"), fractions, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for name in ("total_reviews_written", "avg_rating_given")
    ]
    return (
        resolve_reviewer_columns(reviewers)
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select(
            "*", F.posexplode(F.array(*map(F.lit, percentiles))).alias("index", "pct")
        )
        .select(
            "measure",
            "pct",
            "population",
            F.get("estimates", "index").alias("estimate"),
        )
    )


def approx_popular_products(
    reviews: DataFrame, one_in: int = POPULAR_SHARE_DENOMINATOR
) -> DataFrame:
    """Find products with at least ``1 / one_in`` of all ratings in a single scan, without shuffling ids.

    The frequent-items sketch never undercounts, so there are no false negatives. At this sketch size, it
    overcounts by less than a third of the threshold.
    """
    max_tracked = F.lit(_TRACKED_ITEMS_FACTOR * one_in)
    top_k = F.lit(2 * one_in)
    rated = add_canonical_keys(reviews).filter(
        F.col("asin").isNotNull() & F.col("star_rating").isNotNull()
    )
    partial_sketches = rated.groupBy(_merge_group_id()).agg(
        F.call_function("approx_top_k_accumulate", "asin", max_tracked).alias("sketch"),
        F.count("*").alias("ratings"),
    )
    # Group by a constant so that input without ratings produces no rows instead of an empty sketch.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
        F.sum("ratings").alias("ratings"),
    )
    return (
        merged_sketch.select(
            "ratings",
            F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k)),
        )
        .filter(F.col("count") * one_in >= F.col("ratings"))
        .select(F.col("item").alias("asin"), F.col("count").alias("estimated_reviews"))
    )
