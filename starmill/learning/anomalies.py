"""Anomaly detection on monthly product volume, rating and verified share.

Each month is compared with a baseline from its product's history and seasonality, and each deviation is
scaled by the standard error for a month of that size. A multivariate normal distribution fitted to the rated
months captures the covariance of the three deviations, and each month is scored by squared Mahalanobis distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.dates import has_plausible_date, year_and_month
from starmill.operators.numbering import add_global_row_numbers
from starmill.operators.series import monthly_series
from starmill.sources.scratch import materialize

# The 99.9th percentile of chi-squared with three degrees of freedom, for a false positive rate of 0.1%.
ANOMALY_THRESHOLD = 16.27

# Window half-width in months for the expected volume, and the relative volume drift treated as noise.
NEIGHBOUR_MONTHS = 6
VOLUME_DRIFT = 0.2

# Prior weight, in ratings, used to shrink a product's baseline toward the catalog mean.
PRIOR_RATINGS = 5

# Each deviation column and its (negative, positive) signal labels. A month is labeled by its largest deviation.
_SIGNALS = {
    "volume_deviation": ("volume_slump", "volume_surge"),
    "rating_deviation": ("rating_drop", "rating_jump"),
    "verified_deviation": ("few_verified", "many_verified"),
}


@dataclass(frozen=True)
class _CatalogStats:
    """Statistics across all products. ``seasons`` holds each calendar month's volume relative to the average month."""

    mean_rating: float
    rating_variance: float
    verified_share: float
    seasons: list[float]
    last_month: int


def satisfaction_anomalies(
    reviews: DataFrame, min_score: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the product-months with a ``score`` of at least ``min_score``, ranked by descending score.

    Each row has the observed and expected volume, mean rating and verified share, and the dominant ``signal``.
    A month without ratings is scored on volume alone, provided it is within ``NEIGHBOUR_MONTHS`` of a rated month
    and after the product's first rated month.
    """
    months = monthly_series(
        reviews.filter(has_plausible_date()),
        F.sum(F.col("star_rating") * F.col("star_rating")).alias("squares"),
        F.count_if(F.col("verified_purchase") == "Y").alias("verified"),
    )
    months = materialize(months, "product-months")
    deviations = materialize(
        _compute_deviations(months, _compute_catalog_stats(months)), "deviations"
    )
    signals = (
        F.struct(
            F.abs(name).alias("size"),
            F.when(F.col(name) < 0, low_label).otherwise(high_label).alias("name"),
        )
        for name, (low_label, high_label) in _SIGNALS.items()
    )
    distance = _fit_mahalanobis_distance(deviations.filter(F.col("ratings") > 0))
    anomalies = (
        deviations.withColumns(
            {"score": distance, "signal": F.greatest(*signals)["name"]}
        )
        .filter(F.col("score") >= min_score)
        .drop(*_SIGNALS)
    )
    ranked = add_global_row_numbers(
        anomalies, [F.desc("score"), "asin", "review_year", "review_month"], "place"
    )
    return ranked.select("place", *anomalies.columns)


def _compute_catalog_stats(months: DataFrame) -> _CatalogStats:
    sum_cols = ("ratings", "rating_sum", "squares", "verified")
    by_season = (
        months.groupBy((F.col("month") % 12).alias("season"))
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.max("month").alias("last_month"),
        )
        .collect()
    )
    rating_count, *totals = (sum(row[name] for row in by_season) for name in sum_cols)
    mean, mean_square, verified_share = (
        total / max(rating_count, 1) for total in totals
    )
    seasonal_factors = {
        row.season: row.ratings * len(by_season) / rating_count for row in by_season
    }
    return _CatalogStats(
        mean_rating=mean,
        rating_variance=mean_square - mean**2,
        verified_share=verified_share,
        seasons=[seasonal_factors.get(season, 1.0) for season in range(12)],
        last_month=max((row.last_month for row in by_season), default=0),
    )


def _compute_deviations(months: DataFrame, stats: _CatalogStats) -> DataFrame:
    """Compute each month's observed and expected metrics, and their deviations as z-scores."""
    rating_count = F.col("ratings")
    expected_count = F.col("expected_ratings")
    share = stats.verified_share
    mean, expected_mean, rating_deviation = _compare_to_baseline(
        "rating_sum", stats.mean_rating, stats.rating_variance
    )
    verified, expected_verified, verified_deviation = _compare_to_baseline(
        "verified", share, share * (1 - share)
    )
    # Variance-stabilizing transform: twice the square root of a Poisson count has a standard error of about 1.
    volume_deviation = (
        2
        * (F.sqrt(rating_count) - F.sqrt(expected_count))
        / F.sqrt(1 + VOLUME_DRIFT**2 * expected_count)
    )
    return _with_expected_volume(_with_empty_months(months, stats), stats).select(
        "asin",
        *year_and_month(F.col("month")),
        rating_count,
        expected_count,
        volume_deviation.alias("volume_deviation"),
        mean.alias("mean_rating"),
        expected_mean.alias("expected_rating"),
        rating_deviation.alias("rating_deviation"),
        verified.alias("verified_share"),
        expected_verified.alias("expected_verified_share"),
        verified_deviation.alias("verified_deviation"),
    )


def _compare_to_baseline(
    sum_col: str, prior_mean: float, variance: float
) -> tuple[Column, Column, Column]:
    """Return a month's mean, the smoothed mean of the product's other months, and the z-score of their difference."""
    rating_count = F.col("ratings")
    baseline_count = F.col("lifetime_ratings") - rating_count + PRIOR_RATINGS
    observed = F.try_divide(sum_col, rating_count)
    expected = (
        F.col(f"lifetime_{sum_col}") - F.col(sum_col) + PRIOR_RATINGS * prior_mean
    ) / baseline_count
    std_error = F.sqrt(
        max(variance, 1e-9)
        * (F.try_divide(F.lit(1), rating_count) + 1 / baseline_count)
    )
    return observed, expected, F.coalesce((observed - expected) / std_error, F.lit(0.0))


def _with_empty_months(months: DataFrame, stats: _CatalogStats) -> DataFrame:
    """Zero-fill missing months up to ``NEIGHBOUR_MONTHS`` after each rated month and before the next one."""
    month = F.col("month")
    next_rated_month = F.col("following")
    filled_month = F.col("at")
    after_current = F.sequence(
        month,
        F.least(
            month + NEIGHBOUR_MONTHS, next_rated_month - 1, F.lit(stats.last_month)
        ),
    )
    before_next = F.sequence(
        F.greatest(next_rated_month - NEIGHBOUR_MONTHS, month),
        F.coalesce(next_rated_month - 1, month),
    )
    sum_cols = ("ratings", "rating_sum", "verified")
    totals = (
        F.when(filled_month == month, F.col(name)).otherwise(0).alias(name)
        for name in sum_cols
    )
    return (
        months.withColumn(
            "following", F.lead(month).over(Window.partitionBy("asin").orderBy("month"))
        )
        .withColumn("at", F.explode(F.array_union(after_current, before_next)))
        .select("asin", filled_month.alias("month"), *totals)
    )


def _with_expected_volume(months: DataFrame, stats: _CatalogStats) -> DataFrame:
    """Add the product's lifetime totals and the seasonally adjusted expected volume, estimated from nearby months."""
    month = F.col("month")
    product_window = Window.partitionBy("asin").orderBy("month")
    lifetime_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seasonal_factor = F.get(F.lit(stats.seasons), month % 12)
    level = F.col("ratings") / seasonal_factor
    window_start = F.greatest(
        month - NEIGHBOUR_MONTHS, F.min(month).over(lifetime_window)
    )
    window_cols = {
        "nearby_level": F.sum(level).over(
            product_window.rangeBetween(-NEIGHBOUR_MONTHS, NEIGHBOUR_MONTHS)
        )
        - level,
        "nearby_months": F.least(month + NEIGHBOUR_MONTHS, F.lit(stats.last_month))
        - window_start,
        **{
            f"lifetime_{name}": F.sum(name).over(lifetime_window)
            for name in ("ratings", "rating_sum", "verified")
        },
    }
    rate = (
        seasonal_factor * (F.col("nearby_level") + 0.5) / (F.col("nearby_months") + 0.5)
    )
    # Rated months are compared with other rated months, so use the mean of a zero-truncated Poisson distribution.
    expected_if_rated = F.when(
        F.col("nearby_months") > 0, rate / -F.expm1(-rate)
    ).otherwise(F.col("ratings"))
    expected = F.when(F.col("ratings") > 0, expected_if_rated).otherwise(rate)
    return months.withColumns(window_cols).withColumn("expected_ratings", expected)


def _fit_mahalanobis_distance(deviations: DataFrame) -> Column:
    """Fit a multivariate normal distribution to the deviations and return the squared Mahalanobis distance."""
    deviation_cols = list(_SIGNALS)
    pairs = list(combinations_with_replacement(range(len(deviation_cols)), 2))
    moments = deviations.agg(
        *map(F.avg, deviation_cols),
        *(F.covar_pop(deviation_cols[i], deviation_cols[j]) for i, j in pairs),
    ).first()
    moments = [moment or 0.0 for moment in moments]
    covariance = np.zeros((len(deviation_cols), len(deviation_cols)))
    for (i, j), value in zip(pairs, moments[len(deviation_cols) :]):
        covariance[i, j] = covariance[j, i] = value
    precision = np.linalg.pinv(covariance, hermitian=True)
    centered = [F.col(name) - mean for name, mean in zip(deviation_cols, moments)]
    return sum(
        float(precision[i, j]) * (1 if i == j else 2) * centered[i] * centered[j]
        for i, j in pairs
    )
