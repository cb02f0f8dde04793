"""Forecasting each product's monthly rating volume.

Monthly volume is modelled as Poisson, with a mean equal to a per-product level times a profile shared by all
products: seasonality, catalog growth, and the post-launch spike. Products that started in the same month
form a cohort with the same profile, so it can be fitted on volumes aggregated by cohort. The size
of that table depends only on the date range, not on the number of products.

All ratings before the cutoff are used, weighted by exponential decay with a half-life of ``HALF_LIFE_MONTHS``.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.dates import first_month_index
from starmill.functions.ratings import MIN_REVIEWS
from starmill.learning import DEFAULT_CUTOFF
from starmill.operators.series import monthly_series
from starmill.sources.scratch import materialize

HORIZON = 12
HALF_LIFE_MONTHS = 18

# Product age in months at which each launch stage ends. A product is mature after the last stage.
LAUNCH_STAGES = (1, 2, 3, 5, 8, 12, 18, 24)

# The dataset's effective start is the month at this quantile of rating dates, which ignores early outliers.
OPENING_SHARE = 0.005

_NUM_FEATURES = 12 + len(LAUNCH_STAGES) + 1
_RIDGE = 1.0
_NEWTON_STEPS = 50


def forecast_monthly_reviews(
    reviews: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return twelve months of actual and forecast volume for each product with enough ratings before ``cutoff``."""
    cutoff_month = first_month_index(cutoff)
    time = F.col("time")
    ratings = F.col("ratings")
    product_window = Window.partitionBy("asin")
    past = F.when(time < 0, ratings)
    monthly_volumes = (
        monthly_series(reviews)
        .select("asin", "ratings", (F.col("month") - cutoff_month).alias("time"))
        .withColumns(
            {
                "past_ratings": F.sum(past).over(product_window),
                "start": F.min(time).over(product_window),
            }
        )
    )
    monthly_volumes = materialize(
        monthly_volumes.filter(F.col("past_ratings") >= min_reviews), "volumes"
    )
    cohort_volumes = (
        monthly_volumes.filter(time < 0)
        .groupBy("start", "time")
        .sum("ratings")
        .toArrow()
    )
    cohort_forecasts = _forecast_cohorts(
        *(column.to_numpy() for column in cohort_volumes.sort_by("time").columns)
    )

    decayed_ratings = past * F.pow(2.0, time / HALF_LIFE_MONTHS)
    actuals = (
        F.sum(F.when(time == months_ahead, ratings).otherwise(0))
        for months_ahead in range(HORIZON)
    )
    return (
        monthly_volumes.groupBy("asin", "start")
        .agg(
            F.sum(decayed_ratings).alias("faded_ratings"),
            F.array(*actuals).alias("actuals"),
        )
        .join(
            F.broadcast(reviews.sparkSession.createDataFrame(cohort_forecasts)), "start"
        )
        .select("*", F.posexplode("actuals").alias("ahead", "actual_ratings"))
        .select(
            "asin",
            ((cutoff_month + F.col("ahead")) % 12 + 1).alias("review_month"),
            "actual_ratings",
            (F.col("faded_ratings") * F.get("outlook", "ahead")).alias("forecast"),
        )
    )


class _Cohort:
    """Products with the same start month, and their time-decayed volume totals. Time 0 is the cutoff.

    Products already present at the start of the dataset have an unknown age and are treated as mature.
    """

    def __init__(
        self, start: int, is_mature: bool, times: np.ndarray, volumes: np.ndarray
    ) -> None:
        self.start, self.mature = start, is_mature
        decayed_volumes = volumes * 2.0 ** (times / HALF_LIFE_MONTHS)
        self.volume, self.observed = (
            decayed_volumes.sum(),
            decayed_volumes @ self.design(times),
        )

    def design(self, times: np.ndarray) -> np.ndarray:
        """Build the design matrix: month-of-year and launch-stage indicators, plus a linear trend in years."""
        stage = np.searchsorted(LAUNCH_STAGES, times - self.start, side="right")
        stage_indicators = (stage[:, None] == np.arange(len(LAUNCH_STAGES))) & (
            not self.mature
        )
        return np.column_stack(
            [times[:, None] % 12 == np.arange(12), stage_indicators, times / 12]
        )

    def exposure(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the design matrix since the start, each month's share of the decayed profile, and its log total."""
        times = np.arange(self.start, 0)
        design = self.design(times)
        log_profile = design @ weights + np.log(2) * times / HALF_LIFE_MONTHS
        log_total = np.logaddexp.reduce(log_profile)
        return design, np.exp(log_profile - log_total), log_total

    def outlook(self, weights: np.ndarray) -> np.ndarray:
        """Return the expected volume in each forecast month per unit of time-decayed past volume."""
        return np.exp(
            self.design(np.arange(HORIZON)) @ weights - self.exposure(weights)[2]
        )


def _forecast_cohorts(
    starts: np.ndarray, times: np.ndarray, volumes: np.ndarray
) -> pa.Table:
    """Compute the ``outlook`` for each ``start`` month from the nonzero cohort volumes, sorted by time."""
    data_start = (
        times[np.searchsorted(np.cumsum(volumes), OPENING_SHARE * volumes.sum())]
        if len(times)
        else 0
    )
    months = np.unique(starts)
    cohorts = [
        _Cohort(
            start, start <= data_start, times[starts == start], volumes[starts == start]
        )
        for start in months
    ]
    weights = _fit_poisson(cohorts)
    forecasts = pa.array(
        [cohort.outlook(weights) for cohort in cohorts], pa.list_(pa.float64())
    )
    return pa.table({"start": months, "outlook": forecasts})


def _fit_poisson(cohorts: list[_Cohort]) -> np.ndarray:
    """Fit a ridge Poisson regression by Newton's method, with an unpenalized intercept for each cohort."""
    weights = np.zeros(_NUM_FEATURES)
    for _ in range(_NEWTON_STEPS):
        gradient = -_RIDGE * weights
        hessian = _RIDGE * np.eye(_NUM_FEATURES)
        for cohort in cohorts:
            design, shares, _ = cohort.exposure(weights)
            mean = shares @ design
            gradient += cohort.observed - cohort.volume * mean
            hessian += cohort.volume * ((design - mean).T * shares) @ (design - mean)
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max()
        weights += step / max(1.0, step_norm)
        if step_norm < 1e-10:
            break
    return weights
