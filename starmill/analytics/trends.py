"""Time series analyses of ratings and rating volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmill.functions.arithmetic import exact_stddev, mean_hundredths, wide
from starmill.functions.dates import has_plausible_date, year_and_month
from starmill.functions.ratings import MIN_REVIEWS
from starmill.operators.cleaning import add_canonical_keys, filter_dated_reviews
from starmill.operators.marts import MONTH_COLUMNS, aggregate_ratings
from starmill.operators.series import monthly_series, filter_valid_ratings
from starmill.serving.products import MOST_REVIEWED

MIN_MONTH_RATINGS = 3


def _product_month_window() -> WindowSpec:
    return Window.partitionBy("asin").orderBy("month")


def rating_volatility(reviews: DataFrame) -> DataFrame:
    """Compute the standard deviation and mean/max absolute change of monthly means for products rated in 2+ months."""
    mean = F.col("mean")
    monthly = monthly_series(reviews).withColumn(
        "mean", mean_hundredths(F.col("rating_sum"), F.col("ratings"))
    )
    return (
        monthly.withColumn(
            "change", F.abs(mean - F.lag(mean).over(_product_month_window()))
        )
        .groupBy("asin")
        .agg(
            F.count("*").alias("rated_months"),
            (exact_stddev(mean, sample=True) / 100).alias("volatility"),
            (F.avg("change") / 100).alias("mean_change"),
            (F.max("change") / 100).alias("max_change"),
        )
        .filter(F.col("rated_months") >= 2)
    )


def rating_drops(
    reviews: DataFrame,
    min_month: int = MIN_MONTH_RATINGS,
    min_earlier: int = MIN_REVIEWS,
) -> DataFrame:
    """Find months in which a product's mean rating fell at least one star below the mean of all its prior ratings."""
    prior_window = _product_month_window().rowsBetween(Window.unboundedPreceding, -1)
    monthly = monthly_series(reviews).withColumns(
        {
            "earlier_ratings": F.sum("ratings").over(prior_window),
            "earlier_sum": F.sum("rating_sum").over(prior_window),
        }
    )
    rating_count = F.col("ratings")
    rating_sum = F.col("rating_sum")
    prior_count = F.col("earlier_ratings")
    prior_sum = F.col("earlier_sum")
    # Compare the means by cross-multiplying, so that rounding cannot exclude a drop of exactly one star.
    is_drop = (
        wide(rating_sum + rating_count) * prior_count <= wide(prior_sum) * rating_count
    )
    return monthly.filter(
        (rating_count >= min_month) & (prior_count >= min_earlier) & is_drop
    ).select(
        "asin",
        *year_and_month(F.col("month")),
        rating_count.alias("month_ratings"),
        (rating_sum / rating_count).alias("month_mean"),
        prior_count,
        (prior_sum / prior_count).alias("earlier_mean"),
    )


def rolling_product_rating(reviews: DataFrame, months: int = 12) -> DataFrame:
    """Compute rolling (``months`` calendar months) and cumulative rating count and mean per product and rated month."""
    rolling_window = _product_month_window().rangeBetween(1 - months, Window.currentRow)
    cumulative_window = _product_month_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rating_count = F.sum("ratings")
    rating_sum = F.sum("rating_sum")
    return monthly_series(reviews).select(
        "asin",
        *year_and_month(F.col("month")),
        rating_count.over(rolling_window).alias("rolling_ratings"),
        (rating_sum.over(rolling_window) / rating_count.over(rolling_window)).alias(
            "rolling_mean"
        ),
        rating_count.over(cumulative_window).alias("ratings_to_date"),
        (
            rating_sum.over(cumulative_window) / rating_count.over(cumulative_window)
        ).alias("mean_to_date"),
    )


def review_seasonality(reviews: DataFrame) -> DataFrame:
    """Compute catalog-wide monthly volume, mean rating, share of annual volume and year-over-year volume ratio."""
    rating_count = F.col("ratings")
    prior_year_window = (
        Window.partitionBy("review_month").orderBy("review_year").rangeBetween(-1, -1)
    )
    return aggregate_ratings(
        filter_dated_reviews(filter_valid_ratings(reviews)), MONTH_COLUMNS
    ).select(
        *MONTH_COLUMNS,
        rating_count,
        (F.col("rating_sum") / rating_count).alias("mean_rating"),
        (
            rating_count / F.sum(rating_count).over(Window.partitionBy("review_year"))
        ).alias("share_of_year"),
        (rating_count / F.sum(rating_count).over(prior_year_window)).alias(
            "ratio_to_last_year"
        ),
    )


def decompose_product_trends(reviews: DataFrame, k: int = MOST_REVIEWED) -> DataFrame:
    """Decompose the monthly volume of the ``k`` most rated products into trend and seasonal factors.

    Uses classical multiplicative decomposition: the trend is a centered 12-month moving average,
    and a calendar month's factor is the mean ratio of its volume to the trend. Implausible dates are
    excluded because they would pad a series with decades of empty months.
    """
    dated_reviews = add_canonical_keys(reviews).filter(has_plausible_date())
    volumes = filter_valid_ratings(dated_reviews, "asin").groupBy("asin").count()
    top_products = volumes.orderBy(F.desc("count"), "asin").limit(k)
    monthly = monthly_series(
        dated_reviews.join(F.broadcast(top_products), "asin", "left_semi")
    )

    # Fill the gaps between rated months with zero-count rows.
    gap_end = F.coalesce(
        F.lead("month").over(_product_month_window()) - 1, F.col("month")
    )
    dense_series = (
        monthly.withColumn("covered", F.sequence("month", gap_end))
        .select("asin", "ratings", F.posexplode("covered").alias("gap", "month"))
        .withColumn("ratings", F.when(F.col("gap") == 0, F.col("ratings")).otherwise(0))
    )
    month_window = _product_month_window()
    endpoint_sum = F.lag("ratings", 6).over(month_window) + F.lead("ratings", 6).over(
        month_window
    )
    trend = (
        F.sum("ratings").over(month_window.rowsBetween(-5, 5)) + endpoint_sum / 2
    ) / 12
    seasonal_factor = F.avg(F.try_divide("ratings", "trend")).over(
        Window.partitionBy("asin", "review_month")
    )
    smoothed = dense_series.select(
        "asin", *year_and_month(F.col("month")), "ratings", trend.alias("trend")
    )
    return smoothed.withColumn("seasonal_factor", seasonal_factor)
