"""Reviewer samples and distributions.

Percentiles and bins are computed from a frequency table of reviewers per value. It stays small even for a
large mart: N ratings produce at most sqrt(2N) distinct counts, and means have only two decimal places.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.arithmetic import trunc_div, to_hundredths
from starmill.operators.sampling import draw_sample

# Count and mean column names across the mart's schema versions, in order of preference.
COUNT_COLUMN_CANDIDATES = (
    "total_reviews_written",
    "total_reviews",
    "total_reviews_by_reviewer",
)
MEAN_COLUMN_CANDIDATES = ("avg_rating_given", "avg_rating")

# Dashboard defaults.
REVIEWER_SAMPLE_SIZE = 50_000
CUTOFF_PERCENTILE = 99
MIN_CUTOFF = 10
ACTIVITY_BINS = 30
RATING_BINS = 20


class ReviewerColumns(NamedTuple):
    """Names of the rating count and mean rating columns in a stored reviewer mart."""

    count: str
    mean: str


def find_reviewer_columns(reviewers: DataFrame) -> ReviewerColumns:
    """Resolve the count and mean column names using only the schema."""

    def find_first_column(candidates: Sequence[str]) -> str:
        for name in candidates:
            if name in reviewers.columns:
                return name
        raise ValueError(
            f"the reviewer mart has none of the columns {', '.join(candidates)}"
        )

    return ReviewerColumns(
        find_first_column(COUNT_COLUMN_CANDIDATES),
        find_first_column(MEAN_COLUMN_CANDIDATES),
    )


def resolve_reviewer_columns(reviewers: DataFrame) -> DataFrame:
    """Select the ID, count and mean from any version of the reviewer mart, aliased to the current column names."""
    columns = find_reviewer_columns(reviewers)
    return reviewers.select(
        "reviewerID",
        F.col(columns.count).alias(COUNT_COLUMN_CANDIDATES[0]),
        F.col(columns.mean).alias(MEAN_COLUMN_CANDIDATES[0]),
    )


def sample_reviewers(
    reviewers: DataFrame,
    size: int = REVIEWER_SAMPLE_SIZE,
    seed: int = 0,
    population: int | None = None,
) -> DataFrame:
    """Return a deterministic sample of ``size`` reviewers. ``population`` is an optional estimated reviewer count."""
    return draw_sample(
        resolve_reviewer_columns(reviewers), "reviewerID", size, seed, population
    )


def activity_distribution(reviewers: DataFrame) -> DataFrame:
    """Return the number of ``reviewers`` for each rating count (``value``)."""
    return _value_counts(
        resolve_reviewer_columns(reviewers), F.col("total_reviews_written")
    )


def activity_cutoff(
    reviewers: DataFrame, percentile: int = CUTOFF_PERCENTILE, minimum: int = MIN_CUTOFF
) -> DataFrame:
    """Return one row with the ``cutoff``: the given percentile of ratings per reviewer, rounded down.

    Falls back to ``minimum`` if that value is below ``minimum`` or there are no reviewers.
    """
    frequencies = _with_cutoff(activity_distribution(reviewers), percentile, minimum)
    return frequencies.agg(F.coalesce(F.max("cutoff"), F.lit(minimum)).alias("cutoff"))


def trim_heavy_reviewers(
    reviewers: DataFrame, percentile: int = CUTOFF_PERCENTILE, minimum: int = MIN_CUTOFF
) -> DataFrame:
    """Return reviewers at or below the :func:`activity_cutoff`, with an added ``cutoff`` column."""
    cutoff = F.lit(activity_cutoff(reviewers, percentile, minimum).first().cutoff).cast(
        "long"
    )
    trimmed_df = resolve_reviewer_columns(reviewers).filter(
        F.col("total_reviews_written") <= cutoff
    )
    return trimmed_df.withColumn("cutoff", cutoff)


def activity_histogram(
    reviewers: DataFrame,
    bins: int = ACTIVITY_BINS,
    percentile: int = CUTOFF_PERCENTILE,
    minimum: int = MIN_CUTOFF,
) -> DataFrame:
    """Group ratings per reviewer into at most ``bins`` equal-width bins, excluding reviewers above the cutoff."""
    frequencies = _with_cutoff(activity_distribution(reviewers), percentile, minimum)
    return _equal_width_bins(
        frequencies.filter(F.col("value") <= F.col("cutoff")), bins
    )


def rating_histogram(reviewers: DataFrame, bins: int = RATING_BINS) -> DataFrame:
    """Group all non-null reviewer mean ratings, in hundredths, into at most ``bins`` equal-width bins."""
    mean_hundredths = to_hundredths(F.col("avg_rating_given"))
    return _equal_width_bins(
        _value_counts(resolve_reviewer_columns(reviewers), mean_hundredths), bins
    )


def fixed_bin_shares(reviewers: DataFrame) -> DataFrame:
    """Return normalized activity and rating histograms with fixed bins, so that samples can be compared.

    Activity has one bin per count, starting at 1. Rating has equal-width bins from 1 to 5 stars. Out-of-range
    values are clamped to the nearest bin, and empty bins are included.
    """
    num_bins = {"activity": ACTIVITY_BINS, "rating": RATING_BINS}
    bin_indexes = {
        "activity": F.col("total_reviews_written"),
        "rating": trunc_div(
            (to_hundredths(F.col("avg_rating_given")) - 100) * RATING_BINS, 400
        )
        + 1,
    }

    def build_bin_entry(measure: str, bin_index: Column, weight: Column) -> Column:
        clamped_index = F.least(
            F.greatest(bin_index, F.lit(1)), F.lit(num_bins[measure])
        ).cast("int")
        return F.struct(
            F.lit(measure).alias("measure"),
            clamped_index.alias("bin"),
            weight.alias("weight"),
        )

    entries = [
        build_bin_entry(name, index, index.isNotNull().cast("int"))
        for name, index in bin_indexes.items()
    ]
    zero_fill_entries = [
        build_bin_entry(name, F.col("id"), F.lit(0)) for name in bin_indexes
    ]
    all_bins = reviewers.sparkSession.range(
        1, max(num_bins.values()) + 1, numPartitions=1
    )
    counts = (
        resolve_reviewer_columns(reviewers)
        .select(F.inline(F.array(*entries)))
        .unionByName(all_bins.select(F.inline(F.array(*zero_fill_entries))))
        .groupBy("measure", "bin")
        .agg(F.sum("weight").alias("reviewers"))
    )
    share = F.try_divide(
        "reviewers", F.sum("reviewers").over(Window.partitionBy("measure"))
    )
    return counts.select("measure", "bin", F.coalesce(share, F.lit(0.0)).alias("share"))


def _value_counts(reviewers: DataFrame, value: Column) -> DataFrame:
    frequencies = reviewers.groupBy(value.alias("value")).agg(
        F.count("*").alias("reviewers")
    )
    return frequencies.filter(F.col("value").isNotNull())


def _with_cutoff(frequencies: DataFrame, percentile: int, minimum: int) -> DataFrame:
    """Add ``cutoff``: the linearly interpolated percentile, with a lower bound of ``minimum``.

    Uses integer arithmetic so that rounding down is exact.
    """
    window = Window.partitionBy()
    cumulative_df = frequencies.withColumns(
        {
            "reached": F.sum("reviewers").over(Window.orderBy("value")),
            "position": (F.sum("reviewers").over(window) - 1) * percentile,
        }
    )
    rank = trunc_div(F.col("position"), 100)
    remainder = F.col("position") % 100
    lower, upper = (
        F.min(F.when(F.col("reached") > index, F.col("value"))).over(window)
        for index in (rank, rank + 1)
    )
    interpolated = lower + F.coalesce(
        trunc_div((upper - lower) * remainder, 100), F.lit(0)
    )
    return cumulative_df.select(
        "value", "reviewers", F.greatest(interpolated, F.lit(minimum)).alias("cutoff")
    )


def _equal_width_bins(frequencies: DataFrame, bins: int) -> DataFrame:
    """Return non-empty bins of equal integer width, starting at the minimum value. ``bin_end`` is exclusive."""
    window = Window.partitionBy()
    low = F.min("value").over(window)
    bounds_df = frequencies.withColumns(
        {"low": low, "width": trunc_div(F.max("value").over(window) - low, bins) + 1}
    )
    bin_index = trunc_div(F.col("value") - F.col("low"), F.col("width"))
    bin_start = F.col("low") + bin_index * F.col("width")
    return bounds_df.groupBy(
        bin_index.cast("int").alias("bin"),
        bin_start.alias("bin_start"),
        (bin_start + F.col("width")).alias("bin_end"),
    ).agg(F.sum("reviewers").alias("reviewers"))
