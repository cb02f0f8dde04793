"""Distribution drift detection for loads that pass validation but differ from historical reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.ratings import HIGHEST_RATING, LOWEST_RATING, is_valid_rating
from starmill.operators.cleaning import to_silver

# By convention, a population stability index (PSI) at or above this value indicates drift worth investigating.
PSI_THRESHOLD = 0.1


def check_rating_drift(
    loads: DataFrame, silver: DataFrame, threshold: float = PSI_THRESHOLD
) -> DataFrame:
    """Compute the PSI (``stability_index``) of each Bronze load's rating distribution against Silver.

    Uses one bin for each of the five star ratings and one for missing, unparseable or out-of-range ratings,
    so it detects upstream scale or format changes as well as spikes in negative reviews.
    """
    rating = F.col("star_rating")
    stars = range(LOWEST_RATING, HIGHEST_RATING + 1)
    bins = [
        *(rating == star for star in stars),
        rating.isNull() | ~is_valid_rating(rating),
    ]
    # Additive smoothing (0.5 per bin) keeps the logarithm finite for empty bins.
    shares = [
        (F.count_if(in_bin) + 0.5) / (F.count("*") + 0.5 * len(bins)) for in_bin in bins
    ]
    psi = sum(map(_psi_term, shares, silver.agg(*shares).first()))
    report = (
        to_silver(loads)
        .groupBy("load_id")
        .agg(F.count("*").alias("reviews"), psi.alias("stability_index"))
    )
    return report.withColumn("passed", F.col("stability_index") < threshold)


def _psi_term(share: Column, usual: float) -> Column:
    return (share - usual) * F.log(share / usual)
