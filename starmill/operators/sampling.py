"""Reproducible random sampling with an exact sample size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to this size, the final top-k merge can handle a full sample from every task without prefiltering.
_SMALL_SAMPLE_THRESHOLD = 2_000


def draw_sample(
    df: DataFrame,
    key: str,
    sample_size: int,
    seed: int = 0,
    population: int | None = None,
) -> DataFrame:
    """Sample exactly ``sample_size`` rows uniformly, or all rows if there are fewer. ``key`` must be unique.

    Selects the rows with the smallest seeded key hash, so the sample is independent of input order and
    partitioning. Large samples are first prefiltered by hash to about twice the required rows. The threshold
    is derived from ``population``, an estimated row count that is computed if omitted, and is raised
    until enough rows pass. An inaccurate estimate therefore affects runtime but never the sample.
    """
    key_hash = F.xxhash64(F.lit(seed).cast("long"), key)
    if sample_size > _SMALL_SAMPLE_THRESHOLD:
        df = _prefilter_by_hash(
            df, key_hash, sample_size, df.count() if population is None else population
        )
    return df.orderBy(key_hash, key).limit(sample_size)


def _prefilter_by_hash(
    df: DataFrame, key_hash: Column, sample_size: int, population: int
) -> DataFrame:
    while population > 2 * sample_size:
        candidates_df = df.filter(
            key_hash < -(2**63) + 2**64 * 2 * sample_size // population
        )
        num_candidates = candidates_df.count()
        if num_candidates >= sample_size:
            return candidates_df
        population = population * (num_candidates + 1) // (2 * sample_size)
    return df
