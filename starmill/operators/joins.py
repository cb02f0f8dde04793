"""Null-safe semi and anti joins, and salted joins for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only the most frequent keys are salted. Any key beyond this limit holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
MIN_ROWS_PER_SALT = 2_000
MAX_SALT_BUCKETS = 4_096


def semi_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows with a null-safe key match in ``other_df``, whose keys should be unique."""
    return _filter_by_keys(df, other_df, key, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows without a null-safe key match in ``other_df``, whose keys should be unique."""
    return _filter_by_keys(df, other_df, key, "left_anti")


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    keys_df = other_df.select(*(F.col(name).alias(f"_other_{name}") for name in key))
    return df.join(
        keys_df, [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in key], how
    )


def salted_join(
    facts_df: DataFrame,
    totals_df: DataFrame,
    key: str,
    size: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join facts to ``totals_df`` (one row per key), salting hot keys to distribute them across tasks.

    ``totals_df[size]`` is the key's approximate fact count. ``facts_df[spread_by]`` is hashed for the salt and should
    vary within a key. ``totals_df`` is read twice, so materialize it first. ``how`` is ``inner`` or ``left``.
    """
    return join_presalted(
        add_salt(facts_df, totals_df, key, size, spread_by), totals_df, key, size, how
    )


def add_salt(
    facts_df: DataFrame, totals_df: DataFrame, key: str, size: str, spread_by: str
) -> DataFrame:
    """Add the salt column ``slice``. First step of :func:`salted_join`, for facts that are joined repeatedly."""
    hot_keys_df = (
        totals_df.filter(F.col(size) > MIN_ROWS_PER_SALT)
        .orderBy(F.desc(size), key)
        .limit(MAX_HOT_KEYS)
        .select(key, _slices(F.col(size)).alias("_slices"))
    )
    salt = F.pmod(F.xxhash64(spread_by), F.coalesce("_slices", F.lit(1))).cast("int")
    return (
        facts_df.join(F.broadcast(hot_keys_df), key, "left")
        .withColumn("slice", salt)
        .drop("_slices")
    )


def join_presalted(
    salted_df: DataFrame, totals_df: DataFrame, key: str, size: str, how: str = "inner"
) -> DataFrame:
    """Replicate the totals per salt bucket and join on key and salt. Second step of :func:`salted_join`."""
    replicated_df = totals_df.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), _slices(F.col(size)) - 1))
    )
    return salted_df.join(replicated_df, [key, "slice"], how).drop("slice")


def _slices(size: Column) -> Column:
    return F.least(
        F.greatest(F.ceil(size / MIN_ROWS_PER_SALT), F.lit(1)), F.lit(MAX_SALT_BUCKETS)
    ).cast("int")
