"""Consecutive row numbering for ordered data, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.sources.scratch import materialize


def add_row_numbers(
    df: DataFrame,
    run_cols: Sequence[str],
    output_col: str,
    restart_by: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers as ``output_col``, restarting for each ``restart_by`` group.

    The non-null ``run_cols`` identify and order short runs of rows. Each run must be contiguous and sorted
    within one partition. Rows are numbered per partition, and each run's offset is then computed from just
    one summary row per run. Rows are materialized between the steps so that task retries cannot renumber them.
    """
    return apply_run_offsets(
        number_within_partitions(df), run_cols, output_col, restart_by
    )


def number_within_partitions(df: DataFrame) -> DataFrame:
    """Add ``_serial`` IDs and materialize. First step of :func:`add_row_numbers`, reusable by concurrent jobs."""
    return materialize(
        df.withColumn("_serial", F.monotonically_increasing_id()), "numbering"
    )


def apply_run_offsets(
    df: DataFrame,
    run_cols: Sequence[str],
    output_col: str,
    restart_by: Sequence[str] = (),
) -> DataFrame:
    """Convert ``_serial`` IDs to consecutive row numbers. Second step of :func:`add_row_numbers`."""
    run_stats_df = df.groupBy(*run_cols).agg(
        F.count("*").alias("size"), F.max("_serial").alias("last")
    )
    running_count = F.sum("size").over(
        Window.partitionBy(*restart_by).orderBy(*run_cols)
    )
    # Materialize the offsets so the planner knows their size and can use a broadcast join when that is safe.
    offsets_df = materialize(
        run_stats_df.select(*run_cols, (running_count - F.col("last")).alias("_shift")),
        "shifts",
    )
    row_number = F.col("_serial") + F.col("_shift")
    return (
        df.join(offsets_df, list(run_cols), "left")
        .withColumn(output_col, row_number)
        .drop("_serial", "_shift")
    )


def add_global_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add global 1-based row numbers using a distributed sort. ``order_by`` must be a unique sort key."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return add_row_numbers(
        sorted_df.withColumn("_range", F.spark_partition_id()), ["_range"], output_col
    ).drop("_range")


def rank_top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with their rank in a leading ``place`` column. Each task emits at most ``k`` rows."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")
