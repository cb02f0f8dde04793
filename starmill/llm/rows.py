"""Skew-resistant helpers for identifying, ordering and joining corpus rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.names import quoted
from starmill.operators.joins import MAX_HOT_KEYS, MAX_SALT_BUCKETS, MIN_ROWS_PER_SALT
from starmill.session import shuffle_partitions
from starmill.sources.scratch import materialize

# Use several ranges per partition to smooth out the imbalance from hash partitioning.
_RANGES_PER_PARTITION = 8


class ScanResult(NamedTuple):
    """Materialized output of a text scan: every row's ``document`` key in ``rows``, and the matches in ``found``."""

    rows: DataFrame
    found: DataFrame

    def per_row(self, results: DataFrame) -> DataFrame:
        """Left join all scanned rows, including duplicates, to ``results``, which has at most one row per ``document``."""
        return salted_join(self.rows, results, "document", "serial", "left").drop(
            "serial"
        )


def document_key() -> Column:
    """Build a composite key of ``doc_id`` and text hash that identifies documents even with duplicate or null ids."""
    # Materialized fields are nullable. If this one were not, a join would cast the key and shuffle the texts again.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct("doc_id", text_hash.alias("text_hash")).alias("document")


def content_hash(df: DataFrame) -> Column:
    """Hash all columns that Spark can hash, for use as a deterministic tiebreaker."""
    return F.xxhash64(
        *(
            quoted(name)
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
    )


def nest_rows(documents: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add the ``document`` key."""
    return documents.select(document_key(), F.struct("*").alias("row"))


def nest_distinct_rows(documents: DataFrame) -> DataFrame:
    """Nest rows like :func:`nest_rows`, keeping one per key. Each task deduplicates locally before the shuffle."""
    nested = documents.select(
        document_key(), F.struct("*").alias("row"), content_hash(documents).alias("tie")
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("tie"))
    return (
        nested.withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .select("document", "row")
    )


def scan_texts(
    documents: DataFrame,
    matches: Column,
    label: str,
    passthrough_cols: Sequence[str] = (),
) -> ScanResult:
    """Explode and materialize the struct array ``matches``, along with the ``document`` key and ``passthrough_cols``.

    Rows without matches are retained, so reporting on all rows does not require rescanning the texts.
    """
    exploded = documents.select(
        document_key(),
        *passthrough_cols,
        F.posexplode_outer(matches).alias("nth", "find"),
    )
    materialized = materialize(
        exploded.withColumn("serial", F.monotonically_increasing_id()), label
    )
    rows = materialized.filter(F.isnull("nth") | (F.col("nth") == 0)).select(
        "document", "serial"
    )
    return ScanResult(
        rows,
        materialized.filter(F.isnotnull("nth")).select(
            "document", *passthrough_cols, "find.*"
        ),
    )


def running_offsets(
    df: DataFrame,
    amount: Column,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount``, and ``total``, its sum over all rows.

    The first ``order_by`` column must be a 64-bit hash. Its leading bits split the rows into even ranges that
    are summed in parallel, so only one subtotal per range passes through a single task, and the result is
    independent of partitioning and retries. Sums are computed separately for each group of the non-null
    ``partition_by`` columns. ``df`` is read twice, the second time only for the hash and the amount.
    """
    range_bits = (
        _RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    ).bit_length()
    bucketed = df.withColumns(
        {
            "_range": F.shiftright(order_by[0], 64 - range_bits),
            "_amount": amount.cast("long"),
        }
    )
    range_keys = [*partition_by, "_range"]

    def exclusive_sum(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("_amount").over(window) - F.col("_amount")

    range_totals = bucketed.groupBy(*range_keys).agg(F.sum("_amount").alias("_amount"))
    total = F.sum("_amount").over(Window.partitionBy(*partition_by))
    range_starts = range_totals.select(
        *range_keys,
        exclusive_sum(partition_by, ["_range"]).alias("_start"),
        total.alias("total"),
    )
    with_offsets = bucketed.withColumn(
        "offset", exclusive_sum(range_keys, order_by)
    ).join(range_starts, range_keys)
    return with_offsets.withColumn("offset", F.col("_start") + F.col("offset")).drop(
        "_range", "_amount", "_start"
    )


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the top ``MAX_HOT_KEYS`` values of ``key`` with more than ``MIN_ROWS_PER_SALT`` rows, and their ``count``."""
    frequent_keys = df.groupBy(key).count().filter(F.col("count") > MIN_ROWS_PER_SALT)
    return frequent_keys.orderBy(F.desc("count"), key).limit(MAX_HOT_KEYS)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join on ``key``, salting hot keys with a hash of ``spread_by`` to distribute their rows across tasks.

    Only the hot key list, at most ``MAX_HOT_KEYS`` rows, is broadcast. Finding hot keys reads the keys of
    ``left`` a second time, so it should be materialized. ``how`` must be ``inner`` or ``left``.
    """
    required_buckets = F.least(
        F.ceil(F.col("count") / MIN_ROWS_PER_SALT), F.lit(MAX_SALT_BUCKETS)
    )
    hot_keys = F.broadcast(
        find_hot_keys(left, key).select(key, required_buckets.alias("_slices"))
    )

    num_buckets = F.coalesce("_slices", F.lit(1))
    salted = left.join(hot_keys, key, "left").withColumn(
        "_slice", F.pmod(F.xxhash64(spread_by), num_buckets)
    )
    replicated = right.join(hot_keys, key, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted.drop("_slices")
        .join(replicated.drop("_slices"), [key, "_slice"], how)
        .drop("_slice")
    )
