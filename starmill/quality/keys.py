"""Key uniqueness and format checks."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from starmill import schemas
from starmill.functions.names import quoted
from starmill.quality.rules import PRODUCT_ID_PATTERN, PRODUCT_ID_LENGTH


def check_unique_key(
    df: DataFrame,
    key: Sequence[str],
    ignore_columns: Collection[str] = schemas.INGESTION_METADATA_COLUMNS,
) -> DataFrame:
    """Return a one-row report with the counts of distinct, duplicate and conflicting keys.

    Duplicates conflict if they differ in any column not in ``ignore_columns``. Rows with a null key column are
    excluded. Rows are compared by a 64-bit hash to avoid shuffling their text columns.
    """
    row_hash = _hash_row(
        [field for field in df.schema if field.name not in ignore_columns]
    )
    hashed_df = df.dropna(subset=list(key)).select(*key, row_hash.alias("content"))
    key_stats_df = hashed_df.groupBy(*key).agg(
        F.count("*").alias("copies"),
        (F.min("content") != F.max("content")).alias("conflicting"),
    )
    duplicate_key_count = F.count_if(F.col("copies") > 1)
    return key_stats_df.agg(
        F.count("*").alias("distinct_keys"),
        duplicate_key_count.alias("repeated_keys"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("surplus_rows"),
        F.count_if("conflicting").alias("conflicting_keys"),
        (duplicate_key_count == 0).alias("passed"),
    )


def _hash_row(fields: Sequence[StructField]) -> Column:
    """Hash the fields, serializing nested values as JSON. Includes null flags because Spark's hash skips nulls."""
    hash_inputs = []
    for field in fields:
        value = F.col(quoted(field.name))
        is_nested = isinstance(
            field.dataType, (ArrayType, MapType, StructType, VariantType)
        )
        hash_inputs += [value.isNull(), F.to_json(value) if is_nested else value]
    return F.xxhash64(*hash_inputs)


def misspelled_product_ids(silver: DataFrame) -> DataFrame:
    """Find malformed product IDs that match a known ID after trimming, uppercasing and zero-padding.

    The marts match IDs exactly, so a malformed ID's ``stranded_ratings`` are missing from the
    ``proper_ratings`` of the intended product.
    """
    raw_id = F.col("product_id")
    rating_counts_df = silver.groupBy(raw_id).agg(
        F.count("star_rating").alias("ratings")
    )
    is_valid = raw_id.rlike(PRODUCT_ID_PATTERN)
    return (
        rating_counts_df.filter(
            raw_id.rlike(rf"\A *[A-Za-z0-9]{{1,{PRODUCT_ID_LENGTH}}} *\z")
        )
        .withColumn(
            "proper_id", F.lpad(F.upper(F.trim(raw_id)), PRODUCT_ID_LENGTH, "0")
        )
        .withColumn(
            "proper_ratings",
            F.max(F.when(is_valid, F.col("ratings"))).over(
                Window.partitionBy("proper_id")
            ),
        )
        .filter(~is_valid & F.col("proper_ratings").isNotNull())
        .select(
            raw_id,
            "proper_id",
            F.col("ratings").alias("stranded_ratings"),
            "proper_ratings",
        )
    )
