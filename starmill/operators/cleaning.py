"""Bronze-to-Silver transforms: type casting, canonical keys and calendar columns. None requires a shuffle."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, NumericType, StringType

from starmill import schemas
from starmill.functions.parsing import text_to_date, text_to_int
from starmill.operators.drift import union_batches

# Maps each mart key column to the Silver column used as its fallback.
KEY_SOURCES = {"asin": "product_id", "reviewerID": "customer_id"}


def cast_integers(
    rows: DataFrame, columns: Sequence[str] = schemas.INTEGER_COLUMNS
) -> DataFrame:
    """Truncate string or numeric columns to 32-bit integers. Invalid values become null; no rows are dropped."""

    def cast_to_int(name: str) -> Column:
        if isinstance(rows.schema[name].dataType, NumericType):
            return F.col(name).try_cast("int")
        return text_to_int(F.col(name).cast("string"))

    return rows.withColumns({name: cast_to_int(name) for name in columns})


def parse_review_date(rows: DataFrame, pattern: str | None = None) -> DataFrame:
    """Parse ``review_date`` with ``pattern``, or strictly as ``yyyy-MM-dd`` by default. Invalid dates become null."""
    if isinstance(rows.schema["review_date"].dataType, DateType):
        return rows
    date_str = F.col("review_date").cast("string")
    return rows.withColumn(
        "review_date",
        F.try_to_date(date_str, pattern) if pattern else text_to_date(date_str),
    )


def stamp_ingestion(
    rows: DataFrame, at: Column | dt.datetime | None = None
) -> DataFrame:
    """Add the audit column ``ingestion_timestamp``, set to ``at`` or by default to the query's start time."""
    return rows.withColumn(
        "ingestion_timestamp", F.current_timestamp() if at is None else F.lit(at)
    )


def drop_missing_ids(rows: DataFrame) -> DataFrame:
    """Drop rows with a null ``review_id``. Blank and duplicate IDs are kept for the quality checks to report."""
    return rows.filter(F.col("review_id").isNotNull())


def to_silver(
    bronze_df: DataFrame, at: Column | dt.datetime | None = None
) -> DataFrame:
    """Drop Bronze reviews with a null ID, cast types and add the ingestion timestamp. Other columns pass through."""
    return (
        bronze_df.transform(drop_missing_ids)
        .transform(cast_integers)
        .transform(parse_review_date)
        .transform(stamp_ingestion, at)
    )


def loads_to_silver(loads_df: DataFrame) -> DataFrame:
    """Convert Bronze loads to Silver, using ``landed_at`` as the ingestion timestamp so reruns are deterministic."""
    return to_silver(loads_df, at=F.col("landed_at")).select(*schemas.SILVER.names)


def feed_to_silver(
    records: DataFrame, at: Column | dt.datetime | None = None
) -> DataFrame:
    """Conform feed records or batches of any layout to the Silver schema, filling missing columns with null."""
    keyed_df = add_canonical_keys(records)
    source_cols = {
        name: F.col(name) for name in schemas.REVIEW_COLUMNS if name in keyed_df.columns
    }
    source_cols |= {
        silver_name: F.col(key)
        for key, silver_name in KEY_SOURCES.items()
        if key in keyed_df.columns
    }
    if "votes" in keyed_df.columns:
        votes = F.col("votes")
        if not isinstance(keyed_df.schema["votes"].dataType, ArrayType):
            votes = F.from_json(votes.cast("string"), "array<string>")
        source_cols |= {
            "helpful_votes": F.get(votes, 0),
            "total_votes": F.get(votes, 1),
        }
    if "verified" in keyed_df.columns:
        verified = F.col("verified").cast("string")
        source_cols["verified_purchase"] = F.when(verified == "true", "Y").when(
            verified == "false", "N"
        )

    def resolve_column(name: str) -> Column:
        if name not in source_cols:
            return F.lit(None).cast("string")
        is_string = isinstance(schemas.SILVER[name].dataType, StringType)
        return source_cols[name].cast("string") if is_string else source_cols[name]

    return to_silver(
        keyed_df.select(
            *(resolve_column(name).alias(name) for name in schemas.REVIEW_COLUMNS)
        ),
        at,
    )


def add_canonical_keys(reviews: DataFrame) -> DataFrame:
    """Add the marts' grouping keys, ``asin`` and ``reviewerID``, as string columns.

    An existing key column (matched case-insensitively) is kept, including its nulls. A missing one is
    copied from ``product_id`` or ``customer_id``. The fallback is chosen from the schema, never per row.
    """
    columns_by_lower = {name.lower(): name for name in reviews.columns}
    key_cols = {}
    for key, fallback in KEY_SOURCES.items():
        if source := columns_by_lower.get(key.lower()) or columns_by_lower.get(
            fallback
        ):
            key_cols[key] = F.col(source).cast("string")
    return reviews.withColumns(key_cols)


def union_review_layouts(layout_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union all layouts of a table. If only some have a mart key, the others fill it from their fallback ID."""
    all_columns = {name.lower() for df in layout_dfs for name in df.columns}

    def add_missing_keys(rows: DataFrame) -> DataFrame:
        missing = all_columns - {name.lower() for name in rows.columns}
        fallbacks = {
            key: source
            for key, source in KEY_SOURCES.items()
            if key.lower() in missing and source in rows.columns
        }
        return rows.select(
            "*", *(F.col(source).alias(key) for key, source in fallbacks.items())
        )

    return (
        layout_dfs[0]
        if len(layout_dfs) == 1
        else union_batches(*map(add_missing_keys, layout_dfs))
    )


def add_calendar_columns(reviews: DataFrame) -> DataFrame:
    """Add ``review_year`` and ``review_month``, both null when ``review_date`` is null."""
    return reviews.withColumns(
        {"review_year": F.year("review_date"), "review_month": F.month("review_date")}
    )


def filter_dated_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a non-null ``review_date`` and add the calendar columns."""
    return add_calendar_columns(reviews.filter(F.col("review_date").isNotNull()))
