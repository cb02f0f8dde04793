"""Declared schemas of the Bronze, Silver and Gold tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_BINARY = BinaryType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP = TimestampType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Source review columns, in TSV field order.
REVIEW_COLUMNS = (
    "marketplace",
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
)
INTEGER_COLUMNS = ("star_rating", "helpful_votes", "total_votes")

# Columns that hold ingestion metadata rather than review content.
INGESTION_METADATA_COLUMNS = ("ingestion_timestamp", "load_id", "landed_at", "batch_id")

_RAW_FIELDS = dict.fromkeys(REVIEW_COLUMNS, _STRING)
_TYPED_FIELDS = (
    _RAW_FIELDS | dict.fromkeys(INTEGER_COLUMNS, _INT) | {"review_date": _DATE}
)

BRONZE = _struct(**_RAW_FIELDS)
BRONZE_LINES = _struct(
    load_id=_LONG, source_file=_STRING, line_no=_LONG, line_text=_STRING
)
BRONZE_LOADS = _struct(**_RAW_FIELDS, load_id=_LONG, landed_at=_TIMESTAMP)
ARCHIVE = _struct(
    source_file=_STRING,
    byte_count=_LONG,
    checksum=_STRING,
    content=_BINARY,
    load_id=_LONG,
    part=_STRING,
)

FEED_RECORD = _struct(
    review_id=_STRING,
    asin=_STRING,
    reviewerID=_STRING,
    star_rating=_DOUBLE,
    review_date=_STRING,
    votes=ArrayType(_LONG),
    verified=BooleanType(),
    edition=_struct(binding=_STRING, pages=_LONG),
    photos=ArrayType(_STRING),
    review_headline=_STRING,
    review_body=_STRING,
)

SILVER = _struct(**_TYPED_FIELDS, ingestion_timestamp=_TIMESTAMP)
STREAMED_SILVER = _struct(
    **_TYPED_FIELDS, load_id=_LONG, ingestion_timestamp=_TIMESTAMP
)

PRODUCT_METRICS = _struct(
    asin=_STRING,
    total_reviews=_LONG,
    avg_rating=_DOUBLE,
    sum_rating=_LONG,
    rejection_rate_pct=_DOUBLE,
    first_review_date=_DATE,
    last_review_date=_DATE,
)
MONTHLY_PRODUCT_METRICS = _struct(
    asin=_STRING,
    review_year=_INT,
    review_month=_INT,
    monthly_reviews=_LONG,
    monthly_avg_rating=_DOUBLE,
)
REVIEWER_METRICS = _struct(
    reviewerID=_STRING,
    total_reviews_written=_LONG,
    total_reviews_by_reviewer=_LONG,
    avg_rating_given=_DOUBLE,
    first_active_date=_DATE,
    last_active_date=_DATE,
)

LOAD_METRICS = _struct(
    load_id=_LONG,
    row_count=_LONG,
    missing_ids=_LONG,
    bad_ratings=_LONG,
    bad_dates=_LONG,
    late_rows=_LONG,
)
REJECTION_ALERTS = _struct(asin=_STRING, load_id=_LONG, ratings=_LONG, rejections=_LONG)
FIRST_DELIVERIES = _struct(
    review_id=_STRING,
    load_id=_LONG,
    customer_id=_STRING,
    product_id=_STRING,
    star_rating=_STRING,
    review_date=_STRING,
)
