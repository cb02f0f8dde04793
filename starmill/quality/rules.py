"""Row-level validation rules for Bronze, Silver and Gold. Each table's rules are evaluated in a single scan.

A rule is a predicate that is true for invalid rows. As in SQL constraints, a null result is not a violation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starmill import schemas
from starmill.functions.dates import EARLIEST_REVIEW_DATE, utc_date
from starmill.functions.parsing import text_to_date, text_to_int
from starmill.functions.ratings import is_valid_rating
from starmill.session import run_concurrently
from starmill.sources.parquet import write_table

# Allowed formats and values for Silver's string columns.
PRODUCT_ID_LENGTH = 10
PRODUCT_ID_PATTERN = rf"\A[A-Z0-9]{{{PRODUCT_ID_LENGTH}}}\z"
ID_PATTERN = r"\A[A-Za-z0-9]+\z"
MARKETPLACE_PATTERN = r"\A[A-Z]{2}\z"
EXPECTED_CATEGORY = "Books"
FLAG_VALUES = ("Y", "N")


class QualityError(Exception):
    """Raised when a data quality report contains failed checks."""

    def __init__(self, failures: list[Row]):
        self.failures = failures
        super().__init__("; ".join(str(failure.asDict()) for failure in failures))


def require_passed(report: DataFrame) -> None:
    """Raise :class:`QualityError` listing every failure if ``passed`` is false for any report row."""
    if failures := report.filter(~F.col("passed")).collect():
        raise QualityError(failures)


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per rule with ``checked_rows``, ``violations`` and a ``passed`` flag."""
    result_structs = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count("*").alias("checked_rows"),
            F.count_if(predicate).alias("violations"),
        )
        for name, predicate in rules.items()
    ]
    report = df.agg(F.array(*result_structs).alias("results")).select(
        F.inline("results")
    )
    return report.withColumn("passed", F.col("violations") == 0)


def silver_rules(
    min_date: dt.date = EARLIEST_REVIEW_DATE, max_date: dt.date | None = None
) -> dict[str, Column]:
    """Return the Silver validation rules. ``max_date`` defaults to each review's UTC ingestion date."""
    review_date = F.col("review_date")
    upper_bound = (
        F.lit(max_date) if max_date else utc_date(F.col("ingestion_timestamp"))
    )
    return {
        "review_missing": F.col("review_id").isNull(),
        "audit_missing": F.col("ingestion_timestamp").isNull(),
        "product_missing": F.col("product_id").isNull(),
        "product_format": ~F.col("product_id").rlike(PRODUCT_ID_PATTERN),
        "id_format": ~F.col("customer_id").rlike(ID_PATTERN)
        | ~F.col("product_parent").rlike(ID_PATTERN),
        "marketplace_code": ~F.col("marketplace").rlike(MARKETPLACE_PATTERN),
        "category": F.col("product_category") != EXPECTED_CATEGORY,
        "rating_range": ~is_valid_rating(F.col("star_rating")),
        "helpful_negative": F.col("helpful_votes") < 0,
        "votes_order": F.col("total_votes") < F.col("helpful_votes"),
        "vine_flag": ~F.col("vine").isin(*FLAG_VALUES),
        "verified_flag": ~F.col("verified_purchase").isin(*FLAG_VALUES),
        "date_range": (review_date < min_date) | (review_date > upper_bound),
    }


def product_rules() -> dict[str, Column]:
    """Return the product mart rules: non-null key, positive count, and mean rating and rejection rate in range."""
    return {
        "product_keys": F.col("asin").isNull() | (F.col("total_reviews") <= 0),
        "rating_bounds": ~is_valid_rating(F.col("avg_rating")),
        "rate_bounds": ~F.col("rejection_rate_pct").between(0, 100),
    }


def monthly_rules() -> dict[str, Column]:
    """Return the monthly mart rule: each partition must be a valid month in or after the earliest review year."""
    too_early = F.col("review_year") < EARLIEST_REVIEW_DATE.year
    return {"month_partitions": too_early | ~F.col("review_month").between(1, 12)}


def reviewer_rules() -> dict[str, Column]:
    """Return the reviewer mart rules: non-null key, positive and matching counts, and mean rating in range."""
    return {
        "reviewer_keys": F.col("reviewerID").isNull()
        | (F.col("total_reviews_written") <= 0),
        "count_names": F.col("total_reviews_written")
        != F.col("total_reviews_by_reviewer"),
        "rating_bounds": ~is_valid_rating(F.col("avg_rating_given")),
    }


def check_silver_contract(
    silver: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count the Silver rows that violate each rule. ``rules`` defaults to :func:`silver_rules`."""
    return count_violations(silver, rules or silver_rules()).drop("checked_rows")


def check_gold_integrity(products: DataFrame, monthly: DataFrame) -> DataFrame:
    """Count rule violations in the product and monthly marts."""
    return count_violations(products, product_rules()).unionByName(
        count_violations(monthly, monthly_rules())
    )


def check_parse_failures(bronze: DataFrame) -> DataFrame:
    """Per typed column, count the Bronze values that are ``missing``, ``parsed`` or ``failed`` to parse."""
    parsers = dict.fromkeys(schemas.INTEGER_COLUMNS, text_to_int) | {
        "review_date": text_to_date
    }
    result_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(name)).alias("missing"),
            F.count(parse(F.col(name))).alias("parsed"),
            (F.count(name) - F.count(parse(F.col(name)))).alias("failed"),
        )
        for name, parse in parsers.items()
    ]
    report = bronze.agg(F.array(*result_structs).alias("results")).select(
        F.inline("results")
    )
    return report.withColumn("passed", F.col("failed") == 0)


def quarantine_reviews(
    silver: DataFrame,
    valid_path: str,
    quarantine_path: str,
    rules: Mapping[str, Column] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write valid and quarantined Silver rows to separate tables, and return both in that order.

    Each quarantined row lists its violated rules alphabetically in ``broken_rules``. Silver is scanned once
    per output table, because a single partitioned write would first sort all rows, including the review text.
    """
    rules = rules or silver_rules()
    violations = F.concat_ws(
        ",", *(F.when(rules[name], name) for name in sorted(rules))
    )
    valid_df, quarantined_df = run_concurrently(
        silver.sparkSession,
        lambda: write_table(silver.filter(violations == ""), valid_path),
        lambda: write_table(
            silver.filter(violations != "").withColumn("broken_rules", violations),
            quarantine_path,
        ),
    )
    return valid_df, quarantined_df
