"""Test that each data quality check passes on valid rows and detects its target defect. The defects are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmill.operators.marts import GoldMarts
from starmill.quality import keys, rules, stability, structure, suites, volumes
from starmill.sources.parquet import read_reviews
from tests.helpers import assert_rows_equal, loads, collect_rows, silver, table

INVALID_ROWS_BY_CHECK = {
    "review_missing": [{"review_id": None}],
    "audit_missing": [{"ingestion_timestamp": None}],
    "product_missing": [{"product_id": None}],
    "product_format": [
        {"product_id": "000000001x"},
        {"product_id": "1X"},
        {"product_id": "000000001X\n"},
    ],
    "id_format": [
        {"customer_id": " c1"},
        {"customer_id": None, "product_parent": "7.0"},
        {"customer_id": ""},
    ],
    "marketplace_code": [{"marketplace": "USA"}, {"marketplace": "ÖS"}],
    "category": [{"product_category": "books"}],
    "rating_range": [{"star_rating": 0}, {"star_rating": 6}],
    "helpful_negative": [{"helpful_votes": -1}],
    "votes_order": [{"helpful_votes": 1}],
    "vine_flag": [{"vine": "y"}],
    "verified_flag": [{"verified_purchase": "true"}],
    "date_range": [{"review_date": "1989-12-31"}, {"review_date": "2024-01-02"}],
}
NULLABLE_COLUMNS = (
    "marketplace",
    "customer_id",
    "product_category",
    "star_rating",
    "total_votes",
    "vine",
    "review_date",
)
VALID_ROWS = [
    {},
    dict.fromkeys(NULLABLE_COLUMNS),
    {"review_date": "1990-01-01"},
    {"review_date": "2024-01-01"},
]


@pytest.fixture(scope="module")
def mixed(spark):
    return silver(
        spark,
        [
            *VALID_ROWS,
            *(row for rows in INVALID_ROWS_BY_CHECK.values() for row in rows),
        ],
    )


def test_each_invalid_row_violates_only_its_target_rule(mixed):
    assert_rows_equal(
        rules.check_silver_contract(mixed),
        [(rule, len(rows), False) for rule, rows in INVALID_ROWS_BY_CHECK.items()],
    )


def test_union_of_valid_and_quarantined_rows_equals_input(spark, mixed, tmp_path):
    valid_df, quarantined_df = rules.quarantine_reviews(
        mixed, str(tmp_path / "valid"), str(tmp_path / "quarantine")
    )
    assert_rows_equal(valid_df, silver(spark, VALID_ROWS))
    assert_rows_equal(valid_df.union(quarantined_df.drop("broken_rules")), mixed)


def test_quality_error_lists_all_failed_rules(spark):
    rules.require_passed(suites.audit_silver(silver(spark, VALID_ROWS)))
    with pytest.raises(rules.QualityError) as exc_info:
        rules.require_passed(
            suites.audit_silver(silver(spark, [{"vine": "?", "review_id": "r"}] * 2))
        )
    assert {failure.rule for failure in exc_info.value.failures} == {
        "vine_flag",
        "unique_key",
    }


def test_invalid_marts_fail_audit(spark):
    marts = GoldMarts.of(silver(spark, [{}]))
    rules.require_passed(suites.audit_marts(marts))
    invalid_marts = GoldMarts(
        marts.products.withColumn("rejection_rate_pct", F.lit(100.01)).union(
            marts.products
        ),
        marts.monthly.withColumn("review_month", F.lit(13)),
        marts.reviewers.drop("avg_rating_given"),
    )
    assert_rows_equal(
        suites.audit_marts(invalid_marts)
        .filter("NOT passed")
        .select("table_name", "rule"),
        [
            ("product_metrics", "rate_bounds"),
            ("product_metrics", "unique_key"),
            ("monthly_product_metrics", "month_partitions"),
            ("reviewer_metrics", "columns"),
        ],
    )


def test_unique_key_check_distinguishes_duplicates_from_conflicting_versions(spark):
    rows = [
        *(("copy", "x", None, [1], load_id) for load_id in (1, 2, 2)),
        *(("moved null", *values, None, 1) for values in (("x", None), (None, "x"))),
        *(("moved letter", *values, None, 1) for values in (("xy", ""), ("x", "y"))),
        *(("null in a list", "x", "x", votes, 1) for votes in ([1, None], [None, 1])),
        ("alone", None, None, None, 1),
        *((None, value, None, None, 1) for value in "xy"),
    ]
    report_df = keys.check_unique_key(
        table(spark, "k string, a string, b string, v array<int>, load_id int", rows),
        ["k"],
    )
    assert_rows_equal(report_df, [(5, 4, 5, 3, False)])


def test_schema_check_compares_columns_by_exact_name_and_type(spark):
    df = table(spark, "b array<long>, a int, C string", [])
    expected_schema = table(spark, "a long, b array<long>, c string", []).schema
    assert collect_rows(structure.describe_table(df)) == [
        ("b", "array<bigint>"),
        ("a", "int"),
        ("C", "string"),
    ]
    statuses_df = structure.check_schema(df, expected_schema).select(
        "column_name", "status"
    )
    assert_rows_equal(
        statuses_df, [("a", "mistyped"), ("b", "ok"), ("c", "missing"), ("C", "extra")]
    )


def test_reconciliation_passes_consistent_marts_and_detects_stale_mart(
    spark, awkward_folder
):
    reviews_df = read_reviews(spark, awkward_folder)
    marts = GoldMarts.of(reviews_df)
    assert_rows_equal(
        volumes.reconcile_marts(reviews_df, marts.products, marts.monthly), []
    )
    updated_df = reviews_df.union(
        silver(spark, [{"product_id": None}, {"product_id": "new"}])
    )
    mismatches_df = volumes.reconcile_marts(
        updated_df, marts.products, GoldMarts.of(updated_df).monthly
    )
    assert_rows_equal(
        mismatches_df.select("asin", "difference"), [(None, -1), ("new", -1)]
    )


def test_drift_check_flags_load_with_different_rating_scale(spark):
    baseline = [1, 2, 3, 4, 4, 5, 5, 5] * 20
    incoming_rows = [
        {"load_id": factor, "star_rating": str(factor * rating)}
        for factor in (1, 2)
        for rating in baseline
    ]
    report_df = stability.check_rating_drift(
        loads(spark, incoming_rows),
        silver(spark, [{"star_rating": r} for r in baseline]),
    )
    assert_rows_equal(report_df.select("load_id", "passed"), [(1, True), (2, False)])


def test_misspelled_product_ids_reports_only_variants_of_known_ids(spark):
    product_ids = [
        "000000001X",
        "000000001X",
        "1x",
        "000000001X ",
        "000000001XX",
        "77",
        "",
    ]
    misspelled_df = keys.misspelled_product_ids(
        silver(spark, [{"product_id": product_id} for product_id in product_ids])
    )
    assert_rows_equal(
        misspelled_df, [("1x", "000000001X", 1, 2), ("000000001X ", "000000001X", 1, 2)]
    )
