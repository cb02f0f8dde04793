"""Test Bronze-to-Silver cleaning across source schemas."""

from __future__ import annotations

import pytest

from starmill import schemas
from starmill.operators import cleaning
from starmill.operators.drift import union_batches
from tests.helpers import (
    INGESTION_TIMESTAMP,
    assert_rows_equal,
    day,
    loads,
    physical_plan,
    collect_rows,
    table,
)


def test_to_silver_drops_only_rows_with_null_review_id(spark):
    bronze_df = loads(
        spark,
        [
            {"review_id": review_id, "star_rating": "five"}
            for review_id in (None, " ", "a", "a")
        ],
    )
    silver_df = cleaning.to_silver(bronze_df, at=INGESTION_TIMESTAMP)
    actual_df = silver_df.select(
        "review_id", "star_rating", "load_id", "ingestion_timestamp"
    )
    assert_rows_equal(
        actual_df,
        [(review_id, None, 1, INGESTION_TIMESTAMP) for review_id in (" ", "a", "a")],
    )
    assert "Exchange" not in physical_plan(silver_df)


def test_ingestion_timestamp_is_constant_within_run(spark):
    timestamped_df = cleaning.stamp_ingestion(spark.range(1_000, numPartitions=8))
    ((timestamp,),) = set(collect_rows(timestamped_df.select("ingestion_timestamp")))
    assert timestamp is not None


def test_parse_review_date_uses_custom_format(spark):
    raw_df = table(spark, "review_date string", [("25/03/2024",), ("2024-03-25",)])
    assert collect_rows(cleaning.parse_review_date(raw_df, "dd/MM/yyyy")) == [
        (day("2024-03-25"),),
        (None,),
    ]


@pytest.mark.parametrize(
    ("row", "keys"),
    [
        ({"product_id": "0p ", "customer_id": " c"}, ("0p ", " c")),
        ({"asin": "a", "reviewerid": "r"}, ("a", "r")),
        (
            {"asin": None, "reviewerID": "r", "product_id": "p", "customer_id": "c"},
            (None, "r"),
        ),
    ],
)
def test_canonical_keys_are_resolved_from_schema(spark, row, keys):
    keyed_df = cleaning.add_canonical_keys(
        table(spark, ", ".join(f"{name} string" for name in row), [row])
    )
    assert {"asin", "reviewerID"} <= set(keyed_df.columns)
    assert collect_rows(keyed_df.select("asin", "reviewerID")) == [keys]


def test_feed_records_are_conformed_to_silver_schema(spark):
    feed_df = table(
        spark,
        "review_id string, asin string, product_id string, star_rating double, votes array<long>, verified boolean",
        [
            ("a", None, "ignored", -2.5, [1, 2, 3], True),
            ("b", "p", None, float("nan"), [2**31], False),
            ("c", "p", None, float("inf"), None, None),
            ("d", "p", None, 2147483647.9, [None, 4], None),
            (None, "p", None, 5.0, [], None),
        ],
    )
    silver_df = cleaning.feed_to_silver(feed_df)
    assert silver_df.schema.simpleString() == schemas.SILVER.simpleString()
    assert_rows_equal(
        silver_df.select(
            "review_id", "product_id", *schemas.INTEGER_COLUMNS, "verified_purchase"
        ),
        [
            ("a", None, -2, 1, 2, "Y"),
            ("b", "p", None, None, None, "N"),
            ("c", "p", None, None, None, None),
            ("d", "p", 2**31 - 1, None, 4, None),
        ],
    )


def test_union_batches_merges_drifted_schemas_by_name_in_either_order(spark):
    v1_rows = [(1, True, None, []), (2, None, {}, None)]
    v1_df = table(spark, "n long, flag boolean, e struct<a:int>, v array<int>", v1_rows)
    v2_rows = [([0.5], {"a": 7}, "?", 2.5)]
    v2_df = table(
        spark,
        "v array<double>, e struct<b:string,a:long>, flag string, n double",
        v2_rows,
    )
    for union_df in (union_batches(v1_df, v2_df), union_batches(v2_df, v1_df)):
        assert_rows_equal(
            union_df.selectExpr("n", "flag", "e IS NULL", "e.a", "v"),
            [
                (1.0, "true", True, None, []),
                (2.0, None, False, None, None),
                (2.5, "?", False, 7, [0.5]),
            ],
        )
