"""Test mart metrics against hand-computed values for ten rows, and check their physical plans."""

from __future__ import annotations

import pytest

from starmill import schemas
from starmill.operators import marts
from starmill.operators.cleaning import loads_to_silver
from starmill.serving.indicators import global_kpis, weighted_global_rating
from starmill.sources.parquet import read_reviews
from tests.helpers import assert_rows_equal, sample_data_dir, day, loads, physical_plan

FIELDS = ("review_id", "customer_id", "product_id", "star_rating", "review_date")
INPUT_ROWS = [
    ("e1", "c1", "000000001X", "5", "2020-01-05"),
    ("e2", "c2", "000000001X", "2", "2020-01-20"),
    ("e3", "c1", "000000001X", "1", "2020-02-01"),
    ("e4", "c3", "000000001X", "x", "2020-03-09"),
    (None, "c3", "000000001X", "1", "2020-03-10"),
    ("e6", "c2", "0000000020", "4.7", "2020-02-30"),
    ("e7", "c2", "0000000020", "3", "1985-06-01"),
    ("e7", "c2", "0000000020", "3", "1985-06-01"),
    ("e9", "c4", "0000000030", None, "2021-12-31"),
    ("e10", None, None, "9", "2021-07-04"),
]


@pytest.fixture(scope="module")
def reviews(spark):
    return loads_to_silver(loads(spark, (dict(zip(FIELDS, row)) for row in INPUT_ROWS)))


def test_product_mart(reviews):
    assert_rows_equal(
        marts.product_metrics(reviews),
        [
            ("000000001X", 3, 2.67, 8, 66.67, day("2020-01-05"), day("2020-03-09")),
            ("0000000020", 3, 3.33, 10, 0.0, day("1985-06-01"), day("1985-06-01")),
            ("0000000030", 0, None, None, None, day("2021-12-31"), day("2021-12-31")),
            (None, 1, 9.0, 9, 0.0, day("2021-07-04"), day("2021-07-04")),
        ],
    )


def test_monthly_mart(reviews):
    assert_rows_equal(
        marts.monthly_product_metrics(reviews),
        [
            ("000000001X", 2020, 1, 2, 3.5),
            ("000000001X", 2020, 2, 1, 1.0),
            ("000000001X", 2020, 3, 0, None),
            ("0000000020", 1985, 6, 2, 3.0),
            ("0000000030", 2021, 12, 0, None),
            (None, 2021, 7, 1, 9.0),
        ],
    )


def test_reviewer_mart(reviews):
    assert_rows_equal(
        marts.reviewer_metrics(reviews),
        [
            ("c1", 2, 2, 3.0, day("2020-01-05"), day("2020-02-01")),
            ("c2", 4, 4, 3.0, day("1985-06-01"), day("2020-01-20")),
            ("c3", 0, 0, None, day("2020-03-09"), day("2020-03-09")),
            ("c4", 0, 0, None, day("2021-12-31"), day("2021-12-31")),
            (None, 1, 1, 9.0, day("2021-07-04"), day("2021-07-04")),
        ],
    )


def test_global_kpis_and_weighted_rating(reviews):
    gold = marts.GoldMarts.of(reviews)
    assert_rows_equal(global_kpis(gold), [(3, 7, 5.0, 5, 4)])
    assert_rows_equal(weighted_global_rating(gold.products), [(7, 27, 27 / 7)])


def test_rejection_rate_supports_custom_grouping_and_threshold(reviews):
    assert_rows_equal(
        marts.rejection_rate(reviews, ["marketplace"]), [("US", 7, 3.86, 28.57)]
    )
    assert_rows_equal(
        marts.rejection_rate(reviews, [], threshold=3), [(7, 3.86, 57.14)]
    )


@pytest.mark.parametrize("mart", marts.MARTS, ids=lambda mart: mart.name)
def test_mart_scans_three_columns_and_shuffles_partial_aggregates_once(spark, mart):
    mart_df = mart.compute(read_reviews(spark, sample_data_dir("sf0.001")))
    plan = physical_plan(mart_df)
    assert mart_df.schema.simpleString() == mart.schema.simpleString()
    assert (
        plan.count(") Exchange") == 1
        and "partial_count" in plan
        and "Python" not in plan
    )
    read_schema = next(
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert sum(f"{name}:" in read_schema for name in schemas.SILVER.names) == 3
