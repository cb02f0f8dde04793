"""Tests for dashboard pages and rankings served from stored marts."""

from __future__ import annotations

import pytest

from starmill.operators.marts import MARTS
from starmill.serving import dashboard, products
from starmill.sources.gold import register_marts, write_marts
from tests.helpers import assert_rows_equal, physical_plan, collect_rows, silver

# Synthetic product ID that simulates a SQL injection attempt.
SQL_INJECTION_PAYLOAD = "x' OR '1'='1"


@pytest.fixture(scope="module")
def marts(spark, tmp_path_factory):
    dates = ["2021-10-01", "0999-12-01", "2021-02-01", "2021-02-02"]
    rows = [{"product_id": "popular", "review_date": date} for date in dates]
    rows += [
        {"product_id": tied_id, "star_rating": 1}
        for tied_id in (None, "b", "B", "📚", "￮", SQL_INJECTION_PAYLOAD)
    ]
    gold_root = str(tmp_path_factory.mktemp("gold"))
    write_marts(silver(spark, rows), gold_root)
    return register_marts(spark, gold_root)


def test_ties_are_ordered_by_code_point_with_nulls_last(marts):
    ranked_df = products.top_rejected_products(marts.products, min_reviews=1).select(
        "place", "asin"
    )
    assert collect_rows(ranked_df) == list(
        enumerate(["B", "b", SQL_INJECTION_PAYLOAD, "￮", "📚", None, "popular"], 1)
    )


def test_monthly_trend_is_chronological_and_does_not_fill_gaps(marts):
    trend_df = products.monthly_trend(marts.monthly, "popular").select(
        "point_no", "periodo", "monthly_reviews"
    )
    assert collect_rows(trend_df) == [
        (1, "999-12", 1),
        (2, "2021-02", 2),
        (3, "2021-10", 1),
    ]


def test_parameters_are_safe_from_sql_injection(spark, marts):
    page_df = dashboard.build_overview_page(
        marts, min_reviews=4, most_reviewed=1, asin=SQL_INJECTION_PAYLOAD
    ).filter("panel != 'kpi'")
    assert_rows_equal(
        page_df.select("panel", "label"),
        [("rejected", "popular"), ("popular", "popular"), ("trend", "2020-01")],
    )
    assert_rows_equal(
        spark.sql(
            "SELECT total_reviews FROM v_products WHERE asin = ?",
            args=[SQL_INJECTION_PAYLOAD],
        ),
        [(1,)],
    )


def test_filters_are_pushed_down_and_rankings_avoid_shuffle(marts):
    ranking_plan = physical_plan(products.top_rejected_products(marts.products))
    assert (
        "GreaterThanOrEqual(total_reviews,15)" in ranking_plan
        and "Exchange" not in ranking_plan
    )
    assert "EqualTo(asin,popular)" in physical_plan(
        products.monthly_trend(marts.monthly, "popular")
    )


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_pagination_returns_all_rows_and_columns(marts, mart):
    first_page_df, second_page_df = (
        dashboard.preview_mart(marts, mart.name, rows=5, page=page) for page in (1, 2)
    )
    assert_rows_equal(
        first_page_df.union(second_page_df).drop("place"), marts.by_mart()[mart]
    )


def test_preview_rejects_unknown_mart(marts):
    with pytest.raises(ValueError, match="not one of"):
        dashboard.preview_mart(marts, "silver")
