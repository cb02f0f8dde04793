"""Validate samples, percentiles and histogram bins against the full population."""

from __future__ import annotations

import math
import statistics
from collections import Counter
from fractions import Fraction

import pytest

from starmill.operators.marts import product_metrics
from starmill.serving import products, queries, reviewers
from starmill.sources.parquet import read_reviews
from starmill.sqltext import load_sql
from tests.helpers import (
    assert_rows_equal,
    sample_data_dir,
    connect_duckdb,
    collect_rows,
    table,
)


def fetch_reviewer_metrics(data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        mart = connection.sql(load_sql("reviewer_metrics"))
        return mart.select(
            "reviewerID, total_reviews_written, avg_rating_given"
        ).fetchall()


def compute_bin_proportions(reviewer_rows: list[tuple]) -> list[tuple]:
    activity_counts = Counter(min(max(count, 1), 30) for _, count, _ in reviewer_rows)
    rating_counts = Counter(
        min(max((round(mean * 100) - 80) // 20, 1), 20)
        for _, _, mean in reviewer_rows
        if mean is not None
    )
    histograms = (("activity", activity_counts, 30), ("rating", rating_counts, 20))
    return [
        (name, n, counts[n] / counts.total())
        for name, counts, num_bins in histograms
        for n in range(1, num_bins + 1)
    ]


def test_product_sample_has_exact_size_and_is_unbiased(spark):
    data_dir = sample_data_dir("sf0.1")
    eligible = collect_rows(queries.significant_products(spark, data_dir))
    sample = collect_rows(queries.sample_products(spark, data_dir))
    assert len(sample) == len(set(sample) & set(eligible)) == 1_000 < len(eligible)
    means = [row[2] for row in eligible]
    tolerance = 5 * statistics.pstdev(means) / math.sqrt(1_000)
    assert statistics.mean(row[2] for row in sample) == pytest.approx(
        statistics.mean(means), abs=tolerance
    )


def test_sampling_first_returns_subset_of_filtering_first(spark):
    mart_df = product_metrics(read_reviews(spark, sample_data_dir("sf0.1")))
    sampled_first, filtered_first = (
        set(collect_rows(products.sample_products(mart_df, sample_first=sample_first)))
        for sample_first in (True, False)
    )
    assert set() < sampled_first < filtered_first


@pytest.mark.parametrize(
    "counts",
    [[3], [40], [0, 100], [0] * 99 + [1_100], list(range(101)), [20, 20, 21, 77]],
)
def test_activity_cutoff_is_floor_of_interpolated_percentile(spark, counts):
    position = Fraction(99, 100) * (len(counts) - 1)
    lower = counts[math.floor(position)]
    upper = counts[math.ceil(position)]
    rows = [(reviewer_id, count, 3.0) for reviewer_id, count in enumerate(counts)]
    mart_df = table(
        spark, "reviewerID int, total_reviews long, avg_rating double", rows
    )
    assert_rows_equal(
        reviewers.activity_cutoff(mart_df),
        [(max(10, math.floor(lower + (upper - lower) * (position % 1))),)],
    )


def test_column_resolution_prefers_latest_names_and_raises_if_missing(spark):
    count_columns = [
        "total_reviews_written",
        "total_reviews",
        "total_reviews_by_reviewer",
    ]
    mart_df = table(
        spark,
        ", ".join(
            f"{name} long"
            for name in ["avg_rating", "avg_rating_given", *count_columns[::-1]]
        ),
        [],
    )
    for n, name in enumerate(count_columns):
        assert reviewers.find_reviewer_columns(mart_df.drop(*count_columns[:n])) == (
            name,
            "avg_rating_given",
        )
    assert (
        reviewers.find_reviewer_columns(mart_df.drop("avg_rating_given")).mean
        == "avg_rating"
    )
    for missing_columns in (count_columns, ["avg_rating", "avg_rating_given"]):
        with pytest.raises(ValueError, match="none of the columns"):
            reviewers.find_reviewer_columns(mart_df.drop(*missing_columns))
