"""Tests for behavioural segmentation of reviewers."""

from __future__ import annotations

import pytest

from starmill.learning.segments import reviewer_segments
from starmill.sources.parquet import read_reviews
from tests.helpers import assert_matches_sql, sample_data_dir, silver
from tests.learning.scores import to_pandas, unexplained_variance_ratio


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_five_segments_explain_most_variance(spark, scale):
    reviewers_pdf = to_pandas(
        reviewer_segments(read_reviews(spark, sample_data_dir(scale)))
    )
    assert set(reviewers_pdf.segment) == set(range(5))
    assert (
        reviewers_pdf.groupby(["ratings", "mean_rating"]).segment.nunique().max() == 1
    )
    assert unexplained_variance_ratio(reviewers_pdf) <= 0.3


def test_reviewer_aggregates_match_sql_on_edge_case_rows(spark, awkward_folder):
    expected_sql = """
        SELECT customer_id AS reviewerID, count(*) AS ratings, avg(star_rating) AS mean_rating
        FROM reviews WHERE star_rating BETWEEN 1 AND 5 AND customer_id IS NOT NULL GROUP BY ALL
    """
    reviewers_df = reviewer_segments(read_reviews(spark, awkward_folder))
    assert_matches_sql(
        reviewers_df.where("segment BETWEEN 0 AND 4").drop("segment"),
        expected_sql,
        awkward_folder,
    )


@pytest.mark.parametrize("points", [1, 2, 5])
def test_few_distinct_points_get_separate_segments_despite_skew(spark, points):
    ratings = [1] * 3_000 + list(range(1, points + 1))
    reviews_df = silver(
        spark,
        [
            {"customer_id": f"c{n}", "star_rating": rating}
            for n, rating in enumerate(ratings)
        ],
    )
    reviewers_pdf = to_pandas(reviewer_segments(reviews_df))
    assert (reviewers_pdf.segment == reviewers_pdf.mean_rating - 1).all()
