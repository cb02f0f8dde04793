"""Tests for the text model, using synthetic reviews with known sentiment."""

from __future__ import annotations

from starmill.learning.wording import contradicting_ratings, predict_rejection_from_text
from starmill.sources.parquet import read_reviews
from tests.helpers import assert_rows_equal, collect_rows, silver

STARS_BY_BODY = {"good plot": 5, "not bad": 4, "bad plot": 1, "not good": 2}
EXAMPLES = [
    {"review_body": body, "star_rating": stars} for body, stars in STARS_BY_BODY.items()
] * 60


def predict_probabilities(spark, bodies):
    unrated_rows = [{"review_body": body, "star_rating": None} for body in bodies]
    scored_df = predict_rejection_from_text(silver(spark, EXAMPLES + unrated_rows))
    return dict(collect_rows(scored_df.select("review_body", "probability")))


def test_negation_flips_predicted_sentiment(spark):
    probs = predict_probabilities(spark, STARS_BY_BODY)
    assert {body: probs[body] > 0.5 for body in STARS_BY_BODY} == {
        body: stars <= 2 for body, stars in STARS_BY_BODY.items()
    }


def test_scoring_normalizes_case_and_nulls_without_truncating_text(spark):
    long_positive, long_negative = (
        "filler " * 7_000 + ending for ending in ("good plot", "bad plot")
    )
    probs = predict_probabilities(
        spark, ["not good", "NOT Good", "", None, long_positive, long_negative]
    )
    assert probs["not good"] == probs["NOT Good"] and probs[""] == probs[None]
    assert probs[long_positive] < 0.5 < probs[long_negative]


def test_scores_every_row_outside_training_set(spark, awkward_folder):
    reviews_df = read_reviews(spark, awkward_folder)
    columns = ["review_id", "review_date", "star_rating"]
    scored_rows = collect_rows(
        predict_rejection_from_text(reviews_df).select(*columns, "probability")
    )
    expected = [
        (review_id, date, stars)
        for review_id, date, stars in collect_rows(reviews_df.select(*columns))
        if not (date and date.year < 2023 and stars in range(1, 6))
    ]
    assert_rows_equal([row[:3] for row in scored_rows], expected)
    assert all(0 <= row[3] <= 1 for row in scored_rows)


def test_flags_only_ratings_that_contradict_review_text(spark):
    injected_rows = [
        {"review_id": "slipped low", "review_body": "good plot", "star_rating": 1},
        {"review_id": "slipped high", "review_body": "not good", "star_rating": 5},
        {"review_id": "off the scale", "review_body": "bad plot", "star_rating": 9},
        {
            "review_id": "wordless",
            "review_headline": None,
            "review_body": None,
            "star_rating": 1,
        },
    ]
    flagged_df = contradicting_ratings(silver(spark, EXAMPLES + injected_rows))
    assert_rows_equal(
        flagged_df.select("review_id"), [("slipped low",), ("slipped high",)]
    )
