"""Tests for related products and complaint terms, using synthetic reviews."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from starmill.analytics import related
from starmill.analytics.complaints import complaint_terms
from starmill.sources.scratch import materialize
from tests.helpers import assert_rows_equal, silver


@pytest.mark.parametrize("min_shared", [1, 2, 3, 4])
def test_related_products_match_brute_force_jaccard(spark, no_broadcast, min_shared):
    rng = random.Random(0)
    reviewers_by_product = defaultdict(set)
    interactions = [
        (f"p{rng.randrange(40)}", f"c{int(rng.paretovariate(0.5))}") for _ in range(700)
    ]
    for product, reviewer in interactions:
        reviewers_by_product[product].add(reviewer)
    expected = []
    for product, reviewers in reviewers_by_product.items():
        candidates = [
            (
                -len(reviewers & other_reviewers) / len(reviewers | other_reviewers),
                other,
                len(reviewers & other_reviewers),
            )
            for other, other_reviewers in reviewers_by_product.items()
        ]
        top_matches = sorted(
            entry
            for entry in candidates
            if entry[1] != product and entry[2] >= min_shared
        )[:4]
        expected += [
            (product, rank, other, shared, -score)
            for rank, (score, other, shared) in enumerate(top_matches, 1)
        ]
    reviews = silver(
        spark,
        [
            {"product_id": product, "customer_id": reviewer}
            for product, reviewer in interactions
        ],
    )
    assert_rows_equal(related.related_products(reviews, 4, min_shared), expected)


def test_reviewer_of_all_products_generates_no_candidate_pairs(spark, monkeypatch):
    materialized = {}

    def spy_materialize(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(related, "materialize", spy_materialize)
    interactions = [
        (n, reviewer)
        for n in range(3_000)
        for reviewer in ("everything", f"a{n // 2}", f"b{n // 2}")
    ]
    reviews = silver(
        spark,
        [
            {"product_id": f"p{n}", "customer_id": reviewer}
            for n, reviewer in interactions
        ],
    )
    assert (
        related.related_products(reviews)
        .filter("shared_readers = 3 AND overlap = 1")
        .count()
        == 3_000
    )
    assert materialized["pairs"].count() == 1_500


def test_low_overlap_candidates_are_shuffled_once_and_not_materialized(
    spark, monkeypatch, no_broadcast, shuffles
):
    original_filter = related._promising_pairs
    counts = []

    def spy_filter(candidates, *args):
        pairs = original_filter(candidates, *args)
        counts.append((candidates.count(), pairs.count()))
        return pairs

    monkeypatch.setattr(related, "_promising_pairs", spy_filter)
    # Any two grid cells share at most one row, column or diagonal.
    grid = {
        f"p{x}{y}": ("everything", f"a{x}", f"b{y}", f"c{(x + y) % 7}")
        for x in range(7)
        for y in range(7)
    }
    reviews = silver(
        spark,
        [
            {"product_id": product, "customer_id": reviewer}
            for product in grid
            for reviewer in grid[product]
        ],
    )
    assert_rows_equal(related.related_products(reviews), [])
    # The reviewers of the 7 columns and 7 diagonals generate 21 candidate pairs each.
    assert counts == [(14 * 21, 0)]
    assert sum(" b#" in columns and " border#" in columns for columns in shuffles) == 1


def test_complaint_terms_are_at_least_twice_as_frequent_in_rejections(spark):
    bodies = {
        1: ["DULL dull Été", "dull, slow", "slow", None],
        5: ["dull slow", "slow", "été", ""],
    }
    rows = [
        {"star_rating": rating, "review_headline": None, "review_body": body}
        for rating in bodies
        for body in bodies[rating]
    ]
    result = complaint_terms(silver(spark, rows), min_reviews=8)
    assert_rows_equal(result.drop("asin"), [(1, "dull", 2, 1), (2, "Été", 1, 0)])
