"""Tests for detecting product-month anomalies injected into an otherwise stable synthetic catalog."""

from __future__ import annotations

import random

from starmill.learning.anomalies import satisfaction_anomalies
from starmill.sources.parquet import read_reviews
from tests.helpers import assert_rows_equal, silver
from tests.learning.scores import to_pandas

BASELINE = {"volume": 12, "stars": [3, 4, 4, 5, 5], "flags": "YYYYN"}
INJECTED_ANOMALIES = {
    ("p1", 3, "volume_surge"): {"volume": 70},
    ("p2", 6, "rating_drop"): {"stars": [1]},
    ("p3", 9, "few_verified"): {"flags": "N"},
}


def test_injected_anomalies_rank_highest_with_expected_signal(spark):
    rng, rows = random.Random(0), []
    overrides = {
        (asin, month): override
        for (asin, month, _), override in INJECTED_ANOMALIES.items()
    }
    for asin, month in ((f"p{n}", month) for n in range(30) for month in range(1, 13)):
        profile = BASELINE | overrides.get((asin, month), {})
        for _ in range(profile["volume"] + rng.randint(-3, 3)):
            sample = {
                "star_rating": rng.choice(profile["stars"]),
                "verified_purchase": rng.choice(profile["flags"]),
            }
            rows.append(
                {"product_id": asin, "review_date": f"2022-{month:02d}-15"} | sample
            )
    anomalies_df = satisfaction_anomalies(silver(spark, rows))
    assert_rows_equal(
        anomalies_df.where("place <= 3").select("asin", "review_month", "signal"),
        INJECTED_ANOMALIES,
    )
    assert anomalies_df.count() <= 5


def test_edge_case_rows_are_ranked_without_gaps(spark, awkward_folder):
    ranked_pdf = to_pandas(
        satisfaction_anomalies(read_reviews(spark, awkward_folder), min_score=0)
    ).sort_values("place")
    assert (
        list(ranked_pdf.place) == list(range(1, len(ranked_pdf) + 1))
        and len(ranked_pdf) > 100
    )
    nullable_columns = ["mean_rating", "verified_share"]
    assert ranked_pdf.score.is_monotonic_decreasing and ranked_pdf.drop(
        columns=nullable_columns
    ).notna().all(axis=None)
    assert all(
        ranked_pdf[name].isna().equals(ranked_pdf.ratings == 0)
        for name in nullable_columns
    )


def test_empty_months_of_high_volume_products_rank_highest(spark):
    rng = random.Random(0)
    slumps = {("p1", 6): 0, ("p2", 6): 1, ("p3", 12): 0}
    product_months = ((f"p{n}", month) for n in range(30) for month in range(1, 13))
    volumes = {key: slumps.get(key, rng.randint(35, 45)) for key in product_months}
    rows = [
        {"product_id": p, "review_date": f"2022-{m:02d}-15"}
        for (p, m), n in volumes.items()
        for _ in range(n)
    ]
    anomalies_df = satisfaction_anomalies(silver(spark, rows))
    assert_rows_equal(
        anomalies_df.select("asin", "review_month", "signal"),
        [(*key, "volume_slump") for key in slumps],
    )
    assert_rows_equal(anomalies_df.where("place <= 2").select("ratings"), [(0,), (0,)])


def test_zero_variance_catalog_has_no_anomalies(spark):
    assert satisfaction_anomalies(silver(spark, [{}] * 20)).count() == 0
