"""Tests for the quality classifier trained on pairwise preferences. All clean and corrupted texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starmill.llm import quality
from starmill.llm.features import FEATURES, text_features
from tests.helpers import assert_rows_equal, collect_rows, table
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"

TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "$$$ "),
    lambda text: " ".join(text.split()[:1] * 60),
    lambda text: "\n".join([text[:40]] * 20),
)


def test_features_match_hand_computed_values(spark):
    df = documents(spark, enumerate(["Go go go\n#12, stop\nGo go go", None, ""]))
    actual = dict(collect_rows(df.select("doc_id", text_features("text"))))
    char_ratios = dict(
        letters=16 / 28,
        capitals=2 / 16,
        digits=2 / 28,
        punctuation=1 / 28,
        symbols=1 / 28,
    )
    lengths = dict(
        length=8 / 208, word_length=2.5 / 12.5, short_words=6 / 8, line_length=25 / 625
    )
    repetition = dict(
        repeated_words=4 / 8,
        commonest_word=3 / 8,
        stuttered_words=2 / 8,
        repeated_word_pairs=2 / 8,
    )
    assert dict(zip(FEATURES, actual[0])) == pytest.approx(
        char_ratios | lengths | repetition | {"repeated_lines": 1 / 3}
    )
    assert actual[1] == actual[2] == [0] * len(FEATURES)


def test_logistic_fit_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted_weights = quality.minimise_logistic_loss(
        np.where(first_wins[:, None], differences, -differences)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.08)


def test_pairs_prefer_higher_quality_and_scale_linearly_with_labels(spark):
    labels = [*((n, n % 3) for n in range(900)), (None, 2), (900, None), (1, 2)]
    pairs = collect_rows(
        quality.build_preference_pairs(table(spark, LABEL_SCHEMA, labels))
    )
    assert all(winner % 3 > loser % 3 for winner, loser in pairs)
    assert 900 < len(set(pairs)) == len(pairs) <= 8 * 900


def test_classifies_held_out_clean_and_corrupted_texts(spark):
    rng = random.Random(0)
    labels = {n: int(rng.random() < 0.8) for n in range(600)}
    rows = [
        (
            n,
            (str if labels[n] else rng.choice(TEXT_CORRUPTIONS))(
                random_text(rng, rng.randint(20, 200))
            ),
        )
        for n in labels
    ]
    scored_df = quality.classify_quality(
        documents(spark, rows),
        table(spark, LABEL_SCHEMA, list(labels.items())[:300]),
        None,
        0.3,
    )
    held_out = collect_rows(scored_df.filter("doc_id >= 300").drop("strength"))
    assert sum(predicted == labels[n] for n, _, predicted in held_out) >= 294
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in held_out
    )


@pytest.mark.parametrize(
    ("quantile", "rejected"), [(0, 0), (0.2, 2), (0.3, 2), (0.5, 6), (1, 10)]
)
def test_quantile_threshold_does_not_split_ties(spark, quantile, rejected):
    strengths_df = table(
        spark,
        "doc_id long, strength double",
        enumerate([-3, -1, 0, 0, 0, 0, 1, 2, 3, 4]),
    )
    result_df = quality.score_documents(strengths_df, quantile, pass_mark=0.3).select(
        "doc_id", "predicted"
    )
    assert_rows_equal(result_df, [(n, int(n >= rejected)) for n in range(10)])


def test_edge_case_row_scores_depend_only_on_text(spark, odd):
    labels_df = with_conflicting_columns(
        table(
            spark,
            LABEL_SCHEMA,
            [(1, 0), (4, 1), (5, 1), (5, 1), (6, None), (None, 0), (99, 1)],
        ),
        "own",
    )
    predictions = collect_rows(
        quality.classify_quality(
            with_conflicting_columns(odd, "features", "strength"), labels_df
        )
    )
    scores = {doc_id: score for doc_id, score, _, _ in predictions}
    assert len(predictions) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score, _, _ in predictions
    )
    assert scores[1] == scores[2] < 0.5 <= scores[5] and scores[6] == scores[7]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_all_rows_pass_with_fewer_than_two_distinct_labels(spark, odd, labels):
    assert set(
        collect_rows(
            quality.classify_quality(odd, table(spark, LABEL_SCHEMA, labels)).select(
                "predicted"
            )
        )
    ) == {(1,)}


def test_empty_input_returns_no_rows(spark, empty):
    assert_rows_equal(
        quality.classify_quality(empty, table(spark, LABEL_SCHEMA, [(1, 0), (2, 1)])),
        [],
    )
