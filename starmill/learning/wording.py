"""Classifying reviews as rejections from their text.

The model is naive Bayes on unigrams and bigrams; the bigrams capture negation. It needs only counts, so it trains
in one pass and is independent of row order. Feature hashing keeps its size fixed regardless of the vocabulary.
Naive Bayes is overconfident, so a second pass calibrates its scores into probabilities with Platt scaling.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.ratings import is_valid_rating, is_rejection
from starmill.functions.terms import DOC_COUNT_INDEX, count_terms, term_score
from starmill.learning import DEFAULT_CUTOFF

# Pseudo-count of reviews used to smooth each term's rejection rate toward the overall rate.
PRIOR_REVIEWS = 10

# A rating contradicts its text if the predicted probability of its label is below this threshold.
CONTRADICTION_THRESHOLD = 0.05

_BINS_PER_UNIT = 50

# Weight matrix row for unseen reviews, using the full counts. Rows 0 and 1 hold leave-one-out weights for that label.
_UNSEEN = 2


@dataclass(frozen=True)
class TextModel:
    """Term weights and the Platt scaling parameters that map their score to a probability."""

    weights: Broadcast[np.ndarray]
    intercept: float
    slope: float

    def probability(self, trained_on: bool = False) -> Column:
        """Return a review's rejection probability. Set ``trained_on`` for leave-one-out scoring of training rows."""
        score = _score_text(self.weights, trained_on)
        return 1 / (1 + F.exp(-self.intercept - self.slope * score))


def train_text_model(train_df: DataFrame) -> TextModel:
    """Train and calibrate the classifier. All input reviews must have a valid rating."""
    weights = train_df.sparkSession.sparkContext.broadcast(_fit_term_weights(train_df))
    # Scores are bounded by the number of terms, so the number of bins is bounded too.
    scored = train_df.select(
        F.floor(_score_text(weights, trained_on=True) * _BINS_PER_UNIT).alias("bin"),
        "star_rating",
    )
    histogram = (
        scored.groupBy("bin")
        .agg(F.count("*"), F.count_if(_rejection_label()))
        .toArrow()
        .sort_by("bin")
    )
    bins, reviews, rejections = (column.to_numpy() for column in histogram.columns)
    return TextModel(
        weights, *_fit_platt_scaling((bins + 0.5) / _BINS_PER_UNIT, reviews, rejections)
    )


def predict_rejection_from_text(
    reviews: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on the valid ratings before ``cutoff`` and return all other rows with a rejection ``probability``."""
    is_train = F.coalesce(
        is_valid_rating(F.col("star_rating")) & (F.col("review_date") < cutoff),
        F.lit(False),
    )
    model = train_text_model(reviews.filter(is_train))
    return reviews.filter(~is_train).withColumn("probability", model.probability())


def contradicting_ratings(
    reviews: DataFrame, max_chance: float = CONTRADICTION_THRESHOLD
) -> DataFrame:
    """Return the rated reviews whose text contradicts their star rating, using leave-one-out scoring."""
    rated = reviews.filter(is_valid_rating(F.col("star_rating")))
    scored = rated.withColumn(
        "probability", train_text_model(rated).probability(trained_on=True)
    )
    label_probability = F.when(_rejection_label(), F.col("probability")).otherwise(
        1 - F.col("probability")
    )
    return scored.filter(label_probability < max_chance)


def _review_text() -> Column:
    return F.concat_ws(
        " . ",
        *(F.coalesce(name, F.lit("")) for name in ("review_headline", "review_body")),
    )


def _rejection_label() -> Column:
    return is_rejection(F.col("star_rating"))


def _score_text(weights: Broadcast[np.ndarray], trained_on: bool) -> Column:
    return term_score(
        _review_text(),
        weights,
        _rejection_label().cast("int") if trained_on else F.lit(_UNSEEN),
    )


def _fit_term_weights(train_df: DataFrame) -> np.ndarray:
    """Compute each term's contribution to the log odds of a rejection, the positive class."""
    negatives, positives = count_terms(train_df, _review_text(), _rejection_label())
    base_rate = (positives[DOC_COUNT_INDEX] + 1) / (
        positives[DOC_COUNT_INDEX] + negatives[DOC_COUNT_INDEX] + 2
    )

    def log_odds_ratio(pos_counts: np.ndarray, neg_counts: np.ndarray) -> np.ndarray:
        pos_counts = np.maximum(pos_counts, 0) / base_rate
        neg_counts = np.maximum(neg_counts, 0) / (1 - base_rate)
        return np.log((pos_counts + PRIOR_REVIEWS) / (neg_counts + PRIOR_REVIEWS))

    counts = (
        (positives, negatives - 1),
        (positives - 1, negatives),
        (positives, negatives),
    )
    return np.stack([log_odds_ratio(*pair) for pair in counts]).astype(np.float32)


def _fit_platt_scaling(
    scores: np.ndarray, reviews: np.ndarray, rejections: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling intercept and slope by logistic regression. A small L2 penalty keeps them finite."""
    design = np.stack([np.ones_like(scores), scores])
    penalty = 0.1
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = (1 + np.tanh(coefficients @ design / 2)) / 2
        gradient = (
            design @ (rejections - reviews * probabilities) - penalty * coefficients
        )
        hessian = (
            design * reviews * probabilities * (1 - probabilities)
        ) @ design.T + penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
