"""Learn document quality from pairwise preferences using the Bradley-Terry (1952) model.

A document's strength is a sum of learned piecewise linear functions, one per feature in
:mod:`starmill.llm.features`. The probability that one document is preferred to another is the logistic function
of their strength difference. Preferences determine only a ranking, so the classification threshold is a quantile
of the strengths across the whole corpus.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.features import FEATURES, text_features
from starmill.operators.sampling import draw_sample
from starmill.sources.scratch import materialize

MAX_PAIRS = 20_000
PASS_THRESHOLD = 0.5
RIDGE = 1.0

# Number of linear segments per feature.
SEGMENTS = 8

# Histogram bin width, which sets the quantile resolution. Strengths are bounded, so the number of bins is too.
STRENGTH_STEP = 2**-8

_POOL_ROWS = 64
_PAIRS_PER_DOCUMENT = 8
_NEWTON_STEPS = 50


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``features`` so that the text is read only once."""
    return materialize(
        documents.select("doc_id", text_features("text").alias("features")), "features"
    )


def build_preference_pairs(labels: DataFrame) -> DataFrame:
    """Build ``winner``, ``loser`` id pairs from ``doc_id``, ``quality`` labels, where higher quality is better.

    Documents are hashed into small buckets and paired with a few others in the same bucket, so the number of
    pairs is linear in the number of labels. Ties produce no pair. Rows containing nulls are dropped, and
    duplicate ids keep their lowest quality.
    """
    num_buckets = labels.count() // _POOL_ROWS + 1
    window = Window.partitionBy(
        F.pmod(F.xxhash64("doc_id"), F.lit(num_buckets))
    ).orderBy(F.xxhash64("doc_id"), "doc_id")
    label = F.struct("quality", "doc_id")
    lagged_labels = F.array(
        *(
            F.lag(label, offset + 1).over(window)
            for offset in range(_PAIRS_PER_DOCUMENT)
        )
    )
    candidates = _deduplicate_labels(labels).select(
        label.alias("own"), lagged_labels.alias("partners")
    )
    pairs = candidates.withColumn("other", F.explode("partners")).filter(
        F.col("own.quality") != F.col("other.quality")
    )
    return pairs.select(
        F.greatest("own", "other")["doc_id"].alias("winner"),
        F.least("own", "other")["doc_id"].alias("loser"),
    )


def fit_preferences(
    features_df: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> np.ndarray:
    """Fit weights that minimise the logistic loss on the feature differences of ``winner``, ``loser`` pairs.

    Training uses a hash-based sample of at most ``max_pairs`` pairs. Pairs that reference an unknown id are
    skipped. If no pairs remain, all weights are 0.
    """
    all_pairs = materialize(
        pairs.select(F.struct("winner", "loser").alias("pair")), "pairs"
    )
    sampled = materialize(
        draw_sample(all_pairs, "pair", max_pairs).select("pair.*"), "chosen"
    )
    ids = sampled.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
    grouped_features = features_df.join(
        F.broadcast(ids), "doc_id", "left_semi"
    ).groupBy("doc_id")
    lookup = grouped_features.agg(F.min("features").alias("features")).toArrow()

    pair_ids = (
        sampled.select("winner", "loser")
        .toArrow()
        .sort_by([("winner", "ascending"), ("loser", "ascending")])
    )
    rows = pa.table(
        [pc.index_in(col, lookup["doc_id"]) for col in pair_ids.columns],
        pair_ids.column_names,
    ).drop_null()
    basis = _piecewise_linear_basis(lookup["features"].combine_chunks())
    return minimise_logistic_loss(
        basis[rows["winner"].to_numpy()] - basis[rows["loser"].to_numpy()]
    )


def minimise_logistic_loss(differences: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """Fit L2-regularized logistic regression on winner-minus-loser feature rows using Newton's method."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ weights)).sum()
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        hessian = (
            differences.T * (error_prob * (1 - error_prob))
        ) @ differences + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, differences.T @ error_prob - ridge * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def rank_documents(features_df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Compute each row's ``strength`` and materialize it with its ``doc_id``."""

    def compute_strength(features: pa.Array) -> pa.Array:
        return pa.array((_piecewise_linear_basis(features) * weights).sum(axis=1))

    ranked = features_df.select(
        "doc_id", F.arrow_udf(compute_strength, "double")("features").alias("strength")
    )
    return materialize(ranked, "ranked")


def find_best_quantile(ranked: DataFrame, labels: DataFrame) -> float:
    """Find the fraction of the corpus to reject that minimises the number of misclassified labelled documents.

    A ``quality`` above 0 is the positive class. Ties resolve to the middle candidate. Return 0 if either class
    is missing.
    """
    labelled = ranked.join(_deduplicate_labels(labels), "doc_id", "left")
    _, counts, pos, neg = _strength_histogram(
        labelled, F.count_if(F.col("quality") > 0), F.count_if(F.col("quality") <= 0)
    )
    if not (pos.any() and neg.any()):
        return 0.0
    errors = np.append(0, np.cumsum(pos - neg))
    best_splits = np.flatnonzero(errors == errors.min())
    return float(counts[: best_splits[len(best_splits) // 2]].sum() / counts.sum())


def score_documents(
    ranked: DataFrame, quantile: float, pass_mark: float = PASS_THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` label: 0 for the bottom ``quantile`` of rows, otherwise 1.

    The score increases with strength and equals ``pass_mark`` at the quantile. When ``pass_mark`` is 0.5, it is
    the probability of being preferred to a document at the threshold. Rows of equal strength always get the same
    label: the threshold snaps to the nearest gap between histogram bins, choosing the lower gap on a tie.
    """
    bins, counts = _strength_histogram(ranked)
    threshold = 0.0
    if len(bins):
        split_index = np.abs(
            np.append(0, np.cumsum(counts)) - quantile * counts.sum()
        ).argmin()
        split_points = np.concatenate(
            [[bins[0] - 1], (bins[:-1] + 1 + bins[1:]) / 2, [bins[-1] + 2]]
        )
        threshold = float(split_points[split_index] * STRENGTH_STEP)
    score = 1 / (
        1 + F.exp(threshold - F.col("strength") - math.log(pass_mark / (1 - pass_mark)))
    )
    predicted = (score >= pass_mark).cast("int")
    return ranked.select(
        "doc_id", score.alias("score"), predicted.alias("predicted"), "strength"
    )


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    pass_mark: float = PASS_THRESHOLD,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Train on ``labels`` and return each row's ``doc_id``, ``score``, ``predicted`` and ``strength``.

    The bottom ``quantile`` of rows is rejected, defaulting to :func:`find_best_quantile`. Scores depend only on
    the full ``text``, with null treated as empty, so identical texts and duplicate rows get the same score. Rows
    with a null id are scored but excluded from training. With fewer than two distinct label values, every row
    passes. Other columns are ignored, and empty input produces empty output.
    """
    features_df = extract_document_features(documents)
    ranked = rank_documents(
        features_df,
        fit_preferences(features_df, build_preference_pairs(labels), max_pairs),
    )
    return score_documents(
        ranked,
        find_best_quantile(ranked, labels) if quantile is None else quantile,
        pass_mark,
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )


def _piecewise_linear_basis(features: pa.Array) -> np.ndarray:
    """Expand each feature into one clipped ramp per segment. The square root gives small values finer resolution."""
    values = np.sqrt(features.flatten().to_numpy().astype(np.float64))
    basis = np.clip(values[:, None] * SEGMENTS - np.arange(SEGMENTS), 0, 1)
    return basis.reshape(len(features), len(FEATURES) * SEGMENTS)


def _strength_histogram(ranked: DataFrame, *extra_aggs: Column) -> list[np.ndarray]:
    """Return the sorted non-empty strength bins, their row counts, and one array for each of ``extra_aggs``."""
    bins = ranked.groupBy(F.floor(F.col("strength") / STRENGTH_STEP).alias("step")).agg(
        F.count("*"), *extra_aggs
    )
    return [column.to_numpy() for column in bins.toArrow().sort_by("step").columns]
