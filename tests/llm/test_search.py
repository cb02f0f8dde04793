"""Tests for top-k search with the threshold algorithm, checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starmill.llm import search
from tests.helpers import assert_rows_equal, table
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = (
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in candidates.items()
            if n != query_id
        )
        results += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("spread", [1, 3, 2**29])
def test_single_block_search_is_exact_with_ties_negatives_and_large_scores(spread):
    rng = np.random.default_rng(spread)
    for _ in range(150):
        matrix = rng.integers(
            -spread, spread + 1, (rng.integers(1, 90), rng.integers(1, 5))
        )
        ids, num_queries, k = (
            rng.permutation(len(matrix)) - 5,
            rng.integers(1, 4),
            int(rng.integers(1, 7)),
        )
        hits = search.threshold_search(
            matrix[:num_queries], ids[:num_queries], matrix, ids, k
        )
        actual = [
            (
                ids[query],
                position + 1,
                hits.ids[query, position],
                hits.scores[query, position],
            )
            for query, position in np.argwhere(hits.scores > search.NO_SCORE)
        ]
        vectors = list(zip(ids.tolist(), matrix.tolist()))
        assert actual == brute_force_top_k(
            dict(vectors[:num_queries]), dict(vectors), k
        )


def test_search_stops_early_when_upper_bound_cannot_beat_kth_score():
    matrix = np.random.default_rng(0).normal(0, 1_000, (50_000, 3)).astype(np.int64)
    ids = np.arange(50_000)
    assert (
        search.threshold_search(matrix[:20], ids[:20], matrix, ids, k=5).scored.max()
        < 50_000 / 3
    )


def test_raises_when_scores_overflow_int64():
    matrix, ids = np.full((2, 4), 2**31), np.arange(2)
    with pytest.raises(OverflowError):
        search.threshold_search(matrix, ids, matrix, ids, k=1)


def test_search_is_exact_across_blocks_and_batches_with_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = {
        n: [3, -3, 3, 1] if n % 3 == 0 else rng.integers(-4, 5, 4).tolist()
        for n in range(400)
    }
    queries = {n: vector for n, vector in vectors.items() if n % 5 == 0}
    result_df = search.top_k(
        table(spark, VECTOR_SCHEMA, queries.items()),
        table(spark, VECTOR_SCHEMA, vectors.items()),
        5,
        128,
    )
    assert_rows_equal(result_df, brute_force_top_k(queries, vectors, 5))


def test_drops_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (2, [1.0]),
        (3, []),
        (4, [0.0, 1.0, 1.0]),
        (4, [-1.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, "vec_id long, embedding array<float>", valid_rows + invalid_rows),
        "vector",
    )
    vectors_df = with_conflicting_columns(
        search.quantize(embeddings_df), "batch", "block", "rank"
    )
    expected = {1: [128, -1], 2: [256], 3: [], 4: [0, 256, 256]}
    assert_rows_equal(
        search.top_k(vectors_df, vectors_df, k=5),
        brute_force_top_k(expected, expected, 5),
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_row_df = table(spark, VECTOR_SCHEMA, [(1, [1])])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    for queries_df, candidates_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert_rows_equal(search.top_k(queries_df, candidates_df, k=2), [])
