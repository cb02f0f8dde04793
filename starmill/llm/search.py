"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, PODS 2001).

Candidates are hash-partitioned into blocks and queries into batches, both sized to fit in a task. Each task sorts
its block by every dimension and scans the sorted lists, scoring each row it visits. The threshold, the inner product
of the query and the values at the current depth, is an upper bound on the score of any unvisited row, so a query
stops as soon as its k-th score exceeds it. The top k results from each block are then merged.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Target number of vector components per candidate block or query batch.
BLOCK_VALUES = 2**21

NO_SCORE = np.iinfo(np.int64).min + 1

_MAX_SCORES_PER_BATCH = 2**20


class SearchResults(NamedTuple):
    """The top ``ids[query, rank]``, their ``scores``, and the number of candidates ``scored`` per query."""

    ids: np.ndarray
    scores: np.ndarray
    scored: np.ndarray


def quantize(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)``, so scores are exact on any machine.

    Rows whose ``embedding`` is null or contains a null, NaN or infinity are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``, as produced by :func:`quantize`; other columns are
    ignored. Self-matches are excluded, and ties go to the smaller id. Shorter vectors are zero-padded.
    Rows with a null in the id or vector are dropped, and duplicate ids keep only the greatest vector.
    If either input is empty, so is the result. Scores that could overflow 64 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_block(batch: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = batch["vec_id"].to_numpy()
        hits = threshold_search(
            _to_matrix(batch),
            query_ids,
            _to_matrix(block),
            block["vec_id"].to_numpy(),
            k,
        )
        query_indices, _ = hit_indices = np.nonzero(hits.scores > NO_SCORE)
        return pa.table(
            {
                "query_id": query_ids[query_indices],
                "vec_id": hits.ids[hit_indices],
                "score": hits.scores[hit_indices],
            }
        )

    num_batches = _estimate_num_blocks(queries, block_values)
    min_blocks = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / num_batches
    )
    partition_counts = {
        "batch": num_batches,
        "block": max(_estimate_num_blocks(candidates, block_values), min_blocks),
    }
    query_batches = _partition_and_replicate(
        queries, "batch", "block", partition_counts
    )
    candidate_blocks = _partition_and_replicate(
        candidates, "block", "batch", partition_counts
    )
    cogrouped = query_batches.groupBy(*partition_counts).cogroup(
        candidate_blocks.groupBy(*partition_counts)
    )
    hits = cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def threshold_search(
    queries: np.ndarray,
    query_ids: np.ndarray,
    candidates: np.ndarray,
    candidate_ids: np.ndarray,
    k: int,
) -> SearchResults:
    """Run the threshold algorithm for one query batch against one block. Unfilled ranks have ``NO_SCORE``.

    All queries scan the sorted lists together, doubling the step size each time. A dimension is scanned in
    descending order if any query has a non-negative weight in it, and in ascending order if any has a negative one.
    """
    queries, candidates = _prepare_exact_matmul(queries, candidates)
    dimensions = np.arange(candidates.shape[1])
    ascending = np.argsort(candidates, axis=0)
    descending = ascending[::-1]
    shape = (len(queries), k)
    hits = SearchResults(
        np.zeros(shape, np.int64),
        np.full(shape, NO_SCORE),
        np.zeros(len(queries), np.int64),
    )

    active = np.arange(len(queries))
    seen = np.zeros(len(candidates), bool)
    depth = 0
    while not seen.all():
        weights = queries[active]
        upper_bounds = candidates[descending[depth], dimensions]
        lower_bounds = candidates[ascending[depth], dimensions]
        threshold = (
            np.maximum(weights, 0) @ upper_bounds
            + np.minimum(weights, 0) @ lower_bounds
        )
        # Keep searching on equality: a candidate that ties the k-th score could still have a smaller id.
        active = active[hits.scores[active, -1] <= threshold]
        if not len(active):
            break
        weights = queries[active]
        depth_range = slice(depth, 2 * depth + 1)
        frontier = np.append(
            descending[depth_range, (weights >= 0).any(axis=0)],
            ascending[depth_range, (weights < 0).any(axis=0)],
        )
        unseen = np.unique(frontier[~seen[frontier]])
        unseen = unseen[np.argsort(candidate_ids[unseen])]
        chunk_size = max(_MAX_SCORES_PER_BATCH // len(active), 1)
        for start in range(0, len(unseen), chunk_size):
            chunk = unseen[start : start + chunk_size]
            scores = (weights @ candidates[chunk].T).astype(np.int64)
            scores[query_ids[active, None] == candidate_ids[chunk]] = NO_SCORE
            _merge_top_k(hits, active, scores, candidate_ids[chunk])
        seen[unseen] = True
        hits.scored[active] += len(unseen)
        depth = depth_range.stop
    return hits


def _merge_top_k(
    hits: SearchResults, active: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> None:
    """Merge ``scores[query, candidate]`` into the ``active`` queries' ``hits`` in place. ``ids`` must be ascending."""
    k = hits.ids.shape[1]
    limit = min(k, len(ids))
    cutoff = np.partition(scores, -limit, axis=1)[:, -limit, None]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    is_selected = is_above | (
        is_tied
        & (
            is_tied.cumsum(axis=1, dtype=np.int32)
            <= limit - is_above.sum(axis=1, keepdims=True)
        )
    )
    columns = np.nonzero(is_selected)[1].reshape(len(active), limit)

    all_scores = np.hstack(
        [hits.scores[active], np.take_along_axis(scores, columns, axis=1)]
    )
    all_ids = np.hstack([hits.ids[active], ids[columns]])
    top_indices = np.lexsort((all_ids, -all_scores))[:, :k]
    hits.scores[active] = np.take_along_axis(all_scores, top_indices, axis=1)
    hits.ids[active] = np.take_along_axis(all_ids, top_indices, axis=1)


def _prepare_exact_matmul(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Trim both matrices to their shared dimensions and cast to the faster float64 if sums stay exact, else int64."""
    num_dims = min(queries.shape[1], candidates.shape[1])
    queries, candidates = queries[:, :num_dims], candidates[:, :num_dims]
    score_bound = np.dot(
        *(
            np.abs(matrix, dtype=np.float64).max(axis=0, initial=0)
            for matrix in (queries, candidates)
        )
    )
    if score_bound >= 2**62:
        raise OverflowError(
            "the vectors are too large for 64-bit scores; quantize them with a smaller scale"
        )
    dtype = np.float64 if score_bound < 2**52 else np.int64
    return queries.astype(dtype), candidates.astype(dtype)


def _to_matrix(vectors: pa.Table) -> np.ndarray:
    lengths = pc.list_value_length(vectors["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors["vector"]
    ).to_numpy()
    return matrix


def _estimate_num_blocks(vectors: DataFrame, block_values: int) -> int:
    num_vectors, num_dims = vectors.agg(
        F.count("vector"), F.max(F.array_size("vector"))
    ).first()
    return num_vectors * (num_dims or 1) // block_values + 1


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    replica_col: str,
    partition_counts: dict[str, int],
) -> DataFrame:
    """Hash each vector to one ``partition_col`` partition and replicate it across all ``replica_col`` partitions."""
    valid = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    )
    deduplicated = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("vector").alias("vector")
    )
    return deduplicated.select(
        "*",
        F.pmod(F.xxhash64("vec_id"), F.lit(partition_counts[partition_col]))
        .cast("int")
        .alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(partition_counts[replica_col] - 1))).alias(
            replica_col
        ),
    )
