"""Link near-duplicate 64-bit fingerprints using their Hamming distances to fixed pivots.

By the triangle inequality, if two fingerprints are within ``d`` bits of each other, their distances to any pivot
differ by at most ``d``. Candidate pairs that exceed this bound for any pivot are pruned, and the exact Hamming
distance is computed only for the remaining pairs (Micó, Oncina and Vidal, 1994).

The pivot distances also provide blocking keys for partitioning. The first pivot has 32 satellite pivots, each
formed by flipping a disjoint pair of its bits. The delta between a fingerprint's distances to a satellite and to
the first pivot depends only on those two bits, so near-duplicates differ in at most ``d`` deltas. With the
satellites split into ``d + 4`` groups, they match on at least four whole groups. Each combination of four groups
defines a grid, whose cells are the blocking keys. Every near-duplicate pair shares a cell in at least one grid,
so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.session import shuffle_partitions
from starmill.sources.scratch import materialize

PIVOTS = 64
BUCKET_ROWS = 2**14

_SATELLITES = 32
_MATCHING_GROUPS = 4
_BUCKETS_PER_PARTITION = 4


class PivotTable:
    """Pivots and grids for finding all pairs within ``max_distance`` bits. Matches do not depend on ``seed``."""

    def __init__(self, max_distance: int, seed: int = 0) -> None:
        num_groups = max_distance + _MATCHING_GROUPS
        if not _MATCHING_GROUPS <= num_groups <= _SATELLITES:
            raise ValueError(
                f"the distance must be from 0 to {_SATELLITES - _MATCHING_GROUPS}"
            )
        rng = np.random.default_rng(seed)
        self.max_distance = max_distance
        self.pivots = rng.integers(2**64, size=PIVOTS, dtype=np.uint64)
        bits = np.uint64(1) << rng.permutation(64).astype(np.uint64)
        self.pivots[1 : _SATELLITES + 1] = self.pivots[0] ^ bits[0::2] ^ bits[1::2]

        # Each grid hashes the deltas of its own groups with random multipliers and masks out the rest.
        group_ids = np.arange(_SATELLITES) % num_groups
        masks = np.array(
            [
                np.isin(group_ids, groups)
                for groups in combinations(range(num_groups), _MATCHING_GROUPS)
            ]
        )
        self.grids = rng.integers(2**64, size=masks.shape, dtype=np.uint64) * masks

    def distances(self, fingerprints: np.ndarray) -> np.ndarray:
        """Compute the Hamming distance matrix, indexed by ``[fingerprint, pivot]``."""
        return np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ self.pivots
        ).astype(np.int8)

    def cells(self, distances: np.ndarray) -> np.ndarray:
        """Hash pivot distances to cell ids, indexed by ``[fingerprint, grid]``."""
        deltas = distances[:, 1 : _SATELLITES + 1] - distances[:, :1]
        return ((deltas // 2 + 2).astype(np.uint64) @ self.grids.T).view(np.int64)


def link_fingerprints(
    fingerprints_df: DataFrame, table: PivotTable, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return ``left``, ``right`` edges with the same connected components as the full near-duplicate graph.

    ``fingerprints_df`` should be materialized and deduplicated on ``fingerprint``. Cells are hashed into buckets
    of about ``bucket_rows`` rows, and each task emits only a spanning forest of the pairs it finds.
    """

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            cells = table.cells(table.distances(fingerprints))
            yield pa.record_batch(
                {
                    "cell": cells.ravel(),
                    "fingerprint": fingerprints.repeat(cells.shape[1]),
                }
            )

    def find_edges(tile: pa.Table) -> pa.Table:
        left, right = _spanning_edges(
            tile["cell"].to_numpy(), tile["fingerprint"].to_numpy(), table
        )
        return pa.table({"left": left, "right": right})

    min_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(
        fingerprints_df.sparkSession
    )
    num_buckets = max(
        fingerprints_df.count() * len(table.grids) // bucket_rows, min_buckets
    )
    cells_df = fingerprints_df.select("fingerprint").mapInArrow(
        assign_cells, "cell long, fingerprint long"
    )
    tiles = _split_skewed_buckets(
        cells_df.withColumn("bucket", F.pmod(F.xxhash64("cell"), F.lit(num_buckets))),
        bucket_rows,
    )
    return tiles.groupBy("bucket", "tile").applyInArrow(
        find_edges, "left long, right long"
    )


def _split_skewed_buckets(bucketed: DataFrame, bucket_rows: int) -> DataFrame:
    """Add a ``tile`` column, salting buckets skewed by a hot cell and creating one tile per pair of salts."""
    skewed = bucketed.groupBy("bucket").count().filter(F.col("count") > 2 * bucket_rows)
    skewed = materialize(
        skewed.select("bucket", F.ceil(F.col("count") / bucket_rows).alias("parts")),
        "crowded",
    )
    num_salts = F.coalesce("parts", F.lit(2))
    salt = F.pmod(F.xxhash64("fingerprint"), num_salts)
    other_salt = F.col("other")
    other_salts = F.explode(F.array_remove(F.sequence(F.lit(0), num_salts - 1), salt))
    replicated = bucketed.join(skewed, "bucket", "left").withColumn(
        "other", other_salts
    )
    tile = F.least(salt, other_salt) * num_salts + F.greatest(salt, other_salt)
    return replicated.select("bucket", tile.alias("tile"), "cell", "fingerprint")


def _spanning_edges(
    cells: np.ndarray, fingerprints: np.ndarray, table: PivotTable
) -> tuple[np.ndarray, np.ndarray]:
    """Find near-duplicates within a tile's cells and link each to the minimum of its connected component."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    distances = table.distances(nodes)
    bits = nodes.view(np.uint64)
    roots = np.arange(len(nodes))
    for left, right in _sweep_candidate_pairs(
        cells, distances[node_ids, -1], table.max_distance
    ):
        left, right = node_ids[left], node_ids[right]
        is_candidate = (
            np.abs(distances[left] - distances[right]).max(axis=1) <= table.max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= table.max_distance
        _union_components(roots, left[is_match], right[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[roots[non_roots]], nodes[non_roots]


def _sweep_candidate_pairs(
    cells: np.ndarray, coordinate: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sweep each cell along ``coordinate`` and yield row index pairs within ``radius``, one batch per offset."""
    order = np.lexsort((coordinate, cells))
    cells = cells[order]
    coordinate = coordinate[order]
    rows = np.arange(len(order))
    for offset in count(1):
        rows = rows[rows + offset < len(order)]
        rows = rows[
            (cells[rows + offset] == cells[rows])
            & (coordinate[rows + offset] - coordinate[rows] <= radius)
        ]
        if not len(rows):
            return
        yield order[rows], order[rows + offset]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union linked components in place, compressing paths so each node points to its component's smallest node."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
