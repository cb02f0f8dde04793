"""Test SimHash fingerprints and near-duplicate groups against a brute-force Python reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starmill.llm import simhash
from starmill.llm.pivots import PivotTable, link_fingerprints
from tests.helpers import assert_rows_equal, collect_rows, table
from tests.llm.corpora import documents, random_text, count_full_row_shuffles


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint_by_hand(text: str | None, width: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> Iterable[tuple[int, int]]:
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance:
            yield left, right


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference_implementation(spark, width):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one TWO",
        "a b c d",
        "Ä ä\xa0b\x1cc\x0bd\x0ce 📚",
        "so so so so no no no no",
    ]
    texts.append(random_text(random.Random(0), 40_000))
    actual_df = documents(spark, enumerate(texts)).select(
        "doc_id", simhash.fingerprint("text", width)
    )
    assert_rows_equal(
        actual_df,
        [
            (doc_id, fingerprint_by_hand(text, width))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_pivots_colocate_pairs_within_two_bits_and_prune_distant_pairs():
    pivots = PivotTable(max_distance=2)
    centre = random.Random(0).getrandbits(64)
    neighbours = [
        centre ^ (1 << first | 1 << second)
        for first in range(64)
        for second in range(64)
    ]
    distances = pivots.distances(np.array([centre, *neighbours], np.uint64))
    cells = pivots.cells(distances)
    assert (cells == cells[0]).any(axis=1).all() and np.abs(
        distances - distances[0]
    ).max() <= 2
    far_distances = pivots.distances(
        np.array([centre ^ 0xFFF << shift for shift in range(52)], np.uint64)
    )
    assert (np.abs(far_distances - distances[0]).max(axis=1) > 2).all()


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(0, 2**14), (2, 2**14), (2, 40), (5, 2**14)]
)
def test_link_fingerprints_matches_brute_force_components(spark, distance, bucket_rows):
    rng = random.Random(distance)
    dense_cluster = {0xABCD << 40 ^ rng.getrandbits(14) for _ in range(400)}
    random_walk = [rng.getrandbits(64)]
    for _ in range(400):
        random_walk.append(
            random_walk[-1]
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
        )
    nodes = set(map(signed, {0, 2**63, 2**64 - 1, *dense_cluster, *random_walk}))
    edges_df = link_fingerprints(
        table(spark, "fingerprint long", zip(nodes)), PivotTable(distance), bucket_rows
    )
    expected = connected_components(
        nodes, find_near_duplicate_pairs({node: node for node in nodes}, distance)
    )
    assert connected_components(nodes, collect_rows(edges_df)) == expected


def test_near_duplicate_groups_match_brute_force(spark):
    rng, texts = random.Random(0), []
    for _ in range(12):
        words = random_text(rng, 500).split()
        for _ in range(rng.randint(1, 12)):
            texts += [" ".join(words)] * rng.randint(1, 2)
            words[rng.randrange(500)] = "edited"
    rng.shuffle(texts)
    fingerprints = dict(enumerate(map(fingerprint_by_hand, texts)))
    groups = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    group_sizes = Counter(groups.values())
    assert len(group_sizes) < len(set(fingerprints.values()))
    expected = [
        (doc_id, fingerprints[doc_id], group, group_sizes[group])
        for doc_id, group in groups.items()
    ]
    assert_rows_equal(
        simhash.near_duplicate_groups(documents(spark, enumerate(texts))), expected
    )


def test_edge_case_rows_are_grouped_by_text(odd):
    blank_docs = [(doc_id, 1, 4) for doc_id in (1, 2, 3, None)]
    pairs = [(5, 5, 2), (5, 5, 2), (6, 6, 2), (7, 6, 2)]
    singletons = [(doc_id, doc_id, 1) for doc_id in (4, 8, 8, None)]
    assert_rows_equal(
        simhash.near_duplicate_groups(odd).drop("fingerprint"),
        blank_docs + pairs + singletons,
    )


def test_drop_near_duplicates_keeps_one_unmodified_row_per_group(odd, no_broadcast):
    deduplicated_df = simhash.drop_near_duplicates(odd)
    assert count_full_row_shuffles(deduplicated_df) == 1
    output_rows = collect_rows(deduplicated_df)
    input_rows = collect_rows(odd)
    assert Counter(row[0] for row in output_rows) == Counter([1, 4, 5, 6, 8, 8, None])
    assert all(row in input_rows for row in output_rows)


def test_empty_input_returns_no_groups(empty):
    assert_rows_equal(simhash.near_duplicate_groups(empty), [])
