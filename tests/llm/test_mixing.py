"""Tests for source mixing: target allocation, multinomial shard sampling and exact word counts in blocks."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from starmill.llm import mixing
from starmill.sources.scratch import materialize
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpora import documents, edge_case_rows, count_full_row_shuffles

BLOCK_SIZE = 16


class Mix(NamedTuple):
    documents: DataFrame
    packing: mixing.Packing
    targets: dict
    pieces: DataFrame


@pytest.fixture(scope="module")
def mix(spark) -> Mix:
    """Build a mix in which each word encodes its document ID and position."""
    rng = random.Random(0)
    texts = (
        " \n".join(
            f"{n}:{position}" for position in range(rng.choice([0, 1, 9, 16, 70]))
        )
        for n in range(120)
    )
    sources = rng.choices(["hot", "a", "é", None], [6, 1, 2, 1], k=120)
    df = documents(
        spark,
        [
            (n, text, "aa", source)
            for n, (text, source) in enumerate(zip(texts, sources))
        ],
    )
    packing = mixing.pack_documents(df, BLOCK_SIZE)
    sizes = packing.source_sizes
    targets = {
        "hot": 0.4 * sizes["hot"],
        "a": 2.0 * sizes["a"],
        "é": 1.55 * sizes["é"],
        None: 1.0 * sizes[None],
    }
    return Mix(
        df,
        packing,
        targets,
        materialize(mixing.mix_sources(packing, targets, shards=4), "pieces"),
    )


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {"a": 10, "b": 100, "c": 1_000, "d": 1_000, "e": 0, "f": 5}
    weights = dict(a=3, b=3, c=1, d=3, e=2)
    assert mixing.allocate_budget(sizes, weights, 700) == dict(
        a=20, b=200, c=120, d=360, e=0, f=0
    )
    assert mixing.allocate_budget({"a": 1, "b": 2}, {"a": 1, "b": 1}, 100) == {
        "a": 2,
        "b": 4,
    }
    assert mixing.standard_targets(
        {"a": 100, "b": 100, "c": 100, None: 100}
    ) == pytest.approx({"a": 200, "b": 200 / 3, "c": 400 / 3, None: 200})


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas():
    counts = mixing.draw_source_counts([30_000, 0, 10_003], shards=400, seed=0)
    assert counts.sum(axis=0).tolist() == [30_000, 0, 10_003] and set(
        counts.sum(axis=1)
    ) == {100, 101}
    assert counts[:, 0].var() == pytest.approx(100 * 0.75 * 0.25, rel=0.25)


def test_sources_are_sorted_by_code_point_with_null_last(mix):
    assert list(mix.packing.source_sizes) == ["a", "hot", "é", None]


def test_blocks_are_full_meet_targets_and_exhaust_sources_before_repeating(mix):
    word_counts = defaultdict(Counter)
    slots = defaultdict(list)
    partial_blocks = Counter()
    for shard, slot, source, tokens in collect_rows(
        mixing.block_tokens(mix.documents, mix.pieces)
    ):
        word_counts[source].update(tokens)
        slots[shard].append(slot)
        partial_blocks[source] += len(tokens) != BLOCK_SIZE
    assert (
        all(
            sorted(shard_slots) == list(range(len(shard_slots)))
            for shard_slots in slots.values()
        )
        and len(slots) == 4
    )
    assert max(partial_blocks.values()) <= 2
    for source, size in mix.packing.source_sizes.items():
        target = round(mix.targets[source])
        assert word_counts[source].total() == target and len(
            word_counts[source]
        ) == min(size, target)
        assert max(word_counts[source].values()) == -(-target // size)


def test_word_counts_blocks_and_passages_are_consistent(mix):
    blocks = collect_rows(mixing.block_tokens(mix.documents, mix.pieces))
    block_word_counts = Counter(word for *_, tokens in blocks for word in tokens)
    passages = collect_rows(
        mixing.mixed_documents(mix.documents, mix.pieces).select(
            "doc_id", "text", "n_chars"
        )
    )
    assert (
        Counter(word for _, text, _ in passages for word in text.split())
        == block_word_counts
    )
    originals = dict(collect_rows(mix.documents.select("doc_id", "text")))
    assert all(
        text in originals[doc_id] and len(text) == n_chars
        for doc_id, text, n_chars in passages
    )

    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in block_word_counts.elements()
    )
    sampled_counts_df = mixing.count_sampled_words(
        mix.packing, mix.targets, mix.pieces
    ).select("doc_id", "size", "taken")
    assert_rows_equal(
        sampled_counts_df,
        [(n, len(text.split()), words_per_doc[n]) for n, text in originals.items()],
    )


def test_source_sampled_twice_yields_two_full_copies_of_each_document(mix):
    source_df = mix.documents.filter("source = 'a' AND text <> ''")
    assert_rows_equal(
        mixing.mixed_documents(mix.documents, mix.pieces).filter("source = 'a'"),
        source_df.union(source_df),
    )


def test_mix_depends_on_seed_but_not_partitioning(mix):
    repacked = mixing.pack_documents(mix.documents.repartition(5), BLOCK_SIZE)
    assert_rows_equal(mixing.mix_sources(repacked, mix.targets, shards=4), mix.pieces)
    assert (
        mixing.mix_sources(repacked, mix.targets, shards=4, seed=1)
        .exceptAll(mix.pieces)
        .count()
        > 0
    )


def test_packs_edge_case_rows_and_preserves_columns(odd, no_broadcast):
    packing = mixing.pack_documents(odd)
    single_epoch_targets = {
        source: float(size) for source, size in packing.source_sizes.items()
    }
    pieces_df = materialize(mixing.mix_sources(packing, single_epoch_targets), "pieces")
    sizes = [
        (doc_id, len((text or "").split())) for doc_id, text, _, _ in edge_case_rows()
    ]
    assert_rows_equal(
        mixing.count_sampled_words(packing, single_epoch_targets, pieces_df).select(
            "doc_id", "taken"
        ),
        sizes,
    )
    mixed_df = mixing.mixed_documents(odd, pieces_df)
    assert count_full_row_shuffles(mixed_df) == 1
    assert_rows_equal(mixed_df, odd.filter("n_chars > 3"))


def test_empty_input_returns_no_rows(empty):
    packing = mixing.pack_documents(empty)
    pieces_df = mixing.mix_sources(
        packing, mixing.standard_targets(packing.source_sizes)
    )
    assert_rows_equal(mixing.count_sampled_words(packing, {}, pieces_df), [])
    assert_rows_equal(mixing.block_tokens(empty, pieces_df), [])
