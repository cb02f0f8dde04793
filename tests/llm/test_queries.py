"""Tests for corpus queries on the sample tables, checked against SQL, Python references and held-out labels."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmill.llm import queries, sharding
from starmill.sources.parquet import read_table
from starmill.sqltext import load_sql
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    sample_data_dir,
    collect_rows,
)
from tests.llm.test_credentials import reference_spans
from tests.llm.test_simhash import (
    find_near_duplicate_pairs,
    fingerprint_by_hand,
    connected_components,
)


@pytest.fixture(scope="module")
def folder() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return dict(
        collect_rows(read_table(spark, folder, "documents").select("doc_id", "text"))
    )


def fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_best_matching_vectors_match_sql(spark, folder):
    assert_matches_sql(
        queries.best_matching_vectors(spark, folder),
        load_sql("best_matching_vectors"),
        folder,
    )


def test_source_mixture_meets_targets(spark, folder, texts):
    words_by_source, targets = Counter(), {}
    for doc_id, size, _, target, sampled_words, source in collect_rows(
        queries.source_mixture(spark, folder)
    ):
        assert size == len(texts[doc_id].encode().split()) and sampled_words <= 2 * size
        words_by_source[source] += sampled_words
        targets[source] = target
    assert words_by_source == {
        source: round(target) for source, target in targets.items()
    }
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(len(text.encode().split()) for text in texts.values())
    )


def test_secret_digests_match_reference_patterns(spark, folder, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = sorted(reference_spans(text), key=lambda span: span[1])
        counts = Counter(kind for kind, _, _ in spans)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (doc_id, counts["assign"], counts["access"], counts["hex"], digest)
        )
    result_df = queries.secret_findings(spark, folder)
    assert_rows_equal(
        result_df.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256"),
        expected,
    )


def test_page_verdict_uses_matching_rule_or_falls_back_to_site_reputation(
    spark, folder
):
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    pages = queries.url_verdicts(spark, folder).collect()
    assert len(pages) == read_table(spark, folder, "pages").count()
    assert all(
        page.verdict == verdict_by_rule.get(page.rule, page.reputation_verdict)
        for page in pages
    )
    assert len({page.bad_share for page in pages}) > 1


def test_quality_predictions_match_held_out_labels(spark, folder, texts):
    labels = dict(
        collect_rows(read_table(spark, folder, "labels").select("doc_id", "quality"))
    )
    predictions = queries.quality_scores(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: fold(n, 5) == 0 for n in texts
    }
    correct = [
        row.predicted == labels[row.doc_id]
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) >= 0.95 * len(correct) > 0


def test_flags_exactly_the_documents_containing_benchmark_items(spark, folder, texts):
    items = [
        text.casefold()
        for (text,) in collect_rows(
            read_table(spark, folder, "benchmark").select("text")
        )
    ]
    expected = {
        n: any(item in text for item in items)
        for n, text in zip(texts, map(str.casefold, texts.values()))
    }
    assert any(expected.values())
    assert_rows_equal(
        queries.benchmark_leaks(spark, folder).select("doc_id", "contaminated"),
        expected.items(),
    )


def test_manifest_lists_every_document_in_contiguous_slots(spark, folder, texts):
    manifest_df = queries.shard_manifest(spark, folder)
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for n, text in texts.items()
    ]
    assert_rows_equal(manifest_df.drop("shard", "slot", "row_number"), expected)
    assert_rows_equal(
        manifest_df.select("slot", "shard"), [divmod(n, 16) for n in range(len(texts))]
    )


def test_manifest_computes_size_and_checksum_from_sharded_output(
    spark, folder, monkeypatch
):
    assign_shards = sharding.assign_shards

    def assign_and_corrupt(df, shards):
        assert df.columns == read_table(spark, folder, "documents").columns
        # Simulate data corruption during sharding.
        return assign_shards(df, shards).withColumn("text", F.lit("lost"))

    monkeypatch.setattr(sharding, "assign_shards", assign_and_corrupt)
    checksums_df = (
        queries.shard_manifest(spark, folder).select("size", "text_crc32").distinct()
    )
    assert_rows_equal(checksums_df, [(5, zlib.crc32(b"lost"))])


def test_language_predictions_match_held_out_labels(spark, folder):
    labels = dict(
        collect_rows(read_table(spark, folder, "documents").select("doc_id", "lang"))
    )
    predictions = queries.predicted_languages(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: fold(n, 4) == 2 for n in labels
    }
    correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(correct) >= 0.98 * len(correct) > 0


def test_near_duplicates_match_brute_force_connected_components(spark, folder, texts):
    fingerprints = {n: fingerprint_by_hand(text) % 2**64 for n, text in texts.items()}
    components = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    expected = [(n, f"{fingerprints[n]:016x}", components[n]) for n in texts]
    assert_rows_equal(
        queries.near_duplicates(spark, folder).drop("component_size"), expected
    )
