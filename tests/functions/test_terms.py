"""Tests for feature hashing of review text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starmill.functions.terms import DOC_COUNT_INDEX, NUM_TERM_BUCKETS, count_terms
from tests.helpers import table


def counted(spark, rows: list[tuple[str, bool]], tasks: int = 1) -> np.ndarray:
    return count_terms(
        table(spark, "text string, flag boolean", rows).repartition(tasks),
        F.col("text"),
        F.col("flag"),
    )


def extract_term_ids(spark, *texts: str) -> list[set[int]]:
    return [
        set(np.flatnonzero(counted(spark, [(text, False)]))) - {DOC_COUNT_INDEX}
        for text in texts
    ]


def test_terms_are_case_insensitive_unigrams_and_bigrams(spark):
    first_ids, empty_ids, second_ids = extract_term_ids(spark, "not", "", "good")
    phrase_ids, mixed_case_ids, swapped_ids = extract_term_ids(
        spark, "not good", "NOT  Good", "good not"
    )
    assert not empty_ids
    assert len(first_ids) == len(second_ids) == 1
    assert len(phrase_ids) == 3 and first_ids | second_ids < phrase_ids
    assert mixed_case_ids == phrase_ids != swapped_ids


def test_long_text_is_not_truncated(spark):
    long_text_ids, last_word_ids = extract_term_ids(
        spark, "filler " * 20_000 + "dreadful", "dreadful"
    )
    assert last_word_ids < long_text_ids and all(
        0 <= term_id < NUM_TERM_BUCKETS for term_id in long_text_ids
    )


def test_batch_without_words_has_no_terms(spark):
    assert extract_term_ids(spark, "", " ", "📚") == [set()] * 3


def test_counts_document_frequency_without_cross_document_bigrams(spark):
    unflagged, flagged = counted(
        spark, [("dull", True), ("", True), ("fine fine fine", False)] * 4, tasks=3
    )
    assert list(unflagged[unflagged > 0]) == [4, 4, 4] and list(
        flagged[flagged > 0]
    ) == [4, 8]
