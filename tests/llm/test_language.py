"""Tests for language identification: forward-backward results against brute force, and held-out accuracy."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm import language
from starmill.llm.lattice import Lattice, Vocabulary, read_vocabulary
from tests.helpers import assert_rows_equal, physical_plan, collect_rows
from tests.llm.corpora import SYLLABLES, documents, random_text

PIECES = sorted(
    {
        b"ab",
        b"abab",
        b"ba",
        b"bbb",
        b" a",
        b"\xffa",
        *(bytes([byte]) for byte in range(256)),
    }
)
WORDS = [b"a", b" abab", b"bbbbb", b"bb", b"\xffababba", b"a ab"]


def segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return read_vocabulary()


@pytest.fixture(scope="module")
def model(spark, vocabulary) -> language.LanguageModel:
    rng = random.Random(0)
    rows = [
        (n, random_text(rng, 60, lang), lang)
        for n, lang in enumerate(rng.choices(list(SYLLABLES), [6, 1, 1], k=400))
    ]
    return language.fit_languages(
        documents(spark, [*rows, (400, "12 34", "wordless")]), vocabulary, 100
    )


def test_forward_backward_matches_brute_force():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(pa.array(WORDS), Vocabulary(PIECES))
    frequencies = np.arange(1, len(WORDS) + 1)
    likelihoods = np.array(
        [
            sum(
                probabilities[piece_ids].prod(axis=0)
                for piece_ids in segmentations(word)
            )
            for word in WORDS
        ]
    )
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )

    expected_counts = np.zeros(len(PIECES))
    for word, frequency, likelihood in zip(WORDS, frequencies, likelihoods[:, 0]):
        for piece_ids in segmentations(word):
            np.add.at(
                expected_counts,
                piece_ids,
                frequency * probabilities[piece_ids, 0].prod() / likelihood,
            )
    assert lattice.expected_counts(
        np.log(probabilities[:, 0]), frequencies
    ) == pytest.approx(expected_counts)


def test_model_probabilities_sum_to_one_and_priors_use_all_rows(model):
    assert model.languages == list(SYLLABLES)
    assert np.exp(model.log_probabilities.astype(float)).sum(axis=0) == pytest.approx(
        1, abs=1e-4
    )
    assert math.exp(model.log_priors[0]) == pytest.approx(0.75, abs=0.06)


def test_identifies_held_out_texts_regardless_of_case(spark, model):
    rng = random.Random(1)
    labels = dict(enumerate(rng.choices(list(SYLLABLES), k=300)))
    df = documents(
        spark,
        [
            (n, rng.choice([str.title, str])(random_text(rng, 5, lang)), "zz")
            for n, lang in labels.items()
        ],
    )
    predictions = collect_rows(language.identify_languages(df, model))
    assert (
        sum(labels[n] == lang and 0.9 < score <= 1 for n, lang, score in predictions)
        >= 297
    )


def test_scores_full_text_and_rejects_unknown_languages(spark, model):
    rng = random.Random(2)
    bilingual = random_text(rng, 3_000) + " " + random_text(rng, 9_000, "cc")
    unspaced = random_text(rng, 9_000, "bb").replace(" ", "")
    df = documents(
        spark,
        enumerate(
            [bilingual, unspaced, "совсем другой язык и другие буквы", "12 + 3 = 15 📚"]
        ),
    )
    actual = {
        n: (lang, round(score, 2))
        for n, lang, score in collect_rows(language.identify_languages(df, model))
    }
    assert (actual[0], actual[1], actual[2][1], actual[3]) == (
        ("cc", 1),
        ("bb", 1),
        0,
        ("und", 0),
    )
    assert_rows_equal(
        language.filter_by_language(df, model).select("doc_id"), [(0,), (1,)]
    )
    assert_rows_equal(
        language.filter_by_language(df, model, ["bb"]).select("doc_id"), [(1,)]
    )


def test_fits_edge_case_rows_and_filters_without_shuffle(odd, vocabulary):
    fitted_model = language.fit_languages(odd, vocabulary)
    rows_with_letters = [
        (4, "aa"),
        (5, "aa"),
        (5, "aa"),
        (6, "bb"),
        (7, "bb"),
        (8, "cc"),
        (8, "bb"),
        (None, "aa"),
    ]
    expected = rows_with_letters + [(n, "und") for n in (1, 2, 3, None)]
    assert_rows_equal(
        language.identify_languages(odd, fitted_model).drop("score"), expected
    )
    filtered_df = language.filter_by_language(odd, fitted_model)
    assert (
        "Exchange" not in physical_plan(filtered_df)
        and physical_plan(filtered_df).count(") ArrowEvalPython") == 1
    )
    assert_rows_equal(filtered_df, odd.filter("n_chars > 3"))


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(
    odd, empty, vocabulary
):
    empty_model = language.fit_languages(empty, vocabulary)
    assert_rows_equal(language.identify_languages(empty, empty_model), [])
    assert set(
        collect_rows(language.identify_languages(odd, empty_model).drop("doc_id"))
    ) == {("und", 0.0)}
    assert_rows_equal(
        language.filter_by_language(odd, empty_model), odd.filter("n_chars > 3")
    )


def test_raises_when_distinct_labels_exceed_max_languages(odd, vocabulary):
    with pytest.raises(ValueError, match="more than 2 values"):
        language.fit_languages(odd, vocabulary, max_languages=2)
