"""Tests for detecting benchmark leaks, both verbatim and with substituted slot values. All questions are synthetic."""

from __future__ import annotations

import random

import pytest

from starmill.llm import decontamination
from starmill.sources.scratch import materialize
from tests.helpers import assert_rows_equal, collect_rows, table
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"

QUESTION_TEMPLATE = "{0} walks {2} {3} to the market and meets {1} on the way. If {4} then walks {5} {6} more, how far is that?"
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", "3", "km", "Tom", "3", "km")
SHORT_QUESTION = "Which river flows through old Belmora?"
FULL_NAME_QUESTION = "Ada Mae Orlin sells plums in New Belmora every spring. What does Ada Mae Orlin sell there in winter?"
UNSPACED_QUESTION = "小明有三个苹果他吃了一个还剩几个"

# Maps each contaminated text to its expected (item_id, changed_slots).
CONTAMINATED_TEXTS = {
    BENCHMARK_QUESTION: (1, 0),
    BENCHMARK_QUESTION.upper().replace(" ", "!!\n"): (1, 0),
    BENCHMARK_QUESTION.title(): (1, 0),
    QUESTION_TEMPLATE.format(
        "Maria", "Ivo", "1,204.5", "miles", "Maria", "1,204.5", "mile"
    ): (1, 4),
    QUESTION_TEMPLATE.format("Ann", "Tom", "twelve", "km", "Ann", "twelve", "km"): (
        1,
        3,
    ),
    QUESTION_TEMPLATE.format(
        "Tom", "Ann", "twenty-five", "km", "Tom", "Twenty Five", "km"
    ): (1, 1),
    QUESTION_TEMPLATE.format(
        "Ivo", "Ann", "4 hundred thousand", "m", "Ivo", "4 hundred thousand", "m"
    ): (1, 3),
    QUESTION_TEMPLATE.format(
        "Mary Lou", "Jean-Luc", "3", "km", "Mary Lou", "3", "km"
    ): (1, 2),
    QUESTION_TEMPLATE.format(
        "Maria Quent", "Ivo Quent", "3", "km", "Maria Quent", "3", "km"
    ): (1, 2),
    SHORT_QUESTION: (2, 0),
    SHORT_QUESTION.replace("Belmora", "Quent"): (2, 1),
    SHORT_QUESTION.replace("Belmora", "Port Saint Quent"): (2, 1),
    f"问题{UNSPACED_QUESTION}答案": (4, 0),
    FULL_NAME_QUESTION: (7, 0),
    FULL_NAME_QUESTION.lower(): (7, 0),
    FULL_NAME_QUESTION.replace("Ada Mae Orlin", "Ivo").replace(
        "New Belmora", "Quent"
    ): (7, 2),
}
CLEAN_TEXTS = [
    # Same template, but a name, number or unit is substituted inconsistently, or two names map to one.
    QUESTION_TEMPLATE.format("Maria", "Ivo", "5", "km", "Ivo", "5", "km"),
    QUESTION_TEMPLATE.format("Maria", "Ivo", "5", "km", "Maria", "7", "km"),
    QUESTION_TEMPLATE.format(
        "Maria", "Ivo", "twenty-five", "km", "Maria", "twenty-six", "km"
    ),
    QUESTION_TEMPLATE.format("Maria", "Ivo", "5", "miles", "Maria", "5", "hours"),
    QUESTION_TEMPLATE.format("Maria", "Maria", "5", "km", "Maria", "5", "km"),
    QUESTION_TEMPLATE.format("Mary Lou", "Ivo", "5", "km", "Mary Sue", "5", "km"),
    QUESTION_TEMPLATE.format("Mary Lou", "Mary Lou", "5", "km", "Mary Lou", "5", "km"),
    # Mismatched slot types, a single shared n-gram, and an item too short to indicate contamination.
    QUESTION_TEMPLATE.format("7", "8", "Ivo", "Maria", "7", "Ivo", "Maria"),
    "to the market and meets Ann on the way",
    "Yes, it is.",
]


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, BENCHMARK_QUESTION),
        (9, BENCHMARK_QUESTION),
        (1, BENCHMARK_QUESTION),
        (2, SHORT_QUESTION),
        (3, "Yes, it is."),
        (4, UNSPACED_QUESTION),
        (5, None),
        (6, ""),
    ]
    return with_conflicting_columns(
        table(spark, BENCHMARK_SCHEMA, [*items, (7, FULL_NAME_QUESTION)]),
        "item",
        "asked",
        "at",
        "first",
        "last",
    )


def test_detects_copies_and_consistent_variants_without_false_positives(
    spark, benchmark
):
    rng = random.Random(0)
    texts = [*CONTAMINATED_TEXTS, *CLEAN_TEXTS]
    docs_df = documents(
        spark,
        enumerate(
            f"{random_text(rng, 30)} {text} {random_text(rng, 30)}" for text in texts
        ),
    )
    leaks_df = decontamination.find_leaks(docs_df, benchmark)
    actual_df = leaks_df.select(
        "document.doc_id", "item_id", "changed_slots", "coverage"
    )
    assert_rows_equal(
        actual_df,
        [
            (doc_id, *leak, 1.0)
            for doc_id, leak in enumerate(CONTAMINATED_TEXTS.values())
        ],
    )


def test_detects_slot_heavy_items_with_substituted_values(spark):
    items = [
        "Tom runs 12 km in 3 hours. Ann runs 15 km in 4 hours. Who is faster?",
        "What is 12 plus 15 times 3?",
        f"Find the mean of {list(range(20))} by hand.",
        "2, 3, 5, 7, 11, 13",
    ]
    contaminated_texts = [
        "Ivo runs 20 km in 5 hours. Mia runs 9 km in 2 hours. Who is faster?",
        "What is 7 plus 8 times 9?",
        f"Find the mean of {list(range(50, 70))} by hand.",
    ]
    clean_texts = [
        "Ivo runs 20 km in 5 hours. Ivo runs 9 km in 2 hours. Who is faster?",
        f"a table of {list(range(50, 99))}",
    ]
    docs_df = documents(spark, enumerate(contaminated_texts + clean_texts))
    leaks_df = materialize(
        decontamination.find_leaks(
            docs_df, table(spark, BENCHMARK_SCHEMA, enumerate(items))
        ),
        "leaks",
    )
    actual_df = leaks_df.select(
        "document.doc_id", "item_id", "changed_slots", "coverage"
    )
    assert_rows_equal(actual_df, [(0, 0, 6, 1.0), (1, 1, 3, 1.0), (2, 2, 20, 1.0)])
    assert_rows_equal(
        decontamination.drop_contaminated(docs_df, leaks_df).select("text"),
        [(text,) for text in clean_texts],
    )


def test_matched_words_equal_brute_force_ngram_overlap(spark, no_broadcast):
    rng = random.Random(0)
    items = [random_text(rng, rng.randint(9, 40), "bb").split() for _ in range(30)]
    texts = []
    for _ in range(300):
        item = rng.choice(items)
        excerpt = [
            word if rng.random() < 0.95 else "edited"
            for word in item[rng.randrange(len(item) // 2) :]
        ]
        texts.append([*random_text(rng, 20, "bb").split(), *excerpt])

    def extract_ngrams(words: list[str]) -> list[tuple[str, ...]]:
        return [tuple(words[start : start + 8]) for start in range(len(words) - 7)]

    expected = []
    for doc_id, doc_ngrams in enumerate(set(extract_ngrams(text)) for text in texts):
        for item_id, item in enumerate(items):
            matched = {
                start + i
                for start, ngram in enumerate(extract_ngrams(item))
                if ngram in doc_ngrams
                for i in range(8)
            }
            if len(matched) >= 13 or len(matched) / len(item) >= 0.7:
                expected.append((doc_id, item_id, len(matched)))
    docs_df = documents(spark, enumerate(" ".join(text).upper() for text in texts))
    leaks_df = decontamination.find_leaks(
        docs_df, table(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    )
    assert 50 < len(expected) < 300
    assert_rows_equal(
        leaks_df.select("document.doc_id", "item_id", "matched_words"), expected
    )


def test_ngrams_do_not_cross_document_boundaries(spark, benchmark):
    docs_df = documents(
        spark, enumerate(["Which river flows", "through old Belmora?"])
    ).coalesce(1)
    assert_rows_equal(decontamination.find_leaks(docs_df, benchmark), [])


def test_numbers_do_not_cross_document_boundaries(spark):
    item = "five ships leave the harbour"
    docs_df = documents(spark, enumerate(["the count was twenty", item])).coalesce(1)
    leaks_df = decontamination.find_leaks(
        docs_df, table(spark, BENCHMARK_SCHEMA, [(1, item)])
    )
    assert_rows_equal(leaks_df.select("document.doc_id", "changed_slots"), [(1, 0)])


def test_edge_case_rows_are_checked_independently_on_full_text(spark, odd):
    texts = [text for _, text, _, _ in edge_case_rows()]
    long_text_suffix = " ".join(texts[3].split()[-15:])
    duplicate_id_text = texts[8]
    null_id_text = texts[10]
    benchmark_df = table(
        spark,
        BENCHMARK_SCHEMA,
        [(None, long_text_suffix), (1, duplicate_id_text), (1, null_id_text)],
    )
    leaks_df = materialize(decontamination.find_leaks(odd, benchmark_df), "leaks")
    clean_rows = [
        row
        for row in collect_rows(odd)
        if row[1] not in (texts[3], duplicate_id_text, null_id_text)
    ]
    assert_rows_equal(decontamination.drop_contaminated(odd, leaks_df), clean_rows)
    flags_df = decontamination.flag_contaminated(odd, benchmark_df).select(
        "doc_id", "contaminated"
    )
    assert_rows_equal(
        flags_df,
        [
            (doc_id, text in (texts[3], duplicate_id_text, null_id_text))
            for doc_id, text, _, _ in edge_case_rows()
        ],
    )


def test_empty_corpus_or_benchmark_returns_no_leaks(spark, odd, empty, benchmark):
    assert_rows_equal(decontamination.find_leaks(empty, benchmark), [])
    assert_rows_equal(decontamination.flag_contaminated(empty, benchmark), [])
    assert_rows_equal(
        decontamination.find_leaks(odd, table(spark, BENCHMARK_SCHEMA, [])), []
    )
