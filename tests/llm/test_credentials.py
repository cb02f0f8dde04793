"""Tests for secret detection, classification by ownership and redaction. All keys and passwords are fake."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from starmill.llm import credentials
from starmill.sources.scratch import materialize
from tests.helpers import assert_rows_equal, collect_rows, table
from tests.llm.corpora import with_conflicting_columns

FILE_SCHEMA = "doc_id long, repository string, owner string, text string"

# Fake secrets.
HEX_TOKEN = "9f3b07c1d2e84a65b0c7f19e"
OPAQUE_TOKEN = "zQ4tX9mB2vK7pL1wR8cN5yH3"


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return [
        *(
            ("assign", *m.span(2))
            for m in re.finditer(assign_pattern, text, re.ASCII | re.IGNORECASE)
            if len(m[2]) >= 6
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]


def test_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = ["token", "API_Key", "paſſwd", "secret", *":= \"'\n📚é", "=", "abc"]
    fragments += ["AKIA", "Q7ZP4WX2", HEX_TOKEN[:11], HEX_TOKEN[:12]]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3_000)]
    findings_df = credentials.scan_secrets(
        table(spark, FILE_SCHEMA, [(n, "r", "o", text) for n, text in enumerate(texts)])
    )
    expected = [
        (n, *span) for n, text in enumerate(texts) for span in reference_spans(text)
    ]
    assert {kind for _, kind, _, _ in expected} == set(credentials.PATTERNS)
    assert_rows_equal(
        findings_df.filter("kind <> 'opaque'").select(
            "document.doc_id", "kind", "start", "end"
        ),
        expected,
    )


def test_ownership_separates_examples_from_live_secrets(spark):
    repos_by_text = {
        "token=Own3rOnly": [(f"r{n}", "a") for n in range(30)] * 2,
        "token=F0rkedOnce": [("r", "a"), ("r", "b")],
        "token=Tut0rialKey": [("r", "a"), ("r", "b"), (None, None)],
        "token=Templ4teKey": [(f"r{n}", "ab"[n % 2]) for n in range(10)],
        "token=your_key_1": [("r", "a")],
        "token=plainword": [("r", "a")],
        OPAQUE_TOKEN: [("r", "a")],
        OPAQUE_TOKEN[::-1]: [("r", owner) for owner in "abc"],
        "an_ordinary_long_identifier_v2_of_3": [("r", "a")],
    }
    rows = [
        (n, *repo, text)
        for n, (text, repos) in enumerate(repos_by_text.items())
        for repo in repos
    ]
    findings_df = credentials.scan_secrets(table(spark, FILE_SCHEMA, rows))
    expected = [
        ("live", 1, 30),
        ("shared", 2, 2),
        ("example", 3, 3),
        ("example", 2, 10),
    ]
    expected += [("placeholder", 1, 1), ("placeholder", 1, 1), ("live", 1, 1)]
    verdicts_df = findings_df.select(
        "document.doc_id", "verdict", "owners", "repositories"
    )
    assert_rows_equal(
        verdicts_df, [(n, *verdict) for n, verdict in enumerate(expected)]
    )


def test_secrets_in_edge_case_rows_are_listed_in_order_and_redacted(spark):
    filler = "📚 word " * 100_000
    cases = {
        1: (None, None),
        2: ("", ""),
        3: (f"{filler}token = '{HEX_TOKEN}'", f"{filler}token = '<secret>'"),
        None: (
            f"{OPAQUE_TOKEN} and secret: changeme, then {HEX_TOKEN}",
            "<secret> and secret: changeme, then <secret>",
        ),
    }
    files_df = table(
        spark,
        FILE_SCHEMA,
        [(n, None, None, text) for n, (text, _) in cases.items()] * 2,
    )
    files_df = with_conflicting_columns(
        files_df, "kind", "digest", "verdict", "spans", "findings"
    )
    findings_df = materialize(credentials.scan_secrets(files_df), "findings")

    secrets_df = credentials.list_secrets(files_df).select(
        "doc_id", "findings.kind", "findings.start"
    )
    long_text_row = (3, ["assign", "hex"], [len(filler) + 9] * 2)
    assert_rows_equal(
        secrets_df,
        [
            (1, [], []),
            (2, [], []),
            long_text_row,
            (None, ["opaque", "assign", "hex"], [0, 37, 52]),
        ]
        * 2,
    )
    redacted_df = credentials.redact_secrets(files_df, findings_df)
    assert redacted_df.columns == files_df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [(n, masked) for n, (_, masked) in cases.items()] * 2,
    )


def test_rows_with_duplicate_ids_keep_separate_findings(spark):
    kinds_by_text = {
        HEX_TOKEN: ["hex"],
        "token=Own3rOnly": ["assign"],
        "nothing": [],
        None: [],
    }
    files_df = table(
        spark,
        FILE_SCHEMA,
        [(doc_id, "r", "o", text) for doc_id in (1, None) for text in kinds_by_text],
    )
    secrets_df = credentials.list_secrets(files_df).select("doc_id", "findings.kind")
    assert_rows_equal(
        secrets_df,
        [(doc_id, kinds) for doc_id in (1, None) for kinds in kinds_by_text.values()],
    )


def test_scan_tolerates_invalid_utf8(spark):
    malformed_df = table(spark, FILE_SCHEMA, [(1, "r", "o", "")]).withColumn(
        "text", F.lit(b"\xff " + HEX_TOKEN.encode()).cast("string")
    )
    assert collect_rows(
        credentials.find_candidates(malformed_df).found.select("kind", "start", "end")
    ) == [("hex", 2, 26)]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, FILE_SCHEMA, [])
    assert_rows_equal(credentials.list_secrets(empty_df), [])
