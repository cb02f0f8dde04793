"""Tests for license detection and inheritance. The files, authors and Orchard licenses are fictional."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from starmill.llm import licenses
from starmill.llm.license_templates import ALL_RIGHTS_RESERVED, read_templates
from starmill.sources.scratch import materialize
from tests.helpers import assert_rows_equal, physical_plan, table
from tests.llm.corpora import (
    PYTHON_OPERATOR_PATTERN,
    random_text,
    with_conflicting_columns,
)

FILE_SCHEMA = "doc_id long, repository string, path string, text string"

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def test_detects_headers_at_any_position(spark):
    expected = {
        f"{random_text(random.Random(0), 50_000)}\n{MIT}": "MIT",
        "// SPDX-License-Identifier: BSD-3-Clause\nint main() {}": "BSD-3-Clause",
        "# Copyright (c) 2019-2021 Ada Example, licenced under GPLv2\n#\nimport os": "GPL-2.0",
        "/* This library is covered by the GNU Lesser General\n * Public License, version 2.1.\n */\ncode": "LGPL-2.1",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "# This Source Code Form is subject to the terms of the Mozilla Public License,\n# v. 2.0.": "MPL-2.0",
        "MOZILLA PUBLIC LICENSE\nVersion 1.1": "MPL-1.1",
        "Legal Code\n\nCC0 1.0 Universal": "CC0-1.0",
        "LICENSED UNDER CC BY-NC 4.0. Enjoy the photos!": "CC-BY-NC-4.0",
        f"All rights reserved.\n\n{APACHE}\n\n{MIT}": "Apache-2.0",
        "© 2020 Ada Example. All rights reserved.": ALL_RIGHTS_RESERVED,
        "Her fishing license was issued near MIT in the spring of that year.": None,
        "Released under the Orchard License.": None,
    }
    result_df = licenses.scan_licenses(
        table(
            spark,
            FILE_SCHEMA,
            [(n, "r", f"{n}.txt", text) for n, text in enumerate(expected)],
        )
    )
    assert_rows_equal(
        result_df.select("doc_id", "license"), enumerate(expected.values())
    )


def assert_detected_licenses(spark, expected: dict[str, str | None]) -> None:
    """Assert that each text has its expected license; None means it inherits ISC from the root LICENSE file."""
    files = [
        (-1, "r", "LICENSE", "ISC License"),
        *((n, "r", f"{n}.txt", text) for n, text in enumerate(expected)),
    ]
    result_df = licenses.scan_licenses(table(spark, FILE_SCHEMA, files)).filter(
        "doc_id >= 0"
    )
    assert_rows_equal(
        result_df.select("doc_id", "license"),
        enumerate(name or "ISC" for name in expected.values()),
    )


def test_detects_headers_without_license_keyword(spark):
    expected = {
        "Released under GPLv3.": "GPL-3.0",
        "This work is available under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Fast parsers. Distributed under the terms of the MPL-2.0. Have fun!": "MPL-2.0",
        "code\n\n# AGPL-3.0": "AGPL-3.0",
        "It is available to the general public.": None,
        "This is new.": None,
        "Wir kommen alle\nmit.": None,
        "29 June 2007": None,
    }
    assert_detected_licenses(spark, expected)


def test_detects_headers_containing_project_names(spark):
    rng = random.Random(0)
    expected = {
        "Foo is licensed under the MIT License.": "MIT",
        "Foo Bar is licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Foo Bar, a tiny parser, is MIT-licensed": "MIT",
        "Foo Bar is released under GPLv3 since last winter.": "GPL-3.0",
        "Foo Bar photos are shared under CC BY-NC-SA 4.0 with thanks": "CC-BY-NC-SA-4.0",
        "# Foo Bar uses the GNU Lesser General\n# Public License, version 2.1, throughout.": "LGPL-2.1",
        f"{random_text(rng, 500)} under the BSD 3-Clause License {random_text(rng, 500)}": "BSD-3-Clause",
        "She studied at MIT. The license for her boat came later.": None,
        "Foo Bar runs on Apache 2 and needs no license key.": None,
        "Foo Bar swims under the new bridge.": None,
    }
    assert_detected_licenses(spark, expected)


def test_cosine_similarity_matches_reference_tfidf(spark, tmp_path):
    rng = random.Random(0)
    templates = {f"Orchard-{n}": random_text(rng, 80, "cc").split() for n in range(4)}
    for name, words in templates.items():
        (tmp_path / f"{name}.txt").write_text(" ".join(words), encoding="utf-8")

    def compute_tfidf(words: list[str]) -> dict[str, float]:
        doc_freq = Counter(
            word for template in templates.values() for word in set(template)
        )
        weights = {
            w: (1 + math.log(n)) * (1 + math.log(5 / (1 + doc_freq[w])))
            for w, n in Counter(words).items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    rows, expected = [], []
    for n in range(40):
        words = (
            rng.choice(list(templates.values()))[n:]
            + random_text(rng, n + 1, "cc").split()
        )
        doc_vector = compute_tfidf(words)
        cosine, name = max(
            (
                sum(
                    doc_vector.get(word, 0) * weight
                    for word, weight in compute_tfidf(template).items()
                ),
                name,
            )
            for name, template in templates.items()
        )
        rows.append((n, f"r{n}", "COPYING", " ".join(words)))
        expected.append(
            (n, name, cosine)
            if cosine >= licenses.MIN_COSINE
            else (n, licenses.UNKNOWN, None)
        )
    result_df = licenses.scan_licenses(
        table(spark, FILE_SCHEMA, rows), read_templates(str(tmp_path))
    )
    assert len({name for _, name, _ in expected}) == 5
    assert_rows_equal(
        result_df.select("doc_id", "license", "cosine"), expected, tolerance=1e-6
    )


def test_files_inherit_from_nearest_license_file_without_python_udfs(
    spark, monkeypatch
):
    files = [
        ("r", "LICENSE", MIT, "MIT", "license_file", "LICENSE"),
        ("r", "a/b/c/deep.py", "code", "MIT", "inherited", "LICENSE"),
        ("r", "a/own.py", APACHE, "Apache-2.0", "header", "a/own.py"),
        ("r", "a/license.py", "code", "MIT", "inherited", "LICENSE"),
        (
            "r",
            "lib/COPYING",
            "Ask first.",
            licenses.UNKNOWN,
            "license_file",
            "lib/COPYING",
        ),
        ("r", "lib/Licence.md", APACHE, "Apache-2.0", "license_file", "lib/Licence.md"),
        ("r", "./lib//x/y.py", None, "Apache-2.0", "inherited", "lib/Licence.md"),
        ("r", "library/z.py", "", "MIT", "inherited", "LICENSE"),
        (
            "r",
            "lib/x/secret/LICENSE",
            None,
            licenses.UNKNOWN,
            "license_file",
            "lib/x/secret/LICENSE",
        ),
        (
            "r",
            "lib/x/secret/s.py",
            "code",
            licenses.UNKNOWN,
            "inherited",
            "lib/x/secret/LICENSE",
        ),
        ("other", "lib/x/y.py", "code", None, None, None),
    ]
    intermediate_dfs = []
    monkeypatch.setattr(
        licenses,
        "materialize",
        lambda df, name: intermediate_dfs.append(df) or materialize(df, name),
    )
    result_df = licenses.scan_licenses(
        table(spark, FILE_SCHEMA, [(n, *file[:3]) for n, file in enumerate(files)])
    )
    assert_rows_equal(
        result_df.drop("doc_id", "cosine"), [(*file[:2], *file[3:]) for file in files]
    )
    assert intermediate_dfs and not any(
        re.search(PYTHON_OPERATOR_PATTERN, physical_plan(df))
        for df in (*intermediate_dfs, result_df)
    )


def test_returns_one_result_per_edge_case_row(spark):
    files = [
        (None, None, "LICENSE", MIT, "MIT"),
        (None, None, "LICENSE", MIT, "MIT"),
        (1, None, "a/b", None, "MIT"),
        (2, None, "", "", "MIT"),
        (3, None, None, "code", None),
        (4, None, None, APACHE, "Apache-2.0"),
        (None, None, None, None, None),
    ]
    df = with_conflicting_columns(
        table(spark, FILE_SCHEMA, [file[:4] for file in files]),
        "file",
        "license",
        "directory",
        "passages",
    )
    assert_rows_equal(
        licenses.scan_licenses(df).select("doc_id", "license"),
        [(file[0], file[4]) for file in files],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(licenses.scan_licenses(table(spark, FILE_SCHEMA, [])), [])
