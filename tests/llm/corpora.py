"""Helpers for building small test corpora. All words, names and secrets are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import physical_plan, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Three synthetic languages with distinct syllable sets.
SYLLABLES = {
    "aa": "the in er on st ing ly wh ou nd".split(),
    "bb": "sch ein ung keit ver ü ä ß ge tz".split(),
    "cc": "que ción os ll ñ ar mente í ue ja".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row document hash tie copy offset total place found score key size start end excerpt words fingerprint
    group shard slot row_number _range _slice _amount count""".split()

PYTHON_OPERATOR_PATTERN = r"\(\d+\) [\w ]*(Python|Pandas|Arrow|RDD)"


def random_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate random text in one of the synthetic languages."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = ((*row, *("aa", "web")[len(row) - 2 :]) for row in rows)
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column; empty, blank and very long text; and duplicate texts, rows and IDs."""
    rng = random.Random(1)
    duplicate_row_text = random_text(rng, 40)
    shared_text = random_text(rng, 50, "bb")
    return [
        (1, None, "aa", "web"),
        (2, "", "aa", "web"),
        (3, " \t\n", None, "books"),
        (4, random_text(rng, 60_000), "aa", "web"),
        (5, duplicate_row_text, "aa", None),
        (5, duplicate_row_text, "aa", None),
        (6, shared_text, "bb", "books"),
        (7, shared_text, None, "books"),
        (8, random_text(rng, 30, "cc"), "cc", "web"),
        (8, random_text(rng, 30, "bb"), "bb", "web"),
        (None, random_text(rng, 30), "aa", "web"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with the operators' internal names, a column with a dotted name and a map column."""
    extra_columns = {
        name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_names, "a.b")
    }
    return df.withColumns(extra_columns | {"tags": F.create_map(F.lit("k"), F.lit(1))})


def count_full_row_shuffles(df: DataFrame) -> int:
    """Count the exchanges in the physical plan that shuffle full rows."""
    return len(re.findall(r"\) Exchange\nInput .*\brow#", physical_plan(df)))
