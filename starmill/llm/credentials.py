"""Detect credentials and distinguish live secrets from examples by how many owners share them.

A key from a tutorial appears under many owners, while a leaked key has a single owner no matter how many of their
repositories contain it. Candidates are hashed in the task that finds them, so no secret is shuffled or stored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starmill.llm.rows import ScanResult, salted_join, scan_texts, nest_rows
from starmill.llm.texts import apply_text_udf
from starmill.sources.scratch import materialize

# Maps each kind to a regex, whose only capture group is the secret, and the minimum length of that group.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Catch-all for other long, random-looking tokens. These are reported only if few owners share them.
OPAQUE = "opaque"
OPAQUE_PATTERN = r"[A-Za-z0-9+/_-]{20,}"

KINDS = (*PATTERNS, OPAQUE)
LIVE, SHARED, EXAMPLE, PLACEHOLDER = VERDICTS = (
    "live",
    "shared",
    "example",
    "placeholder",
)

EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 10

# Common placeholders used instead of a real secret.
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|12345678",
    re.IGNORECASE,
)
_CHARACTER_CLASS = re.compile(r"[a-z]+|[A-Z]+|[0-9]+")
_MIN_DISTINCT_CHARACTERS = 5
_MAX_RANDOM_RUN = 3

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "digest": pa.binary(),
            "real": pa.bool_(),
        }
    )
)


def find_candidates(documents: DataFrame) -> ScanResult:
    """Scan the full texts and materialize every candidate with its ``document``, ``repository`` and ``owner``.

    A candidate has a ``kind``, a ``start`` and exclusive ``end`` in code points, the SHA-256 ``digest`` of its
    value, and a ``real`` flag for plausible secrets. Matches of each kind are leftmost and non-overlapping.
    """
    candidates = apply_text_udf(
        _scan_batch, from_arrow_type(_CANDIDATES_TYPE).simpleString(), "text"
    )
    return scan_texts(documents, candidates, "candidates", ["repository", "owner"])


def count_ownership(candidates: DataFrame) -> DataFrame:
    """Count the distinct ``owners`` and ``repositories`` per ``digest``. Null counts as one value in each.

    Each step aggregates map-side before its shuffle, so even a hot key in a third of all documents is cheap.
    """
    repo_counts = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    return repo_counts.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def scan_secrets(
    documents: DataFrame,
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Return one row per finding: ``document``, ``kind``, ``start``, ``end``, ownership counts and ``verdict``.

    The verdict is the first of these that applies:

    - ``example``: the value has at least ``example_owners`` owners, or multiple owners across at least
      ``example_repositories`` repositories.
    - ``placeholder``: it does not look like a real secret.
    - ``live``: it has a single owner.
    - ``shared``: anything else, such as a leaked secret that also appears in a fork.

    ``documents`` must have ``doc_id``, ``repository``, ``owner`` and ``text``; other columns are ignored. Null
    texts, empty texts and empty tables yield no findings. Findings from duplicate rows are deduplicated.
    """
    return _classify_candidates(
        find_candidates(documents).found, example_owners, example_repositories
    )


def list_secrets(
    documents: DataFrame,
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings`` from :func:`scan_secrets`, sorted by start and then kind.

    A finding has a ``start``, ``kind``, ``end`` and ``verdict``. Rows with the same id, including null, each get
    the findings for their own text.
    """
    scan = find_candidates(documents)
    kind_rank = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("place")
    ordered = F.sort_array(
        F.collect_list(F.struct("start", kind_rank, "kind", "end", "verdict"))
    )
    findings = _classify_candidates(
        scan.found, example_owners, example_repositories
    ).groupBy("document")
    doc_findings = findings.agg(
        F.transform(ordered, lambda finding: finding.dropFields("place")).alias(
            "findings"
        )
    )
    return scan.per_row(doc_findings).select(
        "document.doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def redact_secrets(
    documents: DataFrame,
    findings: DataFrame,
    verdicts: Collection[str] = (LIVE, SHARED),
    mask: str = "<secret>",
) -> DataFrame:
    """Return all rows, replacing each finding in ``text`` with ``mask`` if its verdict is in ``verdicts``.

    Overlapping findings are merged into one mask. Everything else is unchanged.
    """
    to_redact = findings.where(F.col("verdict").isin(list(verdicts))).groupBy(
        "document"
    )
    spans = to_redact.agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    rows = nest_rows(documents).join(materialize(spans, "spans"), "document", "left")
    text = F.coalesce(_mask_spans(F.col("row.text"), F.col("spans"), mask), "row.text")
    return rows.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _classify_candidates(
    candidates: DataFrame, example_owners: int, example_repositories: int
) -> DataFrame:
    owners = F.col("owners")
    repositories = F.col("repositories")
    verdict = (
        F.when(
            (owners >= example_owners)
            | ((owners > 1) & (repositories >= example_repositories)),
            EXAMPLE,
        )
        .when(~F.col("real"), PLACEHOLDER)
        .when(owners == 1, LIVE)
        .otherwise(SHARED)
    )
    classified = salted_join(
        candidates, count_ownership(candidates), "digest", "document"
    ).withColumn("verdict", verdict)
    reported = classified.where(
        (F.col("kind") != OPAQUE) | F.col("verdict").isin(LIVE, SHARED)
    )
    return reported.select(
        "document", "kind", "start", "end", "owners", "repositories", "verdict"
    ).distinct()


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def make_state(parts: Column, offset: Column) -> Column:
        return F.struct(parts.alias("parts"), offset.cast("int").alias("done"))

    def merge_span(acc: Column, span: Column) -> Column:
        offset = acc["done"]
        gap = F.array(F.substr(text, offset + 1, span["start"].cast("int") - offset))
        parts = F.when(span["start"] >= offset, F.concat(acc["parts"], gap)).otherwise(
            acc["parts"]
        )
        return make_state(parts, F.greatest(offset, span["end"]))

    def finish(acc: Column) -> Column:
        return F.array_join(
            F.array_append(acc["parts"], F.substr(text, acc["done"] + 1)), mask
        )

    return F.aggregate(
        spans, make_state(F.array().cast("array<string>"), F.lit(0)), merge_span, finish
    )


def _scan_batch(texts: pa.Array) -> pa.Array:
    # Prefilter with a single regex pass so that most texts skip the slower search for match offsets.
    combined_pattern = "|".join(
        [*(pattern for pattern, _ in PATTERNS.values()), OPAQUE_PATTERN]
    )
    prefiltered = pc.if_else(
        pc.match_substring_regex(texts, combined_pattern), texts, ""
    )
    return pa.array(
        [
            list(_extract_candidates(text)) if text else []
            for text in prefiltered.to_pylist()
        ],
        _CANDIDATES_TYPE,
    )


def _extract_candidates(text: str) -> Iterator[tuple[str, int, int, bytes, bool]]:
    def make_candidate(
        kind: str, start: int, end: int
    ) -> tuple[str, int, int, bytes, bool]:
        value = text[start:end]
        return (
            kind,
            start,
            end,
            hashlib.sha256(value.encode()).digest(),
            _is_plausible_secret(value),
        )

    matched_mask = bytearray(len(text))
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(1)
            if end - start >= min_length:
                matched_mask[start:end] = b"\1" * (end - start)
                yield make_candidate(kind, start, end)
    for match in re.finditer(OPAQUE_PATTERN, text):
        if _looks_random(match[0]) and not all(
            matched_mask[match.start() : match.end()]
        ):
            yield make_candidate(OPAQUE, *match.span())


def _is_plausible_secret(value: str) -> bool:
    """Return whether a value looks like a secret rather than a plain word or a placeholder.

    It must have enough distinct characters and mix at least two of lowercase, uppercase and digits.
    """
    runs = _CHARACTER_CLASS.findall(value)
    is_mixed = any(
        not _CHARACTER_CLASS.fullmatch(first[0] + second[0])
        for first, second in pairwise(runs)
    )
    return (
        is_mixed
        and len(set(value)) >= _MIN_DISTINCT_CHARACTERS
        and not _PLACEHOLDER_PATTERN.search(value)
    )


def _looks_random(value: str) -> bool:
    """Return whether digits and letters alternate as in a random string rather than an identifier or a path."""
    runs = _CHARACTER_CLASS.findall(value)
    return sum(map(str.isdigit, runs)) >= 2 and len(value) <= _MAX_RANDOM_RUN * len(
        runs
    )
