"""Detect the license of every file in a set of repositories using only built-in Spark functions.

License files and file headers are matched against templates by the cosine similarity of their sparse TF-IDF
vectors. A header is any paragraph or sentence that resembles a template, regardless of its position in the text.
IDF is computed over the templates, since terms that few templates share are what distinguish licenses. This also
makes a file's result independent of the rest of the corpus. A file that declares no license inherits one from
the nearest ancestor directory that contains a license file.

Each template is also matched against sliding windows of roughly its own length within longer paragraphs, so that
surrounding words, such as a project name, do not mask a declaration.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    Template,
    builtin_templates,
)
from starmill.llm.rows import salted_join
from starmill.sources.scratch import materialize

MIN_COSINE = 0.7

# SPDX value for a license that could not be determined.
UNKNOWN = "NOASSERTION"

LICENSE_FILE = r"(?i)^((un)?licen[sc]e|copying)([-_][a-z0-9-]*(\.[0-9]+)*)?(\.(txt|md|rst|lesser|lib|mit|bsd|apache|gpl))?$"

# Some template terms, like "general public" or the German "mit", also occur in ordinary text. Outside license files,
# a passage must match ``LEGAL_WORDS`` if it shares only one term, or fewer than min(template length, ``PHRASE_TERMS``).
PHRASE_TERMS = 4
LEGAL_WORDS = r"(?i)licen[sc]|rights reserved|public domain|permission |redistribut|creative commons|\b(cc0?|under)\b"

# License names with fewer terms than this, like "MIT" or "Apache 2", are ambiguous inside other text. They must follow
# "under" or be adjacent to "license".
NAME_TERMS = 3

# Words that commonly surround a license name but do not identify the license.
STOP_WORDS = """a an and are article as available be code content copyright covered dataset details distributed
    document file files for found governed identifier in information is it library license licensed licenses made more
    of or package page program project provided released repository see site software source spdx subject terms text
    that the this to under v version work""".split()

_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_END = r"\n|(?<=[.!?;])\s+(?=\D)"
_COPYRIGHT_HOLDER = r"(copyright|©|\(c\))[ (c)©]*\d{4}[-, \d]*[^.,;!?\n]*"
_VERSION_SPELLING = r"v(?=\d)|(?<=\d)\.0\b"
_TERM = r"\p{L}+|\d+(?:\.\d+)?"
_GAP = r"[^\p{L}\d.!?;]++"
_AFTER_GRANT = rf"\b(?:licens(?:e[ds]?|ing)|under)(?:{_GAP}(?:{'|'.join(STOP_WORDS)})\b)*+{_GAP}({_TERM})"
_BEFORE_GRANT = rf"(?<![\p{{L}}\d])({_TERM}){_GAP}licens"


class _TemplatePrefilter:
    """Prune candidate templates for a passage based only on the terms it contains.

    A term's share of a template is its squared weight in the template's unit vector. The shares present in a passage
    sum to an upper bound on the squared cosine, so no match reaching ``min_cosine`` in any part of it is pruned.
    """

    def __init__(self, index: DataFrame, min_cosine: float) -> None:
        # Allow for cosines being rounded to six decimal places.
        self._needed = max(min_cosine - 1e-6, 0) ** 2
        postings = index.select("term", F.inline("postings")).withColumn(
            "share", F.col("unit") ** 2
        )
        term_shares = F.sort_array(F.collect_list(F.struct("share", "term"))).alias(
            "parts"
        )
        templates_df = postings.groupBy("template", "width").agg(term_shares)
        templates = [
            template.asDict(recursive=True) for template in templates_df.collect()
        ]
        self._templates = F.from_json(
            F.lit(json.dumps(templates)), f"array<{templates_df.schema.simpleString()}>"
        )
        self._vocabulary = sorted(
            {entry["term"] for template in templates for entry in template["parts"]}
        )
        self._keys = sorted(
            {
                term
                for template in templates
                for term in self._key_terms(template["parts"])
            }
        )

    def reachable(self, terms: Column) -> Column:
        """Return the candidate templates for ``terms``, each with its window ``width``. May be null."""

        def filter_templates(known_terms: Column) -> Column:
            has_key = F.exists(known_terms, lambda term: term.isin(self._keys))
            return F.when(
                has_key,
                F.filter(
                    self._templates,
                    lambda template: self.may_match(known_terms, template),
                ),
            )

        return _let(
            F.array_distinct(F.filter(terms, lambda term: term.isin(self._vocabulary))),
            filter_templates,
        )

    def may_match(self, terms: Column, template: Column) -> Column:
        """Check whether ``terms`` cover enough of the template's weight to reach the similarity threshold."""
        matched = F.filter(
            template["parts"], lambda entry: F.array_contains(terms, entry["term"])
        )
        return (
            F.aggregate(matched, F.lit(0.0), lambda acc, entry: acc + entry["share"])
            >= self._needed
        )

    def may_match_whole(self, terms: Column) -> Column:
        """Check whether out-of-vocabulary terms, which have the highest IDF, are few enough to allow a match."""
        oov_terms = F.filter(terms, lambda term: ~term.isin(self._vocabulary))
        # A squared sublinear term frequency is less than 1.5 times the raw count.
        known_weight_bound = 1.5 * (F.size(terms) - F.size(oov_terms))
        return known_weight_bound * (1 - self._needed) >= self._needed * F.size(
            F.array_distinct(oov_terms)
        )

    def anchors(self, terms: Column) -> Column:
        """Return the 1-based positions of the key terms in ``terms``. Every match includes at least one."""
        return F.array_compact(
            F.transform(terms, lambda term, pos: F.when(term.isin(self._keys), pos + 1))
        )

    def _key_terms(self, ascending_shares: list[dict]) -> list[str]:
        """Return the highest-weighted terms. A match needs at least one, as the rest sum to below the threshold."""
        running_totals = accumulate(entry["share"] for entry in ascending_shares)
        return [
            entry["term"]
            for entry, total in zip(ascending_shares, running_totals)
            if total >= self._needed
        ]


def scan_licenses(
    files: DataFrame,
    templates: Sequence[Template] | None = None,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect licenses from ``text`` and return them with each row's ``doc_id``, ``repository`` and ``path``.

    ``license`` is the matching template's name, ``cosine`` is its similarity, ``origin`` is one of ``header``,
    ``license_file`` or ``inherited``, and ``license_path`` is the file that declares it. All four are null if
    no license is found. An unmatched license file is ``UNKNOWN``, which is inherited like any other license
    so that files do not fall back to the license of a higher directory.

    The first declaration in a file is used, but any license takes precedence over "all rights reserved". Within
    a directory, recognized license files take precedence, with ties broken by path. Null or empty text declares
    no license, a null path inherits none, and a null repository is treated as a separate repository. Rows with
    the same id, repository and path are treated as one file and get the same result. Other columns are ignored,
    and empty input produces empty output.
    """
    templates = builtin_templates() if templates is None else templates
    index = materialize(_index_templates(files.sparkSession, templates), "templates")
    prefilter = _TemplatePrefilter(index, min_cosine)

    is_license_file = F.coalesce(
        F.substring_index("path", "/", -1).rlike(LICENSE_FILE), F.lit(False)
    )
    scanned = files.select(
        F.struct("doc_id", "repository", "path").alias("file"),
        _directory().alias("directory"),
        is_license_file.alias("is_license_file"),
        _extract_passages(F.col("text"), is_license_file, prefilter).alias("passages"),
    )
    scanned = materialize(scanned, "passages")
    declared = _match_declared_licenses(
        _with_windows(scanned, prefilter), index, len(templates), min_cosine
    )

    origin = F.when(F.col("is_license_file"), "license_file").otherwise("header")
    name = F.coalesce("license", F.when(F.col("is_license_file"), UNKNOWN))
    info = F.struct(
        name.alias("license"),
        "cosine",
        origin.alias("origin"),
        F.col("file.path").alias("license_path"),
    )
    licenses = scanned.drop("passages").join(declared, "file", "left")
    licenses = materialize(
        licenses.select(
            "file", "directory", F.when(name.isNotNull(), info).alias("own")
        ),
        "licenses",
    )

    with_inherited = salted_join(
        licenses, _resolve_inherited_licenses(licenses), "directory", "file", "left"
    )
    return with_inherited.select(
        "file.*", F.coalesce("own", "inherited").alias("found")
    ).select("doc_id", "repository", "path", "found.*")


def _directory() -> Column:
    """Build a directory key from a file's repository and parent folders, or null if the path is null."""
    folders = F.filter(
        F.split(F.regexp_extract("path", "(?s)^(.*)/", 1), "/"),
        lambda name: ~name.isin("", "."),
    )
    return F.when(
        F.col("path").isNotNull(), F.struct("repository", folders.alias("folders"))
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _extract_passages(
    text: Column, is_license_file: Column, prefilter: _TemplatePrefilter
) -> Column:
    """Extract candidate passages, grouped by paragraph in order. For license files, the full text comes first."""

    def filter_candidates(parts: Column) -> Column:
        return F.array_distinct(
            F.filter(
                parts, lambda part: F.size(prefilter.reachable(_tokenize(part))) > 0
            )
        )

    def with_sentences(paragraph: Column) -> Column:
        return F.array_union(
            F.array(paragraph), filter_candidates(F.split(paragraph, _SENTENCE_END))
        )

    headers = F.transform(
        filter_candidates(F.split(text, _PARAGRAPH_END)), with_sentences
    )
    return F.when(is_license_file, F.concat(F.array(F.array(text)), headers)).otherwise(
        headers
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase the text, normalize spelling and version numbers, and strip copyright holders."""
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_replace(normalized, f"{_COPYRIGHT_HOLDER}|{_VERSION_SPELLING}", " ")


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(_normalize_text(text), F.lit(_TERM), 0)


def _extract_terms(text: Column) -> Column:
    return F.filter(_tokenize(text), lambda word: ~word.isin(STOP_WORDS))


def _term_frequencies(rows: DataFrame, terms: Column, key: Sequence[str]) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` per ``key`` and ``term``."""
    exploded = rows.select(*key, F.explode(terms).alias("term"))
    return exploded.groupBy(*key, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _idf(doc_freq: Column, templates: int) -> Column:
    return 1 + F.log((1 + templates) / (1 + doc_freq))


def _index_templates(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """Build an inverted index from ``term`` to its ``idf`` and ``postings`` (L2-normalized weights per template)."""
    exploded = F.posexplode(
        F.from_json(F.lit(json.dumps(list(templates))), "array<array<string>>")
    )
    pairs = spark.range(1, numPartitions=1).select(exploded.alias("template", "pair"))
    texts = pairs.select(
        "template", F.col("pair")[0].alias("license"), F.col("pair")[1].alias("text")
    )
    texts = texts.withColumn("terms", _extract_terms(F.col("text")))
    # Widen the window by 10% to allow for inserted terms.
    texts = texts.withColumn("width", (F.size("terms") * 11 / 10).cast("int"))
    terms = _term_frequencies(texts, F.col("terms"), ["template", "license", "width"])
    terms = terms.withColumn(
        "idf", _idf(F.count("*").over(Window.partitionBy("term")), len(templates))
    )
    weight = F.col("tf") * F.col("idf")
    terms = terms.withColumn(
        "unit",
        weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template"))),
    )
    terms = terms.withColumn(
        "length", F.count("*").over(Window.partitionBy("template"))
    )
    posting = F.struct("template", "license", "length", "width", "unit")
    return terms.groupBy("term", "idf").agg(F.collect_list(posting).alias("postings"))


def _with_windows(scanned: DataFrame, prefilter: _TemplatePrefilter) -> DataFrame:
    """Return one row per candidate passage or sliding ``window``, with its ``terms`` and ``legal`` context flag.

    ``window`` is null for rows that represent a whole passage.
    """
    paragraphs = scanned.select(
        "file", "is_license_file", F.posexplode("passages").alias("paragraph", "texts")
    )
    passages = paragraphs.repartition("file", "paragraph").select(
        "*", F.posexplode("texts").alias("passage", "text")
    )
    text = F.col("text")
    terms = F.col("terms")
    window = F.col("window")

    def find_candidate_windows(template: Column) -> Column:
        width = template["width"]
        last = F.size(terms) - width + 1
        ranges = F.transform(
            "anchors",
            lambda i: F.sequence(F.greatest(i - width + 1, F.lit(1)), F.least(i, last)),
        )
        starts = F.when(last > 1, F.array_distinct(F.flatten(ranges)))
        starts = F.filter(
            starts,
            lambda start: prefilter.may_match(F.slice(terms, start, width), template),
        )
        return F.transform(
            starts, lambda start: F.struct(start.alias("start"), width.alias("width"))
        )

    grant_terms = F.array_union(
        *(
            F.regexp_extract_all(_normalize_text(text), F.lit(regex))
            for regex in (_AFTER_GRANT, _BEFORE_GRANT)
        )
    )
    has_grant_keyword = F.lower(text).contains("licen") | F.lower(text).contains(
        "under"
    )
    is_legal = F.col("is_license_file") | text.rlike(LEGAL_WORDS)
    projections = [
        [_extract_terms(text).alias("terms")],
        [
            prefilter.anchors(terms).alias("anchors"),
            prefilter.may_match_whole(terms).alias("as_whole"),
        ],
        [
            F.when(has_grant_keyword, grant_terms).alias("granted"),
            (F.col("as_whole") & is_legal).alias("legal"),
        ],
    ]
    # Wrap each projection in a generator so it is evaluated once per passage rather than once per window.
    for columns in projections:
        passages = passages.select("*", F.inline_outer(F.array(F.struct(*columns))))
    windows = F.array_distinct(
        F.flatten(
            F.array_compact(
                F.transform(prefilter.reachable(terms), find_candidate_windows)
            )
        )
    )
    null_window = F.array(F.lit(None).cast("struct<start: int, width: int>"))
    # Passage 0 is the full paragraph, so its windows already cover those of its sentences.
    all_windows = F.coalesce(
        F.when(F.col("passage") == 0, F.concat(null_window, windows)), null_window
    )
    window_terms = F.slice(terms, window["start"], window["width"])
    legal = F.when(window.isNull(), F.col("legal")).otherwise(
        F.arrays_overlap(window_terms, "granted").eqNullSafe(True)
    )
    passages = passages.withColumn("window", F.explode_outer(all_windows)).filter(
        window.isNotNull() | F.col("as_whole")
    )
    return passages.withColumns(
        {"terms": F.coalesce(window_terms, terms), "legal": legal}
    )


def _match_declared_licenses(
    passages: DataFrame, index: DataFrame, templates: int, min_cosine: float
) -> DataFrame:
    """Return the best ``license`` and ``cosine`` per matching ``file``. All steps reuse one shuffle of the passages."""
    key_cols = ["file", "paragraph", "passage", "window", "legal"]
    is_whole = F.col("window").isNull()

    # Safe to broadcast: the index is built from templates that the caller already holds in memory.
    index = F.broadcast(index)
    weight = F.col("tf") * F.coalesce("idf", _idf(F.lit(0), templates))
    terms = _term_frequencies(passages, F.col("terms"), key_cols).join(
        index, "term", "left"
    )
    vectors = (
        terms.withColumn("weight", weight)
        .groupBy(*key_cols)
        .agg(
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
            F.collect_list(
                F.when(F.col("idf").isNotNull(), F.struct("term", "weight"))
            ).alias("known"),
        )
    )
    products = (
        vectors.select(*key_cols, "norm", F.inline("known"))
        .join(index, "term")
        .select("*", F.inline("postings"))
    )
    products = products.filter(is_whole | (F.col("window.width") == F.col("width")))
    # Round so that ties do not depend on floating-point summation order.
    dot = F.round(F.sum(F.col("weight") * F.col("unit")), 9)
    matches = products.groupBy(*key_cols, "template", "license", "length").agg(
        dot.alias("overlap"),
        F.round(dot / F.max("norm"), 6).alias("cosine"),
        F.count("*").alias("shared"),
    )
    is_legal = F.col("legal")
    num_shared = F.col("shared")
    is_phrase = num_shared >= F.least("length", F.lit(PHRASE_TERMS))
    is_window_match = (is_phrase & (is_legal | (num_shared >= NAME_TERMS))) | (
        is_legal & (num_shared >= NAME_TERMS)
    )
    matches = matches.filter(
        F.when(is_whole, is_legal | (is_phrase & (num_shared > 1))).otherwise(
            is_window_match
        )
    )
    is_rights_reserved = F.col("license") == ALL_RIGHTS_RESERVED
    sort_key = F.struct(
        is_rights_reserved,
        "paragraph",
        -F.col("overlap"),
        -F.col("cosine"),
        "license",
        "cosine",
    )
    best = (
        matches.filter(F.col("cosine") >= min_cosine)
        .groupBy("file")
        .agg(F.min(sort_key).alias("best"))
    )
    return best.select("file", "best.license", "best.cosine")


def _resolve_inherited_licenses(licenses: DataFrame) -> DataFrame:
    """Resolve the ``inherited`` license per ``directory`` from the nearest license file at or above it."""
    preferred = F.min(
        F.struct(F.col("own.license") == UNKNOWN, "own.license_path", "own")
    )["own"]
    license_files = licenses.filter(F.col("own.origin") == "license_file")
    directory_licenses = license_files.groupBy(
        F.col("directory").alias("ancestor")
    ).agg(preferred.alias("grant"))

    folders = F.col("directory.folders")
    directories = materialize(
        licenses.select("directory").dropna().distinct(), "directories"
    )
    depths = directories.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size(folders)))
    )
    ancestor = F.struct(
        "directory.repository", F.slice(folders, 1, F.col("depth")).alias("folders")
    )
    # The left join prevents broadcasting the ancestors, whose size the planner greatly underestimates.
    joined = salted_join(
        depths.withColumn("ancestor", ancestor),
        directory_licenses,
        "ancestor",
        "directory",
        "left",
    )
    nearest = F.max_by("grant", F.when(F.col("grant").isNotNull(), F.col("depth")))
    return joined.groupBy("directory").agg(
        nearest.withField("origin", F.lit("inherited")).alias("inherited")
    )
