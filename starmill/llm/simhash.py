"""Near-duplicate detection with SimHash (Charikar, STOC 2002): similar texts get fingerprints that differ in few bits.

Texts are read once. Fingerprints are deduplicated, :mod:`starmill.llm.pivots` links those within a small
Hamming distance, and each connected component of the resulting graph is a near-duplicate group.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.pivots import PivotTable, link_fingerprints
from starmill.llm.rows import salted_join, document_key, nest_distinct_rows
from starmill.llm.texts import apply_text_udf
from starmill.operators.components import connected_components
from starmill.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_HASH_BATCH_SIZE = 2**15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a full text. A bit is set if it is set in more than half of the shingle hashes.

    Text is split on ASCII whitespace and only A to Z are lowercased. Duplicate shingles are each counted, a text
    with too few words forms a single shingle, and null or blank text has fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_simhashes, shingle_words=shingle_words), "long", text
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, with its group's ``component_id`` and ``component_size``.

    Two documents share a group if they are connected by a chain of fingerprints, each within Hamming distance
    ``max_distance`` of the next. The group id is its smallest ``doc_id``, or null if all its ids are null.
    Null, empty and blank texts are grouped like any other duplicates, and duplicate rows are each returned
    and counted. Other columns are ignored, and empty input produces empty output.
    """
    doc_fingerprints = _fingerprint_documents(documents, shingle_words)
    clustered = materialize(
        _cluster_fingerprints(doc_fingerprints, max_distance), "labelled"
    )
    with_group_stats = salted_join(
        clustered.select("fingerprint", "group"),
        _aggregate_groups(clustered),
        "group",
        "fingerprint",
    )
    return salted_join(
        doc_fingerprints, with_group_stats, "fingerprint", "document"
    ).select(
        "document.doc_id",
        "fingerprint",
        F.col("first.document.doc_id").alias("component_id"),
        F.col("documents").alias("component_size"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each group in :func:`near_duplicate_groups`.

    Ties between rows with the same id are broken by content hash.
    """
    groups = _aggregate_groups(
        _cluster_fingerprints(
            _fingerprint_documents(documents, shingle_words), max_distance
        )
    )
    return (
        nest_distinct_rows(documents)
        .join(groups.select("first.document"), "document", "left_semi")
        .select("row.*")
    )


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    doc_fingerprints = documents.select(
        document_key(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    return materialize(doc_fingerprints, "fingerprints")


def _cluster_fingerprints(doc_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``group``, its count of ``documents`` and its ``first`` document."""
    first_document = F.min(
        F.struct(F.isnull("document.doc_id").alias("nameless"), "document")
    )
    distinct = doc_fingerprints.groupBy("fingerprint").agg(
        first_document.alias("first"), F.count("*").alias("documents")
    )
    distinct = materialize(distinct, "distinct")
    components = connected_components(
        link_fingerprints(distinct, PivotTable(max_distance))
    )
    clustered = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return clustered.select(
        "fingerprint",
        F.coalesce("component", "fingerprint").alias("group"),
        "first",
        "documents",
    )


def _aggregate_groups(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.groupBy("group").agg(
        F.min("first").alias("first"), F.sum("documents").alias("documents")
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        # On bytes, lower() and split() only recognize ASCII letters and ASCII whitespace.
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            batch = hashes[start : start + _HASH_BATCH_SIZE]
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(bits).view(np.int64))
