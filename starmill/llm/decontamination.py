"""Detect benchmark items in a corpus, even when their numbers, names or units were changed.

Template windows (:mod:`starmill.llm.templates`) from both sides are joined on their hash. Windows that place an
item at the same offset in a document form an alignment. An alignment is consistent if each of the item's slot
values always maps to the same replacement, and no two names map to the same one. This holds for a question
restated with different parameters, but not for a text that merely shares its phrasing.

A size-bounded Bloom filter prunes windows that cannot match before the join. It never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm import templates
from starmill.llm.rows import ScanResult, salted_join, scan_texts, nest_rows
from starmill.llm.texts import apply_text_udf
from starmill.sources.scratch import materialize

# The Bloom filter has 2^10 to 2^22 blocks of 64 bits, so at most 32 MiB.
_FILTER_ADDRESS_BITS = (10, 22)
_CELLS_PER_WINDOW = 4


class LeakCriteria(NamedTuple):
    """Leak thresholds: at least ``min_words`` of an item's words, or a ``min_coverage`` fraction, must match.

    Matched words must lie in windows of ``window_words`` that match verbatim or belong to a consistent alignment.
    Items shorter than ``min_item_words`` words never match, since they occur in clean documents by chance.

    Slots alone match any list of numbers or names. An alignment with substituted values therefore needs literal
    words, counted across all its windows: half the window length, or just ``min_item_literals`` if it spans the
    whole item.
    """

    window_words: int = 8
    min_words: int = 13
    min_coverage: float = 0.7
    min_item_words: int = 5
    min_item_literals: int = 2


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row per document and leaked benchmark item, searching the full ``text``.

    The columns are ``document`` (``doc_id`` and a hash of the text), ``item_id``, ``matched_words``,
    ``coverage`` and ``changed_slots``, the number of distinct values that were replaced.

    Null and empty texts on either side never match. Items with identical text are deduplicated, keeping the
    smallest ``item_id``, and duplicate documents also count once. Null ids are preserved. Other columns are
    ignored, and the result is empty if either table is empty.
    """
    return _compute_leaks(*_scan_windows(documents, benchmark, criteria), criteria)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``leaked_items`` count and longest leak.

    Leaks are defined as in :func:`find_leaks`. Rows with the same id, including null, are each evaluated on their
    own text.
    """
    scan, items = _scan_windows(documents, benchmark, criteria)
    longest = F.max(F.struct("matched_words", "coverage", "changed_slots", "item_id"))
    doc_leaks = _compute_leaks(scan, items, criteria).groupBy("document")
    doc_leaks = doc_leaks.agg(
        F.count("*").alias("leaked_items"), longest.alias("longest")
    )
    metric_columns = ("leaked_items", "matched_words", "coverage", "changed_slots")
    return scan.per_row(
        doc_leaks.select("document", "leaked_items", "longest.*")
    ).select(
        "document.doc_id",
        F.isnotnull("leaked_items").alias("contaminated"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in metric_columns),
        "item_id",
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows with no leaks from :func:`find_leaks`, unchanged and with duplicates preserved."""
    # Materializing gives the keys a known size, so the planner can avoid shuffling the texts when that is safe.
    contaminated_keys = materialize(leaks.select("document").distinct(), "leaking")
    return (
        nest_rows(documents)
        .join(contaminated_keys, "document", "left_anti")
        .select("row.*")
    )


def _scan_windows(
    documents: DataFrame, benchmark: DataFrame, criteria: LeakCriteria
) -> tuple[ScanResult, DataFrame]:
    """Return the candidate document windows and all benchmark item windows."""
    items = _build_item_windows(
        benchmark,
        min(criteria.min_item_words, criteria.window_words),
        criteria.window_words,
    )
    return _scan_document_windows(documents, items, criteria.window_words), items


def _compute_leaks(
    scan: ScanResult, items: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    windows = scan.found.select(
        "document", "hash", "start", F.struct("written", "slots").alias("found")
    )
    alignments = _align_matches(
        salted_join(windows, items, "hash", "document").repartition("document"),
        criteria,
    )
    leaks = alignments.groupBy("document", "item").agg(
        F.size(_array_union_agg("covered")).cast("long").alias("matched_words"),
        F.max("changed_slots").alias("changed_slots"),
    )
    coverage = F.col("matched_words") / F.col("item.words")
    return leaks.filter(
        (F.col("matched_words") >= criteria.min_words)
        | (coverage >= criteria.min_coverage)
    ).select(
        "document",
        "item.item_id",
        "matched_words",
        coverage.alias("coverage"),
        "changed_slots",
    )


def _build_item_windows(benchmark: DataFrame, shortest: int, longest: int) -> DataFrame:
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    windows = apply_text_udf(
        partial(templates.item_windows, shortest=shortest, longest=longest),
        templates.WINDOWS_SCHEMA,
        "text",
    )
    rows = items.select(
        "item_id", F.xxhash64("text").alias("text_hash"), F.inline(windows)
    )
    item = F.struct("item_id", "text_hash", F.col("text_words").alias("words")).alias(
        "item"
    )
    item_offset = F.col("start").alias("at")
    item_window = F.struct("written", "slots").alias("asked")
    return materialize(
        rows.select(
            "hash",
            item,
            item_offset,
            "length",
            "first",
            "last",
            "literals_before",
            item_window,
        ),
        "items",
    )


def _scan_document_windows(
    documents: DataFrame, items: DataFrame, window_words: int
) -> ScanResult:
    num_windows, lengths = items.agg(F.count("*"), F.collect_set("length")).first()
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, num_windows)
    )

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        block_indices, masks = _bloom_positions(hashes, len(bloom_filter.value))
        return bloom_filter.value.take(block_indices) & masks == masks

    find_windows = partial(
        templates.wanted_windows,
        lengths=lengths or [window_words],
        wanted=might_contain,
    )
    return scan_texts(
        documents,
        apply_text_udf(find_windows, templates.WINDOWS_SCHEMA, "text"),
        "windows",
    )


def _bloom_positions(
    hashes: np.ndarray, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's Bloom filter block index and its bitmask, which has up to four bits set."""
    masks = np.zeros(len(hashes), np.uint64)
    for shift in range(0, 24, 6):
        masks |= np.uint64(1) << ((hashes >> shift) & 63)
    return ((hashes >> 24) & (num_blocks - 1)).view(np.int64), masks


def _build_bloom_filter(items: DataFrame, num_windows: int) -> np.ndarray:
    num_blocks = 2 ** int(
        np.clip((_CELLS_PER_WINDOW * num_windows).bit_length(), *_FILTER_ADDRESS_BITS)
    )

    def compute_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_indices, masks = _bloom_positions(
                batch["hash"].to_numpy().view(np.uint64), num_blocks
            )
            yield pa.record_batch(
                {"address": block_indices, "bits": masks.view(np.int64)}
            )

    positions = items.select("hash").mapInArrow(
        compute_positions, "address long, bits long"
    )
    block_indices, masks = (
        positions.groupBy("address").agg(F.bit_or("bits")).toArrow().columns
    )
    blocks = np.zeros(num_blocks, np.uint64)
    blocks[block_indices.to_numpy()] = masks.to_numpy().view(np.uint64)
    return blocks


def _array_union_agg(arrays: Column | str) -> Column:
    """Collect the distinct elements of a group's arrays. Each group covers one item, which bounds the size."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _align_matches(matches: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Return one row per alignment, with its ``covered`` item positions and ``changed_slots`` count."""

    def make_substitution(item_slot: Column, doc_slot: Column) -> Column:
        old = item_slot["value"].alias("old")
        new = doc_slot["value"].alias("new")
        return F.struct(
            item_slot["kind"].alias("kind"),
            old,
            new,
            doc_slot["spelling"].alias("spelling"),
        )

    def distinct_pairs(slots: Column, key_field: str, value_field: str) -> Column:
        return F.array_distinct(
            F.transform(slots, lambda slot: F.array(slot[key_field], slot[value_field]))
        )

    def has_one_value_per_key(
        slots: Column, key_field: str, value_field: str
    ) -> Column:
        return F.size(distinct_pairs(slots, key_field, value_field)) == F.size(
            F.array_distinct(slots[key_field])
        )

    positions = F.sequence("first", "last")
    is_verbatim = F.col("asked.written") == F.col("found.written")
    # A copy that differs only in case has different slots, but does not count as a substitution.
    substitutions = F.zip_with(
        "asked.slots",
        F.when(is_verbatim, F.col("asked")).otherwise(F.col("found")).slots,
        make_substitution,
    )
    literals_before = F.col("literals_before")
    length = F.col("length")
    literals = F.slice(
        F.sequence(literals_before, literals_before + length),
        1,
        (length - F.size("asked.slots")).cast("int"),
    )
    aligned = matches.groupBy("document", "item", F.col("start") - F.col("at")).agg(
        _array_union_agg(positions).alias("templated"),
        _array_union_agg(F.when(is_verbatim, positions)).alias("verbatim"),
        _array_union_agg(substitutions).alias("slots"),
        F.size(_array_union_agg(literals)).alias("literals"),
        F.min("length").alias("length"),
    )
    slots = F.col("slots")
    name_slots = F.filter(slots, lambda slot: slot["kind"] == templates.NAME)
    is_consistent = has_one_value_per_key(slots, "old", "new") & has_one_value_per_key(
        name_slots, "spelling", "old"
    )
    spans_item = F.size("templated") == F.col("item.words")
    has_enough_literals = (2 * F.col("literals") >= length) | (
        spans_item & (F.col("literals") >= criteria.min_item_literals)
    )
    num_changed = F.size(
        F.filter(distinct_pairs(slots, "old", "new"), lambda pair: pair[0] != pair[1])
    )
    return aligned.select(
        "document",
        "item",
        F.when(is_consistent & has_enough_literals, F.col("templated"))
        .otherwise(F.col("verbatim"))
        .alias("covered"),
        F.when(is_consistent & has_enough_literals, num_changed)
        .otherwise(0)
        .alias("changed_slots"),
    )
