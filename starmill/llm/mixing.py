"""Mix sources according to target weights by sampling fixed-length blocks of words.

1. :func:`pack_documents` concatenates each source's documents, dividing the source into numbered blocks.
2. :func:`allocate_budget` converts weights into a target word count per source.
3. :func:`draw_blocks` samples each output shard's source counts and maps its slots through a pseudorandom
   permutation of each source's block numbers. Blocks are sampled without replacement within an epoch.
4. :func:`mix_sources` joins the sampled blocks to the documents on block number.

These steps shuffle only metadata. Text is joined in last, by :func:`block_tokens` or :func:`mixed_documents`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.arithmetic import trunc_div
from starmill.llm.permutations import permute
from starmill.llm.rows import document_key, running_offsets, nest_distinct_rows
from starmill.session import shuffle_partitions
from starmill.sources.scratch import materialize

Source = str | None

BLOCK_WORDS = 2_048
OUTPUT_SHARDS = 16
MAX_EPOCHS = 2

STANDARD_WEIGHTS = (3, 1, 2)
STANDARD_BUDGET = 1.5

WORD = r"[^\x20\x09-\x0D]+"

_WORD_WITH_SPACING = rf"{WORD}[\x20\x09-\x0D]*"
_DRAWS_PER_ROW = 1_024


class Packing(NamedTuple):
    """Word offsets of the packed documents within their sources.

    ``layout`` has one row per input row: ``document``, ``source``, ``size``, ``offset`` and ``source_size``.
    ``source_sizes`` is sorted by source in code point order, nulls last.
    """

    layout: DataFrame
    source_sizes: dict[Source, int]
    block_words: int


def pack_documents(documents: DataFrame, block_words: int = BLOCK_WORDS) -> Packing:
    """Count the words in each ``text`` and pack the documents of each ``source`` into blocks in hash order.

    A null source is treated as a separate source. Null or blank text has size 0 and belongs to no block; long
    text can span multiple blocks. Duplicate rows and rows with a null ``doc_id`` are packed individually. Other
    columns are ignored, and empty input produces no sources. Only per-source totals are collected to the driver.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "stream"
    )
    sizes = materialize(
        documents.select(document_key(), source_key, size.alias("size")), "sizes"
    )
    offsets = running_offsets(
        sizes.withColumn("hash", F.xxhash64("document")),
        F.col("size"),
        ["hash"],
        ["stream"],
    )
    layout = offsets.select(
        "document",
        "stream.source",
        "size",
        "offset",
        F.col("total").alias("source_size"),
    )
    totals = dict(sizes.groupBy("stream.source").sum("size").collect())
    sorted_sources = sorted(totals, key=lambda source: (source is None, source))
    return Packing(
        materialize(layout, "layout"),
        {source: totals[source] for source in sorted_sources},
        block_words,
    )


def allocate_budget(
    source_sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float = MAX_EPOCHS,
) -> dict[Source, float]:
    """Allocate ``budget`` words across sources by weight, capping each at ``max_epochs`` times its size.

    Any excess over a cap is redistributed to the other sources by weight. Sources without a weight get 0.
    """
    if budget < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("the budget and the weights cannot be negative")
    active_weights = {
        source: Fraction(weights[source])
        for source in source_sizes
        if weights.get(source)
    }
    words_left = Fraction(budget)
    weight_left = sum(active_weights.values())
    targets = dict.fromkeys(source_sizes, 0.0)
    # Sort by size-to-weight ratio so that all sources that hit their cap are processed first.
    for source in sorted(
        active_weights, key=lambda source: source_sizes[source] / active_weights[source]
    ):
        target = min(
            words_left * active_weights[source] / weight_left,
            Fraction(max_epochs) * source_sizes[source],
        )
        targets[source] = float(target)
        words_left -= target
        weight_left -= active_weights[source]
    return targets


def standard_targets(source_sizes: Mapping[Source, int]) -> dict[Source, float]:
    """Allocate ``STANDARD_BUDGET`` times the total word count, assigning ``STANDARD_WEIGHTS`` round-robin."""
    weights = dict(zip(source_sizes, cycle(STANDARD_WEIGHTS)))
    return allocate_budget(
        source_sizes, weights, STANDARD_BUDGET * sum(source_sizes.values())
    )


def draw_source_counts(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Sample per-source block counts for evenly sized shards, returned as ``counts[shard, source]``.

    Each shard is a multinomial sample weighted by the remaining quotas, and draws that exceed a quota are
    resampled. Shard composition is therefore random, but every source meets its quota exactly.
    """
    rng = np.random.RandomState(seed)
    remaining = np.array(quotas, np.int64)
    base_size, remainder = divmod(remaining.sum(), shards)
    counts = np.zeros((shards, len(remaining)), np.int64)
    for shard, shard_counts in enumerate(counts):
        while free_slots := base_size + (shard < remainder) - shard_counts.sum():
            sampled = np.minimum(
                rng.multinomial(free_slots, remaining / remaining.sum()), remaining
            )
            shard_counts += sampled
            remaining -= sampled
    return counts


def draw_blocks(
    packing: Packing, targets: Mapping[Source, float], shards: int, seed: int
) -> DataFrame:
    """Sample a ``source``, ``epoch`` and ``block`` per ``shard`` and ``slot``, with the number of ``words`` used.

    Only two kinds of block can be partial: a source's final block, which comes last in each epoch, and its
    last sampled block, which is truncated at the target.
    """
    length = packing.block_words
    count = F.col("count")
    first = F.col("first")
    plan = _build_shard_plan(packing, targets, shards, seed)
    batches = plan.withColumn(
        "first", F.explode(F.sequence(F.lit(0), count - 1, F.lit(_DRAWS_PER_ROW)))
    )
    repartitioned = batches.repartition(
        shuffle_partitions(plan.sparkSession), "shard", "source", "first"
    )
    draws = repartitioned.withColumn(
        "turn", F.explode(F.sequence(first, F.least(first + _DRAWS_PER_ROW, count) - 1))
    )

    size = F.col("source_size")
    draw_index = F.col("draws_before") + F.col("turn")
    num_full_blocks = trunc_div(size, length)
    num_blocks = trunc_div(size + length - 1, length)
    epoch = trunc_div(draw_index, num_blocks)
    index = draw_index % num_blocks
    permuted_index = permute(
        index, num_full_blocks, F.xxhash64(F.lit(seed), "source", epoch)
    )
    slot = permute(
        F.col("slots_before") + F.col("turn"),
        F.col("slots"),
        F.xxhash64(F.lit(seed), "shard"),
    )
    return draws.select(
        "shard",
        slot.alias("slot"),
        "source",
        epoch.alias("epoch"),
        F.when(index < num_full_blocks, permuted_index).otherwise(index).alias("block"),
        F.least(
            F.lit(length),
            F.least(size, F.col("wanted") - epoch * size) - index * length,
        ).alias("words"),
    )


def mix_sources(
    packing: Packing,
    targets: Mapping[Source, float],
    shards: int = OUTPUT_SHARDS,
    seed: int = 0,
) -> DataFrame:
    """Return the sampled document spans, as word offsets ``start`` to ``end``, for each ``shard`` and ``slot``.

    Each span also includes its ``epoch`` and the ``document``, ``source``, ``size`` and ``offset`` layout columns.
    Each source contributes its target, rounded to a whole word. Output is deterministic for a given input and seed.
    """
    length = packing.block_words
    offset = F.col("offset")
    size = F.col("size")
    join_key = F.struct("source", "block").alias("address")
    sampled_blocks = draw_blocks(packing, targets, shards, seed).select(
        join_key, "shard", "slot", "epoch", "words"
    )
    block_index = F.explode(
        F.sequence(trunc_div(offset, length), trunc_div(offset + size - 1, length))
    )
    document_blocks = (
        packing.layout.filter(size > 0)
        .withColumn("block", block_index)
        .select("*", join_key)
    )

    block_start = F.col("block") * length - offset
    start = F.greatest(block_start, F.lit(0))
    end = F.least(block_start + F.col("words"), size)
    # Force a sort-merge join: the planner sizes the blocks from the small pre-explode plan and would broadcast them.
    spans = document_blocks.join(sampled_blocks.hint("merge"), "address").filter(
        start < end
    )
    return spans.select(
        "shard",
        "slot",
        "epoch",
        "document",
        "source",
        "size",
        "offset",
        start.alias("start"),
        end.alias("end"),
    )


def count_sampled_words(
    packing: Packing, targets: Mapping[Source, float], spans: DataFrame
) -> DataFrame:
    """Count words ``taken`` per input row, including repeats, alongside ``size``, ``source_size`` and ``target``."""
    join_key = F.struct("source", "offset", "size").alias("place")
    word_counts = spans.groupBy(join_key).agg(
        F.sum(F.col("end") - F.col("start")).alias("taken")
    )
    target_table = _build_source_table(
        packing,
        target=pa.array(
            [targets.get(s, 0.0) for s in packing.source_sizes], pa.float64()
        ),
    )
    target_table = spans.sparkSession.createDataFrame(target_table).select(
        F.struct("source").alias("stream"), "target"
    )
    rows = packing.layout.select(
        "*", join_key, F.struct("source").alias("stream")
    ).join(word_counts, "place", "left")
    # Safe to broadcast: the targets are one number per source and already fit in the caller's memory.
    return rows.join(F.broadcast(target_table), "stream").select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        "source",
    )


def block_tokens(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Assemble training blocks with ``shard``, ``slot``, ``source`` and ordered ``tokens``."""
    doc_spans = spans.groupBy("document", "source", "offset").agg(
        F.collect_list(F.struct("shard", "slot", "start", "end")).alias("cuts")
    )
    words = F.regexp_extract_all("row.text", F.lit(WORD), 0)
    tokenized = (
        nest_distinct_rows(documents.select("doc_id", "text"))
        .join(doc_spans, "document")
        .withColumn("words", words)
    )
    tokens = F.slice(
        "words",
        (F.col("start") + 1).cast("int"),
        (F.col("end") - F.col("start")).cast("int"),
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", tokens.alias("tokens")))
    )
    blocks = tokenized.select("source", "offset", "words", F.inline("cuts")).groupBy(
        "shard", "slot", "source"
    )
    return blocks.agg(F.flatten(sorted_chunks["tokens"]).alias("tokens"))


def mixed_documents(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return one row per contiguous sampled passage and epoch, with the same columns as ``documents``.

    Fully sampled documents appear unchanged, once per epoch. For partially sampled documents, ``text`` is
    replaced with the passage and ``n_chars``, if present, with its length.
    """
    key_cols = ["document", "source", "offset", "size"]
    start, end = F.col("start"), F.col("end")
    # Gaps and islands: adjacent spans have the same number of skipped words before them.
    num_skipped = end - F.sum(end - start).over(
        Window.partitionBy(*key_cols, "epoch").orderBy("start")
    )
    islands = (
        spans.repartition("document")
        .withColumn("left_out", num_skipped)
        .groupBy(*key_cols, "epoch", "left_out")
    )
    passages = islands.agg(
        F.min(start).cast("int").alias("start"), F.max(end).cast("int").alias("end")
    )
    is_partial = end - start < F.col("size")
    doc_spans = passages.groupBy(*key_cols).agg(
        F.collect_list(F.struct(start, end)).alias("cuts"),
        F.bool_or(is_partial).alias("is_cut"),
    )

    # Tokenize once per document rather than per passage, and skip documents that are only sampled in full.
    words = F.when(
        F.col("is_cut"), F.regexp_extract_all("row.text", F.lit(_WORD_WITH_SPACING), 0)
    )
    tokenized = (
        nest_distinct_rows(documents)
        .join(doc_spans, "document")
        .withColumn("words", words)
    )
    excerpt = F.when(
        is_partial, F.array_join(F.slice("words", start + 1, end - start), "")
    )
    sampled = tokenized.select("row", "size", "words", F.inline("cuts")).select(
        "row", excerpt.alias("excerpt")
    )
    columns = {name: F.col("row")[name] for name in documents.columns}
    for name, value in (("text", F.col("excerpt")), ("n_chars", F.length("excerpt"))):
        if name in columns:
            columns[name] = F.coalesce(
                value.cast(documents.schema[name].dataType), columns[name]
            )
    return sampled.select(*(value.alias(name) for name, value in columns.items()))


def _build_source_table(packing: Packing, **columns: pa.Array | np.ndarray) -> pa.Table:
    return pa.table(
        {"source": pa.array(list(packing.source_sizes), pa.string()), **columns}
    )


def _build_shard_plan(
    packing: Packing, targets: Mapping[Source, float], shards: int, seed: int
) -> DataFrame:
    """Build one row per shard and source with its block count and its starting draw and slot offsets."""
    sizes = np.array(list(packing.source_sizes.values()), np.int64)
    target_words = np.array(
        [round(targets.get(source, 0)) for source in packing.source_sizes], np.int64
    ) * (sizes > 0)
    full_epochs, extra_words = np.divmod(target_words, np.maximum(sizes, 1))
    blocks_per_epoch = -(-sizes // packing.block_words)
    extra_blocks = -(-extra_words // packing.block_words)
    counts = draw_source_counts(
        full_epochs * blocks_per_epoch + extra_blocks, shards, seed
    )

    shard, source = nonzero = np.nonzero(counts)
    plan = _build_source_table(packing, source_size=sizes, wanted=target_words).take(
        source
    )
    for name, values in (
        ("shard", shard.astype(np.int32)),
        ("count", counts[nonzero]),
        ("draws_before", (counts.cumsum(axis=0) - counts)[nonzero]),
        ("slots_before", (counts.cumsum(axis=1) - counts)[nonzero]),
        ("slots", counts.sum(axis=1)[shard]),
    ):
        plan = plan.append_column(name, pa.array(values))
    return packing.layout.sparkSession.createDataFrame(plan)
