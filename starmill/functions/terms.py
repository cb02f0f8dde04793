"""Feature hashing of document unigrams and bigrams into a fixed number of buckets, one Arrow batch at a time.

This takes about a tenth of the time of MLlib's tokenizer, n-gram and hashing stages.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_TERM_BUCKETS = 2**18
DOC_COUNT_INDEX = NUM_TERM_BUCKETS

_NUM_COLUMNS = NUM_TERM_BUCKETS + 1

# Match words and sentence-ending punctuation, so that no bigram joins words from different sentences.
_TOKEN = re.compile(r"[\w']+|[.!?]")

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_terms(df: DataFrame, text: Column, label: Column) -> np.ndarray:
    """Return case-insensitive document frequencies per binary label, as ``counts[label, term]``.

    The extra column ``DOC_COUNT_INDEX`` holds the document count. Each task emits only its partition totals.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _NUM_COLUMNS, np.int64)
        for batch in batches:
            offsets = batch["flag"].to_numpy() * _NUM_COLUMNS
            row_indices, terms = _term_occurrences(batch["text"])
            counts += np.bincount(
                np.concatenate(
                    [offsets[row_indices] + terms, offsets + DOC_COUNT_INDEX]
                ),
                minlength=len(counts),
            )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "texts": counts[flat_indices]})

    labeled_df = df.select(text.alias("text"), label.cast("long").alias("flag"))
    totals = (
        labeled_df.mapInArrow(count_partition, "cell long, texts long")
        .groupBy("cell")
        .sum("texts")
        .toArrow()
    )
    flat_indices, doc_counts = (column.to_numpy() for column in totals.columns)
    return np.bincount(flat_indices, doc_counts, minlength=2 * _NUM_COLUMNS).reshape(
        2, _NUM_COLUMNS
    )


def term_score(
    text: Column, weights: Broadcast[np.ndarray], model_index: Column
) -> Column:
    """Sum ``weights[model_index, term]`` over a document's distinct terms and divide by the square root of their count.

    This length normalization keeps long documents from scoring higher just because they have more terms.
    """

    def score_batch(texts: pa.Array, model_indices: pa.Array) -> pa.Array:
        row_indices, terms = _term_occurrences(texts)
        totals = np.bincount(
            row_indices,
            weights.value[model_indices.to_numpy()[row_indices], terms],
            minlength=len(texts),
        )
        return pa.array(
            totals
            / np.sqrt(np.maximum(np.bincount(row_indices, minlength=len(texts)), 1))
        )

    return F.arrow_udf(score_batch, "double").asNondeterministic()(text, model_index)


def _term_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, term) pairs as two arrays. Only distinct words are tokenized in Python."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    encoded_words = words.flatten().dictionary_encode()
    vocab_hashes = [
        [zlib.crc32(token.encode()) for token in _TOKEN.findall(word)]
        for word in encoded_words.dictionary.to_pylist()
    ]
    hashes_per_word = pa.array(vocab_hashes, pa.list_(pa.int64())).take(
        encoded_words.indices
    )
    token_hashes = hashes_per_word.flatten().to_numpy()
    row_indices = pc.list_parent_indices(words).to_numpy()[
        pc.list_parent_indices(hashes_per_word).to_numpy()
    ]

    unigram_keys = row_indices * NUM_TERM_BUCKETS + token_hashes % NUM_TERM_BUCKETS
    bigram_keys = (
        row_indices[1:] * NUM_TERM_BUCKETS
        + (token_hashes[:-1] // 7 + token_hashes[1:]) % NUM_TERM_BUCKETS
    )
    sorted_keys = np.sort(
        np.concatenate([unigram_keys, bigram_keys[row_indices[1:] == row_indices[:-1]]])
    )
    return np.divmod(
        sorted_keys[np.diff(sorted_keys, prepend=-1) > 0], NUM_TERM_BUCKETS
    )
