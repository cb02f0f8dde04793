"""Language identification with one unigram model per language over a shared, fixed vocabulary.

The vocabulary comes from a public tokenizer and is never modified. Per-language token probabilities are learned
by expectation maximisation (EM). A text is scored by summing over all its possible segmentations, so no language
is penalised by a segmentation that favours another.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.lattice import Lattice, Vocabulary
from starmill.llm.texts import iter_chunks, apply_text_udf, sanitize_text
from starmill.sources.scratch import materialize

UNDETERMINED = "und"
MIN_SCORE = 0.5

TRAINING_DOCUMENTS = 2_000
TRAINING_PASSES = 3
MAX_LANGUAGES = 500

# Fraction of each language's probability mass spread uniformly, to cover tokens unseen in training.
SMOOTHING = 0.01

# Tokens never cross word boundaries. A run of more bytes than this without whitespace is split into several words.
MAX_WORD_BYTES = 1_024

# Each distinct word is scored only once per chunk, so these chunks are larger than usual.
_CHUNK_BYTES = 2**23
_LATTICE_CELLS = 2**20


class LanguageModel(NamedTuple):
    """Log priors for ``languages`` and token log probabilities indexed by ``[token, language]``."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_languages(
    documents: DataFrame,
    vocabulary: Vocabulary,
    training_documents: int = TRAINING_DOCUMENTS,
    passes: int = TRAINING_PASSES,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``. Rows with a null ``lang`` are skipped; duplicate rows each count.

    Priors are computed from all rows. Each language's token probabilities are learned from a hash-based sample of
    about ``training_documents`` full texts, or from all its texts if it has no more than that. Languages with no
    words are dropped, so an empty table yields a model with no languages. The model is serialized with every task,
    so more than ``max_languages`` labels raises ``ValueError``.
    """
    labelled = documents.filter(F.col("lang").isNotNull())
    label_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(label_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    labels = list(label_counts)
    counts = np.array(list(label_counts.values()), np.int64)

    language_id = (
        F.array_position(F.lit(labels).cast("array<string>"), F.col("lang")) - 1
    ).cast("int")
    hash_bucket = F.pmod(
        F.xxhash64("doc_id", "text"), F.get(F.lit(counts), language_id)
    )
    sample = labelled.filter(hash_bucket < training_documents)
    texts = sample.select(
        language_id.alias("language"), sanitize_text("text").alias("text")
    )
    words = texts.mapInArrow(
        _count_words, "language int, word binary, frequency long"
    ).groupBy("language", "word")
    words = materialize(words.agg(F.sum("frequency").alias("frequency")), "words")

    token_counts = np.ones((vocabulary.size, len(labels)))
    for _ in range(passes):
        token_counts = _expected_piece_counts(
            words, vocabulary, _smoothed_log_probs(token_counts)
        )
    trained_ids = np.flatnonzero(token_counts.any(axis=0))
    log_priors = np.log(counts[trained_ids] / counts[trained_ids].sum())
    return LanguageModel(
        vocabulary,
        [labels[i] for i in trained_ids],
        log_priors,
        _smoothed_log_probs(token_counts[:, trained_ids]),
    )


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the full text's most likely language (``lang_pred``) and its posterior (``score``).

    The posterior includes a uniform background model, so a text in an unknown language scores near 0. Ties are
    broken by language name, ascending. A text that is null or has no letters is ``UNDETERMINED`` with score 0,
    as is every text if the model has no languages.
    """
    return apply_text_udf(
        partial(_predict_batch, model=model),
        "struct<lang_pred: string, score: double>",
        text,
        _CHUNK_BYTES,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row, based only on ``text``. See :func:`predict_language`."""
    return documents.select(
        "doc_id", predict_language("text", model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any in the model) with at least ``min_score``.

    Rows are evaluated independently, without a shuffle, and returned unchanged. Texts with no letters are always
    dropped. If the model has no languages, nothing else is dropped unless ``languages`` is given.
    """
    if languages is None and not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    allowed = list(model.languages if languages is None else languages)
    scored = documents.select(
        F.struct("*").alias("row"), predict_language("text", model).alias("found")
    )
    return scored.filter(
        F.col("found.lang_pred").isin(allowed) & (F.col("found.score") >= min_score)
    ).select("row.*")


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Return each word's text index and dictionary index, and the byte chunks to score for each distinct word.

    Words are lowercased and stripped of surrounding digits and punctuation, which carry no language signal. As in
    the vocabulary, a leading space marks the start of a word.
    """
    split = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    encoded_words = pc.ascii_trim(
        split.flatten(), string.punctuation + string.digits
    ).dictionary_encode()
    word_chunks = [
        [b" " + word] if 0 < len(word) <= MAX_WORD_BYTES else _chunk_word(word)
        for word in encoded_words.dictionary.cast(pa.large_binary()).to_pylist()
    ]
    text_ids = pc.list_parent_indices(split).to_numpy()
    return (
        text_ids,
        encoded_words.indices.to_numpy(),
        pa.array(word_chunks, pa.list_(pa.binary())),
    )


def _chunk_word(word: bytes) -> list[bytes]:
    return [
        b" " + word[start : start + MAX_WORD_BYTES]
        for start in range(0, len(word), MAX_WORD_BYTES)
    ]


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for language_id in pc.unique(batch["language"]).to_pylist():
        yield language_id, batch.filter(pc.equal(batch["language"], language_id))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language_id, rows in _group_by_language(batch):
            for texts in iter_chunks(rows["text"], _CHUNK_BYTES):
                _, word_ids, word_chunks = _tokenize_words(texts)
                frequencies = np.bincount(word_ids)[
                    pc.list_parent_indices(word_chunks).to_numpy()
                ]
                language_ids = np.full(len(frequencies), language_id, np.int32)
                yield pa.record_batch(
                    {
                        "language": language_ids,
                        "word": word_chunks.flatten(),
                        "frequency": frequencies,
                    }
                )


def _expected_piece_counts(
    words: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run the E-step: compute expected counts per ``[token, language]``. Each task emits only its partial sums."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counts = np.zeros(log_probabilities.shape)
        for batch in batches:
            for language_id, rows in _group_by_language(batch):
                log_probs = log_probabilities[:, language_id].astype(np.float64)
                frequencies = rows["frequency"].to_numpy()
                for word_batch in iter_chunks(rows["word"], _LATTICE_CELLS):
                    token_counts[:, language_id] += Lattice(
                        word_batch, vocabulary
                    ).expected_counts(log_probs, frequencies[: len(word_batch)])
                    frequencies = frequencies[len(word_batch) :]
        flat_indices = np.flatnonzero(token_counts)
        yield pa.record_batch(
            {"cell": flat_indices, "usage": token_counts.flat[flat_indices]}
        )

    totals = (
        words.mapInArrow(count_partition, "cell long, usage double")
        .groupBy("cell")
        .sum("usage")
        .toArrow()
    )
    flat_indices, token_counts = (column.to_numpy() for column in totals.columns)
    return np.bincount(
        flat_indices, token_counts, minlength=log_probabilities.size
    ).reshape(log_probabilities.shape)


def _smoothed_log_probs(token_counts: np.ndarray) -> np.ndarray:
    probs = token_counts / np.maximum(token_counts.sum(axis=0), np.finfo(float).tiny)
    return np.log((1 - SMOOTHING) * probs + SMOOTHING / len(token_counts)).astype(
        np.float32
    )


def _predict_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    best_ids = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        log_joint = _log_likelihoods(texts, model) + np.append(
            model.log_priors, model.log_priors.min()
        )
        posterior = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_ids = np.where(has_letters, log_joint[:, :-1].argmax(axis=1), best_ids)
        scores = np.where(
            has_letters, posterior[:, :-1].max(axis=1) / posterior.sum(axis=1), scores
        )
    labels = pa.array([*model.languages, UNDETERMINED]).take(best_ids)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores)], ["lang_pred", "score"]
    )


def _log_likelihoods(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return log likelihoods per ``[text, language]``, plus a final column for the uniform background model."""
    vocab_size = model.vocabulary.size
    log_probs = np.ascontiguousarray(
        np.column_stack(
            [
                model.log_probabilities,
                np.full(vocab_size, -np.log(vocab_size), np.float32),
            ]
        )
    )
    text_ids, word_ids, word_chunks = _tokenize_words(texts)
    batches = iter_chunks(word_chunks.flatten(), _LATTICE_CELLS // log_probs.shape[1])
    chunk_scores = np.concatenate(
        [
            log_probs[:0],
            *(
                Lattice(batch, model.vocabulary).log_likelihoods(log_probs)
                for batch in batches
            ),
        ]
    )

    chunk_word_ids = pc.list_parent_indices(word_chunks).to_numpy()
    word_scores = (
        np.bincount(chunk_word_ids, column, minlength=len(word_chunks))
        for column in chunk_scores.T
    )
    return np.column_stack(
        [
            np.bincount(text_ids, column[word_ids], minlength=len(texts))
            for column in word_scores
        ]
    )
