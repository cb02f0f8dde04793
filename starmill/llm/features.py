"""Language-agnostic text features that separate prose from low-quality text. Each ranges from 0 to 1."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from starmill.llm.texts import CodePointBuffer, RollingHashes, apply_text_udf

FEATURES = (
    "letters",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "length",
    "word_length",
    "short_words",
    "repeated_words",
    "commonest_word",
    "stuttered_words",
    "repeated_word_pairs",
    "line_length",
    "repeated_lines",
)

# Ordinary sentence punctuation. Any other character that is not a letter, digit or whitespace is a symbol.
PUNCTUATION = ".,;:?!'\"()-‘’“”«»¿¡–—…。，、？！"

_CLASSES = _SPACE, _LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = range(6)
_SHORT_WORD_LENGTH = 3
_HASH_BITS = 40


def text_features(text: Column | str) -> Column:
    """Compute ``FEATURES`` over the full text as an array. All values are 0 for a null or empty text."""
    return apply_text_udf(_compute_features, "array<float>", text)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _LETTER
    if character.isspace():
        return _SPACE
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in PUNCTUATION else _SYMBOL


def _compute_features(texts: pa.Array) -> pa.Array:
    characters = CodePointBuffer(texts)
    classes = characters.map(_classify_character, np.uint8)
    hashes = RollingHashes(characters.points)
    features = {
        **_character_features(characters, classes),
        **_word_features(characters, hashes, *_find_runs(classes != _SPACE)),
        **_line_features(
            characters, hashes, *_find_runs(characters.points != ord("\n"))
        ),
    }
    values = np.column_stack([features[name] for name in FEATURES]).astype(np.float32)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(FEATURES), values.ravel()
    )


def _character_features(
    characters: CodePointBuffer, classes: np.ndarray
) -> dict[str, np.ndarray]:
    lengths = np.diff(characters.borders)
    bins = np.repeat(np.arange(len(lengths)) * len(_CLASSES), lengths) + classes
    counts = (
        np.bincount(bins, minlength=len(lengths) * len(_CLASSES))
        .reshape(-1, len(_CLASSES))
        .T
    )
    letters = counts[_LETTER] + counts[_CAPITAL]
    return {
        "letters": letters / lengths,
        "capitals": _safe_ratio(counts[_CAPITAL], letters),
        "digits": counts[_DIGIT] / lengths,
        "punctuation": counts[_PUNCTUATION] / lengths,
        "symbols": counts[_SYMBOL] / lengths,
    }


def _word_features(
    characters: CodePointBuffer,
    hashes: RollingHashes,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict[str, np.ndarray]:
    num_texts = len(characters.borders) - 1
    text_ids = characters.owners(starts)
    word_hashes = hashes.of(starts, ends)
    word_counts = np.bincount(text_ids, minlength=num_texts)
    repeats, max_repeats = _count_repeats(text_ids, word_hashes, num_texts)
    bigram_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
    bigram_repeats, _ = _count_repeats(
        text_ids[bigram_starts],
        RollingHashes(word_hashes).of(bigram_starts, bigram_starts + 2),
        num_texts,
    )
    adjacent_repeats = np.bincount(
        text_ids[bigram_starts],
        word_hashes[bigram_starts] == word_hashes[bigram_starts + 1],
        minlength=num_texts,
    )
    return {
        "length": _saturate(word_counts, halfway=200),
        "word_length": _saturate(
            _safe_ratio(
                np.bincount(text_ids, ends - starts, minlength=num_texts), word_counts
            ),
            halfway=10,
        ),
        "short_words": _safe_ratio(
            np.bincount(
                text_ids, ends - starts <= _SHORT_WORD_LENGTH, minlength=num_texts
            ),
            word_counts,
        ),
        "repeated_words": _safe_ratio(repeats, word_counts),
        "commonest_word": _safe_ratio(max_repeats, word_counts),
        "stuttered_words": _safe_ratio(adjacent_repeats, word_counts),
        "repeated_word_pairs": _safe_ratio(bigram_repeats, word_counts),
    }


def _line_features(
    characters: CodePointBuffer,
    hashes: RollingHashes,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict[str, np.ndarray]:
    num_texts = len(characters.borders) - 1
    text_ids = characters.owners(starts)
    line_counts = np.bincount(text_ids, minlength=num_texts)
    repeats, _ = _count_repeats(text_ids, hashes.of(starts, ends), num_texts)
    return {
        "line_length": _saturate(
            _safe_ratio(
                np.bincount(text_ids, ends - starts, minlength=num_texts), line_counts
            ),
            halfway=200,
        ),
        "repeated_lines": _safe_ratio(repeats, line_counts),
    }


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values. The last value must be false."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False))
    return boundaries[0::2], boundaries[1::2]


def _count_repeats(
    text_ids: np.ndarray, hashes: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicates per text, in total and for its most frequent value. First occurrences are not counted."""
    keys = np.sort(
        text_ids << _HASH_BITS | (hashes >> (64 - _HASH_BITS)).view(np.int64)
    )
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    run_text_ids = keys[run_starts] >> _HASH_BITS
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(texts, np.int64)
    np.maximum.at(max_repeats, run_text_ids, repeats)
    return np.bincount(run_text_ids, repeats, minlength=texts), max_repeats


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _saturate(values: np.ndarray, halfway: float) -> np.ndarray:
    return values / (values + halfway)
