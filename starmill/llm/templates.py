"""Normalize text into templates: fold case, strip punctuation, and replace numbers, names and units with typed slots.

"Tom runs 12.5 km" and "Mary Ann runs twenty-five miles" both become ``<name> runs <number> <unit>``. Any run of
title-case words is treated as a name, because the first word of a sentence may be part of one. A name's value is
therefore its last word, which is the same in "Tom" and "If Tom". Each window of words is hashed twice, verbatim and
as a template, so that copies with different capitalization also match.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.llm.texts import CodePointBuffer, RollingHashes

WORD, NUMBER, NAME, UNIT = range(4)

# ``start`` and ``length`` are measured in template positions; ``first``, ``last`` and ``text_words`` in words. Only a
# window's slots are listed, since ``written``, the verbatim hash of all its words, is enough to detect a copy. The
# other words are literals, and ``literals_before`` counts the literals that precede the window in its text.
WINDOWS_SCHEMA = """array<struct<
    hash: long, written: long, start: long, length: long, first: long, last: long, text_words: long,
    literals_before: long, slots: array<struct<kind: byte, value: long, spelling: long>>
>>"""

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    """.split()

# Units of length, area, mass, volume, time, speed, currency and more. Each also matches with a trailing "s".
UNITS = """mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet
    ft yard mile acre hectare mg g kg milligram gram kilogram ounce oz pound lb ton tonne ml l milliliter liter
    millilitre litre cup pint quart gallon second sec minute min hour hr day week month year mph kph cent dollar euro
    yen rupee usd eur gbp percent degree celsius fahrenheit kelvin calorie joule watt volt kb mb gb tb""".split()

# Characters allowed between the words of a multi-word name.
NAME_SEPARATORS = " -"

_OTHER, _POINT, _DIGIT, _LETTER, _IDEOGRAPH = range(5)


class Windows(NamedTuple):
    """Equal-length windows: their ``hashes``, first word indices (``firsts``) and word indices ``words[window, position]``."""

    hashes: np.ndarray
    firsts: np.ndarray
    words: np.ndarray


class Template:
    """A tokenized batch of texts, with each word's type (``kinds``), hash (``values``) and text index (``owners``).

    A name occupies one template position, represented by its last word, whose ``spellings`` entry hashes the full name.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.kinds, self.values, self.owners, follows_separator = _tokenize_and_tag(
            texts
        )
        self.text_words = np.bincount(self.owners, minlength=len(texts))
        self.text_starts = np.cumsum(self.text_words) - self.text_words

        is_name = self.kinds == NAME
        continuations = np.flatnonzero(
            is_name & follows_separator & np.roll(is_name, 1)
        )
        _, last_indices, hashes = _hash_word_runs(self.values, continuations)
        self.spellings = self.values.copy()
        self.spellings[last_indices] = hashes
        self._place_firsts = np.delete(np.arange(len(is_name)), continuations)
        self._place_lasts = np.delete(np.arange(len(is_name)), continuations - 1)

        is_slot = self.kinds != WORD
        self._slots_before = np.append(0, np.cumsum(is_slot[self._place_lasts]))
        self._literals_before = np.append(0, np.cumsum(~is_slot))
        self._written = RollingHashes(self.values)
        self._templated = RollingHashes(
            np.where(is_slot, self.kinds.astype(np.uint64), self.values)[
                self._place_lasts
            ]
        )

    def find(
        self,
        length: int,
        wanted: Callable[[np.ndarray], np.ndarray] | None = None,
        whole_texts: bool = False,
    ) -> Iterator[Windows]:
        """Yield verbatim windows, then template windows with at least one slot, filtered by hash predicate ``wanted``."""

        def select_windows(
            starts: np.ndarray, rolling_hashes: RollingHashes
        ) -> tuple[np.ndarray, np.ndarray]:
            hashes = rolling_hashes.of(starts, starts + length)
            selected = np.flatnonzero(wanted(hashes)) if wanted else slice(None)
            return hashes[selected], starts[selected, None] + np.arange(length)

        hashes, word_indices = select_windows(
            _find_window_starts(self.owners, length, whole_texts), self._written
        )
        yield Windows(hashes, word_indices[:, 0], word_indices)

        starts = _find_window_starts(
            self.owners[self._place_lasts], length, whole_texts
        )
        slot_counts = self._slots_before[starts + length] - self._slots_before[starts]
        hashes, positions = select_windows(starts[slot_counts > 0], self._templated)
        yield Windows(
            hashes, self._place_firsts[positions[:, 0]], self._place_lasts[positions]
        )

    def by_text(self, window_batches: list[Windows]) -> pa.Array:
        """Group the windows by source text, returning one ``WINDOWS_SCHEMA`` array per text."""
        text_indices = self.owners[
            np.concatenate([windows.firsts for windows in window_batches])
        ]
        order = np.argsort(text_indices, kind="stable")
        window_structs = pa.concat_arrays(
            [self._describe(windows) for windows in window_batches]
        ).take(order)
        return pa.ListArray.from_arrays(
            np.searchsorted(text_indices[order], np.arange(len(self.text_words) + 1)),
            window_structs,
        )

    def _describe(self, windows: Windows) -> pa.StructArray:
        text_indices = self.owners[windows.firsts]
        last_indices = windows.words[:, -1]
        text_starts = self.text_starts[text_indices]
        is_slot = self.kinds[windows.words] != WORD
        slot_indices = windows.words[is_slot]
        values, spellings = (
            hashes[slot_indices].view(np.int64)
            for hashes in (self.values, self.spellings)
        )
        slots = _to_struct_array(
            kind=self.kinds[slot_indices], value=values, spelling=spellings
        )
        return _to_struct_array(
            hash=windows.hashes.view(np.int64),
            written=self._written.of(windows.firsts, last_indices + 1).view(np.int64),
            start=np.searchsorted(self._place_lasts, windows.firsts)
            - np.searchsorted(self._place_lasts, text_starts),
            length=np.full(*windows.words.shape),
            first=windows.firsts - text_starts,
            last=last_indices - text_starts,
            text_words=self.text_words[text_indices],
            literals_before=self._literals_before[windows.firsts]
            - self._literals_before[text_starts],
            slots=pa.ListArray.from_arrays(
                np.append(0, np.cumsum(is_slot.sum(axis=1))), slots
            ),
        )


def item_windows(texts: pa.Array, shortest: int, longest: int) -> pa.Array:
    """Return all windows of ``longest`` words. A shorter text with at least ``shortest`` words forms a single window."""
    template, window_batches = Template(texts), []
    for length in range(shortest, longest + 1):
        window_batches.extend(template.find(length, whole_texts=length < longest))
    return template.by_text(window_batches)


def wanted_windows(
    texts: pa.Array, lengths: Iterable[int], wanted: Callable[[np.ndarray], np.ndarray]
) -> pa.Array:
    """Return the windows of the given ``lengths`` whose hash satisfies the ``wanted`` predicate."""
    template = Template(texts)
    return template.by_text(
        [windows for length in lengths for windows in template.find(length, wanted)]
    )


def _find_window_starts(
    text_indices: np.ndarray, length: int, whole_texts: bool
) -> np.ndarray:
    """Return start indices of windows of ``length`` that fit within one text, or span it exactly if ``whole_texts``."""
    end_text_indices = text_indices[length - 1 :]
    starts = np.flatnonzero(end_text_indices == text_indices[: len(end_text_indices)])
    return (
        starts[np.bincount(text_indices)[text_indices[starts]] == length]
        if whole_texts
        else starts
    )


def _hash_word_runs(
    word_hashes: np.ndarray, continuations: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's first index, last index and hash. ``continuations`` indexes words that extend the previous one."""
    first_indices = np.setdiff1d(continuations - 1, continuations)
    word_indices = np.union1d(first_indices, continuations)
    boundaries = np.append(
        np.searchsorted(word_indices, first_indices), len(word_indices)
    )
    return (
        first_indices,
        word_indices[boundaries[1:] - 1],
        RollingHashes(word_hashes[word_indices]).of(boundaries[:-1], boundaries[1:]),
    )


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def _classify_character(character: str) -> int:
    if character.isdecimal():
        return _DIGIT
    if unicodedata.category(character)[0] in "LM":
        return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER
    return _POINT if character in ".," else _OTHER


def _tokenize_and_tag(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Run :func:`_tokenize`, then tag units and number words. "Two hundred" and "3 million" each merge into one word."""
    kinds, word_hashes, text_indices, follows_separator = _tokenize(texts)
    lexicon_indices = (
        pc.index_in(pa.array(word_hashes), value_set=pa.array(_LEXICON_HASHES))
        .fill_null(-1)
        .to_numpy()
    )
    matches = np.flatnonzero(lexicon_indices >= 0)
    kinds[matches], word_hashes[matches] = (
        _LEXICON_KINDS[lexicon_indices[matches]],
        _SINGULAR_HASHES[lexicon_indices[matches]],
    )

    number_indices = matches[(kinds[matches] == NUMBER) & (matches > 0)]
    continuations = number_indices[
        (kinds[number_indices - 1] == NUMBER)
        & (text_indices[number_indices - 1] == text_indices[number_indices])
    ]
    first_indices, _, run_hashes = _hash_word_runs(word_hashes, continuations)
    word_hashes[first_indices] = run_hashes
    return tuple(
        np.delete(column, continuations)
        for column in (kinds, word_hashes, text_indices, follows_separator)
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each word's kind, hash, text index, and whether the gap before it is one ``NAME_SEPARATORS`` character.

    A word is a run of letters, a number such as ``1,204.5``, or a single ideograph.
    """
    # Expand the German sharp s, the only common letter whose uppercase form is two letters.
    characters = CodePointBuffer(pc.replace_substring(texts, "ß", "ss"))
    classes = characters.map(_classify_character, np.uint8)
    punct_indices = np.flatnonzero(classes == _POINT)
    classes[punct_indices] = np.where(
        (classes[punct_indices - 1] == _DIGIT) & (classes[punct_indices + 1] == _DIGIT),
        _DIGIT,
        _OTHER,
    )
    boundaries = np.flatnonzero(
        (classes != np.roll(classes, 1)) | (classes == _IDEOGRAPH)
    )
    word_segments = np.flatnonzero(classes[boundaries] != _OTHER)
    starts = boundaries[word_segments]
    ends = boundaries[word_segments + 1]

    is_upper = characters.map(str.isupper, bool)
    kinds = np.where(classes[starts] == _DIGIT, NUMBER, WORD).astype(np.int8)
    kinds[is_upper[starts] & ~is_upper[ends - 1]] = NAME
    casefolded = characters.map(
        lambda character: ord(character.casefold()[0]), np.uint64
    )
    follows_separator = (starts == np.roll(ends, 1) + 1) & np.isin(
        characters.points[starts - 1], list(map(ord, NAME_SEPARATORS))
    )
    return (
        kinds,
        RollingHashes(casefolded).of(starts, ends),
        characters.owners(starts),
        follows_separator,
    )


_LEXICON_KINDS = np.array(
    [NUMBER] * len(NUMBER_WORDS) + [UNIT] * 2 * len(UNITS), np.int8
)
_LEXICON_HASHES = _tokenize(
    pa.array([*NUMBER_WORDS, *UNITS, *(f"{unit}s" for unit in UNITS)])
)[1]
_SINGULAR_HASHES = _tokenize(pa.array([*NUMBER_WORDS, *UNITS, *UNITS]))[1]
