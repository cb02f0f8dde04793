"""Utilities for processing whole texts in Arrow UDFs, in chunks of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 2**18

# An odd multiplier (2^64 divided by the golden ratio) and its inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF after :func:`sanitize_text`, once per chunk from :func:`iter_chunks`."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )
        # Python workers are reused across tasks, and Arrow's pool would retain freed memory while they are idle.
        pa.default_memory_pool().release_unused()
        return results

    # Nondeterministic, so the optimizer does not evaluate the UDF once for a filter and again for the projection.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        sanitize_text(text)
    )


def iter_chunks(values: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole strings, each exceeding ``chunk_bytes`` by at most its last string."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


class CodePointBuffer:
    """A chunk of texts concatenated into one array of code points, with a newline after each text."""

    def __init__(self, texts: pa.Array) -> None:
        strings = texts.to_pylist()
        self.points = np.frombuffer(
            "\n".join([*strings, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        self.borders = np.cumsum([0, *(len(string) + 1 for string in strings)])
        self._alphabet = np.flatnonzero(np.bincount(self.points))

    def map(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through ``func``, calling it only once per distinct character."""
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [
            func(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup.take(self.points)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be sorted ascending."""
        return np.repeat(
            np.arange(len(self.borders) - 1),
            np.diff(np.searchsorted(positions, self.borders)),
        )


class RollingHashes:
    """Rolling hashes over an array. Equal subarrays get the same 64-bit hash regardless of their offset."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values.astype(np.uint64, copy=False) * _powers(_HASH_BASE, len(values)),
            out=self._sums[1:],
        )
        self._to_origin = _powers(_HASH_BASE_INVERSE, len(values))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each subarray ``values[start:end]``."""
        hashes = (self._sums[ends] - self._sums[starts]) * self._to_origin[starts]
        for _ in range(2):
            hashes *= np.uint64(_HASH_BASE)
            hashes ^= hashes >> np.uint64(32)
        return hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
