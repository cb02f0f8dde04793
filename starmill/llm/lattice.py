"""Word segmentation lattices over a fixed token vocabulary, with the forward-backward algorithm.

Under a unigram model (Kudo, ACL 2018), a segmentation's probability is the product of its token probabilities,
and a word's is the sum over its segmentations. Each step processes one position, vectorized across many words.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


class Vocabulary:
    """A trie of byte-level tokens. Every single byte is a token, so every word has a segmentation."""

    def __init__(self, tokens: Iterable[bytes]) -> None:
        all_tokens = {*tokens, *(bytes([byte]) for byte in range(256))} - {b""}
        token_ids = {
            token: token_id for token_id, token in enumerate(sorted(all_tokens))
        }
        prefixes = {
            token[:length] for token in all_tokens for length in range(len(token) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        self.size = len(all_tokens)
        self.piece_at = np.array(
            [token_ids.get(prefix, -1) for prefix in nodes], np.int32
        )

        # With breadth-first numbering, the n-th branch leads to node n, so 256 bits per node encode the trie.
        branches = np.zeros(256 * len(nodes), bool)
        branches[
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix]
        ] = True
        self._branches = np.packbits(branches, bitorder="little").view("<u8")
        counts = np.bitwise_count(self._branches)
        self._first_child = 1 + np.cumsum(counts, dtype=np.int32) - counts

    def descend(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``nodes`` that have a branch for their next byte, and the matching child nodes."""
        block_indices = 4 * nodes + (next_bytes >> 6)
        branches = self._branches.take(block_indices)
        masks = np.uint64(1) << (next_bytes & 63)
        matched = np.flatnonzero((branches & masks) != 0)
        children = self._first_child.take(block_indices) + np.bitwise_count(
            branches & (masks - np.uint64(1))
        )
        return matched, children[matched]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a vocabulary from a tiktoken rank file, by default ``VOCABULARY_FILE`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return Vocabulary(
        base64.b64decode(line.split()[0])
        for line in file.read_bytes().splitlines()
        if line.strip()
    )


class Lattice:
    """Segmentation lattice for a batch of words. Each token occurrence is an edge between two byte positions."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        lengths = pc.binary_length(words).to_numpy().astype(np.int64)
        # Pad each word with one byte so that its end position differs from the next word's start.
        data = np.frombuffer(b" ".join([*words.to_pylist(), b""]), np.uint8)
        self._lengths = lengths
        self._positions = len(data)
        self._lasts = np.cumsum(lengths + 1) - 1
        self._firsts = self._lasts - lengths

        # Each entry holds at most one edge per word, and entries are in topological order.
        self._edges: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        starts, word_ends = self._firsts, self._lasts
        while (active := starts < word_ends).any():
            starts = starts[active]
            word_ends = word_ends[active]
            self._add_edges(data, starts, word_ends, vocabulary)
            starts = starts + 1

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute ``[word, model]`` log likelihoods from ``[token, model]`` log probabilities.

        Uses the forward algorithm to sum over all segmentations.
        """
        return self._forward(log_probabilities)[self._lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return each token's expected count under a single model, weighting the words by ``frequencies``."""
        forward = self._forward(log_probabilities)
        scale = np.repeat(np.log(frequencies) - forward[self._lasts], self._lengths + 1)
        backward = np.full(self._positions, -np.inf)
        backward[self._lasts] = 0
        counts = np.zeros(len(log_probabilities))
        for starts, ends, token_ids in reversed(self._edges):
            suffix_scores = log_probabilities[token_ids] + backward[ends]
            backward[starts] = np.logaddexp(backward[starts], suffix_scores)
            np.add.at(
                counts,
                token_ids,
                np.exp(forward[starts] + suffix_scores + scale[starts]),
            )
        return counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.full(
            (self._positions, *log_probabilities.shape[1:]),
            -np.inf,
            log_probabilities.dtype,
        )
        forward[self._firsts] = 0
        for starts, ends, token_ids in self._edges:
            prefix_scores = forward.take(starts, axis=0) + log_probabilities.take(
                token_ids, axis=0
            )
            forward[ends] = np.logaddexp(forward.take(ends, axis=0), prefix_scores)
        return forward

    def _add_edges(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        word_ends: np.ndarray,
        vocabulary: Vocabulary,
    ) -> None:
        """Traverse the trie from one start position per word, adding an edge for each matching token."""
        ends = starts
        nodes = np.zeros(len(starts), np.int32)
        length = 0
        while len(ends):
            matched, nodes = vocabulary.descend(nodes, data[ends])
            ends = ends[matched] + 1
            word_ends = word_ends[matched]
            length = length + 1
            token_ids = vocabulary.piece_at.take(nodes)
            terminal = np.flatnonzero(token_ids >= 0)
            self._edges.append(
                (ends[terminal] - length, ends[terminal], token_ids[terminal])
            )
            active = np.flatnonzero(ends < word_ends)
            ends = ends[active]
            word_ends = word_ends[active]
            nodes = nodes[active]
