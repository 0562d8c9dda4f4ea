"""One shard of a trigram model, stored as a memory-mapped trie with Elias-Fano encoded levels.

    last word -+- next word                        discounted bigram probability
               +- previous word -- next word       discounted trigram probability

Nodes at the two context levels store the backoff weight for the next lower order. All probabilities
are quantized to one byte on a logarithmic scale.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from orderloom.llm.cluster import run_boundaries
from orderloom.llm.elias_fano import TrieLevel
from orderloom.storage.files import generate_unique_name

CERTAIN, IMPOSSIBLE = 0, 255
# Quantization steps are finest near 1, where the backoff weights lie, and extend down to 1e-14.
_LOG_STEPS = 14 * (np.arange(IMPOSSIBLE) / (IMPOSSIBLE - 1)) ** 2
PROBABILITIES = np.append(10.0**-_LOG_STEPS, 0.0)


def quantize(probabilities: np.ndarray) -> np.ndarray:
    """Return the index of the nearest `PROBABILITIES` entry for each positive probability."""
    return np.searchsorted(
        (_LOG_STEPS[1:] + _LOG_STEPS[:-1]) / 2, -np.log10(probabilities)
    ).astype(np.uint8)


class SmoothedNgrams(NamedTuple):
    """N-grams after absolute discounting. `parents` gives each n-gram's column index in `contexts`.

    Each context has a distinct successor count (`variety`) and a quantized backoff weight (`spare`).
    Each n-gram has a quantized discounted probability (`own`).
    """

    contexts: np.ndarray
    variety: np.ndarray
    spare: np.ndarray
    parents: np.ndarray
    words: np.ndarray
    own: np.ndarray


def apply_discounting(
    counts: np.ndarray, discount: float, get_context_totals: Callable[..., np.ndarray]
) -> SmoothedNgrams:
    """Apply absolute discounting to sorted (context words, word, count) records.

    `get_context_totals` must return the global count for contexts that span shards, and at most that count for others.
    """
    is_new_context = np.diff(counts[:-2], axis=1, prepend=-1).any(axis=0)
    parents = np.cumsum(is_new_context) - 1
    bounds = run_boundaries(parents)
    contexts = counts[:-2, bounds[:-1]]
    num_successors = np.diff(bounds)
    totals = np.maximum(
        np.add.reduceat(counts[-1], bounds[:-1]), get_context_totals(*contexts)
    )
    # N-grams whose count is discounted to zero don't need a node.
    retained = np.flatnonzero(counts[-1] > discount)
    discounted = (counts[-1, retained] - discount) / totals[parents[retained]]
    backoff = quantize(discount * num_successors / totals)
    return SmoothedNgrams(
        contexts,
        num_successors,
        backoff,
        parents[retained],
        counts[-2, retained],
        quantize(discounted),
    )


class Trie(NamedTuple):
    last_words: TrieLevel
    bigrams: TrieLevel
    histories: TrieLevel
    trigrams: TrieLevel

    @classmethod
    def of(cls, bigrams: SmoothedNgrams, trigrams: SmoothedNgrams) -> Trie:
        """Build a trie from bigrams with context (last word) and trigrams with context (last word, previous word)."""
        context_indices, trigram_parents = np.unique(
            trigrams.parents, return_inverse=True
        )
        last, prev = trigrams.contexts[:, context_indices]
        roots = np.union1d(bigrams.contexts[0], last)
        bigram_roots = np.searchsorted(roots, bigrams.contexts[0])
        backoff = np.full(len(roots), CERTAIN, dtype=np.uint8)
        backoff[bigram_roots] = bigrams.spare
        return cls(
            TrieLevel.of(np.zeros_like(roots), roots, backoff, 1),
            TrieLevel.of(
                bigram_roots[bigrams.parents], bigrams.words, bigrams.own, len(roots)
            ),
            TrieLevel.of(
                np.searchsorted(roots, last),
                prev,
                trigrams.spare[context_indices],
                len(roots),
            ),
            TrieLevel.of(
                trigram_parents, trigrams.words, trigrams.own, len(context_indices)
            ),
        )

    @classmethod
    def open(cls, uri: str) -> Trie:
        """Memory-map the file without copying. On a non-local filesystem, read this shard into memory instead."""
        filesystem, path = fs.FileSystem.from_uri(uri)
        source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        with source:
            levels = pa.ipc.open_file(source).get_batch(0).columns
        views = (
            [np.frombuffer(part.as_buffer(), np.uint8) for part in level]
            for level in levels
        )
        return cls(*map(TrieLevel.from_arrays, views))

    def save(self, uri: str) -> None:
        """Write the file atomically. Task retries are idempotent because they write the same bytes."""
        columns = [
            pa.array([part.tobytes() for part in level.arrays()], pa.large_binary())
            for level in self
        ]
        batch = pa.record_batch(columns, names=self._fields)
        filesystem, path = fs.FileSystem.from_uri(uri)
        temp_path = f"{path}.{generate_unique_name()}.pending"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, path)

    def roots(self, last: np.ndarray) -> np.ndarray:
        """Return the root node for each last word. Consecutive duplicates are looked up only once."""
        bounds = run_boundaries(last)
        words = last[bounds[:-1]]
        return np.repeat(
            self.last_words.find(np.zeros_like(words), words), np.diff(bounds)
        )

    def bigram(
        self, roots: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return quantized codes for each bigram's discounted probability and its backoff weight to unigrams."""
        discounted = self.bigrams.codes_of(self.bigrams.find(roots, word), IMPOSSIBLE)
        return discounted, self.last_words.codes_of(roots, CERTAIN)

    def trigram(
        self, roots: np.ndarray, prev: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return quantized codes for each trigram's discounted probability and its backoff weight to bigrams."""
        histories = self.histories.find(roots, prev)
        discounted = self.trigrams.codes_of(
            self.trigrams.find(histories, word), IMPOSSIBLE
        )
        return discounted, self.histories.codes_of(histories, CERTAIN)
