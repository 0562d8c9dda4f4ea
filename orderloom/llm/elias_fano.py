"""Elias-Fano encoded trie levels (Pibiri and Venturini 2017) with vectorised key lookup.

All data is stored in flat byte arrays, which may be views of a memory-mapped file.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BYTES_PER_SAMPLE = 64
# Small enough for a batch's arrays to fit in the CPU cache.
_SEARCH_BATCH_SIZE = 2**14


class EliasFano(NamedTuple):
    """A sorted sequence of n integers below u, encoded in about 2 + log2(u / n) bits each.

    `low` stores each value's low bits verbatim. In `high`, the i-th value sets the bit at offset
    i plus its high bits. `index` stores, as 64-bit integers, the low-bit width followed by rank
    samples: the number of set bits before every 64th byte of `high`.
    """

    low: np.ndarray
    high: np.ndarray
    index: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty sorted array of integers."""
        values = np.ascontiguousarray(values, dtype="<i8")
        width = min(max((int(values[-1]) // len(values)).bit_length() - 1, 0), 56)
        low_bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
        )
        low = np.concatenate(
            [
                np.packbits(low_bits.ravel(), bitorder="little"),
                np.zeros(8, dtype=np.uint8),
            ]
        )

        set_bit_offsets = (values >> width) + np.arange(len(values))
        sample_offsets = np.arange(
            0, set_bit_offsets[-1] + 2 + 8 * _BYTES_PER_SAMPLE, 8 * _BYTES_PER_SAMPLE
        )
        high_bits = np.zeros(sample_offsets[-1], dtype=bool)
        high_bits[set_bit_offsets] = True
        index = np.concatenate(
            [[width], np.searchsorted(set_bit_offsets, sample_offsets)]
        ).astype("<i8")
        return cls(low, np.packbits(high_bits, bitorder="little"), index.view(np.uint8))

    @property
    def length(self) -> int:
        return int(self.index.view("<i8")[-1])

    @property
    def width(self) -> int:
        return int(self.index.view("<i8")[0])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self._select(1, positions) - positions) << self.width | self._low_at(
            positions
        )

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Return the position of the first element >= each value, or `length` if there is none."""
        last_bucket = 8 * len(self.high) - self.length - 1
        buckets = np.minimum(values >> self.width, last_bucket)
        target_low_bits = values & (1 << self.width) - 1
        # The k-th zero ends the bucket of values with high bits k. Binary search the low bits within each bucket.
        zero_ranks = np.stack([np.maximum(buckets - 1, 0), buckets])
        starts, ends = self._select(0, zero_ranks) - zero_ranks
        starts[buckets == 0] = 0
        for offset in range(0, len(values), _SEARCH_BATCH_SIZE):
            batch = slice(offset, offset + _SEARCH_BATCH_SIZE)
            starts[batch] = self._bisect(
                starts[batch], ends[batch], target_low_bits[batch]
            )
        return np.where(values >> self.width > last_bucket, self.length, starts)

    def _bisect(
        self, starts: np.ndarray, ends: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the first position in each range whose low bits are >= the target, or the range's end if none are.

        Ranges are sorted by descending step count, so those active at each step size form a contiguous prefix.
        """
        step_counts = np.frexp(ends - starts)[1].astype(np.int8)
        order = np.argsort(-step_counts, kind="stable")
        lower = starts[order] - 1
        upper = ends[order] - 1
        targets = targets[order]
        for power in reversed(range(step_counts.max())):
            num_active = np.count_nonzero(step_counts > power)
            probes = np.minimum(lower[:num_active] + (1 << power), upper[:num_active])
            lower[:num_active] += (probes - lower[:num_active]) * (
                self._low_at(probes) < targets[:num_active]
            )
        positions = np.empty_like(lower)
        positions[order] = lower + 1
        return positions

    def _low_at(self, positions: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            len(self.low) - 7, dtype="<i8", buffer=self.low, strides=(1,)
        )
        bit_offsets = positions * self.width
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        )

    def _select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the offsets in `high` of the ones or zeros with the given ranks, reading only the blocks that span them."""
        if not ranks.size:
            return ranks
        rank_samples = self.index.view("<i8")[1:]
        if not bit:
            rank_samples = (
                np.arange(len(rank_samples)) * 8 * _BYTES_PER_SAMPLE - rank_samples
            )
        first_block, last_block = (
            np.searchsorted(rank_samples, [ranks.min(), ranks.max()], side="right") - 1
        )
        high_bytes = self.high[
            first_block * _BYTES_PER_SAMPLE : (last_block + 1) * _BYTES_PER_SAMPLE
        ]
        bit_offsets = np.flatnonzero(
            np.unpackbits(high_bytes if bit else ~high_bytes, bitorder="little").view(
                bool
            )
        )
        return (
            bit_offsets[ranks - rank_samples[first_block]]
            + first_block * 8 * _BYTES_PER_SAMPLE
        )


class TrieLevel(NamedTuple):
    """One level of a trie. Nodes are numbered in (parent, key) order, and each has a one-byte value in `codes`.

    `pointers` stores the start offset of each parent's children. Keys are sorted only within a parent, so
    each parent's keys are offset by the preceding stored value, which makes `keys` monotonic too.
    """

    pointers: EliasFano
    keys: EliasFano
    codes: np.ndarray

    @classmethod
    def of(
        cls, parents: np.ndarray, keys: np.ndarray, codes: np.ndarray, parent_count: int
    ) -> TrieLevel:
        """Encode distinct nodes that are sorted by parent and key."""
        deltas = np.where(
            np.diff(parents, prepend=-1) > 0, keys + 1, np.diff(keys, prepend=0)
        )
        pointers = np.searchsorted(parents, np.arange(parent_count + 1))
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(np.cumsum(np.concatenate([[0], deltas]))),
            codes,
        )

    @classmethod
    def from_arrays(cls, arrays: list[np.ndarray]) -> TrieLevel:
        return cls(EliasFano(*arrays[:3]), EliasFano(*arrays[3:6]), arrays[6])

    def arrays(self) -> list[np.ndarray]:
        return [*self.pointers, *self.keys, self.codes]

    def find(self, parents: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Look up each parent's child by key. -1 marks a missing node, both in `parents` and in the result."""
        valid_indices = np.flatnonzero(parents >= 0)
        starts, ends = self.pointers.at(
            np.stack([parents[valid_indices], parents[valid_indices] + 1])
        )
        targets = self.keys.at(starts) + keys[valid_indices] + 1
        positions = np.minimum(self.keys.successor(targets), ends)
        nodes = np.full(len(keys), -1)
        nodes[valid_indices] = np.where(
            self.keys.at(positions) == targets, positions - 1, -1
        )
        return nodes

    def codes_of(self, nodes: np.ndarray, otherwise: int) -> np.ndarray:
        codes = np.full(len(nodes), otherwise)
        codes[nodes >= 0] = self.codes[nodes[nodes >= 0]]
        return codes
