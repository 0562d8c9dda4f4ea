"""Hamming-distance search over bit-sliced 64-bit fingerprints, stored in blocks of 64.

Bit plane k of a block is one machine word holding bit k of each fingerprint, so a single bitwise
operation updates 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from orderloom.llm.cluster import concat_ranges, run_boundaries

LANES = 64
_ALL_ONES = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 2**14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes per block, indexed by (plane, block). Unused lanes are zero-padded."""
    padded = np.zeros(-(-len(fingerprints) // LANES) * LANES, dtype="<u8")
    padded[: len(fingerprints)] = fingerprints
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs (i, j), with j in [starts[i], ends[i]), whose fingerprints differ in at most `radius` bits.

    Pairs are yielded in batches of bounded size, regardless of the total number of matches.
    """
    planes = to_bit_planes(fingerprints)
    first_blocks = starts // LANES
    block_counts = np.where(ends > starts, (ends - 1) // LANES - first_blocks + 1, 0)
    for batch_start, batch_end in pairwise(
        run_boundaries(np.cumsum(block_counts) // _BLOCKS_PER_BATCH)
    ):
        query_indices = np.repeat(
            np.arange(batch_start, batch_end), block_counts[batch_start:batch_end]
        )
        blocks = concat_ranges(
            first_blocks[batch_start:batch_end], block_counts[batch_start:batch_end]
        )
        lane_masks = _low_lanes_mask(
            ends[query_indices] - blocks * LANES
        ) & ~_low_lanes_mask(starts[query_indices] - blocks * LANES)
        match_indices, match_masks = _scan(
            planes, fingerprints[query_indices], blocks, lane_masks, radius
        )
        mask_indices, lanes = np.divmod(
            np.flatnonzero(
                np.unpackbits(match_masks.view(np.uint8), bitorder="little")
            ),
            LANES,
        )
        yield query_indices[match_indices[mask_indices]], blocks[
            match_indices[mask_indices]
        ] * LANES + lanes


def _low_lanes_mask(counts: np.ndarray) -> np.ndarray:
    return np.where(
        counts >= LANES,
        _ALL_ONES,
        ~(_ALL_ONES << counts.clip(0, LANES - 1).astype(np.uint64)),
    )


def _scan(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block and return the indices and lane masks of the comparisons with matches.

    The distance counters are also bit-sliced. They start at an offset so that a lane overflows exactly
    when its distance exceeds the radius. A block is pruned once all its candidate lanes have overflowed.
    """
    counter_width = max(radius.bit_length(), 1)
    initial_count = 2**counter_width - 1 - radius
    counters = [
        np.full(len(queries), _ALL_ONES * (initial_count >> digit & 1), dtype=np.uint64)
        for digit in range(counter_width)
    ]
    candidate_indices = np.arange(len(queries))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ (queries >> bit & 1) * _ALL_ONES
            for bit in (plane, plane + 1)
        )
        # A carry-save adder consumes two planes and propagates a single carry.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for digit in range(1, counter_width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            candidate_indices, queries, blocks, lane_masks = (
                candidate_indices[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counters = [counter[active] for counter in counters]
            if not len(active):
                break
    return candidate_indices, lane_masks
