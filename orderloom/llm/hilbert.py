"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates in [0, 2**bits).

    Cells with consecutive keys are adjacent, so key ranges preserve spatial locality.
    """
    if coordinates.shape[1] * bits > 63:
        raise ValueError("A key holds at most 63 bits.")
    axes = [axis.astype(np.int64) for axis in coordinates.T]
    # From the coarsest level down, undo the reflection or axis swap that each level applies.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_reflected)
            axes[0] ^= low_mask * is_reflected | swap_mask
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the Hilbert index.
    keys = np.zeros(len(coordinates), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys
