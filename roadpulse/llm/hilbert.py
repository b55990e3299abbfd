"""Hilbert space-filling curve, which orders all cells of a grid so that consecutive cells are adjacent."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell using the algorithm of Skilling (2004).

    `coordinates` has one row per cell, with values below 2 ** `bits`. The total across all axes must fit in 63 bits.
    """
    axes = coordinates.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            # Rotate or reflect the cell's sub-cube to match the orientation in which the curve enters it.
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved coordinate bits are the Gray code of the Hilbert index.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
