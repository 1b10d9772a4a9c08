"""Shifted Hilbert curves over random projections of the unit sphere."""

from __future__ import annotations

import numpy as np

# Maximum random shift of each curve's grid along every axis, in standard deviations. Shifting lets
# neighbors separated by a cell boundary on one curve share a cell on another.
MAX_SHIFT = 0.25


class ShiftedCurves:
    """``n_curves`` Hilbert curves, each over a grid of ``n_dims`` axes with ``2**bits`` cells each."""

    def __init__(
        self, sample: np.ndarray, n_curves: int, n_dims: int, bits: int, seed: int
    ) -> None:
        """Center and scale the grids using a ``sample`` of unit vectors."""
        rng = np.random.default_rng(seed)
        input_dim = sample.shape[1]
        self.bits = bits
        self._grids = []
        for _ in range(n_curves):
            projection = np.linalg.qr(
                rng.normal(size=(input_dim, min(n_dims, input_dim)))
            )[0]
            projected = sample @ projection
            std = np.maximum(projected.std(axis=0), 1e-6)
            shift = rng.uniform(-MAX_SHIFT, MAX_SHIFT, len(std))
            self._grids.append((projection / std, shift - projected.mean(axis=0) / std))

    def keys(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Return one array per curve, with each vector's Hilbert index as a row of bytes."""
        grid_size = 2**self.bits
        keys = []
        for projection, offset in self._grids:
            # tanh maps normally distributed coordinates roughly uniformly onto the grid.
            coords = (1 + np.tanh(0.8 * (unit_vectors @ projection + offset))) / 2
            keys.append(
                hilbert_keys(np.minimum(coords * grid_size, grid_size - 1), self.bits)
            )
        return keys


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``coords`` as big-endian bytes (Skilling, 2004)."""
    x = coords.T.astype(np.uint32, order="C")
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for bit_mask in bit_masks:
        lower_mask = np.uint32(bit_mask - 1)
        for axis in range(len(x)):
            reflect = (x[axis] & bit_mask) != 0
            swap = np.where(reflect, 0, (x[0] ^ x[axis]) & lower_mask)
            x[0] ^= np.where(reflect, lower_mask, swap)
            x[axis] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    last_axis = x[-1].copy()
    for bit_mask in bit_masks:
        x ^= np.where(last_axis & bit_mask, np.uint32(bit_mask - 1), 0)
    bit_planes = [(x >> bit & 1).astype(np.uint8) for bit in reversed(range(bits))]
    return np.ascontiguousarray(np.packbits(np.concatenate(bit_planes), axis=0).T)
