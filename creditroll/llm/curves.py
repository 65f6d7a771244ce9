"""Shifted Hilbert curves over vector projections (Liao, Lopez and Leutenegger, 2001)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from creditroll.llm.arrays import build_list_array, bytes_to_strings

_BITS_PER_AXIS = 16


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid point as a row of big-endian bytes (Skilling, 2004)."""
    axes = np.array(points.T, np.uint32, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits = np.uint32(2**level - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits
            swap_mask = (axes[0] ^ axis) & (low_bits ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T


def vectors_to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


class HilbertCurves(NamedTuple):
    """Hilbert curves with a shared ``centre`` and per-curve ``projections`` and grid ``shifts``."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    def keys(self, vectors: pa.ListArray) -> pa.ListArray:
        """Return each vector's key on every curve. Sorting the keys bytewise gives the order along a curve."""
        projected = np.einsum(
            "vd,cda->vca",
            vectors_to_matrix(vectors) - self.centre,
            self.projections,
            optimize=True,
        )
        # arctan maps all values, including outliers, monotonically onto half the grid, leaving room for the shift.
        grid = np.minimum(
            (np.arctan(projected) / (2 * np.pi) + 0.25 + self.shifts)
            * 2**_BITS_PER_AXIS,
            2**_BITS_PER_AXIS - 1,
        )
        keys = hilbert_keys(grid.reshape(-1, grid.shape[-1]), _BITS_PER_AXIS)
        binary_keys = bytes_to_strings(
            keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1], pa.binary()
        )
        return build_list_array(binary_keys, np.full(len(vectors), len(self.shifts)))


def fit_curves(
    sample: np.ndarray, n_curves: int, n_axes: int, seed: int = 0
) -> HilbertCurves:
    """Fit curves with random orthogonal projections biased towards the highest-variance directions of ``sample``."""
    rng = np.random.default_rng(seed)
    n_axes = min(n_axes, sample.shape[1])
    centre = np.median(sample, axis=0)
    centred = sample - centre
    directions = centred / np.maximum(
        np.linalg.norm(centred, axis=1, keepdims=True), 1e-300
    )
    axes, _ = np.linalg.qr(
        directions.T @ (directions @ rng.normal(size=(n_curves, len(centre), n_axes)))
    )
    rotations, _ = np.linalg.qr(rng.normal(size=(n_curves, n_axes, n_axes)))
    projections = axes @ rotations
    scale = 2 * np.quantile(np.abs(centred @ projections), 0.9) or 1.0
    return HilbertCurves(
        centre, projections / scale, rng.uniform(0, 0.5, (n_curves, n_axes))
    )
