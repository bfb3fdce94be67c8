"""Sort keys that order vectors along multiple Hilbert curves, each with its own rotated and shifted projection."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

AXIS_BITS = 16
# Grid extent on each side of the mean, in standard deviations. Points outside it are clipped to the edge.
PROJECTION_RANGE = 4.0


def hilbert_keys(coordinates: np.ndarray, bits: int = AXIS_BITS) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, as a row of big-endian bytes.

    Based on Skilling, "Programming the Hilbert curve": starting at the coarsest level, the lower bits are
    inverted or swapped to match the orientation of their sub-cube, which yields the Gray code of the index.
    """
    axes = coordinates.T.astype(np.uint32)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint32(2**level - 1)
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    gray_code = np.concatenate(
        [(axes >> level).astype(np.uint8) & 1 for level in reversed(range(bits))]
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)


@dataclass(frozen=True)
class HilbertCurves:
    """Per-curve projections into the unit cube: curve `n` uses `(vector - centre) @ projections[n] + shifts[n]`."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_curves: int, n_axes: int, seed: int = 0
    ) -> HilbertCurves:
        """Fit the centre and scale to `sample`, and draw a random projection and shift for each curve.

        Directions come from random rotations, so the curves cover different subspaces. The shifts offset
        the cell boundaries, so nearby points that are far apart on one curve are close on another.
        """
        rng = np.random.default_rng(seed)
        width = sample.shape[1]
        n_axes = min(n_axes, width)
        centre = sample.mean(axis=0)
        axes_per_rotation = min(width // n_axes, n_curves) * n_axes
        n_rotations = math.ceil(n_curves * n_axes / axes_per_rotation)
        rotations = [
            np.linalg.qr(rng.normal(size=(width, axes_per_rotation)))[0]
            for _ in range(n_rotations)
        ]
        directions = np.stack(
            np.split(np.hstack(rotations)[:, : n_curves * n_axes], n_curves, axis=1)
        )
        std_dev = float(np.sqrt(np.mean((sample - centre) ** 2))) or 1.0
        shifts = 0.5 + rng.uniform(-0.5, 0.5, (n_curves, n_axes)) / (
            2 * PROJECTION_RANGE
        )
        return cls(centre, directions / (2 * PROJECTION_RANGE * std_dev), shifts)

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        unit_coordinates = np.nan_to_num(
            (vectors - self.centre) @ self.projections[curve] + self.shifts[curve]
        )
        return hilbert_keys(
            np.clip(unit_coordinates * 2**AXIS_BITS, 0, 2**AXIS_BITS - 1)
        )
