"""Order vectors along several shifted Hilbert curves (Liao, Lopez and Leutenegger 2001)."""

from dataclasses import dataclass

import numpy as np

from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_AXES = 20
_KEY_BITS = 62
_MAX_SHIFT = 0.25
# With this slope, a rescaled tanh approximates the standard normal CDF.
_NORMAL_SLOPE = 0.85


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given one row per axis (Skilling 2004)."""
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip_mask ^= (axes[-1] >> level & 1) * ((1 << level) - 1)
    axes ^= flip_mask
    keys = np.zeros_like(flip_mask)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    return keys


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves, each with its own random projection and grid shift.

    An extra coordinate maps all vectors onto a sphere whose `radius` is the maximum norm. This
    reduces maximum inner product search to nearest neighbour search (Bachrach et al. 2014).
    """

    radius: float
    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, n_curves: int, seed: int
    ) -> "Curves":
        """Draw random orthogonal axes, centred and scaled so the sample fills the grid evenly."""
        rng = np.random.default_rng(seed)
        points = _project_to_sphere(sample / radius)
        n_dims = points.shape[1]
        n_axes = min(n_dims, _MAX_AXES)
        axes = np.linalg.qr(rng.normal(size=(n_curves, n_dims, n_axes)))[0]
        std = np.maximum((points @ axes).std(axis=1, keepdims=True), 1e-12)
        shifts = rng.uniform(0, _MAX_SHIFT, (n_curves, 1, n_axes))
        return cls(radius, points.mean(axis=0), axes / std, shifts)

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return one row of keys per curve. Queries are normalized, as only their direction matters."""
        scales = np.where(is_query, np.linalg.norm(vectors, axis=1), self.radius)
        projected = (
            _project_to_sphere(vectors / scales[:, None]) - self.centre
        ) @ self.projections
        shifted = (0.5 + 0.5 * np.tanh(_NORMAL_SLOPE * projected) + self.shifts) / (
            1 + _MAX_SHIFT
        )
        bits = _KEY_BITS // projected.shape[2]
        return hilbert_keys(
            np.ascontiguousarray(shifted.transpose(2, 0, 1)) * 2**bits, bits
        )


def _project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    squared_residual = np.maximum(1 - (vectors**2).sum(axis=1, keepdims=True), 0)
    return np.hstack([vectors, np.sqrt(squared_residual)])
