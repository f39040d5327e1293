"""Sort keys that order vectors along randomly projected and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

# Maximum random shift, as a fraction of the coordinate range.
_SHIFT = 0.5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell. ``cells[a]`` holds the coordinates on axis ``a``.

    Follows Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = ((axis >> level) & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    index = np.zeros_like(axes[0])
    parity = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> level) & 1
            index = (index << 1) | parity
    return index


@dataclass(frozen=True)
class Curves:
    """``count`` Hilbert curves, each over its own projection to ``axes`` dimensions, with ``bits`` per coordinate."""

    count: int = 16
    axes: int = 15
    bits: int = 4
    seed: int = 0

    def __post_init__(self):
        if min(self.count, self.axes, self.bits) < 1 or self.axes * self.bits > 63:
            raise ValueError(
                "count, axes and bits must be positive, and axes times bits at most 63"
            )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute a sort key per unit vector and curve. Trailing zero components don't affect the key."""
        rng = np.random.default_rng(self.seed)
        shifts = rng.uniform(0, _SHIFT, self.count * self.axes)
        projected = unit_vectors @ rng.standard_normal(
            (unit_vectors.shape[1], self.count * self.axes)
        )
        # Unit vector projections are standard normal, so this approximate normal CDF makes them near-uniform on (0, 1).
        quantiles = 1 / (1 + np.exp(-1.702 * projected))
        cells = (quantiles + shifts) / (1 + _SHIFT) * (1 << self.bits)
        return hilbert_index(
            np.ascontiguousarray(cells.T).reshape(self.axes, self.count, -1), self.bits
        ).T
