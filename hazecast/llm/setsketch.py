"""SetSketch (Ertl, 2021): MinHash minima on a logarithmic scale, truncated to 16-bit registers."""

import numpy as np

from hazecast.llm.arrays import GOLDEN_RATIO_64, mix64, row_indices

# With a base this close to 1, the register collision probability is almost exactly the Jaccard similarity.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

# Log-likelihood ratio cutoff. A pair at the threshold exceeds it with a probability below one in a million.
_TAIL_BOUND = 14.0
_POINT_BATCH_SIZE = 1 << 15
_SLOT_BITS = 24


def compute_set_sketches(
    elements: np.ndarray, sizes: np.ndarray, registers: int
) -> np.ndarray:
    """Return one row of registers per set in a ragged array of 64-bit hashes. An empty set yields all zeros.

    Each element seeds an ascending sequence of points with exponential spacings. Each point is assigned to a random
    register, which keeps its minimum. An element stops early once its points exceed all registers of its set, so
    a large set costs little more than one point per element.
    """
    minima = np.full((len(sizes), registers), np.inf)
    set_indices = row_indices(sizes)
    last_points = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        n_steps = min(registers, max(1, _POINT_BATCH_SIZE // len(elements)))
        random_bits = mix64(
            elements
            + np.arange(n_drawn, n_drawn + n_steps, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
        )
        spacings = -np.log(
            ((random_bits >> _SLOT_BITS).view(np.int64) + 0.5) / 2 ** (64 - _SLOT_BITS)
        )
        spacings[0] += last_points
        points = spacings if n_steps == 1 else np.cumsum(spacings, axis=0)
        slots = (
            (random_bits & (2**_SLOT_BITS - 1)).view(np.int64) * registers
        ) >> _SLOT_BITS
        np.minimum.at(
            minima.ravel(), (set_indices * registers + slots).ravel(), points.ravel()
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_points = points[-1, active]
        n_drawn = n_drawn + n_steps
    levels = np.floor(1 - np.log(minima / (RATE * registers)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def choose_band_width(registers: int, threshold: float, max_miss_rate: float) -> int:
    """Return the most registers per LSH band with a false negative rate of at most `max_miss_rate` at `threshold`."""
    widths = [
        n
        for n in range(1, registers + 1)
        if (1 - threshold**n) ** (registers // n) <= max_miss_rate
    ]
    if not widths:
        raise ValueError(
            f"{registers} registers are too few to find a similarity of {threshold} that reliably."
        )
    return widths[-1]


class JointEstimate:
    """Estimates the Jaccard similarity between one set and several others from their registers and cardinalities."""

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._above = np.count_nonzero(registers > other_registers, axis=1)
        self._below = np.count_nonzero(registers < other_registers, axis=1)
        self._equal = len(registers) - self._above - self._below
        self._share = size / (size + other_sizes)

    def most_likely(self) -> np.ndarray:
        """Return the maximum-likelihood similarities, using the closed form that holds for a base near 1."""
        u, v = self._share, 1 - self._share
        left = u * u * (self._equal + self._below)
        right = v * v * (self._equal + self._above)
        root = np.sqrt(
            (left - right) ** 2 + 4 * self._above * self._below * (u * v) ** 2
        )
        return (left + right - root) / (
            2 * u * v * (self._equal + self._above + self._below)
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        u, v = self._share, 1 - self._share
        p_above, p_below = (
            -np.log1p((b * similarity - a) * (BASE - 1) / BASE) / np.log(BASE)
            for a, b in ((u, v), (v, u))
        )
        outcomes = (
            (self._above, p_above),
            (self._below, p_below),
            (self._equal, 1 - p_above - p_below),
        )
        return sum(
            count * np.log(np.maximum(prob, np.finfo(float).tiny))
            for count, prob in outcomes
        )

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return False where the set sizes or a likelihood-ratio test rule out a similarity of `threshold` or more."""
        mle = self.most_likely()
        min_share = np.minimum(self._share, 1 - self._share)
        is_plausible = (mle >= threshold) | (
            self.log_likelihood(mle) - self.log_likelihood(threshold) < _TAIL_BOUND
        )
        return is_plausible & (min_share / (1 - min_share) > threshold - 1e-9)
