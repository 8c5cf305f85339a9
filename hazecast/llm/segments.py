"""Maximal-scoring segments (Ruzzo and Tompa, 1999) and their significance (Karlin and Altschul, 1990)."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Caps the score of a document with no segments, so that every rejection is backed by a specific passage.
_MAX_BASE_RATE = 0.25
# Standard deviations of the priors that regularize the fitted parameters toward their theoretical values.
_LOG_DECAY_SPREAD, _LOG_RATE_SPREAD = 0.3, 2.0


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores at its start (`low`) and end (`high`).

    `lower` is the index of the nearest earlier candidate with a smaller `low`.
    """

    start: int
    end: int
    low: float
    high: float
    lower: int


def _maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Compute maximal segments from each positive score's position and the cumulative scores before and after it."""
    candidates: list[_Candidate] = []
    for position, low, high in positive_steps:
        start, prev_index = position, len(candidates) - 1
        while True:
            while prev_index >= 0 and candidates[prev_index].low >= low:
                prev_index = candidates[prev_index].lower
            if prev_index < 0 or candidates[prev_index].high >= high:
                break
            merged = candidates[prev_index]
            del candidates[prev_index:]
            start = merged.start
            low = merged.low
            prev_index = merged.lower
        candidates.append(_Candidate(start, position + 1, low, high, prev_index))
    return [
        Segment(candidate.start, candidate.end, candidate.high - candidate.low)
        for candidate in candidates
    ]


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal segments of a score sequence, in order. Runs in linear time."""
    positions = np.flatnonzero(scores > 0)
    if not len(positions):
        return []
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    return _maximal_segments(
        zip(
            positions.tolist(),
            prefix_sums[positions].tolist(),
            prefix_sums[positions + 1].tolist(),
        )
    )


@dataclass(frozen=True)
class ExtremeValues:
    """Gumbel distribution of the maximum segment score.

    Under the null model, n scores are expected to contain `rate * n * exp(-decay * s)` segments scoring above s.
    """

    decay: float
    rate: float
    base_rate: float

    def surprise(
        self, scores: np.ndarray | float, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return the negative log of the E-value, the number of segments expected to score this high by chance."""
        return self.decay * scores - np.log(self.rate * lengths)

    def probability(self, neg_log_evalue: np.ndarray | float) -> np.ndarray:
        """Return the probability that a sequence is positive, combining the base rate with its significance."""
        return self.base_rate + (1 - self.base_rate) * np.exp(-np.exp(-neg_log_evalue))

    @classmethod
    def fit(
        cls,
        best_scores: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        drift: float,
        weights: np.ndarray | int = 1,
    ) -> "ExtremeValues":
        """Fit the parameters to boolean `labels` from each sequence's best segment score (0 if it has no segments).

        For true log-odds that decrease by `drift` per step between rare positive scores, theory gives a decay of 1 and
        a rate of `drift`. The grid search is centered on those values and returns them if the labels are uninformative.
        """
        has_segment, weights = best_scores > 0, np.broadcast_to(weights, len(labels))
        base_rate = min(
            _MAX_BASE_RATE,
            (weights[labels & ~has_segment].sum() + 0.5)
            / (weights[~has_segment].sum() + 1),
        )
        best_scores, lengths, labels, weights = (
            values[has_segment] for values in (best_scores, lengths, labels, weights)
        )

        def build_distribution(z_scores: tuple[float, float]) -> ExtremeValues:
            decay, rate = np.exp(
                np.multiply(z_scores, (_LOG_DECAY_SPREAD, _LOG_RATE_SPREAD))
            )
            return cls(float(decay), float(drift * rate), float(base_rate))

        def log_posterior(z_scores: tuple[float, float]) -> float:
            candidate = build_distribution(z_scores)
            probs = candidate.probability(candidate.surprise(best_scores, lengths))
            # Labels are noisy, so add an epsilon to keep any single label from having zero likelihood.
            return (
                weights @ np.log(np.where(labels, probs, 1 - probs) + 1e-3)
                - np.square(z_scores).sum() / 2
            )

        grid = np.linspace(-5, 5, 41)
        return build_distribution(
            max(
                ((decay_z, rate_z) for decay_z in grid[::2] for rate_z in grid),
                key=log_posterior,
            )
        )
