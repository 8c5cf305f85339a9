"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

The plan depends only on the histogram, so its size and cost are bounded by the window rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences, each with one piece per entry in `lengths` and `free` unused tokens."""

    free: int
    lengths: tuple[int, ...]
    repeats: int


def integer_partitions(
    total: int, depth: int, max_part: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield all partitions of `total` into at most `depth` positive integers, each in descending order."""
    if total == 0:
        yield ()
    elif depth > 0:
        for first in range(min(total, max_part or total), (total - 1) // depth, -1):
            yield from (
                (first, *rest)
                for rest in integer_partitions(total - first, depth - 1, first)
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes the norm of `matrix @ x - target`, using the Lawson-Hanson active-set method."""
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(0, int)
    tolerance = 1e-9 * max(1.0, np.abs(target @ matrix).max())
    for _ in range(3 * matrix.shape[1]):
        gradient = (target - matrix[:, passive_set] @ solution[passive_set]) @ matrix
        gradient[passive_set] = 0
        if gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            unconstrained = np.linalg.solve(columns.T @ columns, target @ columns)
            negative = np.flatnonzero(unconstrained < 0)
            if not len(negative):
                solution[passive_set] = unconstrained
                break
            # Step toward the unconstrained solution until a variable reaches zero, then drop it from the passive set.
            step_sizes = current[negative] / (
                current[negative] - unconstrained[negative]
            )
            solution[passive_set] = np.maximum(
                current + step_sizes.min() * (unconstrained - current), 0
            )
            solution[passive_set[negative[step_sizes.argmin()]]] = 0
            passive_set = np.delete(passive_set, negative[step_sizes.argmin()])
    return solution


def _solve_nnls_patterns(
    remaining: Counter, window: int, depth: int, cells: int
) -> list[PackingPattern]:
    """Select packing patterns by NNLS and subtract their pieces from `remaining` in place.

    Lengths are rounded up to whole cells to keep the problem small. Each selected combination of sizes is then filled
    with the longest remaining piece lengths of those sizes, as long as such pieces are available.
    """
    lengths_by_size = {size: [] for size in range(1, cells + 1)}
    for length in sorted(remaining, reverse=True):
        lengths_by_size[-(-length * cells // window)].append(length)
    histogram = np.array(
        [
            sum(remaining[length] for length in lengths)
            for lengths in lengths_by_size.values()
        ],
        float,
    )
    combinations = list(integer_partitions(cells, depth))
    matrix = np.array(
        [np.bincount(sizes, minlength=cells + 1)[1:] for sizes in combinations], float
    ).T
    # Weight long pieces more heavily: long leftovers are hard to place, while short ones fit any gap.
    weights = np.sqrt(np.arange(1, cells + 1) / cells)
    counts = np.rint(
        non_negative_least_squares(matrix * weights[:, None], histogram * weights)
    )

    def select_lengths(sizes: tuple[int, ...]) -> Counter | None:
        selected = Counter()
        for size in sizes:
            length = next(
                (
                    length
                    for length in lengths_by_size[size]
                    if remaining[length] > selected[length]
                ),
                None,
            )
            if length is None:
                return None
            selected[length] += 1
        return selected

    patterns = []
    for sizes, repeats_needed in zip(combinations, map(int, counts)):
        while repeats_needed and (selected := select_lengths(sizes)):
            repeats = min(
                repeats_needed,
                *(remaining[length] // copies for length, copies in selected.items()),
            )
            remaining.subtract(
                {length: copies * repeats for length, copies in selected.items()}
            )
            patterns.append(
                PackingPattern(
                    window - sum(selected.elements()),
                    tuple(selected.elements()),
                    repeats,
                )
            )
            repeats_needed -= repeats
    return patterns


def _pack_best_fit_decreasing(
    patterns: list[PackingPattern], remaining: Counter, window: int
) -> list[PackingPattern]:
    """Pack the `remaining` pieces, longest first, into the fullest sequences they fit, updating sequences in bulk."""
    patterns = sorted([*patterns, PackingPattern(window, (), remaining.total())])
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            best_fit = patterns.pop(
                bisect_left(patterns, length, key=lambda pattern: pattern.free)
            )
            copies = min(best_fit.free // length, count)
            repeats = min(best_fit.repeats, count // copies)
            insort(
                patterns,
                PackingPattern(
                    best_fit.free - copies * length,
                    best_fit.lengths + (length,) * copies,
                    repeats,
                ),
            )
            if repeats < best_fit.repeats:
                insort(patterns, best_fit._replace(repeats=best_fit.repeats - repeats))
            count -= copies * repeats
    return [pattern for pattern in patterns if pattern.lengths]


def plan_sequences(
    histogram: Mapping[int, int], window: int, *, depth: int = 3, cells: int = 256
) -> list[PackingPattern]:
    """Return patterns that pack exactly the pieces in `histogram`, which maps lengths (1 to `window`) to counts.

    NNLS selects among the combinations of up to `depth` pieces that fill a window quantized into `cells` cells. The
    resulting counts are rounded, and any leftover pieces are packed greedily.
    """
    if not all(1 <= length <= window for length in histogram):
        raise ValueError(f"Pieces must have from 1 to {window} tokens.")
    remaining = Counter(histogram)
    return _pack_best_fit_decreasing(
        _solve_nnls_patterns(remaining, window, depth, min(cells, window)),
        remaining,
        window,
    )
