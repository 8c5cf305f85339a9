"""Find the maximal repeats within each of many sequences using a suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes that start with the same repeated string are adjacent in the suffix array and form an *LCP interval*, whose
depth is the length of their longest common prefix. That prefix cannot be extended to the right. If the suffixes are not
all preceded by the same symbol, it cannot be extended to the left either, and is a *maximal repeat*.
"""

from typing import NamedTuple

import numpy as np

from hazecast.llm.arrays import run_start_mask, counts_to_offsets, row_indices
from hazecast.llm.suffix_sorting import suffix_ranks, concat_with_terminators


class Spans(NamedTuple):
    """Sorted, disjoint spans within rows, with exclusive ends."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Repeats(NamedTuple):
    """Each maximal repeat's row, length and number of occurrences, and the `spans` that all occurrences cover."""

    rows: np.ndarray
    lengths: np.ndarray
    occurrences: np.ndarray
    spans: Spans


def _match_lengths(text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of distinct suffixes, comparing chunks of doubling width."""
    lengths, active, width = np.zeros(len(left), np.int64), np.arange(len(left)), 1
    while len(active):
        offsets = lengths[active, None] + np.arange(width)
        mismatches = np.not_equal(
            *(
                text.take(starts[active, None] + offsets, mode="clip")
                for starts in (left, right)
            )
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active = active[~has_mismatch]
        width = min(2 * width, 1 + len(text) // max(len(active), 1))
    return lengths


def build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix (LCP) of each suffix in `suffix_array` and its predecessor.

    `text` must be terminated as by `concat_with_terminators`. If two adjacent suffixes are preceded by the same symbol,
    their LCP is one less than that of the pair starting one position earlier. Only the other, irreducible pairs are
    compared, which takes O(n log n) steps on any text (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    irreducible = np.flatnonzero(run_start_mask(text[suffix_array - 1]))[1:]
    starts = suffix_array[irreducible]
    match_ends = np.arange(len(text))
    match_ends[starts] += _match_lengths(text, starts, suffix_array[irreducible - 1])
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest previous smaller value for each positive value. The first value must be 0.

    This is a vectorized search of a segment tree of block minima: each index ascends until its left sibling contains a
    smaller value, then descends to that value.
    """
    levels, indices_by_level = [values], []
    active = np.flatnonzero(values)
    while len(active):
        blocks = active >> len(indices_by_level)
        minima = levels[-1]
        has_smaller_left = (blocks & 1 == 1) & (minima[blocks - 1] < values[active])
        indices_by_level.append(active[has_smaller_left])
        active = active[~has_smaller_left]
        levels.append(np.minimum.reduceat(minima, np.arange(0, len(minima), 2)))
    result = np.zeros(len(values), np.int64)
    for level, indices in enumerate(indices_by_level):
        blocks = (indices >> level) - 1
        for minima in reversed(levels[:level]):
            blocks = 2 * blocks + (minima[2 * blocks + 1] < values[indices])
        result[indices] = blocks
    return result


def _covered_spans(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the intervals `[i, i + lengths[i])` and return the starts and ends of the resulting spans."""
    positions = np.arange(len(lengths))
    is_covered = np.maximum.accumulate(positions + lengths) > positions
    boundaries = np.flatnonzero(np.diff(is_covered, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def find_maximal_repeats(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int
) -> Repeats:
    """Find the maximal repeats of at least `min_length` symbols within each row of a ragged array. They may overlap."""
    # Remap each row to a disjoint alphabet, so all rows can share one suffix array without repeats crossing rows.
    remapped_symbols = np.unique(
        (row_indices(np.diff(offsets)) << 32) | symbols, return_inverse=True
    )[1]
    text = concat_with_terminators(remapped_symbols, offsets)[0]
    row_starts = offsets + np.arange(len(offsets))
    suffix_array = np.empty(len(text), np.int64)
    suffix_array[suffix_ranks(text)] = np.arange(len(text))

    # Boundary i lies between suffix array entries i - 1 and i, and belongs to the LCP interval of depth lcp[i].
    lcp = np.append(build_lcp_array(text, suffix_array), 0)
    lcp[lcp < min_length] = 0
    boundaries = np.flatnonzero(lcp)
    starts = _previous_smaller(lcp)[boundaries]
    ends = len(text) - _previous_smaller(lcp[::-1])[len(text) - boundaries]
    left_context_runs = counts_to_offsets(run_start_mask(text[suffix_array - 1]))
    is_maximal = left_context_runs[ends] > left_context_runs[starts + 1]
    lcp[boundaries[~is_maximal]] = 0
    boundaries, starts, ends = (
        boundaries[is_maximal],
        starts[is_maximal],
        ends[is_maximal],
    )
    distinct = np.unique((starts << 32) | ends, return_index=True)[1]

    # An occurrence not adjacent to any boundary of its interval is contained in an occurrence of a longer repeat.
    repeat_lengths = np.empty(len(text), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    span_starts, span_ends = _covered_spans(repeat_lengths)
    span_rows, rows = (
        np.searchsorted(row_starts, pos, "right") - 1
        for pos in (span_starts, suffix_array[starts[distinct]])
    )
    spans = Spans(
        span_rows,
        span_starts - row_starts[span_rows],
        span_ends - row_starts[span_rows],
    )
    return Repeats(rows, lcp[boundaries[distinct]], (ends - starts)[distinct], spans)
