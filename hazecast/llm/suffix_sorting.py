"""Sort strings and suffixes by iteratively refining groups of ties. A rank is the number of strictly smaller items."""

import numpy as np

from hazecast.llm.arrays import run_start_mask, uint64_at_each_offset, concat_ranges


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element, return the start index of its run of equal values and whether that run is longer than one."""
    is_run_start = run_start_mask(values)
    run_starts = np.maximum.accumulate(np.arange(len(values)) * is_run_start)
    return run_starts, ~(is_run_start & np.append(is_run_start[1:], True))


def _break_ties(
    ranks: np.ndarray, tied_indices: np.ndarray, keys: np.ndarray, key_bits: int
) -> np.ndarray:
    """Rank tied items within their groups by `keys`, updating `ranks` in place. Return the indices still tied."""
    keys = (ranks[tied_indices] << key_bits) | keys
    order = np.argsort(keys)
    tied_indices = tied_indices[order]
    keys = keys[order]
    group_ranks = keys >> key_bits
    run_starts, is_tied = _runs(keys)
    ranks[tied_indices] = group_ranks + run_starts - _runs(group_ranks)[0]
    return tied_indices[is_tied]


def string_ranks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the lexicographic ranks of the byte strings `data[start:end]`, comparing a few bytes per pass."""
    # Each sort key packs the current rank, the next chunk of bytes, and a 3-bit count of the valid bytes in that chunk.
    chunk_size = (60 - len(starts).bit_length()) // 8
    packed_bytes = uint64_at_each_offset(data)
    ranks = np.zeros(len(starts), np.int64)
    tied_indices = np.arange(len(starts))
    depth = 0
    lengths = ends - starts
    while len(tied_indices):
        n_valid_bytes = np.minimum(lengths[tied_indices] - depth, chunk_size)
        padding_bits = 8 * (chunk_size - n_valid_bytes)
        chunks = (
            (packed_bytes[starts[tied_indices] + depth] >> (64 - 8 * chunk_size)).view(
                np.int64
            )
            >> padding_bits
            << padding_bits
        )
        tied_indices = _break_ties(
            ranks, tied_indices, (chunks << 3) | n_valid_bytes, 8 * chunk_size + 3
        )
        depth += chunk_size
        tied_indices = tied_indices[lengths[tied_indices] >= depth]
    return ranks


def concat_with_terminators(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the rows of a ragged array into one text. Return the text and each symbol's position in it.

    Row i is followed by terminator i, and symbol values are shifted so that they sort after all terminators.
    """
    rows = np.arange(len(offsets) - 1)
    positions = concat_ranges(offsets[:-1] + rows, np.diff(offsets))
    text = np.empty(len(symbols) + len(rows), np.int64)
    text[positions], text[offsets[1:] + rows] = symbols + len(rows), rows
    return text, positions


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of a text from `concat_with_terminators`, using prefix doubling."""
    ranks = np.zeros(len(text), np.int64)
    tied_indices = _break_ties(ranks, np.arange(len(text)), text, 32)
    depth = 1
    while len(tied_indices):
        tied_indices = _break_ties(ranks, tied_indices, ranks[tied_indices + depth], 32)
        depth *= 2
    return ranks
