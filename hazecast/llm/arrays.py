"""Hashing and index arithmetic on ragged arrays.

A ragged array is a flat array of values and `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each value, given the row lengths in `counts`."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` over all i."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any of `columns` differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of an Arrow string or binary array as a ragged array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def uint64_at_each_offset(data: np.ndarray) -> np.ndarray:
    """Return the big-endian uint64 at each byte offset from 0 to `len(data)` inclusive, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=1)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. The strings must be non-empty."""
    data, offsets = flat_bytes(strings)
    lengths = np.diff(offsets)
    blocks = uint64_at_each_offset(data)

    def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            (blocks[starts] >> (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_RATIO_64
        )

    hashes = hash_blocks(offsets[:-1], lengths)
    multi_block_rows = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[multi_block_rows] - 1) // 8
    rows = np.repeat(multi_block_rows, extra_block_counts)
    block_offsets = 8 * concat_ranges(1, extra_block_counts)
    np.add.at(
        hashes,
        rows,
        hash_blocks(offsets[rows] + block_offsets, lengths[rows] - block_offsets),
    )
    return mix64(hashes)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` values, computed by doubling the window size."""
    hashes = values.astype(np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (
            hashes[:-step] * pow(GOLDEN_RATIO_64, current_width, 1 << 64)
            + hashes[step:]
        )
        current_width += step
    return mix64(hashes + GOLDEN_RATIO_64)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
