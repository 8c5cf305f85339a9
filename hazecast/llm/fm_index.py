"""FM-index (Ferragina and Manzini, 2000) over integer symbols, with vectorized batch search."""

from typing import NamedTuple

import numpy as np

from hazecast.llm.arrays import counts_to_offsets
from hazecast.llm.suffix_sorting import suffix_ranks, concat_with_terminators


class _BitVector:
    """Bit vector with constant-time rank queries at 25% space overhead.

    Stores an absolute popcount per 65,536-bit superblock and a 16-bit relative popcount per 64-bit word.
    """

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<i8")
        ranks = counts_to_offsets(np.bitwise_count(self._words.view(np.uint64)))
        self._coarse = ranks[:-1:1024].copy()
        self._fine = (
            ranks[:-1] - self._coarse[np.arange(len(self._words)) >> 10]
        ).astype(np.uint16)
        self.zeros = len(bits) - int(ranks[-1])
        self.nbytes = self._words.nbytes + self._coarse.nbytes + self._fine.nbytes

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        rank_in_word = np.bitwise_count(
            (self._words.take(word_idx) << (64 - (positions & 63))).view(np.uint64)
        )
        return self._coarse.take(word_idx >> 10) + (
            self._fine.take(word_idx) + rank_in_word
        )


class WaveletTree:
    """Integer sequence stored as one bit vector per bit position, in the pointerless wavelet matrix layout."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        values = values.astype(np.uint32)
        for shift in reversed(range(int(values.max()).bit_length())):
            bits = (values & (1 << shift)) != 0
            self._levels.append((shift, _BitVector(bits)))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        self.nbytes = sum(bits.nbytes for _, bits in self._levels)

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's leaf offset plus its rank, the number of times it occurs before the given position."""
        for shift, bits in self._levels:
            ones = bits.ones_before(positions)
            zeros = positions - ones
            positions = zeros + ((values >> shift) & 1) * (ones + bits.zeros - zeros)
        return positions


class Matches(NamedTuple):
    """Per-query results: the match length, the rank of the first matching suffix and the number of matching suffixes."""

    lengths: np.ndarray
    ranks: np.ndarray
    occurrences: np.ndarray


class FmIndex:
    """FM-index over the rows of a ragged array of symbols. The alphabet must be 0, 1, 2, ... with no gaps.

    Stores only the Burrows-Wheeler transform, as a wavelet tree, and one offset per symbol. The text and the suffix
    array are not retained. Equal strings are identified by mapping to the same suffix array interval.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        text, positions = concat_with_terminators(symbols, offsets)
        bwt = np.zeros(len(text), np.int64)
        bwt[suffix_ranks(text)[positions + 1]] = symbols + 1
        self._size = len(text)
        self._preceding = WaveletTree(bwt)

        c_table = len(offsets) - 1 + counts_to_offsets(np.bincount(symbols))[:-1]
        alphabet = np.arange(len(c_table))
        self._leaf_shifts = (
            c_table - self._preceding.descend(alphabet + 1, np.zeros_like(alphabet))
        ).astype(np.int32)
        self.nbytes = self._preceding.nbytes + self._leaf_shifts.nbytes

    def _extend(self, intervals: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Run one backward search step: prepend a symbol to each match and return the new suffix array intervals."""
        return (
            self._preceding.descend(symbols + 1, intervals) + self._leaf_shifts[symbols]
        )

    def matching_statistics(
        self, symbols: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray
    ) -> Matches:
        """Find the longest repeated substring ending just before each of `ends`, up to `max_lengths` symbols long.

        `symbols` must be the sequence that was indexed, and no maximum length may extend past the start of its row.
        """
        lengths = np.zeros(len(ends), np.int64)
        bounds = np.repeat([[0], [self._size]], len(ends), axis=1)
        active, depth = np.flatnonzero(max_lengths > 0), 0
        while len(active):
            depth += 1
            intervals = self._extend(
                bounds.take(active, axis=1), symbols[ends[active] - depth]
            )
            # Every substring matches itself, so a repeat needs more than one occurrence.
            repeated = np.flatnonzero(intervals[1] - intervals[0] > 1)
            active = active[repeated]
            lengths[active], bounds[:, active] = depth, intervals.take(repeated, axis=1)
            active = active[max_lengths[active] > depth]
        return Matches(lengths, bounds[0], bounds[1] - bounds[0])
