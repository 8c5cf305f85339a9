"""Vectorized word tokenization and shingling, with results stored as ragged arrays."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.arrays import (
    run_start_mask,
    hash_strings,
    counts_to_offsets,
    row_indices,
    concat_ranges,
    rolling_hashes,
)


class Shingles(NamedTuple):
    """Each text's distinct shingles as sorted 64-bit hashes, with their occurrence counts in that text."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and each text's offsets into them."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.large_string(), safe=False))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(non_empty), counts_to_offsets(non_empty)[offsets]


def compute_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash every run of `width` consecutive words. A shorter text yields one shingle, or none if it has no words."""
    words, offsets = split_words(texts)
    lengths = np.diff(offsets)
    starts = counts_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hash_strings(words)

    sizes = np.maximum(lengths - width + 1, lengths > 0)
    hashes = rolling_hashes(padded, width)[concat_ranges(starts[:-1], sizes)]
    bounds = counts_to_offsets(sizes)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    run_starts = np.flatnonzero(run_start_mask(hashes, row_indices(sizes)))
    return Shingles(
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
        np.searchsorted(run_starts, bounds),
    )
