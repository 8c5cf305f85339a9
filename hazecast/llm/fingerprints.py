"""Weighted MinHash document fingerprints using improved consistent weighted sampling (Ioffe, 2010).

The probability that two fingerprints match on a sample equals the generalised Jaccard similarity of the documents'
term weights: the sum of the element-wise minimums divided by the sum of the maximums. `fingerprint` and
`fingerprint_similarity` are row-level column expressions, so they need no shuffle and are unaffected by ids,
duplicate rows and other columns.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_size,
    length,
    lit,
    regexp_extract_all,
    zip_with,
)

from hazecast.llm.arrays import GOLDEN_RATIO_64, mix64
from hazecast.llm.batches import map_texts
from hazecast.llm.words import compute_shingles

SAMPLE_DTYPE = np.dtype(">u2")
SAMPLE_HEX_DIGITS = 2 * SAMPLE_DTYPE.itemsize

# Bit pattern of float32 1.0. Filling its 23-bit mantissa gives a value in [1, 2).
_ONE = np.float32(1).view(np.uint32)
_FRACTION_BITS = 23


def _hash_to_uniform(seeds: np.ndarray, multiplier: np.uint32) -> np.ndarray:
    """Map each 32-bit seed to a deterministic uniform value in (0, 1) using multiply-shift hashing."""
    bits = seeds * multiplier
    bits >>= 32 - _FRACTION_BITS
    bits |= _ONE
    return bits.view(np.float32) - (1 - 2.0 ** -(_FRACTION_BITS + 1))


def weighted_samples(
    terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray, samples: int
) -> np.ndarray:
    """Compute 16-bit samples per row of a ragged array of 64-bit hashes with positive weights. Empty rows get zeros."""
    _, unique_idx, pair_ids = np.unique(
        terms + mix64(weights.view(np.uint64)), return_index=True, return_inverse=True
    )
    log_weights = np.log(weights[unique_idx]).astype(np.float32)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    key_seeds, *seeds = mix64(
        terms[unique_idx] + np.arange(6, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
    ).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, 1 + samples, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
            np.uint32
        )
        | 1
    )

    # Positive floats sort by bit pattern, so a single int64 minimum yields both the smallest `arrival` and its term.
    entries = np.empty(len(unique_idx), [("pair", "<i4"), ("arrival", "<f4")])
    entries["pair"] = np.arange(len(unique_idx))
    signatures = np.zeros((len(offsets) - 1, samples), SAMPLE_DTYPE)
    for sample_idx, multiplier in enumerate(multipliers):
        r1, r2, c1, c2, shift = (_hash_to_uniform(seed, multiplier) for seed in seeds)
        # Both are Gamma(2, 1) distributed, as the sum of two exponential variables.
        spacing = -np.log(r1 * r2)
        scale = -np.log(c1 * c2)
        step = np.floor(log_weights / spacing + shift)
        entries["arrival"] = scale * np.exp(spacing * (shift - step - 1))
        min_idx = np.minimum.reduceat(
            entries.view("<i8").take(pair_ids), offsets[nonempty_rows]
        ).astype(np.int32)
        sample_keys = (key_seeds[min_idx].astype(np.int64) << 32) + step[
            min_idx
        ].astype(np.int64)
        signatures[nonempty_rows, sample_idx] = mix64(
            sample_keys.view(np.uint64) + multiplier
        )
    return signatures


def fingerprint(text: Column, *, samples: int = 64, shingle_words: int = 1) -> Column:
    """Compute the fingerprint of a text, encoded as four hex digits per sample.

    Terms are lowercased shingles of `shingle_words` whitespace-separated words. Each is weighted by 1 + ln(count), so
    frequent terms count for more without dominating. A text that is null or has no words gets an all-zero fingerprint.
    """

    def compute_signatures(texts: pa.Array) -> list[str]:
        terms = compute_shingles(pc.utf8_lower(texts), shingle_words)
        signatures = weighted_samples(
            terms.hashes, 1 + np.log(terms.counts), terms.offsets, samples
        )
        return [row.tobytes().hex() for row in signatures]

    return map_texts(text, compute_signatures, "string")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two equal-length fingerprints, or null if either is null."""
    pattern = lit(f".{{{SAMPLE_HEX_DIGITS}}}")
    matches = zip_with(
        *(regexp_extract_all(side, pattern, 0) for side in (left, right)),
        lambda a, b: a == b,
    )
    return array_size(array_remove(matches, False)) / (length(left) / SAMPLE_HEX_DIGITS)
