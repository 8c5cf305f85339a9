"""Deduplicate byte strings using suffix arrays built by prefix-free parsing (Boucher et al., 2019).

A shard from `repeats` contains similar passages, so it is highly repetitive. A rolling hash splits it into phrases
that start and end with a trigger string. No phrase suffix longer than a trigger is a prefix of another, so suffixes
of the text can be ordered by their phrase suffixes, with ties broken by the sequences of phrases that follow. Only
the dictionary of distinct phrases and the short parse have to be sorted.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from hazecast.llm.arrays import (
    run_start_mask,
    flat_bytes,
    counts_to_offsets,
    row_indices,
    concat_ranges,
    rolling_hashes,
)
from hazecast.llm.repeats import (
    BYTES,
    TARGET_SHARD_SIZE,
    deduplicate_passages,
    remove_repeats,
    expand_repeat_mask,
)
from hazecast.llm.suffix_sorting import (
    string_ranks,
    suffix_ranks,
    concat_with_terminators,
)

TRIGGER_BYTES = 4
# Average distance between triggers, in bytes.
TRIGGER_SPACING = 16


def _split_phrases(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase starts and ends for non-empty strings. Adjacent phrases in a string overlap by one trigger."""
    triggers = np.flatnonzero(
        rolling_hashes(data, TRIGGER_BYTES) < (1 << 64) // TRIGGER_SPACING
    )
    starts = np.sort(np.concatenate([triggers, offsets[:-1]]))
    starts = starts[run_start_mask(starts)]
    string_indices = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = (starts == offsets[string_indices]) | (
        starts + TRIGGER_BYTES < offsets[string_indices + 1]
    )
    starts = starts[in_bounds]
    string_ends = offsets[string_indices[in_bounds] + 1]
    next_starts = np.append(starts[1:], len(data))
    return starts, np.where(
        next_starts < string_ends, next_starts + TRIGGER_BYTES, string_ends
    )


def _build_phrase_dictionary(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct phrases as a ragged byte array, and the parse: each phrase's index in that dictionary."""
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(ends - starts)),
        pa.py_buffer(data[concat_ranges(starts, ends - starts)]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return *flat_bytes(encoded.dictionary), encoded.indices.to_numpy()


def suffix_order(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the indices that sort `positions` by suffix. Requires ascending positions and non-empty strings."""
    starts, ends = _split_phrases(data, offsets)
    dictionary, dictionary_offsets, parse = _build_phrase_dictionary(data, starts, ends)
    phrase_indices = row_indices(
        np.diff(np.searchsorted(positions, starts), append=len(positions))
    )
    phrase_suffix_starts = (
        dictionary_offsets[parse[phrase_indices]] + positions - starts[phrase_indices]
    )

    # The dictionary's suffix array only needs whole phrases and the phrase suffixes that some position maps to.
    is_needed = np.zeros(len(dictionary), bool)
    is_needed[phrase_suffix_starts] = is_needed[dictionary_offsets[:-1]] = True
    suffix_starts = np.flatnonzero(is_needed)
    suffix_ends = np.repeat(
        dictionary_offsets[1:],
        np.diff(np.searchsorted(suffix_starts, dictionary_offsets)),
    )
    dictionary_ranks = np.empty(len(dictionary), np.int64)
    dictionary_ranks[suffix_starts] = string_ranks(
        dictionary, suffix_starts, suffix_ends
    )

    ranked_parse, parse_positions = concat_with_terminators(
        dictionary_ranks[dictionary_offsets[parse]], np.searchsorted(starts, offsets)
    )
    next_suffix_ranks = suffix_ranks(ranked_parse)[parse_positions + 1]
    return np.argsort(
        (dictionary_ranks[phrase_suffix_starts] << 32)
        | next_suffix_ranks[phrase_indices]
    )


def repeated_strings(passages: pa.Array, length: int) -> np.ndarray:
    """Return a mask of the `length`-byte strings that also occur earlier. Duplicates are adjacent in suffix order."""
    distinct_passages, passage_indices = deduplicate_passages(passages)
    data, offsets = flat_bytes(distinct_passages)
    window_counts = np.diff(offsets) - length + 1
    positions = concat_ranges(offsets[:-1], window_counts)
    order = suffix_order(data, offsets, positions)
    sorted_windows = (
        sliding_window_view(data, length)[positions[order]].view(f"S{length}").ravel()
    )
    is_repeated = np.ones(len(positions), bool)
    is_repeated[
        np.minimum.reduceat(order, np.flatnonzero(run_start_mask(sorted_windows)))
    ] = False
    return expand_repeat_mask(is_repeated, window_counts, passage_indices)


def remove_repeated_bytes(
    docs_df: DataFrame, *, min_bytes: int = 100, crowd: int = TARGET_SHARD_SIZE
) -> DataFrame:
    """Remove every UTF-8 byte covered by a string of `min_bytes` bytes that also occurs earlier in the corpus.

    Earlier means in a smaller `doc_id`, or at a smaller offset in the same document. Returns one row per document with
    `doc_id`, `n_bytes`, `n_removed`, the removed `spans` as byte offsets, the `kept` bytes, and their decoded `text`,
    where a partially removed character becomes U+FFFD. `crowd` is the target number of passages per shard.

    A null text has no bytes, and a text shorter than `min_bytes` is unchanged. See `corpus` for other edge cases.
    """
    result_df = remove_repeats(
        docs_df, BYTES, min_bytes, repeated_strings, crowd
    ).withColumnRenamed("n_units", "n_bytes")
    return result_df.withColumn("text", make_valid_utf8(col("kept").cast("string")))
