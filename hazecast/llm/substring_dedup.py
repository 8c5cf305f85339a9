"""Deduplicate word sequences using one FM-index per shard.

Each shard from `repeats` gets a word-level index. Backward search over its passages then gives their matching
statistics: the length of the longest match ending at a given word that also occurs elsewhere. Every match at least
one window long is flagged as a duplicate, except for the first in corpus order to map to its index interval.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazecast.llm.arrays import concat_ranges
from hazecast.llm.fm_index import FmIndex
from hazecast.llm.repeats import (
    TARGET_SHARD_SIZE,
    WORDS,
    deduplicate_passages,
    remove_repeats,
    expand_repeat_mask,
)
from hazecast.llm.words import split_words


def _count_searches_per_key(keys: np.ndarray, is_matched: np.ndarray) -> np.ndarray:
    """Return each key's search count at its first occurrence and 0 at later ones. Unmatched searches count as 1."""
    search_counts = (~is_matched).astype(np.int64)
    matched_indices = np.flatnonzero(is_matched)
    _, first_indices, key_counts = np.unique(
        keys[matched_indices], return_index=True, return_counts=True
    )
    search_counts[matched_indices[first_indices]] = key_counts
    return search_counts


def repeated_sequences(passages: pa.Array, length: int) -> np.ndarray:
    """Return a mask of the sequences of `length` words that also occur earlier."""
    distinct_passages, passage_indices = deduplicate_passages(passages)
    words, offsets = split_words(distinct_passages)
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    index = FmIndex(word_ids, offsets)
    window_counts = np.diff(offsets) - length + 1

    # Prefilter: one search rules out a whole passage if the words common to all its windows occur nowhere else.
    overlap_lengths = np.maximum(length - window_counts + 1, 0)
    overlap_matches = index.matching_statistics(
        word_ids, offsets[:-1] + length, overlap_lengths
    )
    is_candidate = np.repeat(overlap_matches.lengths == overlap_lengths, window_counts)

    is_repeated = np.zeros(len(is_candidate), bool)
    ends = concat_ranges(offsets[:-1], window_counts)[is_candidate] + length
    matches = index.matching_statistics(word_ids, ends, np.full(len(ends), length))
    is_repeated[is_candidate] = (
        _count_searches_per_key(matches.ranks, matches.lengths == length) == 0
    )
    return expand_repeat_mask(is_repeated, window_counts, passage_indices)


def remove_repeated_words(
    docs_df: DataFrame, *, min_words: int = 20, crowd: int = TARGET_SHARD_SIZE
) -> DataFrame:
    """Remove every word covered by a sequence of `min_words` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Earlier means in a smaller `doc_id`, or at a smaller
    offset in the same document. Returns one row per document with `doc_id`, `n_words`, `n_removed`, the removed
    `spans` as word offsets, and `text`, the remaining words joined by single spaces. `crowd` is the target number of
    passages per shard.

    A null text has no words, and a text with fewer than `min_words` keeps them all. See `corpus` for other edge cases.
    """
    result_df = remove_repeats(
        docs_df, WORDS, min_words, repeated_sequences, crowd
    ).withColumnRenamed("n_units", "n_words")
    return result_df.withColumn("text", col("kept").cast("string")).drop("kept")
