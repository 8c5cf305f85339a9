"""Batch-encode texts to token ids using a tokenizer file from the `tokenizers` library."""

import os
from itertools import batched, chain
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from hazecast.llm.arrays import counts_to_offsets, concat_ranges
from hazecast.llm.words import split_words

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Size limit for each worker's cache of encoded words.
MAX_CACHE_BYTES = 64 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_ENCODE_BATCH_SIZE = 64
_PROBE_TEXT = " It's  TWO\tWords,\n\nand... 42 (more?). \r\n"


def _import_tokenizer_class() -> type["Tokenizer"]:
    """Import the optional `tokenizers` dependency lazily, so that all other operators work without it."""
    from tokenizers import Tokenizer

    return Tokenizer


def _to_ragged(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), counts_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _scatter_arrays(*parts: tuple[np.ndarray, pa.Array]) -> pa.Array:
    """Merge `(indices, array)` pairs into one array, placing each element at its given index."""
    indices, arrays = zip(*parts)
    return pa.concat_arrays(arrays).take(np.argsort(np.concatenate(indices)))


class TextEncoder:
    """Encodes whole texts inside Spark tasks. The file is read once and broadcast, so executors do not need it."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        # Each worker reuses its copy of a broadcast value across tasks, so it also serves as a per-worker cache.
        self._state = spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
        )

    @property
    def _tokenizer(self) -> "Tokenizer":
        state = self._state.value
        if "tokenizer" not in state:
            # Avoid CPU oversubscription: Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["tokenizer"] = _import_tokenizer_class().from_str(state["definition"])
            state["tokenizer"].no_truncation()
            state["tokenizer"].no_padding()
        return state["tokenizer"]

    def _id_lists(self, texts: list[str]) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        batches = (
            encode(batch, add_special_tokens=False)
            for batch in batched(texts, _ENCODE_BATCH_SIZE)
        )
        return pa.array(
            (encoding.ids for encoding in chain.from_iterable(batches)), _TOKEN_IDS_TYPE
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of `texts` as a ragged array, without adding special tokens."""
        return _to_ragged(self._id_lists(texts.to_pylist()))


class WordEncoder(TextEncoder):
    """Produces the same ids as `TextEncoder` several times faster by caching them per word.

    Requires a tokenizer that uses an end-of-word suffix and ignores case and whitespace. A text's ids are then the
    concatenated ids of its words and their trailing punctuation, so a previously seen word only needs a cache lookup.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        super().__init__(spark, tokenizer_file)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        probe = pa.array([_PROBE_TEXT])
        if not np.array_equal(self.encode(probe)[0], super().encode(probe)[0]):
            raise ValueError(
                "This tokenizer's ids depend on white space or case; use a TextEncoder."
            )

    def _ids_of_letter_runs(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words as joined texts, which is cheaper, then split the ids at end-of-word tokens.

        Falls back to encoding words individually unless there is exactly one end-of-word token per word.
        """
        ids = self._id_lists(
            [" ".join(batch) for batch in batched(words, _ENCODE_BATCH_SIZE)]
        ).flatten()
        word_ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        return (
            pa.ListArray.from_arrays(np.append(0, word_ends), ids)
            if len(word_ends) == len(words)
            else self._id_lists(words)
        )

    def _ids_of_new(self, words: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        return _scatter_arrays(
            (
                np.flatnonzero(is_alpha),
                self._ids_of_letter_runs(words.filter(is_alpha).to_pylist()),
            ),
            (
                np.flatnonzero(~is_alpha),
                self._id_lists(words.filter(~is_alpha).to_pylist()),
            ),
        )

    def _ids_of_distinct(self, words: pa.Array) -> pa.ListArray:
        cached_words, cached_ids = self._state.value.get(
            "memo", (pa.array([], words.type), pa.array([], _TOKEN_IDS_TYPE))
        )
        # It is cheaper to build the hash table on the smaller side (the input words) and probe it with the cache.
        word_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        is_cache_miss = np.ones(len(words), bool)
        is_cache_miss[word_indices[cache_hits]] = False
        new_words = words.filter(is_cache_miss)
        new_ids = self._ids_of_new(new_words)
        if cached_words.nbytes + cached_ids.nbytes < MAX_CACHE_BYTES:
            updated_cache = pa.concat_arrays(
                [cached_words, new_words]
            ), pa.concat_arrays([cached_ids, new_ids])
            self._state.value["memo"] = updated_cache
        return _scatter_arrays(
            (word_indices[cache_hits], cached_ids.take(cache_hits)),
            (np.flatnonzero(is_cache_miss), new_ids),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = split_words(
            pc.replace_substring_regex(texts, "([A-Za-z])([.,;:!?])", r"\1 \2")
        )
        encoded_words = words.dictionary_encode()
        # Lowercase only alphabetic words, since special tokens are matched case-sensitively.
        distinct_words = encoded_words.dictionary
        normalized_words = pc.if_else(
            pc.utf8_is_alpha(distinct_words),
            pc.ascii_lower(distinct_words),
            distinct_words,
        ).dictionary_encode()
        ids, id_offsets = _to_ragged(self._ids_of_distinct(normalized_words.dictionary))
        word_indices = normalized_words.indices.to_numpy()[
            encoded_words.indices.to_numpy()
        ]
        token_counts = np.diff(id_offsets)[word_indices]
        return (
            ids[concat_ranges(id_offsets[word_indices], token_counts)],
            counts_to_offsets(token_counts)[offsets],
        )
