"""Shard a corpus so that identical windows are co-located, then remove the duplicates found in each shard.

A window is a fixed number of consecutive bytes or words. Its *anchor* is its minimizer: the minimum hash of the
k-grams inside it, so identical windows have the same anchor. Consecutive windows with the same anchor form a
*passage*. A passage whose anchor occurs only once cannot contain a duplicate and is not shuffled. The rest are
partitioned by anchor into shards, where a text index finds exact duplicates. Hashes are used only for partitioning,
so collisions do not affect the result.

Shards are capped at roughly a target number of passages, so a skewed anchor is salted across several shards. Each one
flags its own duplicates and forwards only its first occurrences to the next pass. That pass repartitions them using
longer k-grams, which separates passages that only shared a short one. The longest k-gram is the whole window, so from
then on every pass reduces an anchor's remaining passages by a factor of the shard size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from hazecast.llm.arrays import (
    run_start_mask,
    flat_bytes,
    hash_strings,
    row_indices,
    concat_ranges,
    rolling_hashes,
    rolling_min,
)
from hazecast.llm.batches import map_groups, map_chunks
from hazecast.llm.corpus import select_unique_texts
from hazecast.llm.staging import stage, staged
from hazecast.llm.words import split_words

# Target number of passages per shard.
TARGET_SHARD_SIZE = 1000
_WINDOW_BATCH_SIZE = 1 << 15

# Takes passages in corpus order and the window size. Returns an ordered mask of the windows that also occur earlier.
Search = Callable[[pa.Array, int], np.ndarray]


@dataclass(frozen=True)
class TextUnit:
    """The unit in which window sizes are measured, such as bytes or words.

    `codes` encodes a batch of texts as a ragged array with one integer per unit. `split` splits a single text into
    units, and `join` concatenates consecutive units with `separator` between them.
    """

    codes: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    separator: bytes


def _word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(texts)
    return hash_strings(words), offsets


BYTES = TextUnit(flat_bytes, bytes, bytes, b"")
WORDS = TextUnit(_word_codes, bytes.split, b" ".join, b" ")


def deduplicate_passages(passages: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct passages in order of first occurrence, and each input passage's index into them.

    The share of duplicates in a shard grows with the corpus, and duplicates are the slowest for a text index to sort.
    """
    encoded = passages.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def expand_repeat_mask(
    is_repeated: np.ndarray, window_counts: np.ndarray, passage_indices: np.ndarray
) -> np.ndarray:
    """Expand the distinct passages' repeat mask to all passages. Every window of a duplicate passage is flagged."""
    mask = np.repeat(
        ~run_start_mask(np.maximum.accumulate(passage_indices)),
        window_counts[passage_indices],
    )
    mask[~mask] = is_repeated
    return mask


def _anchor_runs(
    codes: np.ndarray, window_size: int, kgram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of windows sharing an anchor, return its start, its anchor, and whether the anchor recurs in it."""
    batch_results = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
    kgrams_per_window = window_size - kgram_size + 1
    # Batches overlap by one window so that a recurrence at a batch boundary is detected.
    for batch_start in range(0, len(codes) - window_size + 1, _WINDOW_BATCH_SIZE):
        kgram_hashes = rolling_hashes(
            codes[batch_start : batch_start + _WINDOW_BATCH_SIZE + window_size],
            kgram_size,
        )
        minimizers = rolling_min(kgram_hashes, kgrams_per_window)
        is_run_start = run_start_mask(minimizers)
        starts = np.flatnonzero(is_run_start)
        is_recurrence = ~is_run_start & (
            kgram_hashes[kgrams_per_window - 1 :] == minimizers
        )
        batch_results.append(
            (
                batch_start + starts,
                minimizers[starts],
                np.logical_or.reduceat(is_recurrence, starts),
            )
        )
    starts, anchors, has_recurrence = map(np.concatenate, zip(*batch_results))
    run_indices = np.flatnonzero(run_start_mask(anchors))
    return (
        starts[run_indices],
        anchors[run_indices],
        np.logical_or.reduceat(has_recurrence, run_indices),
    )


def _find_anchored_passages(
    fragments_df: DataFrame, unit: TextUnit, window_size: int, kgram_size: int
) -> DataFrame:
    """Return each text fragment's passages without content: `anchor`, `first` window and number of `windows`."""

    def find_passages(batch: pa.RecordBatch) -> dict:
        codes, offsets = unit.codes(batch["content"])
        run_starts, anchors, has_recurrence = _anchor_runs(
            codes, window_size, kgram_size
        )
        # Runs were computed over the concatenated fragments, so split them at fragment boundaries.
        boundaries = np.sort(np.concatenate([run_starts, offsets]))
        starts, rows = (
            boundaries[:-1],
            np.searchsorted(offsets[:-1], boundaries[:-1], side="right") - 1,
        )
        ends = np.minimum(boundaries[1:], offsets[rows + 1] - window_size + 1)
        starts, ends, rows = (values[starts < ends] for values in (starts, ends, rows))
        run_indices = np.searchsorted(run_starts, starts, side="right") - 1

        # Periodic text produces unbounded runs that repeat their own windows. Split such a run into its first window
        # and passages of bounded length, which also makes its anchor occur more than once.
        origins = starts - (window_size - 1) * has_recurrence[run_indices]
        passage_counts = -((origins - ends) // window_size)
        starts, ends, rows, run_indices, origins = (
            values.repeat(passage_counts)
            for values in (starts, ends, rows, run_indices, origins)
        )
        aligned_starts = origins + window_size * concat_ranges(0, passage_counts)
        passage_starts = np.maximum(aligned_starts, starts)
        return {
            "anchor": anchors[run_indices].view(np.int64),
            "doc_id": batch["doc_id"].to_numpy()[rows],
            "start": batch["start"].to_numpy()[rows],
            "first": passage_starts - offsets[rows],
            "windows": np.minimum(aligned_starts + window_size, ends) - passage_starts,
        }

    return map_chunks(
        fragments_df,
        find_passages,
        "anchor long, doc_id long, start int, first int, windows int",
        "content",
    )


def _extract_passages(
    annotated_df: DataFrame, unit: TextUnit, window_size: int
) -> DataFrame:
    """Explode each fragment's `passages` array into one row per passage, including its content."""

    def explode_passages(batch: pa.RecordBatch) -> dict:
        passage_counts = batch["passages"].value_lengths().to_numpy()
        passages = batch["passages"].flatten()
        rows = row_indices(passage_counts)
        starts = passages.field("first").to_numpy()
        ends = starts + passages.field("windows").to_numpy() + window_size - 1
        units = [unit.split(content) for content in batch["content"].to_pylist()]
        return {
            name: passages.field(name) for name in ("anchor", "shards", "windows")
        } | {
            "doc_id": batch["doc_id"].to_numpy()[rows],
            "start": batch["start"].to_numpy()[rows] + starts,
            "content": [
                unit.join(units[row][start:end])
                for row, start, end in zip(
                    rows.tolist(), starts.tolist(), ends.tolist()
                )
            ],
        }

    schema = (
        "anchor long, shards long, windows int, doc_id long, start int, content binary"
    )
    return map_chunks(annotated_df, explode_passages, schema, "content")


def _find_shared_passages(
    fragments_df: DataFrame,
    unit: TextUnit,
    window_size: int,
    kgram_size: int,
    shard_size: int,
) -> DataFrame:
    """Return the passages whose anchor occurs more than once, with the number of `shards` that anchor needs."""
    with staged(
        _find_anchored_passages(fragments_df, unit, window_size, kgram_size)
    ) as anchors_df:
        shared_anchors_df = anchors_df.groupBy("anchor").count().filter("count > 1")
        shared_anchors_df = stage(
            shared_anchors_df.select(
                "anchor", ceil(col("count") / shard_size).alias("shards")
            )
        )
        passages_col = sort_array(
            collect_list(struct("first", "windows", "anchor", "shards"))
        ).alias("passages")
        passages_df = stage(
            anchors_df.join(shared_anchors_df.hint("shuffle_hash"), "anchor")
            .groupBy("doc_id", "start")
            .agg(passages_col)
        )
    return _extract_passages(
        fragments_df.join(passages_df.hint("shuffle_hash"), ["doc_id", "start"]),
        unit,
        window_size,
    )


def _search_shards(
    passages_df: DataFrame, unit: TextUnit, window_size: int, search: Search
) -> DataFrame:
    """Search each shard for duplicates and return runs of consecutive windows.

    Confirmed duplicates have null `content`. Runs that may still have a duplicate in another shard keep theirs.
    """

    def search_batch(batch: pa.RecordBatch) -> dict:
        batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        window_counts = batch["windows"].to_numpy()
        is_repeated = search(batch["content"], window_size)
        rows = row_indices(window_counts)
        window_offsets = concat_ranges(0, window_counts)
        doc_ids = batch["doc_id"].to_numpy()[rows]
        starts = batch["start"].to_numpy()[rows] + window_offsets

        def find_runs(
            mask: np.ndarray, group_ids: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            indices = np.flatnonzero(mask)
            run_starts = np.flatnonzero(
                run_start_mask(
                    group_ids[indices], starts[indices] - np.arange(len(indices))
                )
            )
            return indices[run_starts], np.diff(run_starts, append=len(indices))

        duplicate_runs = find_runs(is_repeated, doc_ids)
        pending_starts, pending_lengths = find_runs(
            ~is_repeated & (batch["shards"].to_numpy() > 1)[rows], rows
        )
        slices = zip(
            batch["content"].take(rows[pending_starts]).to_pylist(),
            window_offsets[pending_starts],
            pending_lengths + window_size - 1,
        )
        contents = [
            unit.join(unit.split(content)[offset : offset + size])
            for content, offset, size in slices
        ]
        run_starts, run_lengths = map(
            np.concatenate, zip(duplicate_runs, (pending_starts, pending_lengths))
        )
        columns = {
            "doc_id": doc_ids[run_starts],
            "start": starts[run_starts],
            "windows": run_lengths,
        }
        return columns | {"content": [None] * len(duplicate_runs[0]) + contents}

    salted_df = passages_df.withColumn(
        "shard", xxhash64("anchor", pmod(xxhash64("doc_id", "start"), "shards"))
    )
    schema = "doc_id long, start int, windows int, content binary"
    return map_groups(
        salted_df.drop("anchor"), "shard", search_batch, schema, "content"
    )


def _find_repeated_windows(
    contents_df: DataFrame,
    unit: TextUnit,
    window_size: int,
    search: Search,
    shard_size: int,
) -> DataFrame:
    """Return runs of windows that also occur earlier in the corpus: `doc_id`, `start` and the number of `windows`."""
    fragments_df = contents_df.withColumn("start", lit(0))
    duplicate_dfs = []
    for kgram_size in chain(
        [max(1, window_size // 3), window_size - window_size // 10], repeat(window_size)
    ):
        with staged(
            _find_shared_passages(
                fragments_df, unit, window_size, kgram_size, shard_size
            )
        ) as passages_df:
            runs_df = stage(_search_shards(passages_df, unit, window_size, search))
        duplicate_dfs.append(runs_df.filter("content is null").drop("content"))
        fragments_df = runs_df.filter("content is not null").drop("windows")
        if fragments_df.isEmpty():
            return reduce(DataFrame.union, duplicate_dfs)


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Merge overlapping or adjacent spans. Both `starts` and `ends` must be sorted in ascending order."""
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return (
        starts[:1].tolist() + starts[gaps + 1].tolist(),
        ends[gaps].tolist() + ends[-1:].tolist(),
    )


def remove_repeats(
    docs_df: DataFrame,
    unit: TextUnit,
    window_size: int,
    search: Search,
    shard_size: int = TARGET_SHARD_SIZE,
) -> DataFrame:
    """Remove every unit covered by a window that also occurs earlier, in a smaller `doc_id` or in the same document.

    Returns one row per document with `doc_id`, `n_units`, the number of units removed as `n_removed`, the merged
    removed `spans` with `start` and exclusive `end`, and the `kept` bytes. Windows are matched against the original
    input, may overlap their earlier occurrence, and never cross document boundaries. Each shard holds about
    `shard_size` passages; this setting does not affect the result.
    """
    if window_size < 1 or shard_size < 2:
        raise ValueError(
            "A window must be at least one unit long, and a shard must hold at least two passages."
        )

    def remove_spans(batch: pa.RecordBatch) -> dict:
        runs = batch["runs"].values
        run_offsets = batch["runs"].offsets.to_numpy()
        run_starts = runs.field("start").to_numpy()
        window_counts = runs.field("windows").to_numpy()
        result = {
            "doc_id": batch["doc_id"],
            "n_units": [],
            "n_removed": [],
            "spans": [],
            "kept": [],
        }
        for content, (lo, hi) in zip(
            batch["content"].to_pylist(), pairwise(run_offsets)
        ):
            units = unit.split(content)
            starts, ends = _merge_spans(
                run_starts[lo:hi],
                run_starts[lo:hi] + window_counts[lo:hi] + (window_size - 1),
            )
            kept_slices = (
                units[start:end]
                for start, end in zip([0, *ends], [*starts, len(units)])
                if start < end
            )
            result["n_units"].append(len(units))
            result["n_removed"].append(sum(ends) - sum(starts))
            result["spans"].append(list(zip(starts, ends)))
            result["kept"].append(unit.separator.join(map(unit.join, kept_slices)))
        return result

    contents_df = select_unique_texts(docs_df).select(
        "doc_id", col("text").cast("binary").alias("content")
    )
    sorted_runs_col = sort_array(collect_list(struct("start", "windows"))).alias("runs")
    runs_df = stage(
        _find_repeated_windows(contents_df, unit, window_size, search, shard_size)
        .groupBy("doc_id")
        .agg(sorted_runs_col)
    )
    schema = "doc_id long, n_units long, n_removed long, spans array<struct<start: int, end: int>>, kept binary"
    return map_chunks(
        contents_df.join(runs_df.hint("shuffle_hash"), "doc_id", "left"),
        remove_spans,
        schema,
        "content",
    )
