"""Pack tokenized documents into fixed-length training sequences with little padding.

Documents are split only if they exceed the context window. A packing plan is computed from the histogram of piece
lengths (see `packing_plan`), and each piece is assigned a slot by its length and its rank among pieces of that length.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    collect_list,
    concat,
    element_at,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from hazecast.llm.arrays import row_indices, concat_ranges
from hazecast.llm.batches import map_chunks
from hazecast.llm.corpus import select_unique_texts
from hazecast.llm.packing_plan import PackingPattern, plan_sequences
from hazecast.llm.staging import stage
from hazecast.llm.tokenization import TextEncoder
from hazecast.operators.ranking import with_random_rank
from hazecast.runtime import create_small_df

CONTEXT_LENGTH = 2048
TOKEN_DTYPE = np.dtype("<u4")

# Larger chunks have a higher proportion of repeated words.
_PACKING_CHUNK_BYTES = 4 << 20
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs: DataFrame, encoder: TextEncoder, end_id: int, *, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the tokens into full windows and a remainder.

    Returns one row per piece with `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `ids`
    (little-endian unsigned 32-bit integers). A null or empty text yields one piece containing only `end_id`. See
    `corpus` for how other edge cases are handled.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        token_ids, offsets = encoder.encode(batch["text"])
        token_ids, doc_lengths = (
            np.insert(token_ids, offsets[1:], end_id).astype(TOKEN_DTYPE, copy=False),
            np.diff(offsets) + 1,
        )
        piece_counts = -(-doc_lengths // window)
        rows = row_indices(piece_counts)
        starts = window * concat_ranges(0, piece_counts)
        lengths = np.minimum(doc_lengths[rows] - starts, window)
        return {
            "doc_id": batch["doc_id"].to_numpy()[rows],
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[rows],
            "ids": [
                piece.tobytes()
                for piece in np.split(token_ids, np.cumsum(lengths)[:-1])
            ],
        }

    texts = select_unique_texts(docs).withColumn("text", make_valid_utf8("text"))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_chunks(texts, tokenize_batch, schema, "text", _PACKING_CHUNK_BYTES)


def _pattern_slots(patterns: list[PackingPattern]) -> Iterator[dict]:
    """Yield a slot row for each run of equal lengths in each pattern, with the range of piece ranks assigned to it."""
    next_rank, next_sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, run in groupby(pattern.lengths):
            copies = len(list(run))
            rank_range = {
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + copies * pattern.repeats,
            }
            yield rank_range | {
                "length": length,
                "copies": copies,
                "first_sequence": next_sequence_id,
                "first_offset": offset,
            }
            next_rank[length] = rank_range["end_rank"]
            offset += copies * length
        next_sequence_id += pattern.repeats


def assign_sequences(pieces: DataFrame, *, window: int = CONTEXT_LENGTH) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within that sequence, leaving no gaps.

    `pieces` must have `doc_id`, `start` and `length`; other columns are passed through. Pieces of equal length are
    assigned in a pseudorandom order that depends only on `doc_id` and `start`, so the result is deterministic.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pieces = stage(
        pieces.select("doc_id", "start", "length", struct("*").alias("piece"))
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = create_small_df(
        pieces.sparkSession,
        _pattern_slots(plan_sequences(histogram, window)),
        _SLOT_SCHEMA,
    )
    ranked_pieces = with_random_rank(pieces, ["length"], ["doc_id", "start"]).join(
        broadcast(slots), "length"
    )
    return ranked_pieces.filter("rank >= first_rank and rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div copies as sequence_id",
        "first_offset + (rank - first_rank) % copies * length as offset",
    )


def assemble_sequences(
    assigned_pieces: DataFrame, *, pad_id: int = 0, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `ids` padded to `window`, and ordered `pieces` without their ids.

    Sequences whose length is a power of two already batch well and are not padded. The piece offsets and lengths can be
    used to build an attention mask. Other columns are ignored, and empty input yields no sequences.
    """
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    last_piece = element_at("pieces", -1)
    n_tokens = (last_piece["offset"] + last_piece["length"]).cast("int")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(window)
    return sequences.select(
        "sequence_id",
        rpad(
            token_ids,
            padded_length * TOKEN_DTYPE.itemsize,
            lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
        ).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
