"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Vectors are quantized to integers, so scores are exact and rankings do not depend on rounding or partitioning. Anchors
and candidates are hash-partitioned into blocks by id, so frequent labels or vectors cause no skew. Each task scores an
anchor block against a candidate block, tile by tile, and returns only its top-k results, which Spark merges. The first
pass finds the positives. Their scores define the score ranges in which the second pass searches for negatives.

The search is brute force: compute cost is O(anchors * candidates), but the cross join is never materialized as rows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from hazecast.llm.arrays import counts_to_offsets, row_indices, concat_ranges
from hazecast.llm.heaps import NO_SCORE, TopKHeaps
from hazecast.llm.staging import stage, staged
from hazecast.llm.strassen import inner_products, zero_pad
from hazecast.operators.dedup import top_n_per_group
from hazecast.runtime import get_shuffle_partitions

# Sized so that a score tile and its intermediate products fit in the CPU cache.
_TILE_ANCHORS, _TILE_CANDIDATES = 128, 1024
# Block pairs can outnumber the tasks a stage can handle. Above this cap, each task processes several pairs.
_TASKS_PER_PARTITION = 16


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Each vector component x is quantized to floor(`scale` * x). An anchor gets up to `positives` positives, each with
    up to `negatives` negatives scoring between `min_ratio` and `max_ratio` times the positive's score, inclusive.
    Candidates above that range are likely mislabelled, and those below it are too easy to be useful for training.

    `block_values` is the approximate number of components per block. It bounds task memory without affecting results.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 3
    min_ratio: float = 0.5
    max_ratio: float = 0.95
    block_values: int = 1 << 20

    def __post_init__(self) -> None:
        if min(self.scale, self.positives, self.negatives, self.block_values) < 1:
            raise ValueError(
                "The scale, the counts and the block size must be at least 1."
            )

    def window(self, positive_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive lower and upper score bounds for each positive's negatives, using exact arithmetic."""
        low, high = (
            Fraction(ratio).limit_denominator()
            for ratio in (self.min_ratio, self.max_ratio)
        )
        scores = positive_scores.astype(object)
        lower = -(-scores * low.numerator // low.denominator)
        upper = scores * high.numerator // high.denominator
        return lower.astype(np.int64), upper.astype(np.int64)


class _Block(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, known_labels: pa.Array) -> "_Block":
        """Build a block, encoding labels as indices into `known_labels` (-1 if absent) and zero-padding short vectors."""
        lengths = pc.list_value_length(table["vector"]).to_numpy()
        vectors = np.zeros((len(table), lengths.max(initial=0)), np.int64)
        vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
        labels = pc.index_in(table["label"], known_labels).fill_null(-1)
        return cls(table["vec_id"].to_numpy(), labels.to_numpy(), vectors)


def _score_tiles(
    anchor_rows: pa.Table, candidate_rows: pa.Table, same_label: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Score anchors against candidates, yielding (anchor indices, scores, ascending candidate ids) for each tile.

    Self-pairs are masked with `NO_SCORE`, as are pairs whose label equality differs from `same_label`.
    """
    known_labels = anchor_rows["label"].unique()
    anchors, candidates = (
        _Block.of(rows, known_labels)
        for rows in (anchor_rows, candidate_rows.sort_by("vec_id"))
    )
    dim = max(block.vectors.shape[1] for block in (anchors, candidates))
    label_order = np.argsort(anchors.labels)
    for row_start in range(0, len(label_order), _TILE_ANCHORS):
        rows = label_order[row_start : row_start + _TILE_ANCHORS]
        anchor_vectors = zero_pad(anchors.vectors[rows], len(rows), dim)
        labels = anchors.labels[rows]
        eligible = (
            np.flatnonzero(np.isin(candidates.labels, labels))
            if same_label
            else np.arange(len(candidates.ids))
        )
        for col_start in range(0, len(eligible), _TILE_CANDIDATES):
            columns = eligible[col_start : col_start + _TILE_CANDIDATES]
            scores = inner_products(
                anchor_vectors, zero_pad(candidates.vectors[columns], len(columns), dim)
            )
            labels_match = labels[:, None] == candidates.labels[columns]
            ids = candidates.ids[columns]
            scores[
                (
                    ~labels_match | (anchors.ids[rows, None] == ids)
                    if same_label
                    else labels_match
                )
            ] = NO_SCORE
            yield rows, scores, ids


def top_k_positives(
    anchors: pa.Table, candidates: pa.Table, config: MiningConfig
) -> pa.Table:
    """Return each anchor's top-scoring candidates with the same label, excluding the anchor itself."""
    heaps = TopKHeaps(len(anchors), config.positives)
    for tile in _score_tiles(anchors, candidates, same_label=True):
        heaps.offer(*tile)
    rows, ids, scores = heaps.entries()
    return pa.table(
        {
            "anchor_id": anchors["vec_id"].take(rows),
            "positive_id": ids,
            "positive_score": scores,
        }
    )


def top_k_negatives(
    anchors: pa.Table, candidates: pa.Table, config: MiningConfig
) -> pa.Table:
    """For each of the anchors' `positives`, return the top candidates with a different label in its score range."""
    counts = pc.list_value_length(anchors["positives"]).to_numpy()
    positives = pa.Table.from_struct_array(
        pc.list_flatten(anchors["positives"]).combine_chunks()
    )
    min_scores, max_scores = config.window(positives["positive_score"].to_numpy())
    heaps = TopKHeaps(len(positives), config.negatives)
    positive_offsets = counts_to_offsets(counts)
    for rows, scores, ids in _score_tiles(anchors, candidates, same_label=False):
        positive_idx = concat_ranges(positive_offsets[rows], counts[rows])
        candidate_scores = scores.repeat(counts[rows], axis=0)
        candidate_scores[candidate_scores > max_scores[positive_idx, None]] = NO_SCORE
        heaps.offer(positive_idx, candidate_scores, ids)
    # Scores below the range never evict scores within it, so the lower bound can be applied at the end.
    positive_idx, ids, scores = heaps.entries()
    triplets = {
        "anchor_id": anchors["vec_id"].take(row_indices(counts)[positive_idx]),
        **{name: positives[name].take(positive_idx) for name in positives.column_names},
        "negative_id": ids,
        "negative_score": scores,
    }
    return pa.table(triplets).filter(scores >= min_scores[positive_idx])


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return the valid rows, deduplicated by `vec_id`, with `label`, the quantized `vector` and `is_anchor`."""
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    vector = transform(components, lambda x: floor(x * scale))
    row = struct(
        "label",
        vector.alias("vector"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & col("label").isNotNull() & is_finite
    )
    by_id = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max(row).alias("row")).select("vec_id", "row.*")


class _Grid(NamedTuple):
    """Number of blocks that the anchors and the candidates are each partitioned into."""

    anchor_blocks: int
    candidate_blocks: int

    @classmethod
    def fitting(cls, df: DataFrame, block_values: int) -> "_Grid":
        max_abs = greatest(
            *(
                F.abs(array_fn("vector").cast("double"))
                for array_fn in (array_min, array_max)
            )
        )
        *counts, dim, score_bound = df.agg(
            count_if("is_anchor"),
            F.count("*"),
            F.max(size("vector")),
            F.max(size("vector") * max_abs**2),
        ).first()
        if (score_bound or 0) >= 2**63:
            raise ValueError(
                "These vectors' scores might not fit in 64 bits; normalize them or lower the scale."
            )
        return cls(
            *(max(1, math.ceil(count * (dim or 1) / block_values)) for count in counts)
        )

    def sweep(
        self,
        anchors: DataFrame,
        candidates: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `kernel` to every pair of an anchor block and a candidate block."""
        blocks = {
            "anchor_block": self.anchor_blocks,
            "candidate_block": self.candidate_blocks,
        }
        num_tasks = min(
            math.prod(self),
            _TASKS_PER_PARTITION * get_shuffle_partitions(anchors.sparkSession),
        )

        def group_by_block_pair(
            df: DataFrame, block_col: str, other_col: str
        ) -> GroupedData:
            # Both sides may come from the same DataFrame, so re-alias the columns to avoid ambiguous references.
            keyed = df.toDF(*df.columns).withColumn(
                block_col, pmod(xxhash64("vec_id"), blocks[block_col]).cast("int")
            )
            replicated = keyed.withColumn(
                other_col, explode(sequence(lit(0), lit(blocks[other_col] - 1)))
            )
            # Block pairs are compute-heavy for their size, so fix the partition count to prevent AQE coalescing.
            return replicated.repartition(num_tasks, *blocks).groupBy(*blocks)

        cogrouped = group_by_block_pair(anchors, *blocks).cogroup(
            group_by_block_pair(candidates, *reversed(blocks))
        )
        return cogrouped.applyInArrow(kernel, schema)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets for the rows matching `is_anchor` in a table of integer `vec_id`, `embedding` and `label`.

    Candidates are ranked by descending inner product with the anchor, with ties broken by ascending id. Returns
    `anchor_id`, `positive_id`, the negative's 1-based `rank`, `negative_id`, `positive_score` and `negative_score`.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Duplicate ids resolve to
    the row with the greatest label, then the greatest vector. Short or empty vectors are zero-padded. Anchors without
    positives produce no rows, nor do positives with an empty score range, such as those scoring below zero. Other
    columns are ignored, and empty input produces an empty result.
    """
    pair_schema = "anchor_id long, positive_id long, positive_score long"
    with staged(_quantize_embeddings(embeddings, is_anchor, config.scale)) as vectors:
        grid = _Grid.fitting(vectors, config.block_values)
        anchors = vectors.filter("is_anchor")
        scored = grid.sweep(
            anchors,
            vectors,
            lambda left, right: top_k_positives(left, right, config),
            pair_schema,
        )
        top_k = top_n_per_group(
            scored,
            ["anchor_id"],
            [desc("positive_score"), "positive_id"],
            config.positives,
            "rank",
        )
        positives = top_k.groupBy(col("anchor_id").alias("vec_id")).agg(
            collect_list(struct("positive_id", "positive_score")).alias("positives")
        )
        with staged(anchors.join(positives.hint("shuffle_hash"), "vec_id")) as matched:
            triplet_schema = f"{pair_schema}, negative_id long, negative_score long"
            scored = grid.sweep(
                matched,
                vectors,
                lambda left, right: top_k_negatives(left, right, config),
                triplet_schema,
            )
            order_by = [desc("negative_score"), "negative_id"]
            top_k = stage(
                top_n_per_group(
                    scored,
                    ["anchor_id", "positive_id"],
                    order_by,
                    config.negatives,
                    "rank",
                )
            )
    return top_k.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )
