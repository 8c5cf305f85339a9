"""Near-duplicate detection using LSH banding over SetSketch registers, followed by exact verification.

1. Sketch each document's shingle set. Documents with identical sets are collapsed to one representative.
2. Assign documents with an identical band of registers to the same bucket.
3. Compare bucket members in tiles of bounded size. Each tile prefilters its pairs by joint likelihood, verifies the
   rest on the full sets, and emits only the edges that merge two groups. Pairs are never materialized as rows.
4. Buckets that span several tiles are by then mostly a single group. Compare their remaining members with all other
   members, tile by tile, so that no edge is missed. If they fill more than a few blocks, an exact prefix filter first
   prunes the members that cannot match another group and partitions the rest by their rarest shingles. The cost is
   superlinear only for documents just below the threshold that share even those shingles with many others.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from hazecast.llm import setsketch
from hazecast.llm.arrays import (
    run_start_mask,
    flat_bytes,
    counts_to_offsets,
    concat_ranges,
)
from hazecast.llm.batches import map_groups, map_chunks
from hazecast.llm.components import connected_components, relabel
from hazecast.llm.corpus import select_unique_texts, exclude_documents
from hazecast.llm.prefix_filter import find_candidate_neighborhoods
from hazecast.llm.staging import stage, staged
from hazecast.llm.words import Shingles, compute_shingles
from hazecast.operators.joins import summarize_for_join

# A document occupies one slot in a block, plus one more each time it reaches a multiple of this many shingles.
_SHINGLES_PER_TILE_SLOT = 1000
# A pool's texts are shuffled once per outer block. The prefix filter shuffles about as much data as this many blocks.
_FILTER_COST_IN_BLOCKS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents match if the Jaccard similarity of their
    sets of `shingle_words`-word shingles is at least `threshold`. Bands are chosen so that a matching pair shares no
    band with probability at most `miss_rate`. A tile holds one or two blocks of about `block_documents` documents,
    which bounds task memory without affecting the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    registers: int = 192
    miss_rate: float = 1e-6
    block_documents: int = 320

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def sets(self, texts: pa.Array) -> Shingles:
        return compute_shingles(pc.ascii_lower(texts), self.shingle_words)

    def reached(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether `intersection / union` is at least the threshold, using integer arithmetic."""
        return intersection * self.ratio.denominator >= union * self.ratio.numerator


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingles = similarity.sets(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": shingles.sizes,
            "digest": [
                hashlib.blake2b(shingles.hashes[start:end], digest_size=16).digest()
                for start, end in pairwise(shingles.offsets)
            ],
            "registers": [
                row.tobytes()
                for row in setsketch.compute_set_sketches(
                    shingles.hashes, shingles.sizes, similarity.registers
                )
            ],
        }

    return map_chunks(
        texts,
        sketch_batch,
        "doc_id long, n_shingles long, digest binary, registers binary",
        "text",
    )


def _find_colliding_buckets(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of buckets with more than one document, with each bucket's smallest `doc_id` as `leader`."""
    band_width = setsketch.choose_band_width(
        similarity.registers, similarity.threshold, similarity.miss_rate
    )
    band_bytes = band_width * setsketch.REGISTER_DTYPE.itemsize
    bands = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.registers // band_width - 1)))
    )
    bucket = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    )
    members = bands.select(bucket.alias("bucket"), "doc_id")
    leaders = summarize_for_join(
        members, "bucket", leader=F.min("doc_id"), size=count("*")
    )
    return members.join(
        leaders.filter("size > 1").drop("size").hint("shuffle_hash"), "bucket"
    )


def _find_verified_links(
    groups: np.ndarray,
    registers: np.ndarray,
    hashes: np.ndarray,
    sizes: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Yield the pairs of groups to merge, based on verified matches between the documents of one tile."""
    unique_hashes, hash_indices = np.unique(hashes, return_inverse=True)
    offsets = counts_to_offsets(sizes)
    pending = np.ones(len(groups), bool)
    group_ids, group_sizes = np.unique(groups, return_counts=True)
    # Every cross-group pair has a document outside the largest group, so only those need to be probed.
    for probe in np.flatnonzero(groups != group_ids[group_sizes.argmax()]):
        pending[probe] = False
        others = np.flatnonzero(pending & (groups != groups[probe]))
        if not len(others):
            continue
        estimate = setsketch.JointEstimate(
            registers[probe], sizes[probe], registers[others], sizes[others]
        )
        others = others[estimate.may_reach(similarity.threshold)]

        in_probe = np.zeros(len(unique_hashes), np.int32)
        in_probe[hash_indices[offsets[probe] : offsets[probe + 1]]] = 1
        hits = in_probe[hash_indices[concat_ranges(offsets[others], sizes[others])]]
        intersection = np.add.reduceat(hits, counts_to_offsets(sizes[others])[:-1])
        matches = others[
            similarity.reached(
                intersection, sizes[probe] + sizes[others] - intersection
            )
        ]

        min_group, *merged_groups = sorted({groups[probe], *groups[matches]})
        yield from ((min_group, group) for group in merged_groups)
        groups = np.where(np.isin(groups, merged_groups), min_group, groups)


def _merge_in_tiles(
    seats: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected components of groups linked by verified matches.

    `seats` holds the tile assignments, with columns `tile`, `doc_id` and `group`.
    """

    def find_edges(batch: pa.RecordBatch) -> dict:
        shingles = similarity.sets(batch["text"])
        groups = batch["group"].to_numpy()
        registers = (
            flat_bytes(batch["registers"])[0]
            .view(setsketch.REGISTER_DTYPE)
            .reshape(len(batch), -1)
        )
        sizes, edges = shingles.sizes, []
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(batch["tile"].to_numpy())), len(batch)]
        ):
            hashes = shingles.hashes[shingles.offsets[start] : shingles.offsets[end]]
            edges += _find_verified_links(
                groups[start:end],
                registers[start:end],
                hashes,
                sizes[start:end],
                similarity,
            )
        return {
            "left": [edge[0] for edge in edges],
            "right": [edge[1] for edge in edges],
        }

    tiles = seats.join(candidates, "doc_id").select(
        "tile", "group", "registers", "text"
    )
    return connected_components(
        map_groups(tiles, "tile", find_edges, "left long, right long", "text")
    )


def _required_block_count(similarity: SimilarityConfig, condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed by the documents matching `condition`."""
    slots = least(
        1 + col("n_shingles") / _SHINGLES_PER_TILE_SLOT,
        lit(max(1, similarity.block_documents // 2)),
    )
    return ceil(
        F.sum(when(condition, floor(slots)).otherwise(0)) / similarity.block_documents
    )


def _block(blocks: Column) -> Column:
    return pmod(xxhash64("leader", "doc_id"), blocks)


def _assign_leader_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Assign one tile per block of a leader's members, replicating the leader to every tile to connect them."""
    is_leader = col("doc_id") == col("leader")
    own_block = array(_block(col("blocks")))
    blocks = when(is_leader, sequence(lit(0), col("blocks") - 1)).otherwise(own_block)
    assignments = members.join(block_counts, "leader").withColumn(
        "block", explode(blocks)
    )
    return assignments.select(
        xxhash64("leader", "block").alias("tile"),
        "doc_id",
        col("doc_id").alias("group"),
    )


def _build_candidate_pools(buckets: DataFrame) -> DataFrame:
    """Pool the members of multi-group buckets, using each bucket's largest group as the pool key `leader`."""
    group_sizes = buckets.groupBy("bucket", "group").count()
    largest_group = max_by("group", struct("count", "group"))
    bucket_stats = summarize_for_join(
        group_sizes, "bucket", leader=largest_group, groups=count("*")
    )
    return (
        buckets.join(bucket_stats.filter("groups > 1"), "bucket")
        .select("leader", "doc_id", "group")
        .distinct()
    )


def _filter_by_overlap(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the candidates that share enough shingles with all other candidates combined to possibly match one.

    This filter is exact and runs in linear time. It prunes pages that share a template but have distinct content.
    """

    def count_doc_frequencies(batch: pa.RecordBatch) -> dict:
        shingles = similarity.sets(batch["text"])
        hashes, first_indices, counts = np.unique(
            shingles.hashes, return_index=True, return_counts=True
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), shingles.sizes)
        return {
            "shingle": hashes.view(np.int64),
            "doc_id": doc_ids[first_indices],
            "holders": counts,
        }

    texts = candidates.select("doc_id", "text")
    partial_counts = map_chunks(
        texts, count_doc_frequencies, "shingle long, doc_id long, holders long", "text"
    )
    doc_freqs = partial_counts.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders")
    )
    unshared_counts = (
        doc_freqs.filter("holders = 1").groupBy("doc_id").agg(count("*").alias("own"))
    )
    sizes = (
        candidates.select("doc_id", "n_shingles")
        .join(unshared_counts, "doc_id", "left")
        .fillna({"own": 0})
    )
    return sizes.filter(
        similarity.reached(col("n_shingles") - col("own"), col("n_shingles"))
    ).drop("own")


def _split_pools_by_prefix(
    pools: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split `pools` into smaller pools with the prefix filter, preserving every cross-group match."""
    members = candidates.join(
        pools.select("doc_id", "group").distinct().hint("shuffle_hash"), "doc_id"
    )
    neighbors = pools.join(
        find_candidate_neighborhoods(members, similarity.sets, similarity.ratio),
        "doc_id",
    )
    subpools = _build_candidate_pools(
        neighbors.select(
            xxhash64("leader", "neighbourhood").alias("bucket"), "doc_id", "group"
        )
    )
    return stage(subpools.join(candidates.select("doc_id", "n_shingles"), "doc_id"))


def _count_pool_blocks(pools: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count the blocks each pool needs for members outside (`outer`) and inside (`inner`) its `leader` group."""
    is_outer = col("group") != col("leader")
    return summarize_for_join(
        pools,
        "leader",
        outer=_required_block_count(similarity, is_outer),
        inner=_required_block_count(similarity, ~is_outer),
    )


def _assign_pool_tiles(pools: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign a tile to each pairing of an outer block with any block of the same pool.

    Inner blocks already belong to one group, so they need not be compared with each other.
    """
    is_outer = col("group") != col("leader")
    n_outer = col("outer")
    n_inner = col("inner")
    assignments = pools.join(
        _count_pool_blocks(pools, similarity).filter(n_outer > 0), "leader"
    ).select(
        "leader",
        "doc_id",
        "group",
        when(is_outer, _block(n_outer))
        .otherwise(n_outer + _block(n_inner))
        .alias("block"),
        explode(
            sequence(lit(0), when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1)
        ).alias("partner"),
    )
    tile = xxhash64("leader", least("block", "partner"), greatest("block", "partner"))
    return assignments.select(tile.alias("tile"), "doc_id", "group")


def _find_group_merges(
    buckets: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> list[DataFrame]:
    """Return the components from the leader tiles, followed by those from the pool tiles if any bucket is unresolved."""
    members = buckets.select("leader", "doc_id").distinct()
    members = stage(members.join(candidates.select("doc_id", "n_shingles"), "doc_id"))
    block_counts = summarize_for_join(
        members, "leader", blocks=_required_block_count(similarity, lit(True))
    )
    leader_components = _merge_in_tiles(
        _assign_leader_tiles(members, block_counts), candidates, similarity
    )

    split_buckets = buckets.join(
        block_counts.filter("blocks > 1"), "leader", "left_semi"
    )
    split_buckets = split_buckets.select(
        "bucket", "doc_id", col("doc_id").alias("group")
    )
    pools = stage(
        _build_candidate_pools(relabel(split_buckets, "group", leader_components))
    )
    if pools.isEmpty():
        return [leader_components]
    pools = stage(
        pools.join(
            _filter_by_overlap(
                stage(candidates.join(pools, "doc_id", "left_semi")), similarity
            ),
            "doc_id",
        )
    )
    max_outer_blocks = (
        _count_pool_blocks(pools, similarity).agg(F.max("outer")).first()[0]
    )
    if not max_outer_blocks:
        return [leader_components]
    if max_outer_blocks > _FILTER_COST_IN_BLOCKS:
        pools = _split_pools_by_prefix(pools, candidates, similarity)
    return [
        leader_components,
        _merge_in_tiles(_assign_pool_tiles(pools, similarity), candidates, similarity),
    ]


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for every document.

    `component_id` is the smallest id in the document's connected component, and only that document is `kept`. A text
    shorter than one shingle counts as a single shingle. A null or blank text has no shingles, matches nothing and is
    kept. See `corpus` for how other edge cases are handled.
    """
    texts = select_unique_texts(docs)
    with staged(_compute_sketches(texts, similarity)) as sketches:
        representatives = summarize_for_join(
            sketches.filter("n_shingles > 0"), "digest", first=F.min("doc_id")
        )
        exact_groups = stage(
            sketches.join(representatives, "digest", "left").select(
                "doc_id", "n_shingles", "first"
            )
        )
        unique_sketches = sketches.join(
            exact_groups.filter("doc_id = first").hint("shuffle_hash"),
            "doc_id",
            "left_semi",
        )
        buckets = stage(_find_colliding_buckets(unique_sketches, similarity))
        candidate_sketches = sketches.join(
            buckets.select("doc_id").distinct().hint("shuffle_hash"), "doc_id"
        ).drop("digest")
        with staged(
            texts.join(candidate_sketches.hint("shuffle_hash"), "doc_id")
        ) as candidates:
            merges = _find_group_merges(buckets, candidates, similarity)

    groups = exact_groups.select(
        "doc_id", "n_shingles", coalesce("first", "doc_id").alias("component_id")
    )
    for components in merges:
        groups = relabel(groups, "component_id", components)
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    return exclude_documents(
        docs, find_near_duplicate_groups(docs, similarity).filter(~col("kept"))
    )
