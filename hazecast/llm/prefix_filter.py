"""Exact prefix and positional filtering for Jaccard similarity joins (Xiao et al., 2008), without generating pairs.

All sets use the same global order, rarest shingle first. The overlap of two sets is at most the number of shingles each
has remaining from their first common shingle onward. Matching sets must therefore share a shingle in both *prefixes*,
and the number remaining in one set bounds the size of the other (the `room` column). Boilerplate and other frequent
shingles sort last, so they do not generate candidates.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    max_by,
    row_number,
    size,
    struct,
    when,
)

from hazecast.llm.arrays import run_start_mask
from hazecast.llm.batches import map_chunks
from hazecast.llm.components import connected_components, relabel
from hazecast.llm.staging import stage, staged
from hazecast.llm.words import Shingles
from hazecast.operators.joins import summarize_for_join

Shingler = Callable[[pa.Array], Shingles]


def _build_postings(members: DataFrame, shingler: Shingler) -> DataFrame:
    """Build an inverted index from `shingle` to `doc_ids` per chunk of texts, so frequent shingles yield few rows."""

    def index_batch(batch: pa.RecordBatch) -> dict:
        shingles = shingler(batch["text"])
        order = np.argsort(shingles.hashes, kind="stable")
        hashes = shingles.hashes[order].view(np.int64)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), shingles.sizes)[order]
        run_starts = np.flatnonzero(run_start_mask(hashes))
        return {
            "shingle": hashes[run_starts],
            "doc_ids": pa.ListArray.from_arrays(
                np.append(run_starts, len(doc_ids)), doc_ids
            ),
        }

    return map_chunks(
        members.select("doc_id", "text"),
        index_batch,
        "shingle long, doc_ids array<long>",
        "text",
    )


def _compute_prefixes(
    postings: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each member's shared prefix shingles, with `room` as the maximum size of a match that first overlaps there."""
    doc_freqs = summarize_for_join(
        postings, "shingle", holders=F.sum(size("doc_ids"))
    ).filter("holders > 1")
    shared_shingles = postings.join(doc_freqs, "shingle").select(
        "shingle", "holders", explode("doc_ids").alias("doc_id")
    )
    by_frequency_desc = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    ranked = shared_shingles.select(
        "doc_id",
        "shingle",
        row_number().over(by_frequency_desc).cast("long").alias("left"),
    )
    numerator, denominator = threshold.as_integer_ratio()
    return (
        ranked.join(
            members.select("doc_id", "group", "n_shingles").hint("shuffle_hash"),
            "doc_id",
        )
        .filter(col("left") * denominator >= col("n_shingles") * numerator)
        .selectExpr(
            "* except (left)",
            f"left * {numerator + denominator} div {numerator} - n_shingles as room",
        )
    )


def _find_prefix_collisions(prefixes: DataFrame) -> DataFrame:
    """Return members that may match another group on a prefix shingle, with that shingle's largest group as `main`.

    Potential matches are checked only against aggregate bounds (minimum `n_shingles`, maximum `room`). Members of the
    main group are checked against the bounds of the other groups only.
    """
    group_stats = prefixes.groupBy("shingle", "group").agg(
        count("*").alias("holders"),
        F.min("n_shingles").alias("n_shingles"),
        F.max("room").alias("room"),
    )
    bounds = struct(
        F.min("n_shingles").alias("n_shingles"), F.max("room").alias("room")
    )
    main_group = max_by("group", struct("holders", "group"))
    cross_group_shingles = summarize_for_join(
        group_stats, "shingle", main=main_group, anyone=bounds, groups=count("*")
    ).filter("groups > 1")
    other_groups = group_stats.join(cross_group_shingles, "shingle").filter(
        col("group") != col("main")
    )
    shingle_bounds = summarize_for_join(
        other_groups,
        "shingle",
        main=F.min("main"),
        anyone=F.min("anyone"),
        outsiders=bounds,
    )
    match_bounds = when(col("group") == col("main"), col("outsiders")).otherwise(
        col("anyone")
    )
    within_bounds = (match_bounds["n_shingles"] <= col("room")) & (
        col("n_shingles") <= match_bounds["room"]
    )
    return (
        prefixes.join(shingle_bounds, "shingle")
        .filter(within_bounds)
        .select("doc_id", "group", "main")
        .distinct()
    )


def find_candidate_neighborhoods(
    members: DataFrame, shingler: Shingler, threshold: Fraction
) -> DataFrame:
    """Return the `doc_id` and `neighbourhood` of the `members` that may match a member of another group.

    `members` must have a unique `doc_id`, `text`, `n_shingles` and `group`, and is read twice. Any two members of
    different groups with a similarity of at least `threshold` are both returned with the same `neighbourhood`. The cost
    is linear in the number of shingles.
    """
    with staged(_build_postings(members, shingler)) as postings, staged(
        _compute_prefixes(postings, members, threshold)
    ) as prefixes:
        collisions = stage(_find_prefix_collisions(prefixes))
    components = connected_components(
        collisions.select(col("group").alias("left"), col("main").alias("right"))
    )
    assignments = collisions.select(
        "doc_id", col("group").alias("neighbourhood")
    ).distinct()
    return relabel(assignments, "neighbourhood", components)
