import math
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hazecast.llm import hard_negatives, strassen
from hazecast.llm.hard_negatives import MiningConfig, mine_hard_negatives
from hazecast.llm.heaps import NO_SCORE, TopKHeaps
from hazecast.runtime import create_small_df
from tests.support import collect_sorted_rows

CONFLICTING_COLUMNS = (
    "vector",
    "row",
    "rank",
    "is_anchor",
    "positives",
    "anchor_block",
    "anchor_id",
    "odd.name",
)


def embeddings(spark, rows, label_type: str = "int"):
    extras = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
    records = (
        {"vec_id": vec_id, "label": label, "embedding": vector, **extras}
        for vec_id, label, vector in rows
    )
    extras_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    schema = f"{extras_ddl}, vec_id long, label {label_type}, embedding array<float>"
    return create_small_df(spark, records, schema).repartition(3)


def compute_expected_triplets(
    rows, anchor_stride: int, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(config.scale * float(np.float32(x))) for x in vector]
        for vec_id, _, vector in rows
    }
    labels = {vec_id: label for vec_id, label, _ in rows}
    triplets = []
    min_ratio = Fraction(str(config.min_ratio))
    max_ratio = Fraction(str(config.max_ratio))
    for anchor in (vec_id for vec_id in vectors if vec_id % anchor_stride == 0):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[anchor], vector))
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            vectors.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked if labels[vec_id] == labels[anchor]
        ][: config.positives]:
            min_score, max_score = math.ceil(min_ratio * scores[positive]), math.floor(
                max_ratio * scores[positive]
            )
            negatives = [
                vec_id
                for vec_id in ranked
                if labels[vec_id] != labels[anchor]
                and min_score <= scores[vec_id] <= max_score
            ]
            for rank, negative in enumerate(negatives[: config.negatives], start=1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def collect_mined_triplets(
    df, anchor_stride: int, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    return collect_sorted_rows(
        mine_hard_negatives(df, col("vec_id") % anchor_stride == 0, config)
    )


@settings(deadline=None)
@given(
    st.tuples(*[st.integers(0, 19)] * 3),
    st.integers(1, 4),
    st.sampled_from([2, 300, 2**29]),
)
def test_strassen_is_exact_for_any_shape(shape, leaf_size, max_abs):
    rng = np.random.default_rng(shape)
    left, right = (
        rng.integers(-max_abs, max_abs, (n_rows, shape[2])) for n_rows in shape[:2]
    )
    expected = left.astype(object) @ right.astype(object).T
    assert strassen.inner_products(left, right, leaf_size).tolist() == expected.tolist()


def test_strassen_uses_seven_products_per_level_and_tolerates_intermediate_overflow(
    monkeypatch,
):
    leaf_calls, einsum = [], np.einsum
    monkeypatch.setattr(
        np, "einsum", lambda *args: leaf_calls.append(1) or einsum(*args)
    )
    matrix = np.full((8, 8), 10**9)
    assert (strassen.inner_products(matrix, matrix, leaf_size=1) == 8 * 10**18).all()
    assert len(leaf_calls) == 7**3


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 9), st.integers(1, 6))
def test_heaps_keep_top_k_regardless_of_insertion_order(seed, capacity, n_batches):
    rng = np.random.default_rng(seed)
    heaps = TopKHeaps(4, capacity)
    scores = rng.choice([NO_SCORE, -2, 0, 1, 5], (4, 20))
    ids = np.arange(-10, 10)
    for columns in map(np.sort, np.array_split(rng.permutation(20), n_batches)):
        heaps.offer(np.arange(4), scores[:, columns], ids[columns])
    top_k = [
        (heap, idx)
        for heap in range(4)
        for idx in np.argsort(~scores[heap], kind="stable")[:capacity]
    ]
    expected = [
        (heap, ids[idx], scores[heap, idx])
        for heap, idx in top_k
        if scores[heap, idx] != NO_SCORE
    ]
    assert sorted(zip(*heaps.entries())) == sorted(expected)


@pytest.mark.parametrize("block_values", [MiningConfig.block_values, 15_000])
def test_triplets_are_independent_of_block_size_on_skewed_data(spark, block_values):
    rng = np.random.default_rng(0)
    vectors = rng.normal(0.05, 0.1, (1200, 131))
    labels = rng.integers(0, 6, 1200).clip(2)
    vectors[::3] = vectors[0]
    rows = list(zip(range(-600, 600), labels.tolist(), vectors.tolist()))
    expected = compute_expected_triplets(rows, 8)
    # No negative scores high enough for anchors with the duplicated vector; the other 100 get all their triplets.
    assert len(expected) == 100 * 5 * 3
    assert (
        collect_mined_triplets(
            embeddings(spark, rows), 8, MiningConfig(block_values=block_values)
        )
        == expected
    )


def test_scores_all_block_pairs_when_they_outnumber_tasks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_TASKS_PER_PARTITION", 1)
    rng = np.random.default_rng(1)
    rows = list(
        zip(
            range(200),
            rng.integers(0, 4, 200).tolist(),
            rng.normal(0.1, 0.2, (200, 8)).tolist(),
        )
    )
    assert (
        collect_mined_triplets(
            embeddings(spark, rows), 4, MiningConfig(block_values=100)
        )
        == compute_expected_triplets(rows, 4)
        != []
    )


def test_negative_score_bounds_are_inclusive(spark):
    candidates = [
        (vec_id, "other", [score])
        for vec_id, score in enumerate([96, 95, 95, 50, 49], start=2)
    ]
    df = embeddings(spark, [(0, "own", [1]), (1, "own", [100]), *candidates], "string")
    assert collect_mined_triplets(df, 50, MiningConfig(scale=1, negatives=9)) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 95),
        (0, 1, 3, 5, 100, 50),
    ]


@pytest.mark.parametrize(
    "mining", [MiningConfig(), replace(MiningConfig(), block_values=6)]
)
def test_handles_edge_case_rows(spark, mining):
    valid = [
        *[
            (-(2**63), 1, [1.0, 0.5]),
            (0, 1, [1.0, 0.25, -0.001]),
            (2**63 - 1, 2, [0.8]),
            (3, 2, [0.7, 0.1]),
        ],
        *[
            (4, 2, []),
            (5, 1, [-1.0, -1.0]),
            (6, 7, [0.75, 0.0]),
            (7, 2, [-0.7, -0.7]),
            (8, 2, [0.0, 0.0]),
        ],
    ]
    invalid = [
        (None, 2, [0.9]),
        (10, None, [0.9]),
        (12, 2, None),
        (14, 2, [0.9, None]),
        (None, None, None),
    ]
    invalid += [
        (16 + 2 * n, 2, [0.9, value])
        for n, value in enumerate([math.nan, math.inf, -math.inf])
    ]
    duplicates = [valid[1], valid[1], (3, 1, [0.9]), (3, 2, [0.6]), (3, 9, None)]
    assert (
        collect_mined_triplets(
            embeddings(spark, [*valid, *invalid, *duplicates]), 2, mining
        )
        == compute_expected_triplets(valid, 2)
        != []
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, 1, [1.0]), (2, 1, [1.0])], [(0, 1, [1.0]), (1, 2, [0.9])]]
)
def test_returns_no_triplets_without_rows_anchors_or_positives(spark, rows):
    assert collect_mined_triplets(embeddings(spark, rows), 50) == []


def test_raises_when_scores_could_overflow(spark):
    with pytest.raises(ValueError, match="64 bits"):
        collect_mined_triplets(embeddings(spark, [(0, 1, [1e9])]), 50)
