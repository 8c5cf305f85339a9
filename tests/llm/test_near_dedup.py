from random import Random

import numpy as np
import pytest

from hazecast.llm import near_dedup, setsketch
from hazecast.llm.components import connected_components
from hazecast.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from hazecast.runtime import create_small_df
from tests.llm import brute_force as slow
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    make_random_text,
)


def build_sketches(*sets, registers=192):
    return setsketch.compute_set_sketches(
        np.concatenate(sets), np.array([len(hashes) for hashes in sets]), registers
    )


def elements(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def test_sketches_are_mergeable_and_batch_independent():
    pool = elements(0, 50_000)
    left, right, union, single, empty = build_sketches(
        pool[:30], pool[10:], pool, pool[:1], pool[:0]
    )
    np.testing.assert_array_equal(setsketch.merge(left, right), union)
    np.testing.assert_array_equal(build_sketches(pool[:30])[0], left)
    assert single.all() and not empty.any()


@pytest.mark.parametrize(
    ("only_left", "shared", "only_right"), [(10, 170, 20), (100, 100, 0), (50, 0, 500)]
)
def test_joint_estimate_approximates_jaccard_similarity(only_left, shared, only_right):
    pool = elements(1, only_left + shared + only_right)
    similarity = shared / (only_left + shared + only_right)
    left = pool[: only_left + shared]
    right = pool[only_left:]
    registers = build_sketches(left, right, registers=4096)
    estimate = setsketch.JointEstimate(
        registers[0], len(left), registers[1:], np.array([len(right)])
    )
    assert estimate.most_likely()[0] == pytest.approx(similarity, abs=0.02)
    assert np.mean(registers[0] == registers[1]) == pytest.approx(similarity, abs=0.03)
    assert estimate.may_reach(0.85)[0] == (similarity >= 0.85)


def test_pairs_at_threshold_share_lsh_band_and_pass_sketch_filter():
    band_width = setsketch.choose_band_width(192, 0.85, 1e-6)
    pools = elements(2, 2000 * 40).reshape(-1, 40)
    left = build_sketches(*pools[:, :36])
    right = build_sketches(*pools[:, 2:])
    assert (
        (left == right)
        .reshape(len(pools), -1, band_width)
        .all(axis=2)
        .any(axis=1)
        .all()
    )
    assert all(
        setsketch.JointEstimate(a, 36, b[None], np.array([38])).may_reach(0.85)
        for a, b in zip(left, right)
    )


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = Random(3).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[100], node) for node in nodes[100:]),
        (nodes[5], nodes[5]),
    ]
    edges_df = create_small_df(
        spark, ({"left": a, "right": b} for a, b in edges * 2), "left long, right long"
    )
    expected = {
        node: root
        for node, root in slow.find_connected_components(nodes, edges).items()
        if node != root
    }
    assert dict(connected_components(edges_df).collect()) == expected


@pytest.mark.parametrize(
    ("block_documents", "filter_cost"), [(320, 8), (12, 10**6), (12, 0)]
)
def test_large_buckets_match_brute_force_regardless_of_tiling_or_filtering(
    spark, monkeypatch, block_documents, filter_cost
):
    monkeypatch.setattr(near_dedup, "_FILTER_COST_IN_BLOCKS", filter_cost)
    base = make_random_text(1, 90)
    template = make_random_text(2, 60)
    texts = [replace_random_words(base, seed, seed % 5) for seed in range(250)] + [
        f"{template} {make_random_text(n, 14)}" for n in range(80)
    ]
    texts += [
        " ".join(make_random_text(4, 200).split()[shift : shift + 100])
        for shift in range(0, 100, 5)
    ] + [make_random_text(5, 30)] * 50
    texts = dict(zip(Random(5).sample(range(10_000), len(texts)), texts))
    groups = find_near_duplicate_groups(
        documents(spark, texts),
        SimilarityConfig(3, 0.85, block_documents=block_documents),
    )
    expected = slow.near_duplicate_groups(texts, 3, 0.85)
    assert 100 < len(set(expected.values())) < 300
    assert {
        doc_id: row["component_id"] for doc_id, row in collect_by_doc_id(groups).items()
    } == expected


def make_skewed_texts(size):
    """Generate `size` texts of each kind: near duplicates, below-threshold variants and templated pages in near-duplicate pairs."""
    base = make_random_text(1, 102).split()
    template = make_random_text(2, 80)

    def make_variant(seed, n_edits):
        edit_positions = Random(seed).sample(range(2, 100, 3), n_edits)
        return " ".join(
            f"w{seed}x{pos}" if pos in edit_positions else word
            for pos, word in enumerate(base)
        )

    texts = [make_variant(n, 1) for n in range(size)] + [
        make_variant(size + n, 4) for n in range(size)
    ]
    texts += [
        f"{template} {make_random_text(10 + n // 2, 14)} page{n}" for n in range(size)
    ]
    return dict(zip(Random(size).sample(range(10**6), len(texts)), texts))


def test_tile_assignments_scale_linearly_on_skewed_data(spark, monkeypatch):
    assignment_counts = []
    merge_in_tiles = near_dedup._merge_in_tiles

    def merge_spy(assignments_df, *args):
        assignment_counts[-1] += assignments_df.count()
        return merge_in_tiles(assignments_df, *args)

    monkeypatch.setattr(near_dedup, "_merge_in_tiles", merge_spy)
    for size in (150, 300):
        texts = make_skewed_texts(size)
        assignment_counts.append(0)
        groups = collect_by_doc_id(
            find_near_duplicate_groups(
                documents(spark, texts), SimilarityConfig(3, 0.85, block_documents=12)
            )
        )
        assert {
            doc_id: row["component_id"] for doc_id, row in groups.items()
        } == slow.near_duplicate_groups(texts, 3, 0.85)
    assert assignment_counts[1] < 2.5 * assignment_counts[0], assignment_counts


def test_similarity_threshold_is_inclusive(spark):
    words = make_random_text(6, 22).split()
    other_words = make_random_text(7, 21).split()
    texts = {
        1: " ".join(words),
        2: " ".join(words[:19]),
        3: " ".join(other_words),
        4: " ".join(other_words[:18]),
    }
    groups = collect_by_doc_id(
        find_near_duplicate_groups(documents(spark, texts), SimilarityConfig(3, 0.85))
    )
    assert [
        (groups[doc_id]["n_shingles"], groups[doc_id]["kept"]) for doc_id in texts
    ] == [
        (20, True),
        (17, False),
        (19, True),
        (16, True),
    ]


def test_edge_case_rows(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    expected = set(slow.near_duplicate_groups(EDGE_CASE_TEXTS, 5, 0.8).values())
    assert deduped_df.columns == odd_docs.columns
    assert collect_by_doc_id(deduped_df).keys() == expected
    assert {-1, 0, 1, 5} <= expected and not {2, 6} & expected
