from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from hazecast.llm.near_dedup import SimilarityConfig
from hazecast.llm.prefix_filter import find_candidate_neighborhoods
from hazecast.runtime import create_small_df


def collect_neighbourhoods(spark, sets, groups, threshold):
    records = (
        {
            "doc_id": doc_id,
            "text": " ".join(map(str, words)),
            "n_shingles": len(words),
            "group": groups[doc_id],
        }
        for doc_id, words in enumerate(sets)
    )
    members_df = create_small_df(
        spark, records, "doc_id long, text string, n_shingles long, group long"
    ).repartition(3)
    return dict(
        find_candidate_neighborhoods(
            members_df, SimilarityConfig(shingle_words=1).sets, threshold
        ).collect()
    )


@pytest.mark.parametrize("threshold", [Fraction(17, 20), Fraction(2, 3)])
def test_similar_cross_group_pairs_share_a_neighborhood(spark, threshold):
    rng, sets, groups = Random(1), [], []
    for cluster in range(150):
        for _ in range(4):
            cluster_words = rng.sample(
                range(100 * cluster, 100 * cluster + 18), rng.randint(10, 18)
            )
            sets.append({*cluster_words, *range(-rng.randint(0, 6), 0)})
            groups.append(3 * cluster + rng.randrange(3))
    neighborhoods = collect_neighbourhoods(spark, sets, groups, threshold)
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if groups[a] != groups[b]
    }
    assert threshold in similarities.values()
    assert all(
        neighborhoods[a] == neighborhoods[b]
        for (a, b), similarity in similarities.items()
        if similarity >= threshold
    )
    assert len(set(neighborhoods.values())) > 50


def test_prunes_pages_that_share_only_a_template(spark):
    pages = [{*range(-90, 0), *range(10 * page, 10 * page + 10)} for page in range(50)]
    assert collect_neighbourhoods(
        spark, [*pages, pages[7] | {999}], range(51), Fraction(17, 20)
    ) == {7: 7, 50: 7}
