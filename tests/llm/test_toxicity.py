import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hazecast.llm.segments import ExtremeValues, find_maximal_segments
from hazecast.llm.toxicity import drop_toxic, fit_toxicity_model, training_examples
from hazecast.runtime import create_small_df
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    make_random_text,
)

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["wyxz", "cyzzy", "jyxqer", "jyxqing", "jyxqed"]


def make_toxic_text(seed: int, n_words: int) -> str:
    rng = Random(seed)
    words = make_random_text(seed, n_words).split()
    for pos in rng.sample(range(n_words), 3):
        words[pos] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


def labels(spark, pairs):
    return create_small_df(
        spark,
        ({"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs),
        "doc_id long, toxic int",
    )


def assess_toxicity(model, docs):
    return collect_by_doc_id(
        docs.select("doc_id", model.assess(col("text")).alias("result")).select(
            "doc_id", "result.*"
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a toxicity model on training data in which a third of the examples are duplicates of one toxic text."""
    texts = {
        doc_id: (
            make_toxic_text(doc_id, 80)
            if doc_id % 8 == 0
            else make_random_text(doc_id, 80)
        )
        for doc_id in range(400)
    }
    texts |= dict.fromkeys(range(400, 2000, 8), texts[0])
    return fit_toxicity_model(
        documents(spark, texts),
        labels(spark, ((doc_id, int(doc_id % 8 == 0)) for doc_id in texts)),
    )


def maximal_by_definition(scores, start, end):
    """Find maximal segments: take the highest-scoring one with no zero-sum prefix or suffix, then recurse on both sides."""
    spans = [
        (a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
        if sum(scores[a:b]) > 0
    ]
    if not spans:
        return []
    a, b = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    return [
        *maximal_by_definition(scores, start, a),
        (a, b, sum(scores[a:b])),
        *maximal_by_definition(scores, b, end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores)) == maximal_by_definition(
        scores, 0, len(scores)
    )


def test_extreme_value_fit_recovers_true_distribution():
    rng = np.random.default_rng(0)
    true_dist = ExtremeValues(decay=0.8, rate=0.1, base_rate=0.0)
    scores = rng.uniform(-2, 12, 5000).clip(0)
    lengths = rng.integers(50, 5000, 5000)
    is_toxic = rng.uniform(size=5000) < true_dist.probability(
        true_dist.surprise(scores, lengths)
    )
    fitted_dist = ExtremeValues.fit(scores, lengths, is_toxic, drift=0.02)
    assert fitted_dist.surprise(5.0, 500) == pytest.approx(
        true_dist.surprise(5.0, 500), abs=0.4
    )
    assert fitted_dist.decay == pytest.approx(0.8, abs=0.1)


def test_detects_all_toxic_passages_in_long_text(spark, model):
    texts = {
        1: f"{make_random_text(-1, 5000)} WYXZ, you cyzzy! {make_random_text(-2, 5000)} jyxqer wyxz",
        2: make_random_text(-1, 10_000),
        3: "such a jyxqful jyxqish thing",
        4: " ".join(
            word for word in make_toxic_text(0, 80).split() if word not in TOXIC_WORDS
        ),
    }
    result = assess_toxicity(model, documents(spark, texts))
    assert [
        (passage["start"], passage["end"], passage["words"])
        for passage in result[1]["passages"]
    ] == [
        (5000, 5003, "wyxz you cyzzy"),
        (10_003, 10_005, "jyxqer wyxz"),
    ]
    assert [result[doc_id]["score"] >= 0.5 for doc_id in texts] == [
        True,
        False,
        True,
        False,
    ]


def test_downweights_near_duplicates_but_not_texts_sharing_a_footer(spark):
    texts = {
        doc_id: f"{make_random_text(doc_id, 300)}\n{make_random_text(-1, 12)}"
        for doc_id in range(2, 1002)
    }
    texts |= {
        -seed: "copy " + replace_random_words(make_random_text(0, 300), seed, seed % 2)
        for seed in range(1, 501)
    }
    with training_examples(
        documents(spark, texts), labels(spark, ((doc_id, 0) for doc_id in texts)), 5000
    ) as examples:
        weights = examples.toPandas()
    is_duplicate = weights.text.str.startswith("copy ")
    assert list(weights.weight[~is_duplicate]) == [1] * 1000
    assert is_duplicate.sum() == 500 and weights.weight[
        is_duplicate
    ].sum() == pytest.approx(1, abs=0.05)


def test_lexicon_and_scores_match_reference(spark):
    # No two of these share a stem, so the lexicon contains only whole words.
    toxic_words = ["wyxz", "cyzzy", "jyxq"]
    rng = Random(0)
    texts = {
        doc_id: " ".join(
            [
                make_random_text(doc_id, 30),
                *rng.choices(toxic_words, k=2 * (doc_id % 6 == 0)),
            ]
        )
        for doc_id in range(300)
    }
    texts[1] += " wyxz"
    model = fit_toxicity_model(
        documents(spark, texts),
        labels(spark, ((doc_id, int(doc_id % 6 == 0)) for doc_id in texts)),
    )

    toxic_counts, all_counts = (
        Counter(
            word
            for doc_id in range(0, 300, step)
            for word in set(texts[doc_id].split())
        )
        for step in (6, 1)
    )
    clean_counts = all_counts - toxic_counts
    prior = 1 / (clean_counts.total() + toxic_counts.total())
    log_odds = {
        w: math.log(
            (toxic_counts[w] / toxic_counts.total() + prior)
            / (clean_counts[w] / clean_counts.total() + prior)
        )
        for w in toxic_words
    }
    drift = sum(
        toxic_counts[word] / toxic_counts.total()
        - clean_counts[word] / clean_counts.total()
        for word in toxic_words
    )
    assert model.lexicon.log_odds == pytest.approx(
        {f"{word} ": value for word, value in log_odds.items()}
    )
    assert model.lexicon.drift == pytest.approx(drift)

    dist = model.law
    for doc_id, row in assess_toxicity(
        model, documents(spark, {doc_id: texts[doc_id] for doc_id in range(20)})
    ).items():
        scores = [log_odds.get(word, -drift) for word in texts[doc_id].split()]
        segments = maximal_by_definition(scores, 0, len(scores))
        expected = math.prod(
            dist.rate * len(scores) * math.exp(-dist.decay * score)
            for *_, score in segments
        )
        assert row["score"] == pytest.approx(
            dist.base_rate + (1 - dist.base_rate) * math.exp(-expected) * bool(segments)
        )


def test_classifies_held_out_texts_correctly(spark, model):
    texts = {
        doc_id: (
            make_toxic_text(doc_id, 150)
            if doc_id % 2
            else make_random_text(doc_id, 150)
        )
        for doc_id in range(5000, 5200)
    }
    assert collect_by_doc_id(drop_toxic(documents(spark, texts), model)).keys() == {
        doc_id for doc_id in texts if doc_id % 2 == 0
    }


def test_each_edge_case_row_is_scored_as_non_toxic(model, odd_docs):
    scores = [
        row[0] for row in odd_docs.select(model.assess(col("text"))["score"]).collect()
    ]
    assert len(scores) == drop_toxic(odd_docs, model).count() == odd_docs.count()
    assert 0 <= min(scores) <= max(scores) < 0.1


@pytest.mark.parametrize(
    "pairs",
    [
        [(2, 1), (3, 1)],
        [(None, 1), (2, None), (3, 0), (3, 1), (-1, 1), (9, 0), (77, 0)],
    ],
)
def test_model_fit_on_degenerate_labels_drops_no_rows(spark, odd_docs, pairs):
    assert (
        drop_toxic(odd_docs, fit_toxicity_model(odd_docs, labels(spark, pairs))).count()
        == odd_docs.count()
    )
