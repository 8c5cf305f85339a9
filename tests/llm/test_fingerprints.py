from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hazecast.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    weighted_samples,
)
from tests.llm.support import make_random_text
from tests.support import read_records


@pytest.mark.parametrize(
    ("shift", "scale"), [(0, 1.0), (0, 3.0), (20, 1.0), (10, 0.4), (60, 1.0)]
)
def test_sample_collision_rate_approximates_weighted_jaccard(shift, scale):
    rng = np.random.default_rng(0)
    terms = rng.integers(0, 2**64, 120, np.uint64)
    weights = np.zeros((2, 120))
    weights[0, :60] = rng.uniform(0.1, 9, 60)
    weights[1, shift : shift + 60] = scale * weights[0, :60]
    rows, columns = weights.nonzero()
    left, right = weighted_samples(
        terms[columns], weights[rows, columns], np.array([0, 60, 120]), 5000
    )
    assert np.mean(left == right) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.02
    )


def test_terms_are_sampled_in_proportion_to_weight():
    terms = np.random.default_rng(1).integers(0, 2**64, 2, np.uint64)
    mixed_samples, heavy_term_samples = weighted_samples(
        terms[[0, 1, 1]], np.array([1.5, 4.5, 4.5]), np.array([0, 2, 3]), 5000
    )
    assert np.mean(mixed_samples == heavy_term_samples) == pytest.approx(0.75, abs=0.02)


def test_similarity_uses_full_text(spark):
    head = make_random_text(1, 6000)
    tail = make_random_text(2, 2000)
    other = make_random_text(3, 2000)
    texts = (f"{head} {tail}", f"{head}\n{tail}".upper(), f"{head} {other}", other)
    original, *variants = (fingerprint(lit(text)) for text in texts)
    same, changed, unrelated = (
        spark.range(1)
        .select(*(fingerprint_similarity(original, variant) for variant in variants))
        .first()
    )
    assert (same, changed, unrelated) == (
        1,
        pytest.approx(0.6, abs=0.2),
        pytest.approx(0, abs=0.15),
    )


def test_document_similarity_approximates_weighted_jaccard(spark, tiny_dir):
    def compute_term_weights(text: str) -> Counter:
        return Counter(
            {
                word: 1 + np.log(count)
                for word, count in Counter(text.lower().split()).items()
            }
        )

    texts = [row["text"] for row in read_records(tiny_dir, "documents")[:21]]
    pairs = [
        (text, text[: len(text) * i // 20] + texts[20][:200])
        for i, text in enumerate(texts[:20])
    ]
    estimate = fingerprint_similarity(
        *(fingerprint(col(side), samples=1024) for side in ("left", "right"))
    )
    for row in (
        spark.createDataFrame(pairs, "left string, right string")
        .withColumn("estimate", estimate)
        .collect()
    ):
        left = compute_term_weights(row.left)
        right = compute_term_weights(row.right)
        assert row.estimate == pytest.approx(
            (left & right).total() / (left | right).total(), abs=0.06
        )


def test_edge_case_rows_are_fingerprinted_independently(odd_docs):
    fingerprinted_df = odd_docs.withColumn("fingerprint", fingerprint(col("text")))
    rows = fingerprinted_df.withColumn(
        "own", fingerprint_similarity(col("fingerprint"), col("fingerprint"))
    ).collect()
    assert len(rows) == odd_docs.count()
    assert len({(row.text, row.fingerprint) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert {row.fingerprint for row in rows if not (row.text or "").strip()} == {
        "0" * 256
    }
    assert {(len(row.fingerprint), row.own) for row in rows} == {(256, 1)}
    assert fingerprinted_df.limit(0).collect() == []
