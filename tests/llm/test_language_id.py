from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hazecast.llm.language_id import fit_language_model
from hazecast.runtime import create_small_df
from tests.llm.support import collect_by_doc_id, documents, make_random_text

# Synthetic languages. One uses two scripts, so a single centroid would fall between its two clusters.
LANGUAGE_ALPHABETS = [
    ("aa", "aeiklmn"),
    ("aa", "абвгдеж"),
    ("bb", "aeourst"),
    ("cc", "αβγδεζη"),
]


def identify_languages(model, docs):
    return docs.select("doc_id", model.identify(col("text")).alias("nearest")).select(
        "doc_id", "nearest.*"
    )


@pytest.fixture(scope="module")
def labelled(spark):
    scripts = enumerate(LANGUAGE_ALPHABETS * 100)
    records = (
        {"doc_id": n, "lang": lang, "text": make_random_text(n, 40 + n, alphabet)}
        for n, (lang, alphabet) in scripts
    )
    return create_small_df(spark, records, "doc_id long, lang string, text string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, per_language=80)


def test_identifies_language_of_held_out_texts_in_either_script(spark, model):
    texts = {
        doc_id: make_random_text(
            doc_id, 200, LANGUAGE_ALPHABETS[doc_id % len(LANGUAGE_ALPHABETS)][1]
        ).title()
        for doc_id in range(1000, 1100)
    }
    result = collect_by_doc_id(identify_languages(model, documents(spark, texts)))
    assert [result[doc_id]["lang"] for doc_id in texts] == [
        LANGUAGE_ALPHABETS[doc_id % len(LANGUAGE_ALPHABETS)][0] for doc_id in texts
    ]
    assert all(
        0.7 < row["score"] <= 1 and not row["rejected"] for row in result.values()
    )
    np.testing.assert_allclose(np.linalg.norm(model.centroids, axis=0), 1, rtol=1e-4)


def test_rejects_unknown_language_and_scores_full_text(spark, model):
    texts = {
        1: make_random_text(1, 200, "aeqwxyz"),
        2: f"{make_random_text(2, 30, LANGUAGE_ALPHABETS[0][1])} {make_random_text(3, 3000, LANGUAGE_ALPHABETS[3][1])}",
    }
    result = collect_by_doc_id(identify_languages(model, documents(spark, texts)))
    assert (
        result[1]["rejected"],
        result[1]["lang"] in model.languages,
        result[2]["lang"],
    ) == (True, True, "cc")


def test_scores_match_tf_idf_cosine_similarity_and_ties_resolve_to_first_language(
    spark,
):
    def count_ngrams(text: str) -> Counter:
        return Counter(
            f" {text} "[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) + 3 - n)
        )

    def l2_normalize(weights: dict[str, float]) -> Counter:
        norm = np.linalg.norm(list(weights.values()))
        return Counter({ngram: weight / norm for ngram, weight in weights.items()})

    def compute_tf_idf(text: str) -> Counter:
        idf = {
            ngram: 1 + np.log((1 + len(rows)) / (1 + doc_freq[ngram]))
            for ngram in count_ngrams(text)
        }
        return l2_normalize(
            {
                ngram: (1 + np.log(count)) * idf[ngram]
                for ngram, count in count_ngrams(text).items()
            }
        )

    alphabets = {"aa": "aeikl", "bb": "aeour", "twin of aa": "aeikl"}
    rows = [
        (lang, make_random_text(seed, 15, alphabet))
        for lang, alphabet in alphabets.items()
        for seed in range(6)
    ]
    doc_freq = Counter(ngram for _, text in rows for ngram in count_ngrams(text))
    centroids = {
        lang: l2_normalize(
            sum(
                (compute_tf_idf(text) for label, text in rows if label == lang),
                Counter(),
            )
        )
        for lang in alphabets
    }
    records = (
        {"doc_id": doc_id, "lang": lang, "text": text}
        for doc_id, (lang, text) in enumerate(rows)
    )
    model = fit_language_model(
        create_small_df(spark, records, "doc_id long, lang string, text string"),
        clusters=1,
    )

    texts = {
        doc_id: make_random_text(
            100 + doc_id, 20, ["aeikl", "aeour", "aeiklo"][doc_id % 3]
        )
        for doc_id in range(12)
    }
    for doc_id, row in collect_by_doc_id(
        identify_languages(model, documents(spark, texts))
    ).items():
        vector = compute_tf_idf(texts[doc_id])
        cosines = {
            lang: sum(vector[ngram] * centroid[ngram] for ngram in vector)
            for lang, centroid in centroids.items()
        }
        assert (row["lang"], row["score"]) == pytest.approx(
            max(cosines.items(), key=lambda pair: pair[1]), abs=0.02
        )


def test_model_is_independent_of_partitioning(labelled, model):
    np.testing.assert_array_equal(
        fit_language_model(labelled.repartition(5), per_language=80).centroids,
        model.centroids,
    )


def test_rejects_too_many_languages(labelled):
    with pytest.raises(ValueError, match="more than 256 languages"):
        fit_language_model(labelled.withColumn("lang", col("doc_id")))


def test_handles_edge_case_rows(odd_docs):
    rows = identify_languages(
        fit_language_model(odd_docs), odd_docs.filter("doc_id between -1 and 9")
    ).collect()
    assert {
        row.doc_id
        for row in rows
        if (row.lang, row.score, row.rejected) == ("und", 0, True)
    } == {-1, 0, 1, 7}
    assert {row.lang for row in rows} == {"und", "en"}


def test_predicts_undetermined_without_training_examples(labelled):
    empty_model = fit_language_model(labelled.withColumn("lang", lit(None)))
    assert {
        row.lang for row in identify_languages(empty_model, labelled).collect()
    } == {"und"}
