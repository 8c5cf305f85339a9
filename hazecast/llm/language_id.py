"""Language identification with a nearest-centroid classifier that has several centroids per language.

Each text is an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits a few centroids per
language to cover its scripts, topics and types of noise. A text is assigned the language of the most similar centroid,
and is marked as rejected if its cosine distance exceeds that of nearly all training texts of that language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, pmod, size, xxhash64

from hazecast.llm.arrays import run_start_mask
from hazecast.llm.batches import map_texts
from hazecast.llm.corpus import deduplicate_by_id
from hazecast.llm.staging import staged

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
# The model is collected and broadcast, at 256 KB per centroid.
MAX_CENTROIDS = 1024

_KMEANS_ITERATIONS = 8
# An odd multiplier near 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B1

Sparse = tuple[np.ndarray, np.ndarray]


def _count_ngrams(texts: pa.Array) -> list[Sparse]:
    """Return the hashed n-gram features and counts of each text, or empty arrays if it has no letters.

    Characters other than letters and combining marks are treated as spaces.
    """
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM ][^\pL\pM]*", " "
    )
    ngram_counts = []
    for text in pc.if_else(
        pc.match_substring_regex(texts, r"\pL"), cleaned, None
    ).to_pylist():
        code_points = np.frombuffer(
            f" {text} ".encode("utf-32-le") if text else b"", "<u4"
        )
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        ngrams = []
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            ngrams.append((hashes >> (32 - FEATURE_BITS)).view(np.int32))
        features = np.sort(np.concatenate(ngrams))
        run_starts = np.flatnonzero(run_start_mask(features))
        ngram_counts.append(
            (features[run_starts], np.diff(run_starts, append=len(features)))
        )
    return ngram_counts


def _unit_vector(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> Sparse:
    weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return features, weights / np.linalg.norm(weights)


def _cosine_similarities(vectors: list[Sparse], centroids: np.ndarray) -> np.ndarray:
    """Return a similarity matrix with one row per vector. `centroids` holds one centroid per column."""
    return np.array(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )


def _spherical_k_means(vectors: list[Sparse], clusters: int) -> np.ndarray:
    """Fit up to `clusters` unit-length centroids.

    Initialization is deterministic: vectors are split into quantile bins by their similarity to the mean.
    """

    def compute_centroids(assignments: np.ndarray) -> np.ndarray:
        sums = np.zeros((assignments.max() + 1, NUM_FEATURES), np.float32)
        for (features, weights), cluster in zip(vectors, assignments):
            sums[cluster, features] += weights
        sums = sums[np.unique(assignments)]
        return np.ascontiguousarray(
            (sums / np.linalg.norm(sums, axis=1, keepdims=True)).T
        )

    similarities = _cosine_similarities(
        vectors, compute_centroids(np.zeros(len(vectors), int))
    )[:, 0]
    centroids = compute_centroids(
        np.argsort(np.argsort(similarities, kind="stable")) * clusters // len(vectors)
    )
    for _ in range(_KMEANS_ITERATIONS):
        centroids = compute_centroids(
            _cosine_similarities(vectors, centroids).argmax(axis=1)
        )
    return centroids


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A nearest-centroid language classifier.

    Each column of `centroids` has its label in `languages` and its maximum accepted cosine distance in `radii`.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: list[float]

    def nearest(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity and the rejection flag for one text's n-gram counts."""
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        similarities = _cosine_similarities(
            [_unit_vector(features, counts, self.idf)], self.centroids
        )[0]
        best = int(similarities.argmax())
        score = min(1.0, float(similarities[best]))
        return self.languages[best], score, 1 - score > self.radii[best]

    def identify(self, text: Column) -> Column:
        """Classify the whole text and return a struct of `lang`, cosine similarity `score` and a `rejected` flag.

        A text that is null or has no letters is rejected as `und` with score 0, as is every text if the model is
        empty. Ties go to the language that sorts first. The result depends only on the text.
        """
        # Broadcast plain values only, because this package may not be installed on the executors.
        broadcast_fields = SparkSession.active().sparkContext.broadcast(vars(self))

        def classify(texts: pa.Array) -> list[tuple[str, float, bool]]:
            model = LanguageModel(**broadcast_fields.value)
            return [model.nearest(*counts) for counts in _count_ngrams(texts)]

        return map_texts(text, classify, "lang string, score double, rejected boolean")


def _sample_by_language(
    docs: DataFrame, per_language: int, max_languages: int
) -> DataFrame:
    """Sample about `per_language` documents per language by id hash and return their n-gram counts."""
    labelled = deduplicate_by_id(
        docs.select("doc_id", "text", col("lang").cast("string")).filter(
            col("lang").isNotNull()
        )
    )
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"))
    if sizes.count() > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; ask for fewer clusters."
        )
    sampled = labelled.join(broadcast(sizes), "lang").filter(
        pmod(xxhash64("doc_id"), "size") < per_language
    )
    ngrams = map_texts(
        col("text"), _count_ngrams, "features array<int>, counts array<long>"
    )
    return sampled.select(
        "lang", xxhash64("text").alias("text_hash"), ngrams.alias("grams")
    )


def _inverse_document_frequencies(sample: DataFrame) -> np.ndarray:
    doc_counts = (
        sample.select(explode("grams.features").alias("feature"))
        .groupBy("feature")
        .count()
        .toArrow()
    )
    frequencies = np.zeros(NUM_FEATURES)
    frequencies[doc_counts["feature"].to_numpy()] = doc_counts["count"].to_numpy()
    return (1 + np.log((1 + sample.count()) / (1 + frequencies))).astype(np.float32)


def fit_language_model(
    docs: DataFrame,
    *,
    per_language: int = 2000,
    clusters: int = 4,
    coverage: float = 0.99,
) -> LanguageModel:
    """Fit a language identification model on the `text` and `lang` columns of `docs`.

    The sample is capped at about `per_language` documents per language, so each language can be clustered in one task.
    Each language gets up to `clusters` centroids, whose radius is the `coverage` quantile of its sample's distances to
    the nearest centroid. Texts are deduplicated before clustering. Documents with no language or no letters are
    ignored. See `corpus` for other edge cases.
    """

    def fit_centroids(group: pa.Table) -> pa.Table:
        distinct = group["grams"].take(
            np.unique(group["text_hash"].to_numpy(), return_index=True)[1]
        )
        vectors = [
            _unit_vector(*(field.values.to_numpy() for field in ngrams.values()), idf)
            for ngrams in distinct
        ]
        centroids = _spherical_k_means(vectors, clusters)
        radius = float(
            np.quantile(
                1 - _cosine_similarities(vectors, centroids).max(axis=1).astype(float),
                coverage,
            )
        )
        count = centroids.shape[1]
        language = group["lang"][0].as_py()
        return pa.table(
            {
                "lang": [language] * count,
                "radius": [radius] * count,
                "centroid": list(centroids.T),
            }
        )

    with staged(
        _sample_by_language(docs, per_language, MAX_CENTROIDS // clusters)
    ) as ngram_counts:
        sample = ngram_counts.filter(size("grams.features") > 0)
        idf = _inverse_document_frequencies(sample)
        fitted = sample.groupBy("lang").applyInArrow(
            fit_centroids, "lang string, radius double, centroid array<float>"
        )
        fitted = fitted.toArrow().sort_by("lang")
    centroids = np.ascontiguousarray(
        pc.list_flatten(fitted["centroid"]).to_numpy().reshape(-1, NUM_FEATURES).T
    )
    return LanguageModel(
        idf, centroids, fitted["lang"].to_pylist(), fitted["radius"].to_pylist()
    )
