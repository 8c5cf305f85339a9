"""Toxic passage detection using a maximal-scoring segment search over word log-odds.

Training counts tokens in a bounded sample of labelled documents and keeps those that are significantly more frequent
in toxic ones. A token is either a whole word with a trailing space or a stem (a word prefix). Scoring needs no
shuffle: a single scan finds each text's maximal segments, an extreme-value distribution gives the significance of
each for a text of that length, and the significant segments are combined into the document score.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    concat,
    explode,
    get,
    left,
    lit,
    median,
    pmod,
    when,
    xxhash64,
)

from hazecast.llm.arrays import counts_to_offsets, concat_ranges
from hazecast.llm.batches import map_chunks, map_texts
from hazecast.llm.corpus import select_unique_texts
from hazecast.llm.segments import ExtremeValues, Segment, find_maximal_segments
from hazecast.llm.staging import staged
from hazecast.llm.words import compute_shingles, split_words

# Inflected forms share a prefix, so stems cover forms that are too rare in the training data.
STEM_LENGTHS = range(3, 9)
# A token must be about seven times as frequent in toxic text. Weaker associations reflect topic or language.
MIN_LOG_ODDS = 2.0
# Dirichlet prior: the pseudocount per token, split between the classes in proportion to their sizes.
PRIOR_COUNT = 1.0
# Significance threshold: the maximum expected number of comparable passages in a clean text of the same length.
MAX_E_VALUE = 0.5
FOLDS = 5

_CLASSES = ("toxic", "clean")
_MIN_DRIFT = 1e-3
_MINHASH_SIZE = 9
# Weights are quantized to multiples of 1 / _WEIGHT_SCALE, so their sums are exact in any order.
_WEIGHT_SCALE = 2**20
_RESULT_SCHEMA = "score double, passages array<struct<start: int, end: int, log_odds: double, e_value: double, words: string>>"


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of toxic tokens. A word gets the score of its longest matching token, or `-drift` if none match."""

    log_odds: dict[str, float]
    drift: float

    def _score(self, word: str) -> float:
        tokens = (f"{word} ", *(word[:length] for length in reversed(STEM_LENGTHS)))
        return next(
            (self.log_odds[token] for token in tokens if token in self.log_odds),
            -self.drift,
        )

    def segments(self, words: pa.Array, offsets: np.ndarray) -> list[list[Segment]]:
        """Return the maximal segments for each row of a ragged array of words."""
        # Prefilter by prefix: few words share one with a token, and only those need a lookup.
        prefixes = pa.array(
            {token[: STEM_LENGTHS[0]].rstrip(" ") for token in self.log_odds},
            words.type,
        )
        candidates = np.flatnonzero(
            pc.is_in(pc.utf8_slice_codeunits(words, 0, STEM_LENGTHS[0]), prefixes)
        )
        encoded = words.take(candidates).dictionary_encode()
        scores = np.full(len(words), -self.drift)
        scores[candidates] = np.array(
            [self._score(word) for word in encoded.dictionary.to_pylist()]
        )[encoded.indices]
        return [
            find_maximal_segments(scores[start:end])
            for start, end in pairwise(offsets.tolist())
        ]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    law: ExtremeValues

    def _assess(self, words: pa.Array, segments: list[Segment]) -> dict:
        surprisals = [
            float(self.law.surprise(segment.score, len(words))) for segment in segments
        ]
        significant = [
            pair
            for pair in zip(segments, surprisals)
            if pair[1] >= -math.log(MAX_E_VALUE)
        ]
        evidence = (
            sum(surprisal for _, surprisal in significant)
            if significant
            else max(surprisals, default=-math.inf)
        )
        passages = [
            (
                *segment,
                math.exp(-surprisal),
                " ".join(words[segment.start : segment.end].to_pylist()),
            )
            for segment, surprisal in significant
        ]
        return {"score": float(self.law.probability(evidence)), "passages": passages}

    def assess(self, text: Column) -> Column:
        """Return a struct column with the text's overall `score` (0 to 1) and its significant `passages`.

        Each passage has `start` and exclusive `end` word offsets, `log_odds`, `e_value` and `words`. Words are
        lowercased runs of letters and digits. A text with no toxic words, including a null or empty one, gets the low
        base rate at which such training texts were toxic. The result depends only on the text.
        """

        def score_texts(texts: pa.Array) -> list[dict]:
            words, offsets = _words(texts)
            rows = zip(
                pairwise(offsets.tolist()), self.lexicon.segments(words, offsets)
            )
            return [
                self._assess(words[start:end], segments)
                for (start, end), segments in rows
            ]

        return map_texts(text, score_texts, _RESULT_SCHEMA)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` texts with `doc_id`, `toxic` and `marks` (a bottom-k MinHash of their shingles)."""

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        shingles = compute_shingles(texts, 5)
        counts = np.minimum(shingles.sizes, _MINHASH_SIZE)
        minhashes = shingles.hashes[concat_ranges(shingles.offsets[:-1], counts)]
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts), minhashes.view(np.int64)
        )

    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = select_unique_texts(docs).join(broadcast(sampled_labels), "doc_id")
    return labelled_docs.withColumn(
        "marks", map_texts(col("text"), compute_minhashes, "array<long>")
    )


@contextmanager
def training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> Iterator[DataFrame]:
    """Yield all sampled texts with `toxic`, a `fold` and a `weight` that down-weights near-duplicates.

    A text's duplicate count is the median, over its MinHash values, of the number of same-class texts with that value.
    Its weight is the reciprocal. Boilerplate such as a footer accounts for few of those values, so it does not lower
    the weight. Duplicates are also assigned to the same fold.
    """
    with staged(_sample_examples(docs, labels, max_examples)) as sample:
        minhashes = sample.select("doc_id", "toxic", explode("marks").alias("mark"))
        shared_hashes = minhashes.groupBy("toxic", "mark").count().filter("count > 1")
        hash_counts = minhashes.join(
            broadcast(shared_hashes), ["toxic", "mark"], "left"
        ).fillna({"count": 1})
        weight = ceil(_WEIGHT_SCALE / median("count")) / _WEIGHT_SCALE
        duplicate_weights = (
            hash_counts.groupBy("doc_id")
            .agg(weight.alias("weight"))
            .filter("weight < 1")
        )
        with staged(duplicate_weights) as staged_weights:
            fold = pmod(F.hash(get("marks", 0)), lit(FOLDS)).alias("fold")
            weighted = sample.join(broadcast(staged_weights), "doc_id", "left").fillna(
                {"weight": 1.0}
            )
            yield weighted.select("text", "toxic", fold, "weight")


def _token_counts(examples: DataFrame) -> DataFrame:
    """Return weighted `toxic` and `clean` counts per `token` and fold. Each word is counted once per document."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words, offsets = _words(texts)
        return pa.ListArray.from_arrays(offsets, words.cast(pa.string()))

    tokenized = examples.withColumn(
        "words", map_texts(col("text"), tokenize, "array<string>")
    )
    words = tokenized.select(
        "toxic", "fold", "weight", explode(array_distinct("words")).alias("word")
    )
    count_exprs = {
        f"{name}_{fold}": F.expr(
            f"sum(if(toxic = {name == 'toxic'} and fold = {fold}, weight, 0))"
        )
        for name in _CLASSES
        for fold in range(FOLDS)
    }
    counts = words.groupBy("word").agg(
        *(expr.alias(col_name) for col_name, expr in count_exprs.items())
    )
    stems = (
        when(F.length("word") >= length, left("word", lit(length)))
        for length in STEM_LENGTHS
    )
    tokens = counts.withColumn(
        "token", explode(array(concat("word", lit(" ")), *stems))
    ).dropna()
    by_fold = (
        array(*(F.sum(f"{name}_{fold}") for fold in range(FOLDS))).alias(name)
        for name in _CLASSES
    )
    return tokens.groupBy("token").agg(*by_fold)


@dataclass(frozen=True)
class _Counts:
    """The `counts` of tokens overrepresented in toxic text and the `totals` of all words, by class and fold."""

    tokens: list[str]
    counts: np.ndarray
    totals: np.ndarray
    vocabulary: int

    @classmethod
    def collect(cls, counts: DataFrame) -> "_Counts":
        """Test tokens on the executors and collect those that could enter the full lexicon or any fold's lexicon."""
        sums = (
            array(*(F.sum(col(name)[fold]) for fold in range(FOLDS)))
            for name in _CLASSES
        )
        *totals, vocab_size = (
            counts.filter(col("token").endswith(" ")).agg(*sums, F.count("*")).first()
        )
        totals = np.array([[count or 0 for count in by_fold] for by_fold in totals])

        total_toxic, total_clean = map(float, totals.sum(axis=1))
        toxic, clean = (
            sum(col(name)[fold] for fold in range(FOLDS)) for name in _CLASSES
        )
        candidates = counts.filter(
            (toxic > 1) & (toxic * total_clean > 2 * clean * total_toxic)
        )

        def from_arrow(rows: pa.RecordBatch | pa.Table) -> _Counts:
            by_class = [
                pc.list_flatten(rows[name]).to_numpy().reshape(-1, FOLDS)
                for name in _CLASSES
            ]
            return cls(
                rows["token"].to_pylist(),
                np.stack(by_class, axis=1),
                totals,
                vocab_size,
            )

        def filter_significant(batch: pa.RecordBatch) -> dict:
            filtered = batch.filter(
                np.any(
                    list(map(from_arrow(batch)._promising, (None, *range(FOLDS)))),
                    axis=0,
                )
            )
            return dict(zip(filtered.column_names, filtered.columns))

        return from_arrow(
            map_chunks(
                candidates, filter_significant, candidates.schema.toDDL(), "token"
            ).toArrow()
        )

    def _without(self, left_out: int | None) -> tuple[np.ndarray, np.ndarray]:
        fold_mask = np.arange(FOLDS) != left_out
        return self.counts[..., fold_mask].sum(axis=-1), self.totals[
            ..., fold_mask
        ].sum(axis=-1)

    def _promising(self, left_out: int | None) -> np.ndarray:
        counts, totals = self._without(left_out)
        return (
            self._weigh(counts, totals)[1]
            if totals.all()
            else np.zeros(len(counts), bool)
        )

    def _weigh(
        self, counts: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds of each (toxic, clean) count pair and a mask of those that are large and significant."""
        rates = (counts + PRIOR_COUNT * totals / totals.sum()) / totals
        pooled_rates = (counts.sum(axis=-1, keepdims=True) + PRIOR_COUNT) / totals.sum()
        log_odds = np.log(rates[..., 0] / rates[..., 1])
        llr = (counts * np.log(rates / pooled_rates)).sum(axis=-1)
        # About one token in the whole vocabulary reaches this log-likelihood ratio by chance.
        return log_odds, (log_odds >= MIN_LOG_ODDS) & (llr >= math.log(self.vocabulary))

    def lexicon(self, left_out: int | None = None) -> Lexicon:
        """Build a lexicon from all folds except `left_out`.

        A stem is tested without the most frequent selected token that extends it, so it is kept only if it generalizes
        beyond that token.
        """
        counts, totals = self._without(left_out)
        selected = {}
        max_descendant_counts = defaultdict(lambda: np.zeros(2))
        descendant_excess = defaultdict(float)
        candidates = np.flatnonzero(self._promising(left_out))
        for index in sorted(candidates, key=lambda index: -len(self.tokens[index])):
            token, token_counts = self.tokens[index], counts[index]
            log_odds, is_significant = self._weigh(
                token_counts - max_descendant_counts[token], totals
            )
            if is_significant:
                selected[token] = float(log_odds)
                excess_rate = (
                    token_counts[0] / totals[0]
                    - token_counts[1] / totals[1]
                    - descendant_excess[token]
                )
                for stem in (token[:length] for length in range(len(token))):
                    max_descendant_counts[stem] = max(
                        max_descendant_counts[stem], token_counts, key=itemgetter(0)
                    )
                    descendant_excess[stem] += excess_rate
        # To first order, the combined log-odds of all other words is minus the excess rate of the selected tokens.
        return Lexicon(selected, max(_MIN_DRIFT, float(descendant_excess[""])))


def _held_out_scores(examples: DataFrame, lexicons: list[Lexicon]) -> pa.Table:
    """Return each example's best segment score, using the lexicon trained without its fold."""

    def score_batch(batch: pa.RecordBatch) -> dict:
        best = np.zeros(len(batch))
        lengths = np.zeros(len(batch), np.int64)
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            words, offsets = _words(batch["text"].filter(folds == fold))
            per_text = lexicons[fold].segments(words, offsets)
            best[folds == fold] = [
                max((segment.score for segment in segments), default=0)
                for segments in per_text
            ]
            lengths[folds == fold] = np.diff(offsets)
        return {
            "best": best,
            "length": lengths,
            "toxic": batch["toxic"],
            "weight": batch["weight"],
        }

    scores = map_chunks(
        examples,
        score_batch,
        "best double, length long, toxic boolean, weight double",
        "text",
    ).toArrow()
    return scores.sort_by([(name, "ascending") for name in scores.column_names])


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 50_000
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in `labels`, a table of `doc_id` and `toxic` (0 or 1).

    Training samples the `max_examples` labelled documents with the lowest id hashes, which also bounds the size of
    every broadcast. All sampled texts are used, and every token that passes the significance test enters the lexicon.
    The extreme-value distribution is fitted by cross-validation, so it accounts for the lexicon's own errors.

    Null labels and labels of unknown documents are ignored, and a document with conflicting labels is treated as toxic.
    Unless both classes have examples, the model flags nothing as toxic. See `corpus` for other edge cases.
    """
    with training_examples(docs, labels, max_examples) as examples:
        with staged(_token_counts(examples)) as token_counts:
            counts = _Counts.collect(token_counts)
        held_out = _held_out_scores(
            examples, [counts.lexicon(left_out=fold) for fold in range(FOLDS)]
        )
    lexicon = counts.lexicon()
    *observations, weights = (column.to_numpy() for column in held_out.columns)
    return ToxicityModel(
        lexicon, ExtremeValues.fit(*observations, lexicon.drift, weights)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores below `threshold`, unchanged. Rows are scored independently of their ids."""
    return docs.filter(model.assess(col("text"))["score"] < threshold)
