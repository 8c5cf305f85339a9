"""Quality filters that reject short or repetitive documents.

Repetition is measured from each text's maximal repeats, which a suffix array finds at any length, so a single pass
replaces a separate rule for each n-gram size. Texts are evaluated within their input partitions, without a shuffle.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from hazecast.llm.arrays import run_start_mask, counts_to_offsets
from hazecast.llm.batches import map_texts
from hazecast.llm.corpus import WHITESPACE, select_unique_texts
from hazecast.llm.maximal_repeats import find_maximal_repeats
from hazecast.llm.words import split_words

# Characters typical of leftover markup and spam.
SYMBOLS = "#*$%&|<>"

_COUNT_FIELDS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines"),
    *(
        "n_repeat_words",
        "repeat_chars",
        "n_repeats",
        "longest_repeat",
        "most_occurrences",
    ),
)
_METRICS_SCHEMA = f"{', '.join(f'{name} long' for name in _COUNT_FIELDS)}, spans array<struct<start: int, end: int>>"


def _exceeds_ratio(count: Column, total: Column, max_ratio: float) -> Column:
    """Return whether `count` exceeds `max_ratio` of `total`, using integer arithmetic."""
    ratio = Fraction(max_ratio).limit_denominator()
    return count * ratio.denominator > total * ratio.numerator


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. A repeat is a sequence of at least `repeat_words` words that occurs more than once.

    `max_word_share` and `max_char_share` limit the fraction of words and word characters covered by all occurrences of
    all repeats. `max_repeat_words` limits the longest repeat, which catches a pasted block in a text too long for it to
    exceed those fractions.
    """

    min_words: int = 10
    repeat_words: int = 5
    max_word_share: float = 0.2
    max_char_share: float = 0.2
    max_repeat_words: int = 100

    def violations(self, metrics: Column) -> Column:
        """Return the names of the violated rules, given a metrics struct from `measure`."""
        conditions = {
            "too_short": metrics["n_words"] < self.min_words,
            "repeated_words": _exceeds_ratio(
                metrics["n_repeat_words"], metrics["n_words"], self.max_word_share
            ),
            "repeated_chars": _exceeds_ratio(
                metrics["repeat_chars"], metrics["word_chars"], self.max_char_share
            ),
            "long_repeat": metrics["longest_repeat"] > self.max_repeat_words,
        }
        return array_compact(
            array(
                *(when(is_violated, name) for name, is_violated in conditions.items())
            )
        )


def _codes(strings: pa.Array) -> np.ndarray:
    return strings.dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_ltrim(lines.flatten(), WHITESPACE)).to_numpy() > 0
    )
    keys = np.sort(
        ((lines.value_parent_indices().to_numpy() << 32) | _codes(lines.flatten()))[
            has_word
        ]
    )
    return np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=len(texts))


def measure_texts(texts: pa.Array, repeat_words: int) -> pa.StructArray:
    """Compute the metrics described in `measure` for an Arrow array of non-null texts."""
    words, offsets = split_words(texts)
    char_offsets = counts_to_offsets(pc.utf8_length(words).to_numpy())
    repeats = find_maximal_repeats(_codes(words), offsets, repeat_words)
    rows, starts, ends = repeats.spans
    span_chars = (
        char_offsets[offsets[rows] + ends] - char_offsets[offsets[rows] + starts]
    )

    def reduce_by_text(
        reduction: np.ufunc, text_indices: np.ndarray, values: np.ndarray | int
    ) -> np.ndarray:
        results = np.zeros(len(texts), np.int64)
        reduction.at(results, text_indices, values)
        return results

    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    metrics = {
        "n_words": np.diff(offsets),
        "word_chars": np.diff(char_offsets[offsets]),
        "n_symbols": pc.count_substring_regex(texts, f"[{SYMBOLS}]"),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": reduce_by_text(np.add, rows, ends - starts),
        "repeat_chars": reduce_by_text(np.add, rows, span_chars),
        "n_repeats": reduce_by_text(np.add, repeats.rows, 1),
        "longest_repeat": reduce_by_text(np.maximum, repeats.rows, repeats.lengths),
        "most_occurrences": reduce_by_text(
            np.maximum, repeats.rows, repeats.occurrences
        ),
        "spans": pa.ListArray.from_arrays(
            counts_to_offsets(reduce_by_text(np.add, rows, 1)), spans
        ),
    }
    return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))


def measure(text: Column, repeat_words: int = QualityRules.repeat_words) -> Column:
    """Return a struct of quality metrics. Words are split on ASCII whitespace and compared exactly.

    - `n_words`, `word_chars`, `n_symbols`: the number of words, of code points in them, and of `SYMBOLS` among those
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line
    - `n_repeats`: the number of maximal repeats of at least `repeat_words` words
    - `longest_repeat`, `most_occurrences`: the maximum length and occurrence count among those repeats
    - `spans`: the union of all their occurrences, including the first, as word offsets
    - `n_repeat_words`, `repeat_chars`: the number of words and word characters covered by `spans`

    Occurrences may overlap. All counts are 0 for a null or empty text.
    """
    if repeat_words < 1:
        raise ValueError("A repeat must be at least one word long.")
    return map_texts(
        text, lambda texts: measure_texts(texts, repeat_words), _METRICS_SCHEMA
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each document's `doc_id`, the fields of `measure`, `violations`, and `kept` (true if no violations).

    A value exactly at its threshold passes. A null or empty text counts as too short, and long texts are not truncated.
    See `corpus` for how other edge cases are handled.
    """
    with_metrics = select_unique_texts(docs).select(
        "doc_id", measure(col("text"), rules.repeat_words).alias("measures")
    )
    with_violations = with_metrics.select(
        "doc_id", "measures.*", rules.violations(col("measures")).alias("violations")
    )
    return with_violations.withColumn("kept", size("violations") == 0)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows whose text passes all rules, unchanged. Rows are evaluated independently, regardless of id."""
    return docs.filter(
        size(rules.violations(measure(col("text"), rules.repeat_words))) == 0
    )
