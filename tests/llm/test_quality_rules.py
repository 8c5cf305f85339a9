from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hazecast.llm import jobs
from hazecast.llm.arrays import counts_to_offsets
from hazecast.llm.maximal_repeats import find_maximal_repeats
from hazecast.llm.quality_rules import (
    SYMBOLS,
    QualityRules,
    assess_quality,
    drop_low_quality,
    measure,
    measure_texts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_random_text,
    get_spans,
)
from tests.support import read_records


def repeats_by_definition(text: str, min_length: int) -> dict[str, list[int]]:
    """Return the start offsets of each maximal repeat: a substring whose occurrences differ in both left and right context."""
    starts, padded = defaultdict(list), f"^{text}$"
    for start in range(len(text)):
        for end in range(start + min_length, len(text) + 1):
            starts[text[start:end]].append(start)
    return {
        substring: positions
        for substring, positions in starts.items()
        if all(
            len({padded[start + shift] for start in positions}) > 1
            for shift in (0, len(substring) + 1)
        )
    }


def compute_expected_counts(text: str | None, width: int = 5) -> dict[str, int]:
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    window_counts = Counter(windows)
    repeated_positions = {
        start + shift
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for shift in range(width)
    }
    lines = [line for line in text.split("\n") if line.encode().split()]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "repeat_chars": sum(len(words[pos]) for pos in repeated_positions),
    }


def assert_counts_match_reference(
    result: dict[int, dict], texts: dict[int, str | None]
) -> None:
    assert result.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert compute_expected_counts(text).items() <= result[doc_id].items()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=40), min_size=1, max_size=5), st.integers(1, 4))
def test_maximal_repeats_and_merged_spans_match_brute_force(rows, min_length):
    symbols = np.array([ord(letter) for row in rows for letter in row], np.int64)
    repeats = find_maximal_repeats(
        symbols, counts_to_offsets(np.array([len(row) for row in rows])), min_length
    )
    expected = [
        (row_idx, len(substring), starts)
        for row_idx, row in enumerate(rows)
        for substring, starts in repeats_by_definition(row, min_length).items()
    ]
    assert sorted(zip(*repeats[:3])) == sorted(
        (row_idx, length, len(starts)) for row_idx, length, starts in expected
    )
    assert [
        (row_idx, pos)
        for row_idx, start, end in zip(*repeats.spans)
        for pos in range(start, end)
    ] == sorted(
        {
            (row_idx, start + shift)
            for row_idx, length, starts in expected
            for start in starts
            for shift in range(length)
        }
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text("aé#\U0001f600\x1c\xa0  \t\r\n\n", max_size=80), min_size=1, max_size=4
    ),
    st.integers(1, 5),
)
def test_counts_match_sliding_window_reference(texts, width):
    for text, metrics in zip(texts, measure_texts(pa.array(texts), width).to_pylist()):
        assert compute_expected_counts(text, width).items() <= metrics.items()


def test_each_rule_rejects_just_beyond_its_threshold(spark):
    phrase = "a b c d e"
    long_words = " ".join(letter * 30 for letter in "vwxyz")
    block = make_random_text(1, 101)
    texts = {
        1: make_random_text(2, 9),
        2: make_random_text(2, 10),
        3: f"{phrase} {make_random_text(3, 40)} {phrase}",
        4: f"{phrase} {make_random_text(3, 39)} {phrase}",
        5: f"{long_words} {make_random_text(4, 100)} {long_words}",
        6: f"{block} {make_random_text(5, 3000)} {block}",
        7: f"{block} {make_random_text(5, 3000)} {block.partition(' ')[2]}",
    }
    result = collect_by_doc_id(assess_quality(documents(spark, texts)))
    expected_violations = {
        1: ["too_short"],
        4: ["repeated_words"],
        5: ["repeated_chars"],
        6: ["long_repeat"],
    }
    assert {
        doc_id: row["violations"] for doc_id, row in result.items() if not row["kept"]
    } == expected_violations
    assert get_spans(result[6]) == [(0, 101), (3101, 3202)]
    assert collect_by_doc_id(drop_low_quality(documents(spark, texts))).keys() == {
        2,
        3,
        7,
    }
    assert collect_by_doc_id(
        drop_low_quality(documents(spark, texts), QualityRules(repeat_words=102))
    ).keys() == texts.keys() - {1}


def test_single_repeated_word_spans_entire_text():
    (metrics,) = measure_texts(pa.array(["la " * 300_000]), 5).to_pylist()
    assert (metrics["longest_repeat"], metrics["most_occurrences"]) == (
        299_999,
        299_996,
    )
    assert get_spans(metrics) == [(0, 300_000)]


def test_rejects_zero_repeat_length(spark):
    with pytest.raises(ValueError, match="at least one word"):
        measure(col("text"), 0)


def test_job_matches_sliding_window_reference(spark, small_dir):
    result = collect_by_doc_id(jobs.quality_verdicts(spark, small_dir))
    assert_counts_match_reference(
        result,
        {row["doc_id"]: row["text"] for row in read_records(small_dir, "documents")},
    )
    for row in result.values():
        assert row["base_failed"] == (
            row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"]
        )
        within_limits = (
            100 * row["repeat_chars"] <= 20 * row["word_chars"]
            and row["longest_repeat"] <= 100
        )
        assert row["kept"] == (within_limits and not row["base_failed"])


def test_edge_case_rows(odd_docs):
    result = collect_by_doc_id(assess_quality(odd_docs))
    assert_counts_match_reference(result, EDGE_CASE_TEXTS)
    assert {doc_id for doc_id, row in result.items() if row["kept"]} == {
        -(2**63),
        2,
        3,
        2**63 - 1,
    }
    assert drop_low_quality(odd_docs).columns == odd_docs.columns


def test_detects_repeat_twenty_megabytes_apart(spark):
    words = [f"w{i}" for i in range(2_400_000)]
    row = collect_by_doc_id(
        assess_quality(documents(spark, {1: " ".join(words + words[:101])}))
    )[1]
    assert get_spans(row) == [(0, 101), (len(words), len(words) + 101)]
    assert (row["n_words"], row["violations"]) == (len(words) + 101, ["long_repeat"])
