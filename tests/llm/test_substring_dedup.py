import pickle
from itertools import chain
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import substring_dedup
from hazecast.llm.arrays import counts_to_offsets
from hazecast.llm.fm_index import FmIndex, WaveletTree
from hazecast.llm.substring_dedup import remove_repeated_words, repeated_sequences
from tests.llm import brute_force as slow
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    make_random_text,
    get_spans,
)


def assert_matches_brute_force(df, texts, window):
    expected = slow.remove_repeated_spans(
        {
            doc_id: tuple((text or "").encode().split())
            for doc_id, text in texts.items()
        },
        window,
    )
    result = collect_by_doc_id(df)
    assert {
        doc_id: (get_spans(row), row["text"].encode()) for doc_id, row in result.items()
    } == {
        doc_id: (spans, b" ".join(retained_words))
        for doc_id, (spans, retained_words) in expected.items()
    }
    assert all(
        row["n_words"] - row["n_removed"] == len(expected[doc_id][1])
        for doc_id, row in result.items()
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=100))
def test_wavelet_tree_rank_matches_prefix_counts(values):
    values = np.tile(values, 1 + 140_000 // len(values) * (len(values) % 10 == 0))
    leaf_positions = WaveletTree(values).descend(values[0], np.arange(len(values) + 1))
    assert (
        leaf_positions - leaf_positions[0] == counts_to_offsets(values == values[0])
    ).all()


@settings(deadline=None)
@given(st.lists(st.text("abc", min_size=1, max_size=25), min_size=1, max_size=6))
def test_matching_statistics_find_longest_repeated_suffixes(rows):
    def count_occurrences(substring: str) -> int:
        return sum(
            row.startswith(substring, start)
            for row in rows
            for start in range(len(row) + 1)
        )

    prefixes = [row[: end + 1] for row in rows for end in range(len(row))]
    longest_matches = [
        next(text[n:] for n in range(len(text) + 1) if count_occurrences(text[n:]) > 1)
        for text in prefixes
    ]
    symbols = np.unique(list("".join(rows)), return_inverse=True)[1]
    index = FmIndex(symbols, counts_to_offsets(np.array([len(row) for row in rows])))
    stats = index.matching_statistics(
        symbols, np.arange(len(symbols)) + 1, np.array([len(text) for text in prefixes])
    )
    assert list(zip(stats.lengths, stats.occurrences)) == [
        (len(match), count_occurrences(match)) for match in longest_matches
    ]
    assert (
        len(set(zip(stats.lengths, stats.ranks)))
        == len(set(zip(longest_matches, stats.ranks)))
        == len(set(longest_matches))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=5, max_size=9), min_size=1, max_size=6),
    st.integers(1, 5),
    st.randoms(),
)
def test_flags_all_but_first_occurrence_in_shard(rows, length, rng):
    rows = rng.choices(rows, k=8)
    is_repeated = repeated_sequences(pa.array(map(" ".join, rows)), length)
    assert list(is_repeated) == list(chain(*slow.flag_repeated_windows(rows, length)))


def test_index_is_less_than_half_the_text_size():
    words = Random(0).choices(make_random_text(0, 10_000).split(), k=150_000)
    index = FmIndex(
        np.unique(words, return_inverse=True)[1], np.arange(0, len(words) + 1, 25)
    )
    assert index.nbytes < len(pickle.dumps(index)) < len(" ".join(words)) / 2


@pytest.mark.parametrize(("window", "crowd"), [(20, 1000), (20, 3), (1, 10)])
def test_duplicates_common_lines_and_periodic_text_match_brute_force(
    spark, window, crowd
):
    base = make_random_text(1, 150, "aeéiö€rst")
    line = make_random_text(2, 30).split()
    texts = [
        replace_random_words(base, seed, seed % 4).replace(" ", " \n\t"[: 1 + seed % 3])
        for seed in range(30)
    ] + [base.upper()]
    texts += [
        " ".join(
            [make_random_text(n, 12), *line[: 10 + n % 15], make_random_text(-n, 12)]
        )
        for n in range(60)
    ]
    texts += [
        unit * count for unit in ("x ", "y z ") for count in (10, 19, 20, 21, 90)
    ] + ["q " * 21, "r " * 20]
    texts = dict(zip(Random(0).sample(range(-500, 500), len(texts)), texts))
    result = remove_repeated_words(
        documents(spark, texts), min_words=window, crowd=crowd
    )
    assert_matches_brute_force(result, texts, window)


def test_edge_case_rows(odd_docs):
    assert_matches_brute_force(remove_repeated_words(odd_docs), EDGE_CASE_TEXTS, 20)


def test_duplicate_passages_do_not_increase_index_size(monkeypatch):
    passages = [b"a b c d", b"x b c d", b"a b c d", b"a  b c d", b"z z z z"] * 300
    sizes = []
    monkeypatch.setattr(
        substring_dedup,
        "FmIndex",
        lambda *args: sizes.append(len(args[0])) or FmIndex(*args),
    )
    expected = slow.flag_repeated_windows(
        [tuple(passage.split()) for passage in passages], 3
    )
    assert list(repeated_sequences(pa.array(passages), 3)) == list(
        chain.from_iterable(expected)
    )
    assert sizes == [16]
