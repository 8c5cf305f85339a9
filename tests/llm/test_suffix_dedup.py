from itertools import chain
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import suffix_dedup
from hazecast.llm.arrays import flat_bytes
from hazecast.llm.suffix_dedup import (
    remove_repeated_bytes,
    repeated_strings,
    suffix_order,
)
from tests.llm import brute_force as slow
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    make_random_text,
    get_spans,
)

# A small set of chunks produces repetitive strings, with parse triggers at every distance from the string boundaries.
BYTE_CHUNK_STRATEGY = st.sampled_from(
    [
        b"\x00",
        b"\xff",
        b"ab",
        *(Random(seed).randbytes(seed) for seed in range(1, 40, 5)),
    ]
)
BYTE_STRINGS_STRATEGY = st.lists(
    st.lists(BYTE_CHUNK_STRATEGY, min_size=1, max_size=12).map(b"".join),
    min_size=1,
    max_size=8,
)


def assert_matches_brute_force(df, texts, window):
    expected = slow.remove_repeated_spans(
        {doc_id: (text or "").encode() for doc_id, text in texts.items()}, window
    )
    result = collect_by_doc_id(df)
    assert {
        doc_id: (get_spans(row), list(row["kept"])) for doc_id, row in result.items()
    } == expected
    assert all(
        row["n_bytes"] - row["n_removed"] == len(row["kept"]) for row in result.values()
    )


@settings(deadline=None)
@given(BYTE_STRINGS_STRATEGY, st.integers(1, 3))
def test_suffix_order_is_lexicographic(strings, stride):
    suffixes = [string[start:] for string in strings for start in range(len(string))][
        ::stride
    ]
    data, offsets = flat_bytes(pa.array(strings))
    assert [
        suffixes[n]
        for n in suffix_order(data, offsets, np.arange(0, len(data), stride))
    ] == sorted(suffixes)


@settings(deadline=None)
@given(BYTE_STRINGS_STRATEGY, st.integers(1, 30))
def test_flags_all_but_first_occurrence_in_shard(strings, length):
    strings = [string.ljust(length, b"\x00") for string in strings]
    assert list(repeated_strings(pa.array(strings), length)) == list(
        chain(*slow.flag_repeated_windows(strings, length))
    )


@pytest.mark.parametrize(("window", "crowd"), [(100, 1000), (100, 3), (7, 20)])
def test_duplicates_common_lines_and_periodic_text_match_brute_force(
    spark, window, crowd
):
    base = make_random_text(1, 120, "aeéiö€rst")
    line = make_random_text(2, 20)
    texts = [replace_random_words(base, seed, seed % 4) for seed in range(30)]
    texts += [
        f"{make_random_text(n, 12)}|{line[: 60 + n]}|{make_random_text(-n, 12)}"
        for n in range(60)
    ]
    texts += [
        unit * (size // len(unit))
        for unit in ("x", "yz", make_random_text(3, 8))
        for size in (99, 100, 101, 102, 450)
    ]
    texts += ["q" * 101, "r" * 100, base[:99]]
    texts = dict(zip(Random(0).sample(range(-500, 500), len(texts)), texts))
    result = remove_repeated_bytes(
        documents(spark, texts), min_bytes=window, crowd=crowd
    )
    assert_matches_brute_force(result, texts, window)


def test_splitting_multibyte_character_leaves_valid_text(spark):
    result = collect_by_doc_id(
        remove_repeated_bytes(documents(spark, {1: "abcé", 2: "abcè!"}), min_bytes=4)
    )
    assert (result[2]["kept"], result[2]["text"]) == (b"\xa8!", "�!")


def test_edge_case_rows(odd_docs):
    assert_matches_brute_force(remove_repeated_bytes(odd_docs), EDGE_CASE_TEXTS, 100)


def test_duplicate_passages_do_not_increase_suffix_array_size(monkeypatch):
    passages = [b"abcdef", b"xbcdey", b"abcdef", b"zzzzzz"] * 300
    sizes = []
    monkeypatch.setattr(
        suffix_dedup,
        "suffix_order",
        lambda *args: sizes.append(len(args[0])) or suffix_order(*args),
    )
    is_repeated = repeated_strings(pa.array(passages), 4)
    assert list(is_repeated) == list(
        chain.from_iterable(slow.flag_repeated_windows(passages, 4))
    )
    assert sizes == [18]
