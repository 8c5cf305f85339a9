"""Test that the text index detects duplicate passages in bounded-size shards, regardless of the number of copies."""

import pytest

from hazecast.llm.repeats import BYTES, WORDS, remove_repeats
from hazecast.llm.substring_dedup import repeated_sequences
from hazecast.llm.suffix_dedup import repeated_strings
from tests.llm import brute_force as slow
from tests.llm.support import collect_by_doc_id, documents, make_random_text, get_spans


@pytest.mark.parametrize(
    ("unit", "window", "search"),
    [(BYTES, 100, repeated_strings), (WORDS, 20, repeated_sequences)],
)
def test_index_flags_all_duplicates_of_high_frequency_passage(
    spark, unit, window, search
):
    passage = make_random_text(1, 30)
    flagged_count = spark.sparkContext.accumulator(0)
    texts = {
        doc_id: f"{make_random_text(doc_id, doc_id % 3)} {passage} {make_random_text(-doc_id, doc_id % 2)}"
        for doc_id in range(5000)
    }

    def search_spy(passages, length):
        is_repeated = search(passages, length)
        flagged_count.add(int(is_repeated.sum()))
        return is_repeated

    result = collect_by_doc_id(
        remove_repeats(documents(spark, texts), unit, window, search_spy)
    )
    sequences = {
        doc_id: tuple(unit.split(text.encode())) for doc_id, text in texts.items()
    }
    expected = slow.remove_repeated_spans(sequences, window)
    assert {doc_id: get_spans(row) for doc_id, row in result.items()} == {
        doc_id: spans for doc_id, (spans, _) in expected.items()
    }
    assert flagged_count.value == sum(
        map(sum, slow.flag_repeated_windows(list(sequences.values()), window))
    )
