from random import Random

import pytest

from hazecast.llm.decontamination import drop_contaminated, find_contamination
from hazecast.runtime import create_small_df
from tests.llm import brute_force as slow
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SHARED_TEXT,
    collect_by_doc_id,
    documents,
    make_random_text,
    get_spans,
)


def benchmark(spark, items):
    return create_small_df(
        spark,
        ({"item_id": item_id, "text": text} for item_id, text in items),
        "item_id long, text string",
    )


def collect_contamination(df):
    result = collect_by_doc_id(df)
    assert all(
        row["n_hit"] == sum(end - start for start, end in get_spans(row))
        for row in result.values()
    )
    return {
        doc_id: (row["n_words"], get_spans(row), row["item_ids"])
        for doc_id, row in result.items()
    }


def test_detects_only_overlaps_of_at_least_window_length(spark, python_is_refused):
    item_words = make_random_text(0, 40).split()
    excerpts = [
        item_words[start : start + length]
        for start in range(29)
        for length in (9, 10, 12)
    ]
    uppercased = (", ".join(excerpt).upper() for excerpt in excerpts)
    texts = {
        n: f"{make_random_text(n + 1, n % 7)} {excerpt} {make_random_text(-n, n % 2)}"
        for n, excerpt in enumerate(uppercased)
    }
    actual = collect_contamination(
        find_contamination(
            documents(spark, texts), benchmark(spark, [(7, " ".join(item_words))])
        )
    )
    assert actual == slow.contamination(texts, [(7, " ".join(item_words))])
    assert [bool(actual[n][2]) for n in texts] == [
        len(excerpt) >= 10 for excerpt in excerpts
    ]


@pytest.mark.parametrize(("vocabulary", "shortest_item"), [(2, 10), (3, 7), (12, 1)])
def test_repetitive_texts_and_short_items_match_brute_force(
    spark, vocabulary, shortest_item
):
    rng = Random(vocabulary)

    def make_text(min_words, max_words):
        return " ".join(
            rng.choices(
                "aÉé1bcdefghi"[:vocabulary], k=rng.randint(min_words, max_words)
            )
        )

    texts = {doc_id: make_text(0, 80) for doc_id in range(150)} | {-1: "a " * 50}
    items = [(item_id, make_text(shortest_item, 16)) for item_id in range(25)] + [
        (30, "a " * 12)
    ]
    actual = collect_contamination(
        find_contamination(documents(spark, texts), benchmark(spark, items))
    )
    assert actual == slow.contamination(texts, items)
    assert 5 < sum(bool(item_ids) for _, _, item_ids in actual.values()) < len(texts)


def test_common_prefix_is_flagged_only_when_full_window_matches(spark):
    prefix = "which of the following statements best describes the"
    items = [
        (item_id, f"{prefix} {make_random_text(item_id, 6)}") for item_id in range(300)
    ]
    texts = {
        doc_id: f"{make_random_text(-doc_id, 5)} {prefix} {make_random_text(doc_id + 290, 2)}"
        for doc_id in range(300)
    }
    actual = collect_contamination(
        find_contamination(documents(spark, texts), benchmark(spark, items))
    )
    assert {
        doc_id: item_ids for doc_id, (_, _, item_ids) in actual.items() if item_ids
    } == {n: [n + 290] for n in range(10)}


def test_shared_passage_reports_each_matching_item_once(spark):
    instruction = make_random_text(1000, 40)
    notice = make_random_text(1001, 15)
    items = [
        (
            item_id,
            f"{instruction} {make_random_text(item_id, 12)} {notice if item_id % 2 else ''}",
        )
        for item_id in range(120)
    ]
    items += [(500, notice), (501, make_random_text(501, 12))]
    excerpts = [
        instruction,
        notice,
        f"{notice} {instruction} {notice}",
        f"{make_random_text(501, 12)} {notice}",
        make_random_text(7, 12),
        "",
    ]
    texts = {
        doc_id: f"{make_random_text(2000 + doc_id, 5)} {excerpts[doc_id % len(excerpts)]}"
        for doc_id in range(60)
    }
    actual = collect_contamination(
        find_contamination(documents(spark, texts), benchmark(spark, items))
    )
    assert actual == slow.contamination(texts, items)
    assert [len(actual[doc_id][2]) for doc_id in range(len(excerpts))] == [
        120,
        61,
        121,
        62,
        1,
        0,
    ]


def test_reports_one_span_per_match_in_long_text(spark):
    item_text = make_random_text(0, 12)
    text = "\n".join(
        f"{item_text} é {make_random_text(1 + line % 50, 7)}" for line in range(10_000)
    )
    actual = collect_contamination(
        find_contamination(
            documents(spark, {1: text}), benchmark(spark, [(7, item_text)])
        )
    )
    assert actual == {
        1: (200_000, [(start, start + 12) for start in range(0, 200_000, 20)], [7])
    }


def test_handles_edge_case_rows(spark, odd_docs):
    items = [
        (1, SHARED_TEXT),
        (1, SHARED_TEXT),
        (1, "la di da " * 4),
        (10, SHARED_TEXT[:150]),
    ]
    items += [(None, EDGE_CASE_TEXTS[4]), (2, None), (3, "?!")]
    expected = slow.contamination(EDGE_CASE_TEXTS, items)
    assert (
        collect_contamination(find_contamination(odd_docs, benchmark(spark, items)))
        == expected
    )
    clean_df = drop_contaminated(odd_docs, benchmark(spark, items))
    assert clean_df.columns == odd_docs.columns
    assert collect_by_doc_id(clean_df).keys() == {
        doc_id for doc_id, (_, spans, _) in expected.items() if not spans
    }


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, {1: "two words"}), benchmark(spark, [])
    )
    assert collect_contamination(result_df) == {1: (2, [], [])}
