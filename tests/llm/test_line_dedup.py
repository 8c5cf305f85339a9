from random import Random

import pytest

from hazecast.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm import brute_force as slow
from tests.llm.support import FOOTER, EDGE_CASE_TEXTS, collect_by_doc_id, documents


def test_bitmaps_are_run_length_encoded_and_largest_doc_id_keeps_all_copies(
    spark, python_is_refused
):
    texts = {
        1: f"{FOOTER}\nown\nown\n{FOOTER}\n{FOOTER}\nend",
        2: FOOTER,
        3: f"{FOOTER}\n{FOOTER}",
        4: "other",
    }
    docs = documents(spark, texts)
    result = collect_by_doc_id(
        apply_bitmaps(docs, build_keep_bitmaps(docs), carry=["bitmap", "n_dropped"])
    )
    assert {
        doc_id: (row["bitmap"], row["n_dropped"], row["text"])
        for doc_id, row in result.items()
    } == {
        1: ([0, 1, 2, 2, 1], 3, "own\nown\nend"),
        2: ([0, 1, 0], 1, ""),
        3: ([2], 0, texts[3]),
        4: ([1], 0, "other"),
    }


@pytest.mark.parametrize(
    ("min_chars", "min_documents", "keeper"), [(20, 3, max), (0, 2, min), (20, 30, max)]
)
def test_rare_and_very_common_lines_match_brute_force(
    spark, min_chars, min_documents, keeper
):
    rng = Random(0)
    line_pool = [
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "e" * 20,
        "\x0b" + "E" * 20 + " \r",
        " " + "e" * 20,
        *[FOOTER] * 200,
    ]
    line_pool += [f"a line that is number {i}" for i in range(400)]
    texts = {
        doc_id: "\n".join(rng.choices(line_pool, k=rng.randint(1, 8)))
        for doc_id in range(400)
    }
    docs = documents(spark, texts)
    keep_policy = "largest" if keeper is max else "smallest"
    result = apply_bitmaps(
        docs,
        build_keep_bitmaps(
            docs, min_chars=min_chars, min_documents=min_documents, keeper=keep_policy
        ),
    )
    expected = slow.deduplicate_lines(texts, min_chars, min_documents, keeper)
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_doc_id(result).items()
    } == {k: "\n".join(v) for k, v in expected.items()}


def test_edge_case_rows(odd_docs):
    deduped_df = apply_bitmaps(odd_docs, build_keep_bitmaps(odd_docs))
    result = collect_by_doc_id(deduped_df)
    expected = slow.deduplicate_lines(EDGE_CASE_TEXTS)
    assert deduped_df.columns == odd_docs.columns
    assert {doc_id: row["text"] or "" for doc_id, row in result.items()} == {
        k: "\n".join(v) for k, v in expected.items()
    }
    assert (result[-1]["text"], result[2]["bitmap"], FOOTER in result[2]["text"]) == (
        None,
        "extra",
        False,
    )
