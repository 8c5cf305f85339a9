"""Validate each pipeline stage using the previous stage's output as its input."""

import pytest

import corpus_pipeline
from hazecast.llm.staging import stage
from tests.llm import brute_force as slow
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, collect_by_doc_id
from tests.support import read_records, collect_sorted_rows


def outputs(spark, docs, data_dir):
    results = {}
    for name, stage_fn in corpus_pipeline.STAGES:
        docs = results[name] = stage(stage_fn(spark, docs, data_dir))
    return results


def texts_of(frame):
    return {
        doc_id: row["text"] or "" for doc_id, row in collect_by_doc_id(frame).items()
    }


def assert_stages_match_reference(results, columns, data_dir):
    *cleaned_dfs, packed_df = results.values()
    assert all(df.columns == columns for df in cleaned_dfs)
    non_toxic, line_deduped, near_deduped, decontaminated = map(texts_of, cleaned_dfs)
    assert line_deduped == {
        doc_id: "\n".join(lines)
        for doc_id, lines in slow.deduplicate_lines(non_toxic).items()
    }
    assert near_deduped == {
        doc_id: line_deduped[doc_id]
        for doc_id in slow.near_duplicate_groups(line_deduped, 5, 0.8).values()
    }
    contamination = slow.contamination(
        near_deduped,
        [tuple(row.values()) for row in read_records(data_dir, "benchmark")],
    )
    assert decontaminated == {
        doc_id: text
        for doc_id, text in near_deduped.items()
        if not contamination[doc_id][1]
    }
    assert collect_sorted_rows(packed_df.filter("start = 0"), "doc_id") == [
        (doc_id,) for doc_id in sorted(decontaminated)
    ]


def test_pipeline_on_sample_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    results = outputs(spark, docs, small_dir)
    assert_stages_match_reference(results, docs.columns, small_dir)
    assert results["line_dedup"].filter("n_chars != length(text)").isEmpty()
    row_counts = [df.count() for df in results.values()]
    assert docs.count() > row_counts[0] == row_counts[1] > row_counts[2] > row_counts[3]

    retained_docs = collect_by_doc_id(results["toxicity"])
    labels = read_records(small_dir, "labels")
    clean_retained, toxic_retained = (
        [row["doc_id"] in retained_docs for row in labels if row["toxic"] == label]
        for label in (0, 1)
    )
    assert sum(clean_retained) >= 0.99 * len(clean_retained) and sum(
        toxic_retained
    ) <= 0.1 * len(toxic_retained)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, small_dir)
    ) == collect_sorted_rows(results["packing"])


@pytest.mark.parametrize("rows", ["true", "false"], ids=["odd", "empty"])
def test_edge_case_rows_and_empty_table(spark, odd_docs, tiny_dir, rows):
    results = outputs(spark, odd_docs.filter(rows), tiny_dir)
    assert_stages_match_reference(results, odd_docs.columns, tiny_dir)
    assert collect_by_doc_id(results["toxicity"]).keys() == (
        EDGE_CASE_TEXTS.keys() if rows == "true" else set()
    )
    assert {
        row[name]
        for row in collect_by_doc_id(results["decontamination"]).values()
        for name in CONFLICTING_COLUMNS
    } <= {"extra", None}
