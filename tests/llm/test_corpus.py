"""Tests for edge-case row handling and the helpers shared by all operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, repeat

from hazecast.llm import arrays, batches, words
from hazecast.llm.corpus import deduplicate_by_id, select_unique_texts
from hazecast.llm.staging import stage, staged
from hazecast.runtime import shared_folder
from tests.llm import brute_force as slow
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id

TEXTS_STRATEGY = st.lists(
    st.text("ab \n\x0b\x00é ", max_size=40), min_size=1, max_size=6
)


def test_deduplication_keeps_max_text_per_id_and_drops_null_ids(odd_docs):
    deduplicated_df = deduplicate_by_id(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert {
        doc_id: row["text"]
        for doc_id, row in collect_by_doc_id(deduplicated_df).items()
    } == EDGE_CASE_TEXTS
    assert collect_by_doc_id(select_unique_texts(odd_docs))[-1] == {
        "doc_id": -1,
        "text": "",
    }


def test_skips_shuffle_when_ids_are_unique(spark, capsys):
    select_unique_texts(
        spark.range(5).selectExpr("id as doc_id", "'x' as text")
    ).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_staged_tables_use_shared_folder_and_are_deleted_on_context_exit(spark):
    assert (
        shared_folder(spark).removeprefix("file:")
        in stage(spark.range(3)).inputFiles()[0]
    )
    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
    with pytest.raises(PySparkException):
        spark.read.parquet(*staged_df.inputFiles())


def test_map_groups_never_splits_a_group_across_batches(spark):
    def count_by_key(batch):
        keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        return {"key": keys, "n": counts}

    df = spark.range(60_000).select(
        (col("id") % 30).alias("key"), repeat(lit("x"), 500).alias("text")
    )
    assert sorted(
        batches.map_groups(
            df, "key", count_by_key, "key long, n long", "text"
        ).collect()
    ) == [(key, 2000) for key in range(30)]


@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingle_hashes_preserve_intersection_sizes(texts, shingle_size):
    shingles = words.compute_shingles(pa.array(["skipped", *texts])[1:], shingle_size)
    hashed = [
        set(shingles.hashes[a:b])
        for a, b in zip(shingles.offsets, shingles.offsets[1:])
    ]
    exact = [slow.build_shingle_set(text, shingle_size) for text in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in exact] for b in exact
    ]


@given(st.sets(st.binary(min_size=1, max_size=30), min_size=1))
def test_different_strings_get_different_hashes(strings):
    assert len(set(arrays.hash_strings(pa.array(list(strings))))) == len(strings)


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_rolling_min_matches_brute_force(values, window):
    expected = [
        min(values[start : start + window]) for start in range(len(values) - window + 1)
    ]
    assert list(arrays.rolling_min(np.array(values), window)) == expected
