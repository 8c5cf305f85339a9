"""End-to-end job tests on sample and empty tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hazecast.llm import cli, jobs
from hazecast.llm.sql_definitions import get_job_sql
from tests.llm import brute_force as slow
from tests.llm.support import collect_by_doc_id
from tests.support import assert_same_rows, read_records

SQL_JOBS = [
    *(
        jobs.repeated_lines,
        jobs.near_duplicates,
        jobs.repeated_words,
        jobs.benchmark_overlap,
    ),
    *(jobs.infilling_examples, jobs.hard_negatives),
]


def read_document_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in read_records(data_dir, "documents")}


@pytest.mark.parametrize("job", SQL_JOBS)
def test_job_matches_sql_definition(spark, small_dir, job):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "embeddings"):
            conn.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            job(spark, small_dir), conn.sql(get_job_sql(job.__name__)).to_arrow_table()
        )


def test_repeated_bytes_match_brute_force(spark, tiny_dir):
    expected = slow.remove_repeated_spans(
        {
            doc_id: text.encode()
            for doc_id, text in read_document_texts(tiny_dir).items()
        },
        100,
    )
    result = collect_by_doc_id(jobs.repeated_bytes(spark, tiny_dir))
    assert {
        doc_id: (row["n_spans"], row["kept_sha256"]) for doc_id, row in result.items()
    } == {
        doc_id: (len(spans), hashlib.sha256(bytes(kept_bytes)).hexdigest())
        for doc_id, (spans, kept_bytes) in expected.items()
    }


def test_license_statements_match_substring_search(spark, small_dir):
    phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    assert {
        doc_id: row["licenses"]
        for doc_id, row in collect_by_doc_id(
            jobs.license_statements(spark, small_dir)
        ).items()
    } == {
        doc_id: ",".join(name for name, phrase in phrases.items() if phrase in text)
        for doc_id, text in read_document_texts(small_dir).items()
    }


def test_toxicity_model_is_accurate_without_held_out_label_leakage(
    spark, small_dir, tmp_path
):
    scores = jobs.toxicity_scores(spark, small_dir).toArrow()
    labels = pd.read_parquet(f"{small_dir}/labels.parquet")
    eval_df = scores.to_pandas().merge(labels)
    assert list(eval_df.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in eval_df.doc_id
    ]
    positive_rates = eval_df[eval_df.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.8

    eval_df.assign(toxic=eval_df.toxic ^ eval_df.held_out)[
        ["doc_id", "toxic"]
    ].to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    assert_same_rows(jobs.toxicity_scores(spark, str(tmp_path)), scores)


def test_language_id_is_accurate_on_held_out_documents(spark, small_dir):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    eval_df = jobs.document_languages(spark, small_dir).toPandas().merge(docs)
    assert list(eval_df.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in eval_df.doc_id
    ]
    assert (eval_df.lang_pred == eval_df.lang)[eval_df.held_out].mean() > 0.98
    assert eval_df.score.between(0, 1).all() and eval_df.rejected.mean() < 0.05


def test_packing_includes_every_token_once_with_little_padding(
    spark, small_dir, tokenizer_dir
):
    chunks = (
        jobs.packed_pieces(spark, small_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    lengths_by_sequence = chunks.groupby("sequence_id").length
    assert (chunks.offset == lengths_by_sequence.cumsum() - chunks.length).all()
    assert (
        lengths_by_sequence.sum().max() <= 2048
        and lengths_by_sequence.sum().mean() > 0.99 * 2048
    )

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{jobs.TOKENIZER_FILE}")
    texts = read_document_texts(small_dir)
    assert set(chunks.doc_id) == texts.keys()
    for doc_id, doc_chunks in chunks.sort_values("start").groupby("doc_id"):
        token_ids = np.array(
            [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1], "<u4"
        )
        expected = [
            (len(chunk), zlib.crc32(chunk), len(token_ids))
            for chunk in np.split(token_ids, doc_chunks.start.to_numpy()[1:])
        ]
        assert (
            list(zip(doc_chunks.length, doc_chunks.ids_crc32, doc_chunks.doc_tokens))
            == expected
        )


@pytest.mark.parametrize("job", jobs.JOBS)
def test_empty_tables_produce_no_rows(spark, tiny_dir, tmp_path, job):
    for name in ("documents", "labels", "benchmark", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{tiny_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    result = job(spark, str(tmp_path))
    assert (
        result.columns[0] == ("anchor_id" if job is jobs.hard_negatives else "doc_id")
        and result.collect() == []
    )


def test_cli_writes_job_output(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    cli.main(
        [
            "license_statements",
            "--data",
            tiny_dir,
            "--output",
            str(tmp_path / "licences"),
        ]
    )
    assert (
        collect_by_doc_id(spark.read.parquet(str(tmp_path / "licences"))).keys()
        == read_document_texts(tiny_dir).keys()
    )
