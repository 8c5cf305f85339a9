import hashlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hazecast.llm.fill_in_middle import (
    CodePointIndex,
    InfillingConfig,
    fill_in_middle,
    restore_text,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents


def compute_expected_infill(doc_id: int, text: str, config: InfillingConfig) -> dict:
    digest = hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in (0, 8, 16, 24)]
    row = {"doc_id": doc_id, "n_chars": len(text), "restored": text}
    if (
        not text
        or any(
            sentinel in text
            for sentinel in (config.prefix, config.middle, config.suffix)
        )
        or draws[2] % 100 >= config.percent
    ):
        return row | {
            "form": "plain",
            "prefix_chars": None,
            "middle_chars": None,
            "text": text,
        }
    low, high = sorted(draw % (len(text) + 1) for draw in draws[:2])
    prefix = config.prefix + text[:low]
    middle = config.middle + text[low:high]
    suffix = config.suffix + text[high:]
    form, context = (
        ("spm", suffix + prefix)
        if draws[3] % 100 < config.spm_percent
        else ("psm", prefix + suffix)
    )
    return row | {
        "form": form,
        "prefix_chars": low,
        "middle_chars": high - low,
        "text": context + middle,
    }


def assert_matches_reference(
    docs, texts, config: InfillingConfig = InfillingConfig()
) -> dict[int, dict]:
    result = collect_by_doc_id(
        fill_in_middle(docs, config).withColumn(
            "restored", restore_text(col("text"), col("form"), config)
        )
    )
    assert result == {
        doc_id: compute_expected_infill(doc_id, text or "", config)
        for doc_id, text in texts.items()
    }
    return result


@given(st.text())
def test_code_point_index_round_trips_and_stores_only_multibyte_characters(text):
    index = CodePointIndex(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:offset].encode()) for offset in char_offsets])
    assert list(index.to_bytes(char_offsets)) == list(byte_offsets)
    assert list(index.to_points(byte_offsets)) == list(char_offsets)
    assert len(index) == sum(not char.isascii() for char in text)


@pytest.mark.parametrize(
    "how", [InfillingConfig(), InfillingConfig(50, 50, 7, "«pre»", "«mid»", "«suf»")]
)
def test_unicode_texts_with_partial_sentinels_round_trip(spark, how):
    fragments = [
        "a",
        " ",
        "\n",
        "é",
        "é",
        "語",
        "\U0001f600",
        "\x00",
        "<",
        ">",
        "<S",
        "M>",
        "P",
        "«",
        "mid»",
    ]
    texts = {
        doc_id: "".join(Random(doc_id).choices(fragments, k=doc_id % 14))
        for doc_id in range(-500, 1500)
    }
    form_counts = Counter(
        row["form"]
        for row in assert_matches_reference(
            documents(spark, texts), texts, how
        ).values()
    )
    assert form_counts["spm"] / (
        form_counts["spm"] + form_counts["psm"]
    ) == pytest.approx(how.spm_percent / 100, abs=0.05)


def test_text_containing_sentinel_is_not_transformed(spark):
    texts = {
        doc_id: f"some {sentinel} text"
        for doc_id, sentinel in enumerate(["<P>", "<S>", "<M>", "<p>"])
    }
    result = assert_matches_reference(
        documents(spark, texts), texts, InfillingConfig(percent=100)
    )
    assert [result[doc_id]["form"] == "plain" for doc_id in texts] == [
        True,
        True,
        True,
        False,
    ]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    assert_matches_reference(
        spark.sql("select 3 as doc_id, string(x'61ff62c3') as text"), {3: "a�b�"}
    )


@pytest.mark.parametrize("middle", ["", "<P>", "<P>x", ">mid", "|mid|"])
def test_rejects_ambiguous_sentinels(middle):
    with pytest.raises(ValueError, match="Sentinels"):
        InfillingConfig(middle=middle)


def test_handles_edge_case_rows(odd_docs):
    assert_matches_reference(odd_docs, EDGE_CASE_TEXTS)


def test_20_mb_text_round_trips(spark):
    texts = {3: "plain é 語 \U0001f600 " * 1_200_000, 4: "short"}
    assert (
        assert_matches_reference(
            documents(spark, texts), texts, InfillingConfig(percent=100)
        )[3]["form"]
        != "plain"
    )
