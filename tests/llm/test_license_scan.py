import re
from itertools import pairwise
from random import Random

import pytest

from hazecast.llm.license_scan import WindowScale, ScanConfig, scan_licenses
from hazecast.llm.license_templates import TEMPLATES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_random_text,
)


def licenses(df) -> dict[int, list[str]]:
    return {doc_id: row["licenses"] for doc_id, row in collect_by_doc_id(df).items()}


def test_each_template_matches_only_its_license_at_every_offset(
    spark, python_is_refused
):
    cases = [
        (name, text, offset)
        for name, texts in TEMPLATES.items()
        for text in texts
        for offset in range(5)
    ]
    texts = {
        doc_id: f"{make_random_text(doc_id, offset)}\n{text.upper().replace(' ', '\n * ')}\n{make_random_text(-doc_id, doc_id % 3)}"
        for doc_id, (_, text, offset) in enumerate(cases)
    }
    result = collect_by_doc_id(scan_licenses(documents(spark, texts)))
    assert [result[doc_id]["licenses"] for doc_id in texts] == [
        [name] for name, _, _ in cases
    ]
    best_matches = [result[doc_id]["matches"][0] for doc_id in texts]
    assert [(match["containment"], match["start"]) for match in best_matches] == [
        (1, offset) for _, _, offset in cases
    ]


@pytest.mark.parametrize(
    "scan",
    [
        ScanConfig(3),
        ScanConfig(3, scales=(WindowScale(30, width=6, stride=3),), rows_per_band=2),
    ],
)
def test_containment_is_exact_and_local(spark, scan):
    words = make_random_text(1, 32).split()
    texts = {
        1: " ".join(words[:26]),
        2: " ".join(words[:25]),
        3: " ".join([*words[:10], "changed", *words[11:]]),
        4: " ".join([*words[:18], make_random_text(2, 500), *words[16:]]),
    }
    result = collect_by_doc_id(
        scan_licenses(documents(spark, texts), {"Made-Up": [" ".join(words)]}, scan)
    )
    assert {
        doc_id: [match["containment"] for match in row["matches"]]
        for doc_id, row in result.items()
    } == {
        1: [24 / 30],
        2: [],
        3: [27 / 30],
        4: [],
    }


def extract_shingles(text: str) -> list[tuple[str, str]]:
    return list(pairwise(re.findall(r"[a-z0-9]+", text.lower())))


def compute_sliding_containment(template: str, text: str) -> float:
    template_shingles = extract_shingles(template)
    text_shingles = extract_shingles(text)
    required = {
        shingle
        for phrase in re.findall(r"\{(.*?)\}", template, re.S)
        for shingle in extract_shingles(phrase)
    }
    windows = (
        set(text_shingles[start : start + len(template_shingles)])
        for start in range(len(text_shingles))
    )
    return max(
        (
            len(window & set(template_shingles))
            for window in windows
            if required <= window
        ),
        default=0,
    ) / len(set(template_shingles))


def test_reflowed_and_edited_licenses_match_sliding_window_reference(spark):
    names = ("Apache-2.0", "MIT", "BSD-3-Clause", "GPL-3.0", "ISC")
    templates = {name: [max(TEMPLATES[name], key=len)] for name in names}
    texts = {}
    expected = {}
    for doc_id, (name, [template]) in enumerate(list(templates.items()) * 30):
        rng, words = Random(doc_id), template.split()
        for _ in range(len(words) * (doc_id % 14) // 100):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice(
                [[], ["quux"], [words[pos], "zorp"], words[pos - 2 : pos]]
            )
        reflowed = "".join(word + rng.choice([" ", " ", "\n# "]) for word in words)
        texts[doc_id] = (
            f"{make_random_text(doc_id, doc_id)} {reflowed}{make_random_text(-doc_id, doc_id % 5)}"
        )
        containment = compute_sliding_containment(template, texts[doc_id])
        expected[doc_id] = [(name, containment)] * (containment >= 0.8)
    result = collect_by_doc_id(scan_licenses(documents(spark, texts), templates))
    assert {
        doc_id: [
            (match["license"], match["containment"])
            for match in result[doc_id]["matches"]
        ]
        for doc_id in texts
    } == expected
    assert 80 < sum(map(bool, expected.values())) < 140


def test_distinguishes_related_licenses(spark):
    header = max(TEMPLATES["GPL-2.0"], key=len)
    cases = {
        header: ["GPL-2.0"],
        header.replace("GNU General", "GNU Lesser General").replace(
            "program", "library"
        ): ["LGPL-2.0"],
        header.replace("GNU General", "GNU Library General"): ["LGPL-2.0"],
        header.replace("GNU General", "GNU Lesser General").replace(
            "version 2", "version 2.1"
        ): ["LGPL-2.1"],
        header.replace("version 2} of the License", "version 1"): ["GPL-1.0"],
        header.replace("version 2", "version 7"): [],
        max(TEMPLATES["BSD-3-Clause"], key=len).replace(
            "the copyright holder", "Made-Up Widgets"
        ): ["BSD-3-Clause"],
        "SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0"],
        "SPDX-License-Identifier: MIT-0": ["MIT-0"],
    }
    assert licenses(scan_licenses(documents(spark, dict(enumerate(cases))))) == dict(
        enumerate(cases.values())
    )


def test_ignores_scattered_fragments_and_matches_long_templates(spark):
    short_words = make_random_text(1, 40).split()
    long_template = make_random_text(2, 20_000)
    scattered = " ".join(
        word
        for start in range(0, 40, 4)
        for word in [*short_words[start : start + 5], "quux zorp quux"]
    )
    templates = {"Short": [" ".join(short_words)], "Long": [long_template]}
    result = collect_by_doc_id(
        scan_licenses(
            documents(spark, {1: scattered, 2: f"a b {long_template}"}), templates
        )
    )
    assert result[1]["matches"] == []
    assert [
        (match["containment"], match["start"], match["end"])
        for match in result[2]["matches"]
    ] == [(1, 2, 20_002)]


def test_detects_multiple_licenses_per_document(spark):
    texts = {
        1: "Under the MIT License or the Apache License, Version 2.0.",
        2: "A license to drive; rights reserved.",
    }
    assert licenses(scan_licenses(documents(spark, texts))) == {
        1: ["Apache-2.0", "MIT"],
        2: [],
    }


def test_long_text_with_many_notices_is_fully_scanned(spark):
    text = "\n".join(
        f"{make_random_text(line % 50, 17)} All rights reserved."
        for line in range(10_000)
    )
    matches = collect_by_doc_id(
        scan_licenses(documents(spark, {1: f"{text} Under the MIT License"}))
    )[1]["matches"]
    assert [(match["license"], match["start"], match["end"]) for match in matches] == [
        ("MIT", 200_000, 200_004),
        ("LicenseRef-All-Rights-Reserved", 199_997, 200_000),
    ]


def test_rejects_template_shorter_than_shingle(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(documents(spark, {}), {"MIT": ["MIT License"]})


def test_edge_case_rows(odd_docs):
    has_notice = {
        doc_id: "rights reserved" in (text or "")
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert licenses(scan_licenses(odd_docs)) == {
        k: ["LicenseRef-All-Rights-Reserved"] * v for k, v in has_notice.items()
    }
