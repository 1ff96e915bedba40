import pytest

from tallyward.llm import jobs, licences
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_sentence,
    table,
)

# Licence notices whose wording does not appear in the training data.
HELD_OUT = {
    "The widget library is LICENSED UNDER THE MIT LICENSE (see LICENSE.txt).": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use': "Apache",
    "// Use of this source code is governed by a BSD-style license that can be found here": "BSD",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "libfoo is licensed under the GNU Lesser General Public License v2.1": "LGPL",
    "# SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL",
    "Our engine is licensed under the Mozilla Public License 2.0": "MPL",
    "Photo by a stranger, licensed under CC BY 4.0": "CC-BY",
    "Map data licensed under CC BY-SA 3.0": "CC-BY-SA",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "© 2019 Example Ltd. All Rights Reserved": "proprietary",
    "He is licensed under the medical act to practise in public.": "unknown",
    "Licensed under the Zope Public License, Version 2.1.": "unknown",
    "MIT license Apache GNU reserved": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return licences.fit_licence_model(
        make_documents(spark, [make_sentence(30, n) for n in range(100)])
    )


def test_classifies_held_out_notices_standalone_and_embedded(spark, model):
    texts = [
        *HELD_OUT,
        *(f"{make_sentence(50, 1)} {text} {make_sentence(50, 2)}" for text in HELD_OUT),
    ]
    classified_df = licences.classify_paragraphs(make_documents(spark, texts), model)
    rows = collect_by_id(classified_df)
    assert [rows[doc_id].family for doc_id in range(len(texts))] == [
        *HELD_OUT.values()
    ] * 2
    assert support.has_no_python_udfs(classified_df)


def test_prediction_without_template_match_is_unknown(spark, model):
    docs = make_documents(
        spark, ["rights reserved all, reserved all rights", "Unauthorized copying"]
    )
    strict_rows = collect_by_id(
        licences.classify_paragraphs(docs, model, min_probability=0, min_similarity=1.1)
    )
    assert (strict_rows[0].predicted, strict_rows[0].family) == (
        "proprietary",
        "unknown",
    )
    assert (
        collect_by_id(licences.classify_paragraphs(docs, model))[1].family == "unknown"
    )


def test_non_licence_text_is_unknown_with_high_probability(spark, model):
    docs = make_documents(spark, [make_sentence(40, seed) for seed in range(500, 520)])
    rows = licences.classify_paragraphs(docs, model).collect()
    assert all(row.predicted == "unknown" and 0.9 < row.probability < 1 for row in rows)


def test_sample_families_match_licence_notices(spark, samples):
    family_by_marker = {
        "MIT Lic": "MIT",
        "Apache": "Apache",
        "GNU": "GPL",
        "BY-NC": "CC-BY-NC",
    }
    family_by_marker["All rights"] = "proprietary"
    rows = collect_by_id(jobs.document_licences(spark, samples / "sf0.01"))
    for doc in support.read_sample_rows(samples, "documents"):
        expected = sorted(
            family
            for marker, family in family_by_marker.items()
            if marker in doc["text"]
        )
        assert rows[doc["doc_id"]].families == expected


def test_handles_edge_case_rows_and_ties(spark, model):
    two_notices = "All rights reserved.\n\nReleased under the MIT License."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, two_notices),
        (None, two_notices),
        (9, f"{make_sentence(80_000, 0)}\n{two_notices}"),
    ]
    docs = support.with_conflicting_columns(
        table(spark, rows), "words", "family", "paragraph"
    )
    result = collect_by_id(licences.scan_licences(docs, model))
    assert [result[n][1:] for n in range(len(EDGE_CASE_TEXTS))] == [
        ("unknown", [], [])
    ] * len(EDGE_CASE_TEXTS)
    assert (
        result[None][1:3] == result[9][1:3] == ("proprietary", ["MIT", "proprietary"])
    )
    assert [notice.paragraph for notice in result[None].notices] == [0, 2]
    empty_df = docs.limit(0)
    assert (
        licences.scan_licences(empty_df, licences.fit_licence_model(empty_df)).collect()
        == []
    )
