"""Tests of licence scanning on synthetic notices with wording not seen in training."""

import pytest

from ratingflow.llm.licences import scan_licences, train_licence_classifier
from tests.llm.support import (
    assert_one_result_per_row,
    documents,
    edge_case_rows,
    prose,
    document_row,
)

PARAGRAPHS = {
    "Our code is provided under the MIT licence.": "MIT",
    "# Permission is hereby granted, free of charge, to any person obtaining a\n"
    "# copy of this software and associated documentation files, to deal in it.": "MIT",
    "THE TOOL IS LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (SEE BELOW).": "Apache",
    "Shared under the GNU General Public License, version 2 or later.": "GPL",
    "Shared under the GNU Lesser General Public License, version 3.": "LGPL",
    "Shared under the GNU Affero General Public License, version 3.": "AGPL",
    "Photo by A. Person, licensed under CC BY 4.0.": "CC-BY",
    "Photo by A. Person, licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Photo by A. Person, licensed under CC BY-SA 4.0.": "CC-BY-SA",
    "Copyright 2020 Example Ltd. All rights reserved.": "proprietary",
    "Licensed under the Imaginary Source License.": "unknown",
    "He teaches at MIT and likes the Apache trail.": "unknown",
    "Her driving license is in the public records.": "unknown",
    "Das ist mit Absicht so.": "unknown",
}
TWO_NOTICES = (
    f"All rights reserved.\n{prose(1, 50_000)}\nReleased under the MIT License."
)
ROWS = [
    *(
        document_row(i, f"{prose(i)}\n{text}\n\n{prose(-i)}")
        for i, text in enumerate(PARAGRAPHS)
    ),
    document_row(50, TWO_NOTICES),
    document_row(51, f"{prose(2)} Released under the MIT License. {prose(3)}"),
    *(document_row(i, prose(i)) for i in range(100, 300)),
    *edge_case_rows(),
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS)


@pytest.fixture(scope="module")
def model(docs):
    return train_licence_classifier(docs)


@pytest.fixture(scope="module")
def scanned(docs, model):
    results = scan_licences(docs, model).collect()
    assert_one_result_per_row(results, ROWS)
    return {row.doc_id: row for row in results}


def test_classifies_unseen_notices_and_rejects_near_misses(scanned):
    assert {
        text: scanned[doc_id].licence for doc_id, text in enumerate(PARAGRAPHS)
    } == PARAGRAPHS
    findings = [
        finding for i in range(len(PARAGRAPHS)) for finding in scanned[i].findings
    ]
    assert all(
        finding.paragraph == 1 and 0.5 <= finding.probability <= 1
        for finding in findings
    )


def test_detects_notices_anywhere_in_document(scanned):
    assert (
        scanned[50].families == ["MIT", "proprietary"]
        and scanned[50].licence == "proprietary"
    )
    assert scanned[51].licence == "MIT"


def test_plain_text_and_edge_case_rows_have_no_findings(scanned):
    negative_rows = [row for doc_id, row in scanned.items() if doc_id not in range(100)]
    assert all(row.licence == "unknown" and row.findings == [] for row in negative_rows)


def test_licence_assignment_requires_template_match(docs, model):
    (row,) = scan_licences(docs.where("doc_id = 0"), model, min_match=1).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("MIT", False)
    ]
    assert (row.licence, row.families) == ("unknown", [])


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert scan_licences(empty_df, train_licence_classifier(empty_df)).isEmpty()
