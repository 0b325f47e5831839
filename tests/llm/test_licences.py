"""Tests for licence detection. The notices are synthetic, based on the names and wording of public licences."""

import pyarrow as pa
import pytest

from rowtrail.llm.licences import train_licence_scanner
from rowtrail.llm.queries import licence_scan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, stored

STATEMENTS = {
    "Everything on this site comes with the MIT licence, so help yourself.": ["MIT"],
    "Permission is hereby granted, free of charge, to any person obtaining a\r\n"
    "copy of this library and associated documentation files (the Software).": ["MIT"],
    "# This library is covered by the GNU Lesser General\n# Public License, version 2.1.": [
        "LGPL"
    ],
    "Our server ships under the GNU Affero General Public License v3.": ["AGPL"],
    "You should have received a copy of the GNU General Public License along with this program.": [
        "GPL"
    ],
    "Photo: A. Nonymous (CC BY-NC-SA 2.0).": ["CC-BY-NC"],
    "Map data are offered as CC-BY-SA 3.0.": ["CC-BY-SA"],
    "Figure reused under CC BY 4.0.": ["CC-BY"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "© 2020 Example Ltd. ALL RIGHTS RESERVED.": ["proprietary"],
    "Choose either the Apache License, Version 2.0 or the MIT License.": [
        "Apache",
        "MIT",
    ],
    "They studied at MIT and lost a driver's license on an Apache trail.": [],
    "Released under the Frobnitz Public License.": [],
    "All the seats are reserved, and so are the film rights.": [],
}


@pytest.fixture(scope="module")
def scanner(spark):
    return train_licence_scanner(
        documents(
            spark, [(n, generate_text(90, n)) for n in range(200)] + EDGE_CASE_ROWS
        )
    )


@pytest.mark.parametrize("statement", STATEMENTS)
def test_classifies_statements_unseen_in_training(scanner, statement):
    (notices,) = scanner.notices(
        pa.array([f"{generate_text(50, 1)}.\n{statement}\n\n{generate_text(50, 2)}"])
    )
    assert (
        sorted(family for family, _, _, confirmed, *_ in notices if confirmed)
        == STATEMENTS[statement]
    )


def test_reports_notice_offsets_in_long_document(scanner, spark):
    text = f"{generate_text(50_000, 3)}.\nDistribué sous la Mozilla Public License.\n{generate_text(20, 4)}"
    row = scanner.scan(documents(spark, [(1, text)], "notices", "licences")).first()
    (notice,) = row.notices
    assert text[notice.start : notice.end] == "Distribué sous la Mozilla Public License"
    assert (row.licences, notice.similarity) == (["MPL"], 1)


def test_job_detects_exactly_the_stated_licences(spark, medium_dir):
    phrase_by_family = {
        "Apache": "apache license",
        "CC-BY-NC": "cc by nc",
        "GPL": "general public license",
        "MIT": "mit license",
        "proprietary": "all rights reserved",
    }
    expected = {}
    for doc_id, text in stored(medium_dir, "documents", "doc_id", "text"):
        normalized = " ".join(
            "".join(char if char.isalnum() else " " for char in text.lower()).split()
        )
        expected[doc_id] = ",".join(
            family
            for family, phrase in phrase_by_family.items()
            if phrase in normalized
        )
    assert any(expected.values())
    assert {
        row.doc_id: row.licences for row in licence_scan(spark, medium_dir).collect()
    } == expected


def test_edge_case_rows_have_no_licence(scanner, spark):
    assert [
        row.licences for row in scanner.scan(documents(spark, EDGE_CASE_ROWS)).collect()
    ] == [[]] * len(EDGE_CASE_ROWS)
    assert scanner.notices(pa.array(["", "\n"])) == [[], []]


def test_empty_table(spark, no_documents_dir):
    assert licence_scan(spark, no_documents_dir).collect() == []
