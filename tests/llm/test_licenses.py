import re

import pytest

from reknock.llm.license_rules import KEYWORDS, SENTENCE_PATTERNS
from reknock.llm.licenses import scan_licenses
from tests.compare import to_multiset, to_records
from tests.llm.made_up import document, edge_case_documents, prose, table
from tests.plans import run_with_plans

# The copyright holders and notices are synthetic, built around the published license wording.
BSD_HEADER = """# Copyright (c) 2020 Example Ltd. All rights reserved.
#
# Redistribution and use in source and binary
# forms, with or without modification, are permitted provided that these conditions are met:
# 1. Redistributions of source code must retain the above copyright notice.
# 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT_CLAUSE = (
    "# 3. Neither name may be used to endorse or promote products derived from it.\n"
)
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any\n * person obtaining a copy. "
)
MIT_NOTICE = (
    "The above notice and this permission notice shall be included in all copies. "
)
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'

CASES = {
    "Released under the MIT License.": ["MIT"],
    "ka lo\nLICENCED UNDER THE APACHE LICENCE, VERSION 2.0\nmi tu": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public\n"
    "License as published by the Free Software Foundation; either version 2.1.": [
        "LGPL-2.1"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
    "Available under GPLv3": ["GPL-3.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike licence.": [
        "CC-BY-NC-SA"
    ],
    "© 2021 Example. All rights reserved.": ["All-Rights-Reserved"],
    BSD_HEADER: ["BSD-2-Clause"],
    BSD_HEADER + ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    ENDORSEMENT_CLAUSE + BSD_HEADER: ["BSD-2-Clause"],
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: ["MIT"],
    MIT_GRANT + WARRANTY_DISCLAIMER: ["MIT-0"],
    MIT_NOTICE + MIT_GRANT: [],
    "This is not licensed under the MIT License.": [],
    "Er kam mit dem Zug. The seats were reserved under the name Mitchell.": [],
    "Released under the MIT License. Released under the MIT License.": ["MIT"],
}
MIXED_LICENSE_TEXT = "Ka. Released under the MIT License. Ka. Lo.\nAll rights reserved. Ask for a license. Mi."


@pytest.fixture(scope="module")
def scanned(spark):
    texts = [
        *CASES,
        MIXED_LICENSE_TEXT,
        "Ka lo mi. " * 100_000 + prose(1, 9) + " Licensed under CC0",
    ]
    rows = [
        *(document(n, text) for n, text in enumerate(texts)),
        *edge_case_documents(),
    ]
    results, (plan,) = run_with_plans(lambda: scan_licenses(table(spark, rows)))
    assert not re.search("Python|Arrow|Exchange", plan)
    results = to_records(results)
    assert to_multiset(results, "doc_id") == to_multiset(rows, "doc_id")
    return {row["doc_id"]: row for row in results}


@pytest.mark.parametrize("number, expected", list(enumerate(CASES.values())))
def test_detects_notices_and_license_texts(scanned, number, expected):
    assert scanned[number]["licenses"] == expected


def test_most_restrictive_license_takes_precedence(scanned):
    row = scanned[len(CASES)]
    assert row["sentence_ids"] == ["under:MIT", "prose", "rights_reserved", "unknown"]
    assert row["licenses"] == ["MIT", "All-Rights-Reserved"]
    assert (row["license"], row["terms"]) == ("All-Rights-Reserved", "reserved")


def test_detects_notice_at_end_of_long_text(scanned):
    assert scanned[len(CASES) + 1]["sentence_ids"] == ["under:CC0-1.0"]


def test_only_unmatched_license_sentences_need_review(scanned):
    flagged = {list(CASES)[n] for n, row in scanned.items() if row["needs_review"]}
    assert flagged == {
        MIT_NOTICE + MIT_GRANT,
        "This is not licensed under the MIT License.",
    }


def test_edge_case_documents_and_empty_input_have_no_license(spark, scanned):
    for row in (scanned[doc["doc_id"]] for doc in edge_case_documents()):
        assert (row["license"], row["licenses"], row["sentence_ids"]) == (None, [], [])
    assert scan_licenses(table(spark, [])).collect() == []


def test_keyword_prefilter_covers_all_sentence_patterns():
    assert all(
        re.search("|".join(KEYWORDS), pattern) for pattern in SENTENCE_PATTERNS.values()
    )
