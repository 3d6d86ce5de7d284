"""Tests for licence detection by ordered sentence matching. Holders and years are fictitious."""

from collections import Counter

import pytest

from tacitrec.llm import queries
from tacitrec.llm.licence_rules import RULES, SENTENCE_PATTERNS
from tacitrec.llm.licences import scan_licences
from tests.llm.corpora import documents, edge_case_documents, edge_case_rows, prose
from tests.support import fetch_rows

BSD_HEADER = """Copyright (c) 2031 Example Inc. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
BSD_CLAUSES = [
    """1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
""",
    """2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation.
""",
    """3. Neither the name of Example Inc. nor the names of its contributors may be used to
   endorse or promote products derived from this software without permission.
""",
]
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a
# copy of this software, to deal in it without restriction, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
"""
GPL = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General
 * Public License as published by the Free Software Foundation, either version 2 of the License.
 * It comes WITHOUT ANY WARRANTY.
"""
NOTICES = {
    BSD_HEADER + "".join(BSD_CLAUSES): ("permissive", ["BSD-3-Clause"]),
    BSD_HEADER + "".join(BSD_CLAUSES[:2]): ("permissive", ["BSD-2-Clause"]),
    BSD_HEADER + "".join(BSD_CLAUSES[::-1]): ("proprietary", ["All-Rights-Reserved"]),
    MIT: ("permissive", ["MIT"]),
    MIT.replace("#\n", "\n\nYou must also pay us.\n"): ("unknown", []),
    GPL: ("copyleft", ["GPL-2.0"]),
    "// SPDX-License-Identifier: LGPL-2.1-only": ("copyleft", ["LGPL-2.1"]),
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        "copyleft",
        ["MPL-2.0"],
    ),
    "RELEASED UNDER THE MIT LICENCE": ("permissive", ["MIT"]),
    "Available under Creative Commons Attribution-ShareAlike 3.0.": (
        "copyleft",
        ["CC-BY-SA-3.0"],
    ),
    "Licensed under CC BY-NC-ND 4.0.": ("restricted", ["CC-BY-NC-ND-4.0"]),
    "© 2031 Example. All rights reserved.\nLicensed under the Apache License, Version 2.0.": (
        "permissive",
        ["Apache-2.0"],
    ),
    "Released under the MIT License.\nSome prose.\nAll rights reserved.": (
        "proprietary",
        ["All-Rights-Reserved", "MIT"],
    ),
    "Released under MIT.": ("permissive", ["MIT"]),
    "This code is available under Apache 2.0.": ("permissive", ["Apache-2.0"]),
    "Released under BSD-3-Clause.": ("permissive", ["BSD-3-Clause"]),
    "Distributed under the terms of the MPL 2.0.": ("copyleft", ["MPL-2.0"]),
    "Published under the GFDL.": ("copyleft", ["GFDL"]),
    "Some prose. It is provided\n # under the __ISC__ terms.": ("permissive", ["ISC"]),
    "Copyright 2031 Example. Governed by EPLv2.": ("copyleft", ["EPL-2.0"]),
    "It is no longer available under MIT.": ("unknown", []),
    "Prices are subject to change. Released under mitigating terms.": ("none", []),
    "This file is not licensed under the MIT License.": ("unknown", []),
    "They studied at MIT under an Apache helicopter.": ("none", []),
    prose(1, 50_000) + " and is licensed under CC0 1.0": ("public_domain", ["CC0-1.0"]),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = (
        scan_licences(documents(spark, list(enumerate(NOTICES))))
        .orderBy("doc_id")
        .collect()
    )
    return dict(zip(NOTICES, rows, strict=True))


@pytest.mark.parametrize("text", NOTICES, ids=range(len(NOTICES)))
def test_detects_licences_and_category(found, text):
    assert (found[text].category, found[text].licences) == NOTICES[text]
    assert found[text].licence == next(iter(found[text].licences), None)


def test_sentences_are_reported_in_order(found):
    assert found[GPL].sentence_ids == ["grant:GPL-2.0", "no-warranty"]


def test_rules_reference_only_known_sentence_patterns():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } <= set(SENTENCE_PATTERNS)


def test_detected_licences_match_notices_in_sample_corpus(spark, sample_data):
    licence_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    expected = {
        doc_id: {
            licence for phrase, licence in licence_by_phrase.items() if phrase in text
        }
        for doc_id, text in fetch_rows(
            sample_data, "SELECT doc_id, text FROM documents"
        )
    }
    result = queries.licence_scan(spark, sample_data)
    assert {row.doc_id: set(row.licences) for row in result.collect()} == expected
    assert any(expected.values())


def test_edge_cases_have_no_licence(spark):
    rows = scan_licences(edge_case_documents(spark)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert all(row[1:] == (None, "none", [], []) for row in rows)
