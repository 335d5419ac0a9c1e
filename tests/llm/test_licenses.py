from __future__ import annotations

import random

import pyarrow.parquet as pq

from milepost.llm import queries
from milepost.llm.license_rules import CLAUSES
from milepost.llm.licenses import scan_licenses
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    edge_case_rows,
    random_prose,
)

# Abridged license headers with fictional copyright holders.
BSD = """/* Copyright (c) 2001 Example Ltd. All rights reserved.
 * Redistribution and use in source and binary
 * forms, with or without modification, are permitted provided that these conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
NON_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products without prior permission.\n"
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy. "
)
MIT_NOTICE = (
    "The copyright notice and this permission notice shall be included in all copies. "
)
GPL = """# You can redistribute it and/or modify it under the terms of the GNU General Public
# License as published by the Free Software Foundation; either version 2 of the License"""
ZLIB = """Permission is granted to anyone to use this software for any purpose:
 1. The origin of this software must not be misrepresented.
 2. Altered source versions must be plainly marked as such, and must not be misrepresented.
 3. This notice may not be removed or altered from any source
 distribution."""

CASES = {
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + NON_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    NON_ENDORSEMENT_CLAUSE + BSD: (["BSD-2-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_NOTICE + MIT_GRANT: ([], "unknown"),
    MIT_GRANT + "No licensee may sell it. " + MIT_NOTICE: ([], "unknown"),
    GPL + ".": (["GPL-2.0-only"], "copyleft"),
    GPL
    + ", or (at your option) any later version.": (["GPL-2.0-or-later"], "copyleft"),
    "SPDX-License-Identifier: LGPL-2.1-or-later": (["LGPL-2.1-or-later"], "copyleft"),
    "Released under GPLv3+": (["GPL-3.0-or-later"], "copyleft"),
    "Released under the GPL.": (["GPL"], "copyleft"),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "LICENCED UNDER CC BY-NC-SA 3.0": (["CC-BY-NC-SA-3.0"], "non_commercial"),
    "Available under a Creative Commons Attribution 4.0 licence": (
        ["CC-BY-4.0"],
        "permissive",
    ),
    "Released under CC0. All rights reserved.": (
        ["CC0-1.0", "All-Rights-Reserved"],
        "reserved",
    ),
    "All rights reserved. Shared under CC0.": (
        ["All-Rights-Reserved", "CC0-1.0"],
        "reserved",
    ),
    "This work is governed by the GPL v3.": (["GPL-3.0-only"], "copyleft"),
    "Use is subject to the terms of CC BY-NC 4.0.": (
        ["CC-BY-NC-4.0"],
        "non_commercial",
    ),
    "It was placed into the public\ndomain.": (["Public-Domain"], "public_domain"),
    ZLIB: (["Zlib"], "permissive"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "She studied at MIT, under a tree.": ([], "none"),
}

# Minimal text matching each variant of every known license sentence.
MINIMAL_MATCHES = {
    "grant:MIT": [
        *(
            f"{verb} under MIT"
            for verb in ("licenced", "released", "distributed", "published")
        ),
        *(
            f"{verb} under MIT"
            for verb in ("available", "provided", "shared", "modify it")
        ),
        *(
            "subject to the terms of MIT",
            "governed by MIT",
            "SPDX License Identifier MIT",
        ),
    ],
    "copyright": ["copyright 2001"],
    "rights_reserved": ["all rights reserved"],
    "or_later": ["any later version", "or later", "GPL v2+", "LGPL 2.1+"],
    "public_domain": ["placed into the public domain"],
    "unencumbered": ["this is free and unencumbered software"],
    "mit_permission": [
        "permission is hereby granted free of charge to any person obtaining"
    ],
    "mit_notice": ["this permission notice shall be included in all copies"],
    "isc_permission": [
        "permission to use copy modify and distribute this software for any"
    ],
    "bsd_permission": ["redistribution and use in source and binary forms"],
    "bsd_source": ["redistributions of source code must retain"],
    "bsd_binary": ["redistributions in binary form must reproduce"],
    "bsd_advertising": ["all advertising materials mentioning features"],
    "bsd_endorsement": ["be used to endorse or promote products"],
    "zlib_permission": [
        "permission is granted to anyone to use this software for any purpose"
    ],
    "zlib_origin": ["the origin of this software must not be misrepresented"],
    "zlib_altered": ["altered source versions must be plainly marked"],
    "zlib_notice": ["this notice may not be removed or altered"],
    "apache_compliance": [
        "you may not use this file except in compliance with the licence"
    ],
    "apache_copy": ["you may obtain a copy of the license at"],
    "apache_details": ["see the license for the specific language governing"],
    "gnu_no_warranty": ["is distributed in the hope that it will be useful"],
    "gnu_details": ["see the GNU General Public License for more details"],
    "gnu_copy": ["you should have received a copy of the GNU"],
    "as_is": ["provided as is", "distributed as is"],
    "no_liability": ["in no event shall they be liable"],
}


def test_keyword_prefilter_keeps_known_sentences_with_any_line_wrap(spark, monkeypatch):
    assert set(CLAUSES) <= set(MINIMAL_MATCHES)
    wrapped_sentences = [
        (f"{sentence[:i]}{separator}{sentence[i + 1 :]}", sentence_id)
        for sentence_id, sentences in MINIMAL_MATCHES.items()
        for sentence in sentences
        for i in range(len(sentence))
        if sentence[i] == " "
        for separator in (" ", "\n", "\r\n * ")
    ]
    docs = documents(
        spark, ((doc_id, *fields) for doc_id, fields in enumerate(wrapped_sentences))
    )
    prefiltered_rows = sorted(scan_licenses(docs).collect())
    assert all(
        row.source in [match.id for match in row.license_sentences]
        for row in prefiltered_rows
    )
    monkeypatch.setattr("milepost.llm.licenses.CUE_WORDS", ("",))
    assert prefiltered_rows == sorted(scan_licenses(docs).collect())


def test_license_rules_require_sentences_in_order(spark):
    actual = scan_licenses(documents(spark, enumerate(CASES))).collect()
    assert {row.text: (row.licenses, row.terms) for row in actual} == CASES


def test_detects_notice_at_end_of_unpunctuated_text(spark):
    text = f"{random_prose(random.Random(0), 100_000)}\nReleased under the MIT License"
    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()
    assert (row.licenses, list(map(tuple, row.license_sentences))) == (
        ["MIT"],
        [("grant:MIT", 0)],
    )


def test_query_detects_all_licenses_without_false_positives(spark, medium_tables):
    license_by_line = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    actual = dict(
        collect_sorted_tuples(
            queries.license_findings(spark, medium_tables), "doc_id", "licenses"
        )
    )
    assert any(actual.values())
    for doc in pq.read_table(f"{medium_tables}/documents.parquet").to_pylist():
        expected = {
            name for line, name in license_by_line.items() if line in doc["text"]
        }
        assert set(filter(None, actual[doc["doc_id"]].split(","))) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = collect_sorted_tuples(
        scan_licenses(edge_case_documents(spark)), "licenses", "terms", "kind"
    )
    assert actual == [([], "none", "kind")] * len(edge_case_rows())
    assert scan_licenses(documents(spark, [])).isEmpty()
