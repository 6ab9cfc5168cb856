from cohortwatch.llm import queries
from cohortwatch.llm.license_rules import LICENSE_RULES, SENTENCE_PATTERNS
from cohortwatch.llm.licenses import scan_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

# Abbreviated license notices with fictional copyright holders.
BSD_HEADER_PARTS = [
    " * Copyright (c) 2001 Nobody. All rights reserved.",
    " * Redistribution and use in source and binary\n * forms are permitted provided that these conditions are met:",
    " * 1. Redistributions of source code must retain the above copyright notice.",
    " * 2. Redistributions in binary form must reproduce the above copyright notice.",
    " * 3. The name of the author may not be used to endorse or promote products.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software.",
    "The above copyright notice and this permission notice shall be included in all copies.",
]
GPL = """# You can redistribute it and/or modify it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""
ONE_LINE_LICENSE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}


def test_rule_sentences_match_defined_patterns():
    assert {name for rule in LICENSE_RULES for name in rule.sentences} == set(
        SENTENCE_PATTERNS
    )


def test_detects_license_from_sentence_sequence(spark):
    cases = ONE_LINE_LICENSE_NOTICES | dict.fromkeys(EDGE_CASE_TEXTS)
    cases |= {
        "\n".join(BSD_HEADER_PARTS): "BSD-3-Clause",
        "\n".join(BSD_HEADER_PARTS[:4]): "BSD-2-Clause",
        "\n".join(BSD_HEADER_PARTS[:0:-1]): None,
        " ".join(MIT): "MIT",
        " One. Two. ".join(MIT): "MIT",
        " One. Two. Three. ".join(MIT): None,
        MIT[0]: None,
        GPL: "GPL-2.0-or-later",
        "subject to the terms of the Mozilla Public License, v. 2.0. If not, ask.": "MPL-2.0",
        "RELEASED   under the\n// mit LICENCE": "MIT",
        "SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1",
        "This is not released under the MIT License.": None,
        "We compared the MIT License with a driving licence.": None,
        f"{generate_text(1, 100_000)}\nReleased under the MIT License": "MIT",
    }
    actual = collect_by_id(scan_licenses(documents(spark, cases)), "license")
    assert [actual[doc_id][0] for doc_id in range(len(cases))] == list(cases.values())


def test_most_restrictive_license_takes_precedence(spark):
    text = "Released under the MIT License\nLicensed under CC BY-NC 4.0. Released under the MIT License."
    actual = collect_by_id(
        scan_licenses(documents(spark, [text, None])),
        "sentence_ids",
        "licenses",
        "license",
        "category",
    )
    assert actual[0] == (
        ["mit_name", "cc_by_nc_4", "mit_name"],
        ["MIT", "CC-BY-NC-4.0"],
        "CC-BY-NC-4.0",
        "non_commercial",
    )
    assert actual[1] == ([], [], None, "unstated")


def test_license_scan_query(spark, small_data, given_texts):
    actual = collect_by_id(queries.license_scan(spark, small_data), "licenses")
    for doc_id, text in given_texts.items():
        assert set(actual[doc_id][0].split(",")) - {""} == {
            name for notice, name in ONE_LINE_LICENSE_NOTICES.items() if notice in text
        }
