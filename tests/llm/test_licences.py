"""Test licence detection by order-sensitive sentence matching."""

import re

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, sorted_rows
from tillbook.llm.licence_rules import RULES, SENTENCES, TERMS
from tillbook.llm.licences import scan_licences

# Abridged from the public licence notices, with a fictitious copyright holder.
MIT = """Permission is hereby granted, free of charge, to any person
obtaining a copy of this software.

The above copyright notice and this permission notice shall be included in all copies.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD = [
    "Copyright (c) 2020 Test Owner. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without\n * modification, are"
    " permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. The name of Test Owner may not be used to endorse or promote products derived from this"
    " software without specific prior written permission.",
]
GPL = """You can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""

CASES = [
    (MIT, ["MIT"], "permissive"),
    ("\n * ".join(BSD), ["BSD-3-Clause"], "permissive"),
    ("\n".join(BSD[:4]), ["BSD-2-Clause"], "permissive"),
    ("\n".join([BSD[1], BSD[3], BSD[2]]), ["Unknown"], "unknown"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: LGPL-2.1-or-later",
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    ("Licence: GPLv3+", ["GPL-3.0-or-later"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "Available under Creative Commons Attribution-ShareAlike 3.0",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("This work is in the public domain.", ["Public-Domain"], "public_domain"),
    ("ALL RIGHTS RESERVED!", ["All-Rights-Reserved"], "proprietary"),
    ("Distributed under the Test Owner Private License.", ["Unknown"], "unknown"),
    ("This is not licensed under the MIT License.", [], None),
    ("He was released under mitigating terms and lost his licence.", [], None),
    (
        f"Released under the MIT License\nLicensed under CC BY-NC 4.0\n{LONG_TEXT} {MIT}",
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
    ),
]


def test_scan_detects_licences_and_handles_edge_cases(spark):
    expected = CASES + [(text, [], None) for _, text in EDGE_CASE_ROWS]
    docs = documents(
        spark, [(None, text) for text, *_ in expected], "licences", "licence_terms"
    )
    actual = scan_licences(docs).collect()
    assert sorted_rows(row[1:4] for row in actual) == sorted_rows(expected)
    (sentences,) = (row.licence_sentences for row in actual if row.text == MIT)
    assert sentences == ["mit_grant", "mit_notice", "mit_as_is"]
    assert scan_licences(documents(spark, [])).isEmpty()


def test_scan_plan_has_no_python_udf_or_shuffle(spark, plan_of):
    plan = plan_of(scan_licences(spark.range(1).toDF("text")))
    assert not re.search("Python|Arrow|Exchange", plan)


def test_rules_reference_only_known_sentences_and_terms():
    referenced = {name.rstrip("?") for rule in RULES for name in rule.sentences.split()}
    assert referenced < SENTENCES.keys()
    assert {rule.terms for rule in RULES} < set(TERMS)
