"""Test licence detection on abridged standard notices with fictional authors."""

import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import create_partitioned_df
from tillroll.llm import jobs
from tillroll.llm.license_rules import RULES, SENTENCE_PATTERNS
from tillroll.llm.licenses import scan_licenses

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in the Software without restriction."""
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies of the Software."
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
BSD_2 = """/* Copyright (c) 2020 Ann Author. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software must display a note.\n"
BSD_ENDORSEMENT_CLAUSE = """ * 4. Neither the name of Ann Author nor the names of others may be used to endorse or promote
 *    products derived from this software without specific prior written permission.
"""
GNU_NOTICE_TEMPLATE = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {} Public License as published by
# the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
GRANTS = (
    "SPDX-License-Identifier:",
    "This code is governed by the",
    "You can redistribute it and/or modify it under the",
    *(
        f"This code is {verb} under the"
        for verb in ("licensed", "released", "distributed", "published", "available")
    ),
)

NOTICES = {
    "whole MIT": (
        f"{MIT_GRANT}\n\n{MIT_NOTICE}\n\n{WARRANTY_DISCLAIMER}",
        ["MIT"],
        "permissive",
    ),
    "MIT without its condition": (
        f"{MIT_GRANT} {WARRANTY_DISCLAIMER}",
        ["MIT-0"],
        "permissive",
    ),
    "sentences out of order": (f"{MIT_NOTICE} {MIT_GRANT}", [], "unclear"),
    "a short gap": (f"{MIT_GRANT} One. Two. {MIT_NOTICE}", ["MIT"], "permissive"),
    "a long gap": (f"{MIT_GRANT} One. Two. Three. {MIT_NOTICE}", [], "unclear"),
    "a notice in a gap": (
        f"{MIT_GRANT} Released under GPLv2. {MIT_NOTICE}",
        ["MIT", "GPL-2.0-only"],
        "copyleft",
    ),
    "two clauses": (BSD_2, ["All-Rights-Reserved", "BSD-2-Clause"], "permissive"),
    "three clauses": (
        BSD_2 + BSD_ENDORSEMENT_CLAUSE,
        ["All-Rights-Reserved", "BSD-3-Clause"],
        "permissive",
    ),
    "four clauses": (
        BSD_2 + BSD_ADVERTISING_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["All-Rights-Reserved", "BSD-4-Clause"],
        "permissive",
    ),
    "or later": (
        GNU_NOTICE_TEMPLATE.format("General", 3),
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    "lesser": (
        GNU_NOTICE_TEMPLATE.format("Lesser General", 2.1),
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "a tag": (
        "// SPDX-License-Identifier: AGPL-3.0-only\ncode()",
        ["AGPL-3.0-only"],
        "copyleft",
    ),
    "an abbreviation": (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    "shouting": (
        "LICENCED  UNDER THE\r\nAPACHE LICENCE, VERSION 2.0",
        ["Apache-2.0"],
        "permissive",
    ),
    "longest name": (
        "Licensed under CC BY-NC-SA 4.0.",
        ["CC-BY-NC-SA-4.0"],
        "non_commercial",
    ),
    "in words": (
        "Available under a Creative Commons Attribution-ShareAlike licence.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    "strictest": (
        "Released under CC0. Licensed under CC BY-ND 3.0!",
        ["CC0-1.0", "CC-BY-ND-3.0"],
        "no_derivatives",
    ),
    "older words": (
        "Licence: Creative Commons Attribution-No Derivative Works",
        ["CC-BY-ND"],
        "no_derivatives",
    ),
    "older order": (
        "Licensed under CC BY-ND-NC 1.0.",
        ["CC-BY-NC-ND-1.0"],
        "non_commercial",
    ),
    "a plus": (
        "// SPDX-License-Identifier: GPL-2.0+",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "both": (
        "SPDX-License-Identifier: (GPL-3.0-only AND MIT)",
        ["GPL-3.0-only", "MIT"],
        "copyleft",
    ),
    "a choice": (
        "Dual licensed under the MIT or GPL Version 2 licenses.",
        ["MIT", "GPL-2.0-only"],
        "copyleft",
    ),
    "three": (
        "Available under either ISC, LGPLv3+ or MIT.",
        ["ISC", "LGPL-3.0-or-later", "MIT"],
        "copyleft",
    ),
    "an aside": (
        "Licensed under the MIT License, which goes well with the GPL.",
        ["MIT"],
        "permissive",
    ),
    "a list without a grant": ("We compare the MIT and GPL licenses.", [], "none"),
    "governed": (
        "Use of this code is governed by the MIT license.",
        ["MIT"],
        "permissive",
    ),
    "governed, in short": (
        "Use of this work is governed by CC BY-NC 4.0.",
        ["CC-BY-NC-4.0"],
        "non_commercial",
    ),
    **{
        grant: (f"{grant} GNU GPL v3.", ["GPL-3.0-only"], "copyleft")
        for grant in GRANTS
    },
    "withdrawn": (
        "It is no longer licensed under MIT or ISC. It isn't released under CC0.",
        [],
        "none",
    ),
    "forbidden": ("It may not be distributed under the GPL.", [], "none"),
    "said twice": (
        "All rights reserved. All rights reserved.",
        ["All-Rights-Reserved"],
        "reserved",
    ),
    "denied": ("This is not licensed under the MIT License.", [], "none"),
    "other words": (
        "She was released under mitigating terms, and kept her driving license.",
        [],
        "none",
    ),
    "null": (None, [], "none"),
    "empty": ("", [], "none"),
    "very long": (
        "Right. " * 2_000 + "word " * 300_000 + "\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(name, text, "clash", "clash") for name, (text, *_) in NOTICES.items()] * 2
    return scan_licenses(
        create_partitioned_df(
            spark, rows, "name string, text string, licenses string, terms string"
        )
    ).collect()


@pytest.mark.parametrize("name", NOTICES)
def test_detects_licenses_and_terms(scanned, name):
    assert [(row.licenses, row.terms) for row in scanned if row.name == name] == [
        NOTICES[name][1:]
    ] * 2


def test_sentences_are_reported_in_document_order(scanned):
    sentences = next(
        row.license_sentences for row in scanned if row.name == "two clauses"
    )
    assert sentences == [
        "copyright",
        "rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
    ]


def test_rules_reference_only_known_sentence_patterns():
    assert {sentence for rule in RULES for sentence in rule.sentences} <= set(
        SENTENCE_PATTERNS
    )


def test_handles_empty_input(spark):
    assert (
        scan_licenses(create_partitioned_df(spark, [], "text string")).collect() == []
    )


def test_job_detects_sample_licenses_without_python_udfs_or_shuffles(
    spark, larger_shop, plans_until
):
    result = jobs.document_licenses(spark, larger_shop)
    phrases = {
        "MIT": "under the MIT License",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "Apache-2.0": "the Apache License",
    }
    for license_id, phrase in phrases.items():
        expected = run_sql(
            f"SELECT doc_id FROM documents WHERE contains(text, '{phrase}')",
            larger_shop,
        )
        assert len(expected)
        assert_same_rows(
            result.where(F.col("licenses").contains(license_id)).select("doc_id"),
            expected,
        )
    assert not re.search("Python|Arrow|Pandas|Exchange", plans_until(result))
