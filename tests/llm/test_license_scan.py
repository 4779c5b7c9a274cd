"""Tests for license detection. All copyright holders in the test data are fictitious."""

from __future__ import annotations

import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from supplycast.llm import license_scan as scan
from supplycast.llm.license_scan import (
    EQUIVALENT_SPELLINGS,
    canonicalize_text,
    strictest_terms,
    with_licenses,
)
from supplycast.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    LICENSES,
    TEXTS,
    iter_known_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)

MIT = TEXTS["MIT"][0]
BSD = TEXTS["BSD-3-Clause"][0]
APACHE = TEXTS["Apache-2.0"][0]

# Debian's directory of full license texts, and SPDX identifiers for the files that are named differently.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
IDENTIFIERS = {"Artistic": "Artistic-1.0-Perl", "BSD": "BSD-3-Clause"}


def found(df) -> list[list[tuple]]:
    """Return each row's (license, first line) pairs. The line is None if the license spans the whole text."""
    return [
        [(e.license, None if e.whole else e.first_line) for e in row.licenses]
        for row in collect_sorted_by_id(df)
    ]


def reference_canonicalize(text: str | None) -> str:
    """Canonicalize text line by line in pure Python."""
    words = []
    for line in (text or "").lower().split("\n"):
        if re.match(
            r"[\W_]*(copyright *(\(c\)|©|[\[<{]?(\d{4}|year|yyyy))|©|\(c\) *\d{4})",
            line,
        ):
            clauses = re.split("[.,;] ", line)[1:]
            while clauses and not re.match(
                "[^.,;]*(licen|rights|permission|released|distribut)", clauses[0]
            ):
                del clauses[0]
            line = " ".join(clauses)
        words += re.findall(
            r"[^\W_]+",
            re.sub(r"^[\W_]*(\d\d?[.)]|[a-z]\))[ \t]", "", line).replace("&", " and "),
        )
    joined = " ".join(words) + " "
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        joined = joined.replace(variant, standard)
    return joined.strip()


def format_as_header(text: str) -> str:
    return (
        f"#!/bin/sh\n{textwrap.indent(text.strip(), '# ', lambda _: True)}\necho done"
    )


def test_canonicalizes_text(spark):
    text = " * Copyright (c) 2001 A. Person\n * All rights reserved.\n * 1. Sub-Licence “IT” & see HTTPS://x.org\n"
    expected = "all rights reserved sublicense it and see http x org"
    assert (
        documents(spark, [text]).select(canonicalize_text("text")).first()[0]
        == expected
    )


def test_variants_match_and_changed_conditions_do_not(spark):
    uppercase_mit = f"MIT Licence\r\n\r\nCopyright © 2020 Ann Other\r\n\r\n{textwrap.fill(MIT.upper(), 40)}"
    bulleted_bsd = re.sub("[123][.]", "*", BSD).replace("HOLDER OR", "OWNER OR")
    cases = {
        uppercase_mit: [("MIT", None)],
        f"Copyright 1999, Nobody Ltd.\nAll rights reserved.\n\n{bulleted_bsd}": [
            ("BSD-3-Clause", 4)
        ],
        f"import os\n\n{textwrap.indent(APACHE, '# ', lambda _: True)}\nprint()": [
            ("Apache-2.0", 3)
        ],
        "word " * 400_000
        + "\nSPDX-License-Identifier: GPL-3.0-only\nRELEASED UNDER THE MIT LICENCE!": [
            ("GPL-3.0", 2),
            ("MIT", 3),
        ],
        MIT.replace("without restriction", "for good, not evil"): [],
        f"{MIT}\n\nThe Software shall not be used for any commercial purpose.": [
            ("MIT", 1)
        ],
        "Copyright (c) 2020 Foo Inc.\nAll rights reserved.": [
            (ALL_RIGHTS_RESERVED, None)
        ],
        "Copyright (c) 2020 Foo Inc. Licensed under the MIT License.": [("MIT", None)],
        MIT.replace("sublicense", "sub-\nlicence"): [("MIT", None)],
        MIT.replace("\n\n", "\n\nYou owe the author a coffee.\n\n", 1): [],
        "The end.\nLicense: ISC\n" * 20_000: [("ISC", 2)],
        "It is not released under the MIT License.": [],
    } | dict.fromkeys(EDGE_CASE_TEXTS, [])
    scanned_df = with_licenses(documents(spark, cases))
    assert found(scanned_df) == list(cases.values())
    terms = [
        row[1]
        for row in collect_sorted_by_id(scanned_df.select("doc_id", strictest_terms()))
    ]
    assert terms[:7] == [
        "permissive",
        "permissive",
        "permissive",
        "copyleft",
        None,
        "restricted",
        "proprietary",
    ]


def assert_recognised(spark, entries: list[tuple[str, str, str]]) -> None:
    """Assert each (license, terms, text) matches only itself with its canonical digest, standalone and as a header."""
    cases = [
        (*entry, variant)
        for entry in entries
        for variant in (entry[2], format_as_header(entry[2]))
    ]
    for (name, terms, text, variant), row in zip(
        cases,
        collect_sorted_by_id(
            with_licenses(documents(spark, [case[3] for case in cases]))
        ),
    ):
        digest = hashlib.sha256(reference_canonicalize(text).encode()).hexdigest()
        assert [(e.license, e.terms, e.whole, e.digest) for e in row.licenses] == [
            (name, terms, variant == text, digest)
        ]
        lines = variant.split("\n")[
            row.licenses[0].first_line - 1 : row.licenses[0].last_line
        ]
        assert reference_canonicalize("\n".join(lines)) == reference_canonicalize(text)


def test_detects_every_known_license(spark):
    assert_recognised(spark, list(iter_known_licenses()))


@pytest.mark.skipif(
    not SYSTEM_LICENSES.exists(), reason="This system has no folder of licence texts."
)
def test_detects_full_system_license_texts(spark):
    texts = {
        path.resolve().name: path.read_text() for path in SYSTEM_LICENSES.iterdir()
    }
    names = {
        file: IDENTIFIERS.get(file, file if "." in file else f"{file}.0")
        for file in texts
    }
    assert_recognised(
        spark, [(name, LICENSES[name][0], texts[file]) for file, name in names.items()]
    )


def test_supports_custom_catalog_without_keywords_above_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(scan, "MAX_BROADCAST_DIGESTS", 1)
    entries = [
        ("Free", "permissive", "Do as you like."),
        ("Also", "permissive", "do as you like"),
        ("None", "x", None),
    ]
    catalog = spark.createDataFrame(
        entries, "license string, terms string, text string"
    )
    expected = [[("Also", 2), ("Free", 2)], []]
    assert (
        found(with_licenses(documents(spark, ["Hello\nDO AS YOU LIKE", ""]), catalog))
        == expected
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "License: MIT"),
        (1, "License: MIT"),
        (1, "nothing"),
        (None, "License: ISC"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"),
        "licenses",
        "digest",
        "license",
    )
    results = [
        (row.text, [e.license for e in row.licenses], row.license)
        for row in with_licenses(docs).collect()
    ]
    assert sorted(results) == sorted(
        (text, re.findall("MIT|ISC", text), "mine") for _, text in rows
    )


def test_handles_empty_input_and_uses_no_python_udfs(spark, monkeypatch):
    plans, original_materialize = [], scan.materialize
    monkeypatch.setattr(
        scan,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    scanned_df = with_licenses(documents(spark, []))
    assert scanned_df.count() == 0
    assert not re.search(
        "Python|Arrow|Pandas", "".join(plans) + get_physical_plan(scanned_df)
    )
