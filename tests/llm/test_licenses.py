"""Test license detection on notices embedded in prose. The edited notices are synthetic."""

from __future__ import annotations

import textwrap
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sorted_ids,
    make_edge_case_docs,
    prose,
    to_string_array,
)
from trailshelf.llm.license_templates import TEMPLATES, Template
from trailshelf.llm.licenses import LicenseScanner, scan_licenses
from trailshelf.llm.wording import find_template_matches

SCANNER = LicenseScanner()
FULL_TEXTS = dict(sorted(TEMPLATES, key=lambda template: len(template.text)))


def detect_licenses(text: str) -> list[str]:
    return [notice.license for notice in SCANNER.scan(to_string_array([text]))[0]]


def test_detects_every_template_regardless_of_position_and_wrapping():
    for index, template in enumerate(TEMPLATES * 3):
        notice = "\n * ".join(
            textwrap.wrap(template.text.upper() if index % 2 else template.text, 40)
        )
        text = f"{prose(index, index % 170)}\n{notice}\n{prose(index + 1, index % 7)}"
        ((match,),) = SCANNER.scan(to_string_array([text]))
        assert (match.license, match.differences) == (template.license, [])
        assert text[match.start : match.end] == notice.rstrip(".")


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Licensed under the Apache Licence, Version 2.0.", ["Apache-2.0"]),
        (
            "Under CC BY-NC 4.0, or under the terms of the MIT License.",
            ["CC-BY-NC-4.0", "MIT"],
        ),
        (
            f"All rights reserved. {FULL_TEXTS['BSD-3-Clause']}",
            ["LicenseRef-All-Rights-Reserved", "BSD-3-Clause"],
        ),
        ("Released under the MIT License.\n" * 300, ["MIT"] * 300),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("This is not licensed under the MIT License.", []),
        ("MIT students need a driving license; some rights reserved.", []),
        (FULL_TEXTS["MIT"].replace("is hereby", "is not hereby"), []),
        (FULL_TEXTS["GPL-3.0-or-later"].replace("version 3", "version 4"), []),
    ],
    ids=range(9),
)
def test_distinguishes_similar_licenses_by_wording(text, expected):
    assert detect_licenses(text) == expected


def test_matches_despite_small_edits_and_reports_differences():
    edited_text = (
        FULL_TEXTS["MIT"]
        .replace("merge, ", "")
        .replace("any person", "any kind person")
        .replace("sell", "rent")
    )
    ((match,),) = SCANNER.scan(to_string_array([edited_text]))
    assert (match.license, match.differences) == (
        "MIT",
        ["+kind", "-merge", "-sell", "+rent"],
    )


@given(
    st.text("abc", min_size=4, max_size=7),
    st.text("abc", max_size=10),
    st.integers(0, 2),
)
def test_template_matches_minimize_edit_distance(template, text, max_edits):
    @cache
    def edit_distance(left, right):
        if not left or not right:
            return len(left + right)
        substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
        return min(
            edit_distance(left[1:], right) + 1,
            edit_distance(left, right[1:]) + 1,
            substitution_cost,
        )

    min_distance = min(
        edit_distance(template, text[start:end])
        for end in range(len(text) + 1)
        for start in range(end + 1)
    )
    distances = [
        edit_distance(template, text[start:end])
        for start, end, _ in find_template_matches(template, text, max_edits)
    ]
    assert max(distances, default=0) <= max_edits
    assert min(distances, default=None) == (
        min_distance if min_distance <= max_edits else None
    )


def test_custom_templates_require_cue_and_ties_resolve_alphabetically():
    tied_templates = [Template(name, "House rules apply here") for name in ("B", "A")]
    with pytest.raises(ValueError, match="no cue"):
        LicenseScanner(tied_templates)
    assert (
        LicenseScanner(tied_templates, "rules")
        .scan(to_string_array(["Our house rules apply here."]))[0][0]
        .license
        == "A"
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, *[(None, f"{LONG_TEXT} é😀 All rights reserved.")] * 2]
    results = scan_licenses(make_edge_case_docs(spark, rows)).collect()
    assert sorted_ids(row for row in results if row.notices == []) == sorted_ids(
        EDGE_CASE_ROWS
    )
    assert [row.notices[0].start for row in results if row.notices] == [
        len(LONG_TEXT) + 4
    ] * 2
    assert scan_licenses(make_edge_case_docs(spark, [])).isEmpty()
