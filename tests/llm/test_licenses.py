"""Test license rules: base phrase matching, overlap resolution and the keyword prefilter."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter.llm.license_rules import RULES, Rule
from blotter.llm.licenses import LicenseScanner
from blotter.llm.queries import license_labels
from tests.compare import assert_same_rows
from tests.llm.corpus import ascii_lower

PHRASES = {
    ("gnu", "general", "public", "license"): "gpl",
    ("apache", "license"): "apache",
    ("cc", "by"): "cc-by",
    ("mit", "license"): "mit",
}
# Synthetic license notices and their expected unsuppressed labels.
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "the GNU Lesser General Public License, v2.1 or later": ["lgpl-2.1-or-later"],
    "// SPDX-License-Identifier: GPL-3.0-only": ["gpl-3.0"],
    "Licensed under the Apache License,\n * Version 2.0": ["apache-2.0"],
    "MIT License. MIT License. All rights reserved.": [
        "mit",
        "mit",
        "all-rights-reserved",
    ],
    "See https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "This is not licensed under the MIT License, but GPLv2.": ["gpl-2.0"],
    "Please submit license plates; wir gehen mit; accby; émit license": [],
}


def get_unsuppressed_labels(text, rules=RULES):
    _, detections = LicenseScanner(rules).scan(text.encode())
    return [
        label
        for _, _, label, _, _, suppressed in detections
        if label and not suppressed
    ]


def test_base_phrases_match_naive_search(session, corpus_dir, docs):
    expected = []
    for doc in docs:
        words = tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(doc.text))
        )
        matches = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        expected.append(
            (
                doc.doc_id,
                len(words),
                *match_stats,
                ",".join(sorted({*matches.values()})),
            )
        )
    rows = license_labels(session, corpus_dir).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    for row in rows:
        assert {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0
    assert any("cc-by-nc" in row.labels for row in rows)


@pytest.mark.parametrize("notice", NOTICES, ids=range(len(NOTICES)))
def test_keeps_most_specific_detection(notice):
    assert get_unsuppressed_labels(notice) == NOTICES[notice]


def test_overlaps_resolve_by_containment_then_priority_then_rule_order():
    inner = Rule("inner", "b", "b", 9, 1)
    outer = Rule("outer", "a", "a b c", 1, 1)
    assert get_unsuppressed_labels("a b c", [inner, outer]) == ["outer"]
    assert get_unsuppressed_labels(
        "a b c d", [outer, Rule("overlapping", "d", "c d", 2, 1)]
    ) == ["overlapping"]
    assert get_unsuppressed_labels("a b c", [outer, outer._replace(label="later")]) == [
        "outer"
    ]


def test_rule_is_skipped_when_keyword_is_absent():
    assert get_unsuppressed_labels("a b", [Rule("gated", "c", "a b", 1, 1)]) == []


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.data())
@pytest.mark.parametrize("first", range(0, len(RULES), 20))
def test_keyword_prefilter_has_no_false_negatives(first, data):
    for rule in RULES[first : first + 20]:
        text = data.draw(
            st.from_regex(rule.pattern.replace(r"\S+", "word"), fullmatch=True)
        )
        assert LicenseScanner([rule]).scan(text.encode())[1], (rule, text)
