"""Test license template matching against equivalent regular expressions."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from binatlas.llm.license_templates import NOTICE_TEMPLATES
from binatlas.llm.licenses import scan_licenses
from binatlas.llm.token_automaton import TokenAutomaton
from binatlas.llm.words import ALPHANUMERIC_TABLE, Words
from tests.helpers import assert_rows
from tests.llm.corpus import documents

TEMPLATE_MARKUP = """a <<beginOptional>>b <<beginOptional>>c<<endOptional>> b<<endOptional>> a
    <<var;name="free";match=".{0,2}">> c <<var;name="choice";original="a";match="a|b b">>"""
TEMPLATE_REGEX = re.compile("a(bc?b)?a.{0,2}c(a|bb)")
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of {subject}
to deal in the Software without restriction, including {optional} the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or {verb} copies of the Software, and to permit persons
to whom the Software is furnished to do so, subject to the following conditions: The above copyright
notice and this permission notice shall be included in all copies or substantial portions of the
Software."""
BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. 3. Neither the name of {holders} nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""


@pytest.fixture(scope="module")
def labels_of():
    automaton = TokenAutomaton([notice.markup for notice in NOTICE_TEMPLATES])

    def find_labels(text):
        matches = automaton.find(Words.of(pa.array([text]), ALPHANUMERIC_TABLE))
        return {NOTICE_TEMPLATES[match.template].label for match in matches}

    return find_labels


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=30), min_size=1, max_size=3))
def test_automaton_matches_equivalent_regex(texts):
    expected = []
    for row, text in enumerate(texts):
        for start in range(len(text)):
            ends = [
                end
                for end in range(len(text) + 1)
                if TEMPLATE_REGEX.fullmatch(text[start:end])
            ]
            expected += [(row, 0, start, end) for end in ends[:1]]
    words = Words.of(
        pa.array([", ".join(text.upper()) for text in texts]), ALPHANUMERIC_TABLE
    )
    assert list(TokenAutomaton([TEMPLATE_MARKUP]).find(words)) == expected


@pytest.mark.parametrize(
    "text, labels",
    [
        (
            MIT.format(subject="this code", optional="without limitation", verb="sell"),
            {"mit"},
        ),
        (MIT.format(subject='the tool ("it"),', optional="", verb="SELL"), {"mit"}),
        (MIT.format(subject="this code", optional="", verb="lend"), set()),
        (MIT.format(subject="", optional="", verb="sell"), set()),
        ("# Licensed under the Apache License,\n# Version 2.0", {"apache-2.0"}),
        ("Licensed under the Apache License, Version 1.1", set()),
        ("GNU Lesser General Public Licence, version 2.1", {"lgpl-2.1"}),
        (
            "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 work",
            {"cc-by-nc-sa-4.0"},
        ),
        ("// SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
    ],
    ids=range(9),
)
def test_mandatory_wording_must_match_exactly(labels_of, text, labels):
    assert labels_of(text) == labels


@pytest.mark.parametrize("length", [1, 20, 21, 5000])
def test_unbounded_variables_match_any_number_of_words(labels_of, length):
    # The names are synthetic test data.
    names = " ".join(f"holder{i}" for i in range(length))
    assert "bsd-3-clause" in labels_of(BSD_LICENSE_TEXT.format(holders=names))
    assert labels_of(MIT.format(subject=names, optional="", verb="sell")) == {"mit"}


@settings(deadline=None, database=None)
@given(st.lists(st.text("abcx", max_size=40), min_size=1, max_size=3))
def test_unbounded_variables_match_like_non_greedy_regexes(texts):
    texts = [text.replace("x", "x" * 25) for text in texts]
    markups = [
        'a <<var;match=".+">> b <<var;match=".*">> c a',
        'a <<var;match=".*">> c',
    ]
    patterns = [re.compile("a.+?b.*?ca"), re.compile("a.*?c")]
    expected = [
        (row, template_index, start, match.end())
        for row, text in enumerate(texts)
        for start in range(len(text))
        for template_index, pattern in enumerate(patterns)
        if (match := pattern.match(text, start))
    ]
    words = Words.of(pa.array([" ".join(text) for text in texts]), ALPHANUMERIC_TABLE)
    assert list(TokenAutomaton(markups).find(words)) == expected


def test_overlapping_matches_share_single_scan_of_long_text():
    words = Words.of(
        pa.array(["a b " * 10_000 + "c", "a b " * 10_000]), ALPHANUMERIC_TABLE
    )
    matches = TokenAutomaton(['a <<var;match=".*">> b c']).find(words)
    assert list(matches) == [(0, 0, start, 20_001) for start in range(0, 20_000, 2)]


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        '<<var;match=".+">> a',
        "a <<var>>",
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        TokenAutomaton([markup])


def test_scans_full_text_of_every_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "cc"),
        (4, "by"),
        (None, "Released under the MIT License."),
    ]
    rows += [(5, "CC-BY, cc by")] * 2 + [(6, "word " * 50_000 + "All rights\nreserved")]
    scanned_df = scan_licenses(documents(spark, rows))
    assert_rows(
        scanned_df.select(
            "doc_id", "n_words", "matches.label", "matches.start", "score"
        ),
        [
            *[(doc_id, doc_id // 3, [], [], 0.0) for doc_id in (1, 2, 3, 4)],
            (None, 5, ["mit"], [0], 1.0),
            *[(5, 4, ["cc-by", "cc-by"], [0, 2], 0.5)] * 2,
            (6, 50_003, ["reserved"], [50_000], 0.5),
        ],
    )
