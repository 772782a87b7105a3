"""Test PII detection and redaction. All addresses and numbers are synthetic test data."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from binatlas.llm import pii
from binatlas.llm.deobfuscation import build_default_transducers
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

TRANSDUCERS = build_default_transducers()
FRAGMENTS = [*"a@.-+ (0５", "b.c", "255", "256", "1.2.", "4111 1111 ", "1111"]
FRAGMENTS += [" at ", "[dot]", "two"]


def detect_pii_spans(text):
    spans = pii._find_spans_by_row(pa.array([text]), TRANSDUCERS).get(0, {})
    return [
        (pii.PII_KINDS[span[1]], span[0], span[2], spans[span])
        for span in sorted(spans)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    spans = detect_pii_spans(text)
    assert [span[:3] for span in spans if not span[3]] == brute_force.find_pii_spans(
        text
    )
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "kim [at] example [dot] org"),
        ("email", "kim(AT)mail.example.org"),
        ("email", "kim dot lee at example dot org"),
        ("email", "kim.lee7 at mail.example.org"),
        ("email", "k\N{CYRILLIC SMALL LETTER O}m＠exam\N{ZERO WIDTH SPACE}ple．org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("card", "４１１１ 1111 𝟏𝟏𝟏𝟏 one one one one"),
        ("phone", "plus one (two zero two) five five five-0143"),
    ],
)
def test_obfuscated_identifiers_map_to_source_offsets(kind, disguised):
    prefix = "🙂 Ｔwo\N{SOFT HYPHEN} or three ways, "
    expected_span = kind, len(prefix), len(prefix) + len(disguised), True
    assert detect_pii_spans(f"{prefix}{disguised}; thanks") == [expected_span]


def test_adjacent_numbers_are_detected_as_separate_spans():
    text = "+1 (202) 555-0143 4111 1111 1111 1111 192.0.2.17"
    assert detect_pii_spans(text) == [
        ("phone", 0, 17, True),
        ("card", 18, 37, True),
        ("ip", 38, 48, False),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org today.",
        "We met at one, or at two. Someone paid 5 @ 2.50",
        "a dot b",
    ],
)
def test_no_false_positives_on_ordinary_sentences(text):
    assert detect_pii_spans(text) == []


@pytest.mark.parametrize("unit", ["a", "1", "a@", "1 ", "a.", "one ", "a at "])
def test_long_partial_matches_take_linear_time(unit):
    assert (
        detect_pii_spans(unit * 100_000 + " ; k at x.y k@example.org")[-1][0] == "email"
    )


def test_find_pii_returns_spans_for_every_row(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "é 10.0.0.1@example.org")] * 2]
    spans_df = pii.find_pii(documents(spark, rows)).select(
        "doc_id", "spans.kind", "spans.end"
    )
    clean_rows = [(doc_id, [], []) for doc_id in range(len(EDGE_CASE_TEXTS))]
    assert_rows(spans_df, clean_rows + [(None, ["email", "ip"], [22, 10])] * 2)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    texts = [
        None,
        "",
        "clean",
        "é 10.0.0.1@example.org, k [at] example.org or +1 202 555 0143.",
    ]
    docs_df = documents(spark, enumerate(texts)).withColumns(
        {"n_chars": lit(0), "a.b": lit(1)}
    )
    redacted_df = pii.redact_pii(docs_df)
    masked_text = "é [EMAIL], [EMAIL] or [PHONE]."
    assert redacted_df.columns == docs_df.columns
    assert_rows(
        redacted_df.select("text", "n_chars", "spans"),
        [
            (None, None, "extra"),
            *[(text, len(text), "extra") for text in ("", "clean", masked_text)],
        ],
    )
