"""Detect and redact email addresses, IP addresses, card numbers and phone numbers."""

import re
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from binatlas.llm.batches import map_text_batches, map_in_bounded_batches
from binatlas.llm.deobfuscation import Transducer, normalise, build_default_transducers
from binatlas.llm.tables import select_texts

PII_KINDS = ("email", "ip", "card", "phone")

# A span is (start, index into PII_KINDS, end), which is also its sort order.
Span = tuple[int, int, int]

_ACCOUNT_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_HOST_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Adjacent numbers match as one overlong number. These patterns split them by standard grouping.
_GROUPED_CARD_PATTERN = re.compile(
    r"(?<![0-9])(?:[0-9]{14,19}|(?<![0-9]-)[0-9]{4}"
    r"(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}))(?![0-9])"
)
_GROUPED_PHONE_PATTERN = re.compile(
    r"\+[0-9](?:[ ().-]{0,3}[0-9]){9,14}?(?![.-]?[0-9])"
)
# Every identifier contains an at sign or four digits with only separators between them.
_PREFILTER_PATTERN = r"@|([0-9][ ().-]*){4}"

_SPANS_SCHEMA = """doc_id long,
    spans array<struct<kind: string, start: long, end: long, disguised: boolean>>"""
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "disguised": pa.bool_(),
}
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))


def find_pii(documents: DataFrame) -> DataFrame:
    """Find PII spans in each document, including obfuscated ones, without a shuffle.

    The detectors run on the raw text, then again after transducers have normalised homoglyphs,
    spelled-out digits and forms such as `[at]` and ` dot `. The second pass also splits adjacent
    numbers. Spans found only in that pass are mapped back to source offsets and flagged as
    `disguised`.

    Returns one row per input row: `doc_id` and `spans` (kind, start, end, disguised). Offsets are
    in code points, end-exclusive. Spans are sorted by start, then in `PII_KINDS` order, and may
    overlap. Null and empty texts have no spans, null ids and duplicate rows pass through, and other
    columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    transducers = build_default_transducers()

    def scan_batch(batch: pa.RecordBatch) -> dict:
        spans = [[] for _ in range(len(batch))]
        for row, row_spans in _find_spans_by_row(batch["text"], transducers).items():
            spans[row] = [
                (PII_KINDS[s[1]], s[0], s[2], row_spans[s]) for s in sorted(row_spans)
            ]
        return {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}

    return map_text_batches(select_texts(documents), scan_batch, _SPANS_SCHEMA)


def redact_pii(documents: DataFrame) -> DataFrame:
    """Replace the spans that `find_pii` detects with `[EMAIL]`, `[IP]`, `[CARD]` or `[PHONE]`.

    Overlapping spans are merged and use the first span's placeholder. All rows and columns are
    preserved, null texts stay null, and `n_chars` is recomputed if present.
    """
    transducers = build_default_transducers()
    text_index = documents.columns.index("text")
    # Use temporary column names, since the Arrow exchange parses a dotted name as a nested field.
    safe_names = [
        "text" if i == text_index else f"_{i}" for i in range(len(documents.columns))
    ]
    renamed_df = documents.toDF(*safe_names)

    def redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            spans_by_row = _find_spans_by_row(texts.fill_null(""), transducers)
            redacted = [
                _redact_spans(texts[row].as_py(), sorted(spans_by_row[row]))
                for row in sorted(spans_by_row)
            ]
            has_pii = np.isin(np.arange(len(batch)), list(spans_by_row))
            texts = pc.replace_with_mask(texts, has_pii, pa.array(redacted, texts.type))
            yield batch.set_column(text_index, batch.schema.field(text_index), texts)

    redacted_df = map_in_bounded_batches(
        renamed_df, redact_batches, renamed_df.schema
    ).toDF(*documents.columns)
    if "n_chars" in documents.columns:
        return redacted_df.withColumn("n_chars", length("text").cast("long"))
    return redacted_df


def _find_spans_by_row(
    texts: pa.Array, transducers: list[Transducer]
) -> dict[int, dict[Span, bool]]:
    """Map each row with PII to its spans, flagging those found only in the normalised pass."""
    spans_by_row = defaultdict(dict)
    normalised = normalise(texts, transducers)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        normalised.setdefault(row, (text, []))
        for span in _find_identifier_spans(text):
            spans_by_row[row][span] = False
    for row, (text, alignments) in normalised.items():
        for start, kind, end in _find_identifier_spans(text, split_numbers=True):
            # Deobfuscation is heuristic, so require a plausible hostname to reject e.g. "5 @ 2.50".
            if PII_KINDS[kind] == "email" and not text[end - 2 : end].isalpha():
                continue
            for alignment in reversed(alignments):
                start, end = alignment.to_source(start, end)
            spans_by_row[row].setdefault((start, kind, end), True)
    return spans_by_row


def _find_identifier_spans(text: str, split_numbers: bool = False) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches that pass validation, in linear time.

    With `split_numbers`, also search each invalid match for valid numbers.
    """
    for start, end in _find_email_spans(text):
        yield start, PII_KINDS.index("email"), end
    for kind, pattern, grouped_pattern, is_valid in (
        ("ip", _IP_PATTERN, None, _is_ip),
        ("card", _CARD_PATTERN, _GROUPED_CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _GROUPED_PHONE_PATTERN, _is_phone),
    ):
        for candidate in pattern.finditer(text):
            should_split = (
                split_numbers and grouped_pattern and not is_valid(candidate[0])
            )
            for match in (
                grouped_pattern.finditer(text, *candidate.span())
                if should_split
                else [candidate]
            ):
                if is_valid(match[0]):
                    yield match.start(), PII_KINDS.index(kind), match.end()


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching the host, then scanning backwards for the local part.

    Trying every start position instead would take quadratic time on a long word.
    """
    last_end = 0
    for host in _EMAIL_HOST_PATTERN.finditer(text):
        min_start = max(last_end, text.rfind("@", last_end, host.start()))
        start = min_start + len(
            text[min_start : host.start()].rstrip(_ACCOUNT_CHARACTERS)
        )
        if start < host.start():
            last_end = host.end()
            yield start, last_end


def _is_ip(candidate: str) -> bool:
    octets = [octet.lstrip("0") for octet in candidate.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = [
        int(character) for character in reversed(candidate) if character.isdigit()
    ]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 10 <= sum(map(str.isdigit, candidate)) <= 15


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for start, kind, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{PII_KINDS[kind].upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
