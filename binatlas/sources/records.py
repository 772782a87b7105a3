"""Python parser for the `binatlas.functions.tsv` format, for tasks that read line by line."""

import re
from collections.abc import Iterable, Iterator

from binatlas.functions import tsv

_RECORD_RE = re.compile(rf"{tsv.RECORD_PATTERN}\r?\n?".encode())
_FIELD_RE = re.compile(rf"({tsv.FIELD_PATTERN})\t")
_QUOTED_FIELD_RE = re.compile(tsv.QUOTED_FIELD_PATTERN)
_BYTE_ORDER_MARK = tsv.BYTE_ORDER_MARK.encode()


def ends_in_quotes(line: bytes, starts_in_quotes: bool) -> bool:
    if b'"' not in line:
        return starts_in_quotes
    return not _RECORD_RE.fullmatch(b'"' + line if starts_in_quotes else line)


def without_byte_order_mark(data: bytes) -> bytes:
    return data.removeprefix(_BYTE_ORDER_MARK)


def read_records(lines: Iterable[bytes]) -> Iterator[list[str]]:
    """Yield the fields of each non-blank record. Raises ValueError on an unclosed quote."""
    buffer: list[bytes] = []
    for line_index, line in enumerate(lines):
        buffer.append(line if line_index else without_byte_order_mark(line))
        if not ends_in_quotes(buffer[-1], len(buffer) > 1):
            record, buffer = (
                b"".join(buffer).decode().removesuffix("\n").removesuffix("\r"),
                [],
            )
            if record.strip(" "):
                yield [_unquote(field) for field in _FIELD_RE.findall(record + "\t")]
    if buffer:
        raise ValueError("a quote stays open")


def _unquote(field: str) -> str:
    match = _QUOTED_FIELD_RE.match(field)
    return match[1].replace('""', '"') + match[2] if match else field
