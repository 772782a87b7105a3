"""Wrap a Hugging Face tokenizer so that each distinct word is encoded only once."""

import re
import string
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from binatlas.llm.batches import get_utf8_buffers
from binatlas.llm.segments import CachedSegmentEncoder

_SEGMENTS_PER_CALL = 500
_OTHER, _LETTER, _STOP, _SPACE = range(4)
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = re.compile(f"[ \n]?([{_LATIN_LETTERS}]+)")


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Two fast paths are checked against probe inputs first; if neither applies, texts are encoded
    whole. If the tokenizer drops whitespace and splits on punctuation, texts are split into words.
    If it also preprocesses each letter independently, alphabetic words go directly to its model.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._segments = CachedSegmentEncoder(self._encode_segments)
        probes = [
            probe for mark in string.punctuation for probe in (" \nIt", f"{mark}s")
        ]
        joined_encoding, *word_encodings = self._in_full(
            ["".join(probes), *map(str.strip, probes)]
        )
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        splits_words = joined_encoding == b"".join(word_encodings)
        self._kinds = self._byte_kinds() if splits_words else bytes([_OTHER] * 256)
        self._prepared_letters = self._letter_table() if splits_words else None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = get_utf8_buffers(texts)
        kinds = np.frombuffer(
            (b"\0" + data.tobytes()).translate(self._kinds), np.uint8
        ).copy()
        # UTF-8 sequences starting with 0xC3 are accented Latin letters, except U+00D7 and U+00F7.
        continuation_indices = np.flatnonzero(data == 0xC3) + 1
        kinds[continuation_indices[data[continuation_indices] | 0x20 != 0xB7] + 1] = (
            _LETTER
        )
        previous, current = kinds[:-1], kinds[1:]
        split_mask = ((current == _SPACE) & (previous != _SPACE)) | (
            (current == _STOP) & (previous == _LETTER)
        )
        return self._segments.encode(data, text_offsets, split_mask)

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        if not (letter_table := self._prepared_letters):
            return list(self._in_full(segments))
        tokenize = self._tokenizer.model.tokenize
        matches = list(map(_PLAIN_WORD_PATTERN.fullmatch, segments))
        fallback_encodings = self._in_full(
            [segment for segment, match in zip(segments, matches) if not match]
        )
        return [
            (
                array(
                    "i",
                    [token.id for token in tokenize(match[1].translate(letter_table))],
                ).tobytes()
                if match
                else next(fallback_encodings)
            )
            for match in matches
        ]

    def _in_full(self, segments: list[str]) -> Iterator[bytes]:
        for batch_start in range(0, len(segments), _SEGMENTS_PER_CALL):
            batch = segments[batch_start : batch_start + _SEGMENTS_PER_CALL]
            result = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids = np.array(result.ids, np.int32)
            offsets = np.searchsorted(
                result.word_ids, np.arange(len(batch) + 1)
            ).tolist()
            yield from (
                token_ids[start:end].tobytes() for start, end in pairwise(offsets)
            )

    def _byte_kinds(self) -> bytes:
        """Build the byte classification table used to find segment boundaries.

        Added tokens must not be split, so their characters are never treated as delimiters.
        """
        kinds = dict.fromkeys(string.punctuation, _STOP) | dict.fromkeys(
            string.whitespace, _SPACE
        )
        kinds |= dict.fromkeys("".join(self._added), _OTHER)
        kinds |= dict.fromkeys(string.ascii_letters, _LETTER)
        return bytes(kinds.get(chr(byte), _OTHER) for byte in range(256))

    def _letter_table(self) -> dict[int, str] | None:
        """Map each letter to its normalized, pre-tokenized form, if that is context-independent."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if None in (normalizer, pre_tokenizer) or any(map(str.isalpha, self._added)):
            return None

        def preprocess(text: str) -> list[str]:
            return [
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        table = {ord(letter): "".join(preprocess(letter)) for letter in _LATIN_LETTERS}
        return (
            table
            if preprocess(_LATIN_LETTERS) == [_LATIN_LETTERS.translate(table)]
            else None
        )
