"""Split a batch of texts into words and word n-grams, stored as flat arrays of 64-bit hashes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from binatlas.llm.batches import lengths_to_offsets, concat_ranges, get_utf8_buffers

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * byte_count) - 1 for byte_count in range(9)], np.uint64
)
_SPACE_PADDING = np.frombuffer(b" " * 8, np.uint64)[0]


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps `separators` to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


# Words are delimited by ASCII whitespace.
WHITESPACE_TABLE = _build_translation_table(string.whitespace)
# Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
ALPHANUMERIC_TABLE = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers, and return uint64."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts, where text `i` spans `hashes[offsets[i]:offsets[i + 1]]`.

    `source` holds the concatenated text bytes, with a space after each text. `starts` holds the
    byte offset of each word in `source`.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    source: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        source, text_offsets = get_utf8_buffers(padded_texts)
        normalized = source.tobytes().translate(translation_table) + b" " * 8
        in_word = np.frombuffer(normalized, np.uint8) != _SPACE
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        hashes = _hash_words(normalized, starts, ends - starts)
        return cls(hashes, np.searchsorted(starts, text_offsets), starts, source)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start position of each n-gram, without crossing text boundaries."""
        positions = concat_ranges(self.offsets[:-1], np.maximum(self.counts - n + 1, 0))
        window_count = max(len(self.hashes) - n + 1, 0)
        rolling_hashes = np.zeros(window_count, np.uint64)
        for shift in range(n):
            rolling_hashes *= _GOLDEN_RATIO
            rolling_hashes += self.hashes[shift : shift + window_count].view(np.uint64)
        return mix64(rolling_hashes[positions]).view(np.int64), positions


def hash_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each segment of 64-bit values. Segments must be non-empty."""
    positions = concat_ranges(np.ones(len(lengths), np.int64), lengths).view(np.uint64)
    salted = mix64(mix64(values) + positions * _GOLDEN_RATIO)
    return np.add.reduceat(salted, lengths_to_offsets(lengths)[:-1])


def _hash_words(
    normalized: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words in 8-byte chunks. Space padding is safe because words never contain spaces."""
    windows = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))

    def read_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return (windows[offsets] ^ _SPACE_PADDING) & _LOW_BYTE_MASKS[
            np.minimum(bytes_left, 8)
        ]

    hashes = mix64(read_chunks(starts, lengths))
    long_words = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_words] + 7) // 8
    word_indices = np.repeat(long_words, chunk_counts)
    chunk_offsets = 8 * concat_ranges(np.zeros_like(long_words), chunk_counts)
    chunks = read_chunks(
        starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
    )
    hashes[long_words] = hash_segments(chunks, chunk_counts)
    return hashes.view(np.int64)
