"""Sharded vocabulary of the trusted corpus, joined with texts to map words to token ids."""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from binatlas.llm import blocks
from binatlas.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    map_in_bounded_batches,
)
from binatlas.llm.blocks import BLOCK_SCHEMA, RecordCodec
from binatlas.llm.count_shards import (
    ShardedCountTable,
    KeyValueLookup,
    compute_count_of_counts,
)
from binatlas.llm.words import WHITESPACE_TABLE, Words
from binatlas.sources.folder import Folder

# Character classes. A word's shape is a bitmask of the classes it contains, including "other".
_CHARACTER_KINDS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:!?'\"()-",
    bytes(range(0x80, 0x100)),
)
_OTHER_KIND = 1 << len(_CHARACTER_KINDS)
_KIND_BITS = {
    byte: 1 << bit
    for bit, char_class in enumerate(_CHARACTER_KINDS)
    for byte in char_class
}
_KIND_BITS |= dict.fromkeys(string.whitespace.encode(), 0)
_SHAPE_TRANSLATION_TABLE = bytes(
    _KIND_BITS.get(byte, _OTHER_KIND) for byte in range(256)
)

BEGIN, END, REPEAT, FIRST_SHAPE = range(4)
FIRST_WORD_ID = FIRST_SHAPE + 2 * _OTHER_KIND

_WORD_COUNT_TABLE = ShardedCountTable("words", 1)
# A batch is shuffled in parts: document ids and lengths, word shapes and dictionary indices, the
# shard id of each distinct word, and one lookup request per shard, later replaced by its response.
_TEXTS = RecordCodec("i8", "i8")
_PLACES = RecordCodec("i1", "u4")
_HOMES = RecordCodec("i4")
_QUESTIONS = RecordCodec("i8")
_ANSWERS = RecordCodec("i8", "i8")
_PART_SCHEMA = f"{BLOCK_SCHEMA}, batch long, part long"


class TokenizedBatch(NamedTuple):
    """Per-word tokens, shapes and stored counts. Document `ids[i]` has `lengths[i]` words."""

    ids: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    shapes: np.ndarray
    counts: np.ndarray

    def padded(self, values: np.ndarray) -> np.ndarray:
        """Pad per-word `values` with two `BEGIN` tokens before each text and one `END` after it."""
        offsets = lengths_to_offsets(self.lengths + 3)
        padded = np.full(offsets[-1], BEGIN, np.int64)
        padded[concat_ranges(offsets[:-1] + 2, self.lengths)] = values
        padded[offsets[1:] - 1] = END
        return padded


def extract_trigrams(padded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return trigram arrays `(u, v, w)`, with each word and `END` as the target `w` after `u, v`."""
    is_target = padded[2:] != BEGIN
    return padded[:-2][is_target], padded[1:-1][is_target], padded[2:][is_target]


def is_placeholder_token(tokens: np.ndarray) -> np.ndarray:
    """Return a mask of `REPEAT` and shape tokens, which do not identify a specific word."""
    return (tokens >= REPEAT) & (tokens < FIRST_WORD_ID)


@dataclass(frozen=True)
class Vocabulary:
    """Hashes and counts of all `size` known words. Each task loads one shard at a time.

    Out-of-vocabulary words map to a shape token, so a rare name looks typical while a word full
    of symbols does not. Consecutive repeats of a word map to `REPEAT`, so repeating a frequent
    word does not score as fluent text.
    """

    folder: Folder
    shard_count: int
    size: int

    @classmethod
    def of(cls, texts: DataFrame, path: str, shard_bytes: int) -> "Vocabulary":
        """Write the vocabulary of `texts` to `path`, with one shard per `shard_bytes` of text."""
        text_bytes = texts.select(F.sum(octet_length("text"))).first()[0]
        shard_count = math.ceil((text_bytes or 1) / shard_bytes)

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes, counts = np.unique(
                    Words.of(batch["text"], WHITESPACE_TABLE).hashes, return_counts=True
                )
                yield _WORD_COUNT_TABLE.scatter(hashes % shard_count, hashes, counts)

        stored = _WORD_COUNT_TABLE.store(
            map_in_bounded_batches(texts, count_words, BLOCK_SCHEMA), path, shard_count
        )
        return cls(
            Folder.at(texts.sparkSession, path),
            shard_count,
            sum(compute_count_of_counts(stored)),
        )

    def __len__(self) -> int:
        return FIRST_WORD_ID + self.size

    def shard_of(self, tokens: np.ndarray) -> np.ndarray:
        return (tokens - FIRST_WORD_ID) % self.shard_count

    def map_tokens(
        self,
        texts: DataFrame,
        function: Callable[[TokenizedBatch], pa.RecordBatch],
        schema: str,
        token_counts: ShardedCountTable | None = None,
    ) -> DataFrame:
        """Tokenize each batch of `texts` by joining it with the shards, then apply `function`.

        Counts default to the vocabulary's word frequencies. If `token_counts` is given, they come
        from that table instead, which must be sharded by `shard_of`.
        """

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_id, batch in enumerate(
                batches, TaskContext.get().partitionId() << 32
            ):
                yield self._parts(batch, batch_id)

        def look_up_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loaded_shard = None
            for batch in batches:
                parts = batch.to_pylist()
                for part in (part for part in parts if part["shard"] >= 0):
                    if part["shard"] != loaded_shard:
                        loaded_shard = part["shard"]
                        rank_by_hash, tokens, counts = self._shard(
                            loaded_shard, token_counts
                        )
                    ranks = rank_by_hash[_QUESTIONS.gather([part["block"]])[0]]
                    part["block"] = _ANSWERS.pack(counts[ranks], tokens[ranks])
                yield pa.RecordBatch.from_pylist(parts, batch.schema)

        def reassemble_and_apply(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parts = (part for batch in batches for part in batch.to_pylist())
            for _, batch_parts in groupby(parts, key=itemgetter("batch")):
                yield function(_build_tokens(*(part["block"] for part in batch_parts)))

        requests = blocks.rebalance_by_shard(
            map_in_bounded_batches(texts, build_requests, _PART_SCHEMA)
        )
        responses = requests.mapInArrow(look_up_tokens, _PART_SCHEMA).repartition(
            "batch"
        )
        return responses.sortWithinPartitions("batch", "part").mapInArrow(
            reassemble_and_apply, schema
        )

    def _parts(self, batch: pa.RecordBatch, batch_id: int) -> pa.RecordBatch:
        words = Words.of(batch["text"], WHITESPACE_TABLE)
        class_bits = np.frombuffer(
            words.source.tobytes().translate(_SHAPE_TRANSLATION_TABLE), np.uint8
        )
        shapes = FIRST_SHAPE + np.bitwise_or.reduceat(class_bits, words.starts)
        repeat_positions = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
        shapes[np.setdiff1d(repeat_positions, words.offsets)] = REPEAT

        word_indices, distinct_hashes = pd.factorize(words.hashes)
        order = np.argsort(-np.bincount(word_indices), kind="stable")
        word_indices = np.argsort(order)[word_indices]
        distinct_hashes = distinct_hashes[order]
        shard_ids = distinct_hashes % self.shard_count
        requests = _QUESTIONS.scatter(shard_ids, distinct_hashes)
        metadata = [
            _TEXTS.pack(batch["doc_id"].fill_null(0).to_numpy(), words.counts),
            _PLACES.pack(shapes, word_indices),
            _HOMES.pack(shard_ids),
        ]
        # Metadata needs no lookup. Negative shard ids mark it as passthrough and spread it across tasks.
        passthrough = {
            "shard": [-1 - blocks.compute_shard_ids(batch_id, 1 << 30)] * len(metadata),
            "block": metadata,
        }
        rows = (
            pa.RecordBatch.from_pydict(passthrough).to_pylist() + requests.to_pylist()
        )
        parts = pa.RecordBatch.from_pylist(rows, requests.schema)
        parts = parts.append_column(
            "batch", pa.array([batch_id] * len(rows), pa.int64())
        )
        return parts.append_column("part", pa.array(range(len(rows)), pa.int64()))

    def _shard(
        self, shard: int, token_counts: ShardedCountTable | None
    ) -> tuple[KeyValueLookup, np.ndarray, np.ndarray]:
        """Load a hash-to-rank lookup, plus tokens and counts by rank (both 0 for unknown words)."""
        hashes, counts = _WORD_COUNT_TABLE.read(self.folder, shard)
        # Frequent words get small ids, which compress well.
        order = np.argsort(-counts, kind="stable")
        ranks = np.arange(len(hashes))
        tokens = FIRST_WORD_ID + ranks * self.shard_count + shard
        counts = counts[order]
        if token_counts:
            counts = KeyValueLookup(*token_counts.read(self.folder, shard), default=0)[
                tokens
            ]
        return (
            KeyValueLookup(hashes[order], ranks, default=-1),
            np.append(tokens, 0),
            np.append(counts, 0),
        )


def _build_tokens(
    text_block: bytes, word_block: bytes, shard_block: bytes, *responses: bytes
) -> TokenizedBatch:
    shapes, word_indices = _PLACES.gather([word_block])
    word_indices = np.argsort(
        np.argsort(_HOMES.gather([shard_block])[0], kind="stable")
    )[word_indices]
    counts, tokens = (column[word_indices] for column in _ANSWERS.gather(responses))
    tokens = np.where((tokens < FIRST_WORD_ID) | (shapes == REPEAT), shapes, tokens)
    return TokenizedBatch(*_TEXTS.gather([text_block]), tokens, shapes, counts)
