"""SentencePiece encoding and decoding for BPE models with byte fallback.

The sentencepiece package is only used to read the model file. Encoding fills a prefix table, and
decoding is a vectorised table lookup over each batch.
"""

import re
import struct
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from binatlas.llm.batches import (
    build_list_array,
    map_in_bounded_batches,
    split_batches_by_bytes,
    get_utf8_buffers,
)
from binatlas.llm.prefix_table import PrefixTableEncoder
from binatlas.llm.segments import WorkerSingleton, CachedSegmentEncoder
from binatlas.llm.tables import select_texts
from binatlas.primitives.columns import select_columns

SPACE_SYMBOL = "▁"
# Segments are short and outputs are large, so use smaller batches than usual.
SLICE_BYTES, CACHED_SEGMENTS = 1_600_000, 320_000
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    documents: DataFrame, model_path: str, add_bos: bool = False, add_eos: bool = True
) -> DataFrame:
    """Encode each input row as `(doc_id, ids)`, matching the sentencepiece library's token ids.

    A null or empty text yields only the requested BOS and EOS ids. Null document ids and duplicate
    rows pass through, and other columns are ignored. No shuffle is needed. Merges with equal scores
    are applied leftmost first. Texts are never truncated, and empty input returns no rows.
    """

    def encode_batch(codec: PieceCodec, batch: pa.RecordBatch) -> dict:
        return {"ids": codec.encode(batch["text"], add_bos, add_eos)}

    return _map_with_codec(
        select_texts(documents), "text", model_path, encode_batch, "ids array<int>"
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each `(doc_id, ids)` row to `(doc_id, text)`.

    Control tokens, null token ids and null lists decode to empty text, and each invalid UTF-8 byte
    decodes to U+FFFD. An out-of-vocabulary id raises an error.
    """

    def decode_batch(codec: PieceCodec, batch: pa.RecordBatch) -> dict:
        return {"text": codec.decode(batch["ids"])}

    df = select_columns(encoded, "encoded", ["doc_id", "ids"]).selectExpr(
        "CAST(doc_id AS long)",
        "CAST(coalesce(array_compact(ids), array()) AS array<int>) AS ids",
    )
    return _map_with_codec(df, "ids", model_path, decode_batch, "text string")


def round_trip_pieces(
    documents: DataFrame, model_path: str, add_bos: bool = False, add_eos: bool = True
) -> DataFrame:
    """Combine `encode_pieces` and `decode_pieces` in one pass; return `(doc_id, ids, decoded)`."""

    def round_trip_batch(codec: PieceCodec, batch: pa.RecordBatch) -> dict:
        ids = codec.encode(batch["text"], add_bos, add_eos)
        return {"ids": ids, "decoded": codec.decode(ids)}

    result_schema = "ids array<int>, decoded string"
    return _map_with_codec(
        select_texts(documents), "text", model_path, round_trip_batch, result_schema
    )


class PieceCodec:
    """Encodes and decodes Arrow columns with a SentencePiece model."""

    def __init__(self, model_bytes: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        self._bos = processor.bos_id()
        self._eos = processor.eos_id()
        ids = list(range(processor.get_piece_size()))
        self._is_control = np.array(processor.is_control(ids))
        special_mask = (
            self._is_control | processor.is_unknown(ids) | processor.is_unused(ids)
        )
        entries = zip(
            processor.id_to_piece(ids),
            processor.get_score(ids),
            processor.is_byte(ids),
            special_mask,
        )

        ranks, surfaces, initial_surfaces = {}, [], []
        self._packed_ids, self._packed_bytes = {}, {}
        for piece_id, (piece, score, is_byte, is_special) in enumerate(entries):
            if is_special:
                surface = initial_surface = processor.decode([piece_id]).encode()
            elif is_byte:
                surface = initial_surface = bytes.fromhex(piece[3:5])
                self._packed_bytes[surface[0]] = struct.pack("i", piece_id)
            else:
                token = piece.replace(SPACE_SYMBOL, " ")
                surface = token.encode()
                initial_surface = token.removeprefix(" ").encode()
                ranks[token], self._packed_ids[token] = -score, struct.pack(
                    "i", piece_id
                )
            surfaces.append(surface)
            initial_surfaces.append(initial_surface)
        # The first piece of a text is decoded without the dummy prefix space added by encoding.
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self._never_joined = _find_splittable_byte_pairs(ranks)
        self._table = PrefixTableEncoder(ranks)
        self._segments = CachedSegmentEncoder(self._encode_segments, CACHED_SEGMENTS)
        self._require_supported(processor)

    def encode(
        self, texts: pa.Array, add_bos: bool = False, add_eos: bool = False
    ) -> pa.ListArray:
        texts = pc.replace_substring_regex(texts.cast(pa.string()), SPACE_SYMBOL, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        data, text_offsets = get_utf8_buffers(prefixed)
        encoded = self._segments.encode(data, text_offsets, self._cuts(data))

        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        offset_shifts = np.arange(len(offsets))
        if add_bos:
            ids = np.insert(ids, offsets[:-1], self._bos)
            offsets = offsets + offset_shifts
        if add_eos:
            ids = np.insert(ids, offsets[1:], self._eos)
            offsets = offsets + offset_shifts
        return build_list_array(offsets, ids)

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        ids = encoded.flatten().to_numpy().copy()
        offsets = encoded.offsets.to_numpy()
        offsets = offsets - offsets[0]
        non_control_indices = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        initial_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        ids[initial_indices[initial_indices < offsets[1:]]] += len(self._is_control)

        data, piece_offsets = get_utf8_buffers(self._surfaces.take(ids))
        buffers = [None, pa.py_buffer(piece_offsets[offsets]), pa.py_buffer(data)]
        raw_texts = pa.Array.from_buffers(pa.large_binary(), len(encoded), buffers)
        try:
            return raw_texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                raw.decode(errors="surrogateescape") for raw in raw_texts.to_pylist()
            )
            return pa.array(
                [_INVALID_BYTE_PATTERN.sub("\ufffd", text) for text in escaped]
            )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark segment boundaries between characters never adjacent in a piece, e.g. word ends."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_boundary

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        get_packed_id = self._packed_ids.get
        tokenize = self._table.tokens
        return [
            b"".join([get_packed_id(t) or self._as_bytes(t) for t in tokenize(s)])
            for s in segments
        ]

    def _as_bytes(self, character: str) -> bytes:
        return b"".join(self._packed_bytes[byte] for byte in character.encode())

    def _require_supported(
        self, processor: sentencepiece.SentencePieceProcessor
    ) -> None:
        sample_text = "  Ｕnnormalised ﬁrst\tline,  with 1234 \n\U0010fffd "
        if len(self._packed_bytes) < 256 or self.encode(pa.array([sample_text]))[
            0
        ].as_py() != processor.encode(sample_text):
            raise ValueError(
                "The model must be BPE with byte fallback, a dummy prefix and no normalisation"
            )


def _find_splittable_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of which of the 65,536 byte pairs never occur inside a piece or character."""
    is_splittable = np.ones((256, 256), bool)
    data = np.frombuffer(b"\xff".join(piece.encode() for piece in pieces), np.uint8)
    is_splittable[data[:-1], data[1:]] = is_splittable[:, 0x80:0xC0] = False
    return is_splittable.ravel()


def _map_with_codec(
    df: DataFrame,
    column: str,
    model_path: str,
    transform: Callable[[PieceCodec, pa.RecordBatch], dict],
    result_schema: str,
) -> DataFrame:
    # The model file has a fixed size of a few MB at most, so it is shipped in the task closure.
    model_bytes = Path(model_path).read_bytes()
    worker_codec = WorkerSingleton(df.sparkSession, lambda: PieceCodec(model_bytes))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, column, SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **transform(worker_codec.get(), batch)}
            )

    return map_in_bounded_batches(
        df, transform_batches, f"doc_id long, {result_schema}", column
    )
