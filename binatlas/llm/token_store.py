"""Store token ids in raw binary shards, with constant-time lookup by document key.

    tokens/*.bin    concatenated token ids of consecutive documents, little-endian, no padding
    index/*.mph     a minimal perfect hash of a partition's keys, then one `INDEX_ENTRY_DTYPE` per slot
    manifest.json   the token id dtype, the ordered shards and their sizes, and the index partitions

A training job can memory-map the shards as one array. A lookup hashes the document key to an index
partition and a slot. The entry's fingerprint verifies that the slot belongs to the key, and its
other fields give the location of the token ids.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, octet_length, spark_partition_id
from tokenizers import Tokenizer

from binatlas.llm import files
from binatlas.llm.batches import (
    slice_by_size,
    iter_key_runs,
    lengths_to_offsets,
    map_in_bounded_batches,
)
from binatlas.llm.blocks import shard_id_expr, compute_shard_ids
from binatlas.llm.perfect_hash import PerfectHash
from binatlas.llm.segments import WorkerSingleton
from binatlas.llm.tables import deduplicate_by_id, select_texts
from binatlas.llm.text_encoder import TextEncoder
from binatlas.llm.words import mix64
from binatlas.scratch import Scope, materialize
from binatlas.sources.folder import Folder

# The fingerprint is a bijection of the key, so lookups have no false positives.
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)

_TOKENS_PER_FETCH = 1 << 20
_WRITE_RESULT_SCHEMA = "doc_id long, file string, offset long, n_tokens long"
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    shard_text_bytes: int = 64 << 20,
    index_part_keys: int = 500_000,
) -> "TokenStore":
    """Tokenize each text in full, append `eos_token_id`, and write in ascending `doc_id` order.

    Token ids use 16 bits if they all fit, otherwise 32. Null or empty text is stored as just
    `eos_token_id`, and empty input produces an empty store. Rows with a null `doc_id` are dropped,
    duplicate ids keep the maximum text value, and other columns are ignored. A completed store is
    never overwritten.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    folder = files.create_store_folder(spark, path)
    max_token_id = max(
        eos_token_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"
    worker_encoder = WorkerSingleton(spark, lambda: TextEncoder(tokenizer_json))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder, tokens_written = worker_encoder.get(), 0
        file_name = files.make_attempt_file_name("tokens/part", ".bin")
        with folder.create(file_name) as file:
            for batch in chain([first_batch], batches):
                encoded = encoder.encode(batch["text"])
                doc_ends = encoded.offsets.to_numpy()[1:]
                file.write(
                    np.insert(encoded.values.to_numpy(), doc_ends, eos_token_id).astype(
                        id_type
                    )
                )
                offsets = tokens_written + lengths_to_offsets(
                    np.diff(doc_ends, prepend=0) + 1
                )
                tokens_written = offsets[-1]
                location_cols = {"offset": offsets[:-1], "n_tokens": np.diff(offsets)}
                file_names = [file_name] * len(batch)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "file": file_names, **location_cols}
                )

    def write_index_part(locations: pa.Table) -> pa.Table:
        keys = locations["doc_id"].to_numpy()
        perfect_hash = PerfectHash.of(keys)
        entries = np.empty(len(keys), INDEX_ENTRY_DTYPE)
        slots = perfect_hash.slots(keys)
        entries["fingerprint"][slots] = mix64(keys)
        for column in ("offset", "shard", "n_tokens"):
            entries[column][slots] = locations[column].to_numpy()
        file_name = files.make_attempt_file_name("index/part", ".mph")
        with folder.create(file_name) as file:
            file.write(perfect_hash.to_bytes() + entries.tobytes())
        return pa.table({"part": locations["part"][:1], "file": [file_name]})

    with Scope(spark):
        texts = deduplicate_by_id(select_texts(documents))
        parallelism = spark.sparkContext.defaultParallelism
        doc_count, text_bytes = texts.select(
            count("*"), F.sum(octet_length("text"))
        ).first()
        shard_count = max(parallelism, math.ceil((text_bytes or 0) / shard_text_bytes))
        part_count = max(parallelism, math.ceil(doc_count / index_part_keys))
        sorted_texts = texts.repartitionByRange(
            shard_count, "doc_id"
        ).sortWithinPartitions("doc_id")
        locations = materialize(
            map_in_bounded_batches(
                sorted_texts, write_shard, _WRITE_RESULT_SCHEMA
            ).withColumn("shard", spark_partition_id())
        )
        index_rows = locations.drop("file").withColumn(
            "part", shard_id_expr("doc_id", part_count)
        )
        index_files = index_rows.groupBy("part").applyInArrow(
            write_index_part, "part int, file string"
        )
        # Only one row per file is collected to build the manifest.
        part_files = dict(index_files.collect())
        shard_sizes = locations.groupBy("shard", "file").sum("n_tokens")
        shards = {
            shard: (file_name, size) for shard, file_name, size in shard_sizes.collect()
        }
    manifest = {
        "id_type": id_type,
        "shards": [
            shards.get(shard, (None, 0)) for shard in range(max(shards, default=0) + 1)
        ],
        "parts": [part_files.get(part) for part in range(part_count)],
    }
    files.write_manifest(folder, manifest)
    return TokenStore.open(spark, path)


@dataclass
class TokenStore:
    """Reader for a completed store. `shards` holds file names (None if unused) and token counts."""

    folder: Folder
    id_type: str
    shards: list[tuple[str | None, int]]
    parts: list[str | None]
    _hashes: dict[int, tuple[PerfectHash, int]] = field(
        default_factory=dict, repr=False
    )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        folder = Folder.at(spark, path)
        return cls(folder, **files.read_manifest(folder))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids (None if absent), using two small reads and no Spark job."""
        key = np.array([doc_id], np.int64)
        _, entries = self._look_up(int(compute_shard_ids(key, len(self.parts))[0]), key)
        if not len(entries):
            return None
        return self._read(
            int(entries["shard"][0]), entries["offset"], entries["n_tokens"]
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Fetch one row for each row of `keys` whose `doc_id` is in the store.

        Returns `doc_id`, `start` (the token count of all preceding documents), `n_tokens`, and `ids`
        as little-endian unsigned 32-bit integers. Keys are sorted so each file is read sequentially.
        """
        shard_starts = lengths_to_offsets([size for _, size in self.shards])

        def look_up_locations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for part, batch in iter_key_runs(batches, "part"):
                matched_keys, entries = self._look_up(part, batch["doc_id"].to_numpy())
                location_cols = {
                    name: entries[name].astype(np.int64)
                    for name in ("shard", "offset", "n_tokens")
                }
                yield pa.record_batch({"doc_id": matched_keys, **location_cols})

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, batch in iter_key_runs(batches, "shard"):
                for row_slice in slice_by_size(
                    batch["n_tokens"].to_numpy(), _TOKENS_PER_FETCH
                ):
                    offsets, lengths = (
                        batch[name].to_numpy()[row_slice]
                        for name in ("offset", "n_tokens")
                    )
                    token_ids = self._read(shard, offsets, lengths).astype("<u4")
                    byte_offsets = token_ids.itemsize * lengths_to_offsets(
                        lengths
                    ).astype(np.int32)
                    buffers = [
                        None,
                        pa.py_buffer(byte_offsets),
                        pa.py_buffer(token_ids),
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][row_slice],
                            "start": shard_starts[shard] + offsets,
                            "n_tokens": lengths,
                            "ids": pa.Array.from_buffers(
                                pa.binary(), len(lengths), buffers
                            ),
                        }
                    )

        return (
            keys.select(col("doc_id").cast("long"))
            .dropna()
            .withColumn("part", shard_id_expr("doc_id", len(self.parts)))
            .hint("rebalance", "part")
            .sortWithinPartitions("part")
            .mapInArrow(look_up_locations, _LOCATION_SCHEMA)
            .repartition(
                len(self.shards), "shard", expr(f"offset DIV {_TOKENS_PER_FETCH}")
            )
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                read_tokens, "doc_id long, start long, n_tokens long, ids binary"
            )
        )

    def _look_up(self, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the `keys` found in an index partition, along with their entries."""
        if self.parts[part] is None:
            return keys[:0], np.empty(0, INDEX_ENTRY_DTYPE)
        with self.folder.open(self.parts[part]) as file:
            if part not in self._hashes:
                self._hashes[part] = PerfectHash.read(file), file.tell()
            perfect_hash, entries_offset = self._hashes[part]
            slots = perfect_hash.slots(keys)
            order = np.argsort(slots)[(slots < 0).sum() :]
            offsets = (
                entries_offset + INDEX_ENTRY_DTYPE.itemsize * slots[order]
            ).tolist()
            data = b"".join(
                files.read_ranges(
                    file, offsets, [INDEX_ENTRY_DTYPE.itemsize] * len(offsets)
                )
            )
        keys = keys[order]
        entries = np.frombuffer(data, INDEX_ENTRY_DTYPE)
        is_match = entries["fingerprint"] == mix64(keys)
        return keys[is_match], entries[is_match]

    def _read(self, shard: int, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        with self.folder.open(self.shards[shard][0]) as file:
            chunks = files.read_ranges(
                file, (itemsize * offsets).tolist(), (itemsize * lengths).tolist()
            )
            return np.frombuffer(b"".join(chunks), self.id_type)
