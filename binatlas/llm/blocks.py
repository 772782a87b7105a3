"""Compressed blocks for shuffling per-word records.

As individual Spark rows, these records would be several times larger than the source text. Each
task therefore packs its records for a shard into one row, and Spark shuffles and groups those rows.
"""

import gc
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, lit, pmod

from binatlas.llm.batches import find_runs

BLOCK_SCHEMA = "shard int, block binary"
MAX_RUN_BYTES = 8 << 20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Modulus and multiplier of a Lehmer generator, whose products fit into a signed 64-bit integer.
_MODULUS, _MULTIPLIER = 2**31 - 1, 742_938_285


def compute_shard_ids(ids: np.ndarray, shards: int) -> np.ndarray:
    """Hash ids uniformly across shards, even if they all share a common factor."""
    return ids % _MODULUS * _MULTIPLIER % _MODULUS % shards


def shard_id_expr(ids: str, shards: int) -> Column:
    """Return the Spark expression equivalent to `compute_shard_ids`."""
    return (pmod(col(ids), lit(_MODULUS)) * _MULTIPLIER % _MODULUS % shards).cast("int")


class RecordCodec:
    """Codec for records of numeric columns. The first must be an integer and is delta-encoded."""

    def __init__(self, *dtypes: str):
        self.dtypes = [np.dtype(dtype) for dtype in dtypes]

    def scatter(self, shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Encode one `(shard, block)` row per non-empty shard, preserving record order."""
        downcast_shards = shards.astype(np.min_scalar_type(shards.max(initial=0)))
        order = np.argsort(downcast_shards, kind="stable")
        starts, lengths = find_runs(downcast_shards[order])
        columns = [column[order] for column in columns]
        compressor = _create_compressor()
        blocks = [
            self._pack(
                compressor, [column[start : start + length] for column in columns]
            )
            for start, length in zip(starts, lengths)
        ]
        shard_ids = pa.array(shards[order[starts]], pa.int32())
        return pa.record_batch(
            {"shard": shard_ids, "block": pa.array(blocks, pa.binary())}
        )

    def pack(self, *columns: np.ndarray) -> bytes:
        return self._pack(_create_compressor(), list(columns))

    def gather(self, blocks: Iterable[bytes]) -> list[np.ndarray]:
        """Decode `blocks` and concatenate their records into one array per column."""
        decompressor = zstandard.ZstdDecompressor()
        column_chunks = [[np.empty(0, dtype)] for dtype in self.dtypes]
        end_offsets = np.cumsum([dtype.itemsize for dtype in self.dtypes])
        for block in blocks:
            planes = np.frombuffer(decompressor.decompress(block), np.uint8).reshape(
                end_offsets[-1], -1
            )
            for chunks, dtype, column_planes in zip(
                column_chunks, self.dtypes, np.split(planes, end_offsets[:-1])
            ):
                chunks.append(_merge_byte_planes(column_planes, dtype))
            np.cumsum(column_chunks[0][-1], out=column_chunks[0][-1])
        return [np.concatenate(chunks) for chunks in column_chunks]

    def _pack(
        self, compressor: zstandard.ZstdCompressor, columns: list[np.ndarray]
    ) -> bytes:
        """Compress each byte plane of each column separately, since high bytes are mostly zero."""
        record_size = sum(dtype.itemsize for dtype in self.dtypes)
        stream = compressor.compressobj(record_size * len(columns[0]))
        chunks = []
        for column, dtype in zip(
            [np.diff(columns[0], prepend=0), *columns[1:]], self.dtypes
        ):
            for plane in _split_byte_planes(np.ascontiguousarray(column, dtype)):
                chunks.append(stream.compress(plane))
                chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        return b"".join([*chunks, stream.flush()])


def group_by_shard(df: DataFrame, shards: int) -> GroupedData:
    """Group by shard, one per partition. Hash partitioning would assign shards to tasks unevenly."""
    return df.repartitionById(shards, "shard").groupBy("shard")


def repartition_by_shard(blocks: DataFrame) -> DataFrame:
    """Repartition and sort so that all blocks of a shard are contiguous in one partition."""
    return blocks.repartition("shard").sortWithinPartitions("shard")


def rebalance_by_shard(blocks: DataFrame) -> DataFrame:
    """Cluster blocks by shard, allowing Spark to split a skewed shard across tasks."""
    return blocks.hint("rebalance", "shard").sortWithinPartitions("shard")


def release_shuffles(spark: SparkSession) -> None:
    """Trigger shuffle file cleanup to free executor disk space between shuffle-heavy phases.

    Spark deletes a completed shuffle only once its plan is garbage-collected, by default within 30
    minutes. Until then, the files of both phases would accumulate.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each action in this context as soon as it completes.

    `release_shuffles` can miss the most recent action, because Python releases its reference to
    that plan only after a short delay.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys in ascending order and the per-key sums of each value column."""
    order = np.argsort(keys, kind="stable")
    starts, _ = find_runs(keys[order])
    return [
        keys[order[starts]],
        *(np.add.reduceat(column[order], starts) for column in values),
    ]


def iter_shard_sums(
    batches: Iterable[pa.RecordBatch], codec: RecordCodec
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sum each shard's records, keyed by their first column. Only distinct keys stay in memory."""
    for shard, runs in groupby(iter_shard_runs(batches), key=lambda run: run[0]):
        totals = codec.gather([])
        for _, blocks in runs:
            totals = sum_by_key(*map(np.concatenate, zip(totals, codec.gather(blocks))))
        yield shard, totals


def iter_shard_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield runs of consecutive blocks of one shard, up to about `MAX_RUN_BYTES` uncompressed."""
    current_shard, blocks, run_bytes = None, [], 0
    for batch in batches:
        for shard, block in zip(batch["shard"].to_pylist(), batch["block"]):
            if blocks and (shard != current_shard or run_bytes >= MAX_RUN_BYTES):
                yield current_shard, blocks
                blocks, run_bytes = [], 0
            current_shard = shard
            blocks.append(block.as_py())
            run_bytes += zstandard.frame_content_size(blocks[-1])
    if blocks:
        yield current_shard, blocks


def _split_byte_planes(column: np.ndarray) -> list[np.ndarray]:
    """Split a column into one plane per byte position. All-zero high planes share one array."""
    significant_bytes = (
        int(np.bitwise_or.reduce(column.view(f"<u{column.itemsize}"))).bit_length() + 7
    ) // 8
    planes = column.view(np.uint8).reshape(-1, column.itemsize).T
    return [
        *(plane.copy() for plane in planes[:significant_bytes]),
        np.zeros(planes[significant_bytes:].size, np.uint8),
    ]


def _merge_byte_planes(planes: np.ndarray, dtype: np.dtype) -> np.ndarray:
    values = np.zeros(planes.shape[::-1], np.uint8)
    for position in np.flatnonzero(planes.max(axis=1, initial=0)):
        values[:, position] = planes[position]
    return values.view(dtype).ravel()


def _create_compressor() -> zstandard.ZstdCompressor:
    # Short matches are coincidental in this data and cost more than entropy coding the bytes.
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7, hash_log=8)
    return zstandard.ZstdCompressor(compression_params=params)
