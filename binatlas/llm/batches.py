"""Utilities for size-bounded Arrow batches and for runs of values in flat arrays."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from binatlas.session import set_defaults

# Bounds task memory: intermediate arrays take about 25 times the size of the input text.
MAX_BATCH_BYTES = 3 << 20


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = MAX_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about `max_bytes` of `column`."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = length_fn(values).fill_null(0).to_numpy()
        for row_slice in slice_by_size(sizes, max_bytes):
            yield batch[row_slice]
            # Otherwise Arrow's pool retains the freed memory, and NumPy and Python cannot reuse it.
            pa.default_memory_pool().release_unused()


def map_in_bounded_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    column: str = "text",
) -> DataFrame:
    """Run `mapInArrow` over size-bounded batches.

    Spark's default batches can reach 64 MB, and both the JVM and Python keep copies. This sets the
    session's batch size limit to `MAX_BATCH_BYTES` unless one is already configured.
    """
    batch_size_conf = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_BATCH_BYTES)
    }
    set_defaults(df.sparkSession, batch_size_conf)
    return df.mapInArrow(
        lambda batches: partition_fn(split_batches_by_bytes(batches, column)), schema
    )


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply `batch_fn`, which returns a dict of columns, to size-bounded batches of `df`."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(batch_fn(batch)) for batch in batches)

    return map_in_bounded_batches(df, map_partition, schema, column)


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[Any, pa.RecordBatch]]:
    """Yield the key value and rows of each run of equal `key` values within a batch."""
    for batch in batches:
        for start, length in zip(*find_runs(batch[key].to_numpy(zero_copy_only=False))):
            yield batch[key][start].as_py(), batch.slice(start, length)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total size exceeds `limit` by at most one item."""
    starts, lengths = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return [
        slice(start, start + n) for start, n in zip(starts.tolist(), lengths.tolist())
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
