"""Helpers for converting columns between Arrow batches and NumPy within a Spark task."""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def encode(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `column`, returning indices and distinct values in Spark sort order."""
    distinct_values = pc.unique(column).sort()
    return (
        pc.index_in(column, distinct_values).to_numpy().astype(np.int64),
        distinct_values,
    )


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine a task's record batches into non-empty tables of about `target_rows` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def make_seeded_rng(*seed_parts: object) -> np.random.Generator:
    """Create a random generator seeded only by `seed_parts`, so task retries are deterministic."""
    digest = hashlib.blake2b(repr(seed_parts).encode(), digest_size=16).digest()
    return np.random.default_rng(int.from_bytes(digest, "big"))
