"""Utilities for stores whose files are written directly by tasks, and for byte-range reads.

Each task attempt writes to a unique file name. The manifest is written last and lists only files
from successful attempts, so task retries and speculative execution cannot corrupt a store.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import SparkSession

from binatlas import storage
from binatlas.sources.folder import Folder

MANIFEST_FILE_NAME = "manifest.json"
# Coalesce ranges at most _MAX_GAP bytes apart until the request reaches _MAX_REQUEST bytes.
_MAX_GAP, _MAX_REQUEST = 64 << 10, 4 << 20


def create_store_folder(spark: SparkSession, path: str) -> Folder:
    """Return the folder for a new store, raising if it already contains a committed store."""
    if storage.exists(spark, storage.join_path(path, MANIFEST_FILE_NAME)):
        raise FileExistsError(f"{path} already holds a store")
    return Folder.at(spark, path)


def make_attempt_file_name(prefix: str, suffix: str) -> str:
    """Return a file name that is unique to this task attempt and sorts by partition ID."""
    return (
        f"{prefix}-{TaskContext.get().partitionId():07}-{uuid.uuid4().hex[:12]}{suffix}"
    )


def write_manifest(folder: Folder, manifest: dict) -> None:
    with folder.create(MANIFEST_FILE_NAME) as file:
        file.write(json.dumps(manifest).encode())


def read_manifest(folder: Folder) -> dict:
    with folder.open(MANIFEST_FILE_NAME) as file:
        return json.load(file)


def read_ranges(
    file: BinaryIO, offsets: Sequence[int], lengths: Sequence[int]
) -> Iterator[bytes]:
    """Yield byte ranges in the requested order, coalescing nearby ascending ranges into one read."""
    start_idx = 0
    while start_idx < len(offsets):
        start = offsets[start_idx]
        end = offsets[start_idx] + lengths[start_idx]
        end_idx = start_idx + 1
        while (
            end_idx < len(offsets)
            and start <= offsets[end_idx] <= end + _MAX_GAP
            and end - start < _MAX_REQUEST
        ):
            end = max(end, offsets[end_idx] + lengths[end_idx])
            end_idx = end_idx + 1
        file.seek(start)
        data = file.read(end - start)
        if len(data) < end - start:
            raise EOFError(f"A file of the store ends before byte {end}")
        for offset, length in zip(
            offsets[start_idx:end_idx], lengths[start_idx:end_idx]
        ):
            yield data[offset - start : offset - start + length]
        start_idx = end_idx
