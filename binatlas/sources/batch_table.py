"""A Parquet table updated in sequential batches with exactly-once semantics."""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from binatlas import storage

NUM_BUCKETS = 4096

_FOLDER_NAME_RE = re.compile(r"(?P<last>\d{12})-from-(?P<first>\d+)-[0-9a-f]{32}")
_COMMIT_MARKER = "_SUCCESS"
_BUCKET_COLUMN = "_bucket"


class _BatchFolder(NamedTuple):
    first: int
    last: int
    path: str


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))


@dataclass(frozen=True)
class BatchTable:
    """A single-writer table in which each batch writes one folder.

    A folder becomes visible only once Spark commits it, and is immutable afterwards. Readers
    therefore see only complete batches, an interrupted write leaves the previous state intact, and
    a replayed batch is detected by its ID. Batch IDs are consecutive and start at 0.

    Without `merge`, batches are appended. With it, they are upserted: `merge` reduces rows to one
    per key (latest record, sum, maximum, etc.), and must give the same result regardless of how its
    input was partially merged.

    Every `compact_after`-th batch compacts the folders written since the last compaction, cascading
    through tiers as in an LSM tree. The number of live folders and the write amplification thus
    grow only logarithmically with the number of batches.

    `bucket_by` is a SQL expression whose hash determines the files' sort order; see `rows_near`.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    compact_after: int = 8
    bucket_by: str | None = None
    columns_vary: bool = False

    def next_batch_id(self) -> int:
        latest_committed = next(filter(self._counts, reversed(self._folders())), None)
        return latest_committed.last + 1 if latest_committed else 0

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Append or upsert `df`, unless this batch is already committed."""
        if not self._is_next(batch_id):
            return
        num_batches = 1
        while (batch_id + 1) % (num_batches * self.compact_after) == 0:
            num_batches *= self.compact_after
        first_batch_id = batch_id + 1 - num_batches
        if num_batches > 1:
            folders_to_compact = [
                folder for folder in self._live() if folder.last >= first_batch_id
            ]
            df = (
                self._scan(folders_to_compact)
                .drop(_BUCKET_COLUMN)
                .unionByName(df, self.columns_vary)
            )
            first_batch_id = folders_to_compact[-1].first
        self._write(first_batch_id, batch_id, self.merge(df) if self.merge else df)

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with `df`, unless this batch is already committed."""
        if self._is_next(batch_id):
            self._write(0, batch_id, df)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later batches."""
        live_folders = self._live()
        df = self._scan(live_folders).drop(_BUCKET_COLUMN)
        return self.merge(df) if self.merge and len(live_folders) > 1 else df

    def rows_near(self, keys: DataFrame) -> DataFrame:
        """Return unmerged rows in the buckets of `keys`. Parquet statistics prune all other pages."""
        bucket_ids = [
            bucket for (bucket,) in keys.select(self._bucket()).distinct().collect()
        ]
        bucket_filter = (
            f"{_BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids or [-1]))})"
        )
        return self._scan(self._live()).filter(bucket_filter).drop(_BUCKET_COLUMN)

    def live_folders(self) -> list[str]:
        return [folder.path for folder in self._live()]

    def expired_folders(self) -> list[str]:
        """Return folders that are superseded or were never committed. New readers don't need them."""
        live_folders = self._live()
        latest_batch_id = live_folders[0].last if live_folders else -1
        return [
            folder.path
            for folder in self._folders()
            if folder.last <= latest_batch_id and folder not in live_folders
        ]

    def _is_next(self, batch_id: int) -> bool:
        expected = self.next_batch_id()
        if batch_id > expected:
            raise ValueError(
                f"{self.path} expects batch {expected} next, not {batch_id}"
            )
        return batch_id == expected

    def _bucket(self) -> Column:
        return expr(f"pmod(hash({self.bucket_by}), {NUM_BUCKETS})")

    def _write(self, first_batch_id: int, last_batch_id: int, df: DataFrame) -> None:
        if self.bucket_by:
            bucketed = df.withColumn(_BUCKET_COLUMN, self._bucket())
            df = bucketed.hint("rebalance", _BUCKET_COLUMN).sortWithinPartitions(
                _BUCKET_COLUMN
            )
        folder = storage.join_path(
            self.path, f"{last_batch_id:012d}-from-{first_batch_id}-{uuid.uuid4().hex}"
        )
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(folder)

    def _scan(self, folders: list[_BatchFolder]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"{self.path} holds no batch yet")
        paths = [storage.escape_glob(folder.path) for folder in folders]
        return self.spark.read.parquet(*paths, mergeSchema=self.columns_vary)

    def _live(self) -> list[_BatchFolder]:
        """Return the committed folders that cover each batch exactly once, newest first."""
        live_folders: list[_BatchFolder] = []
        for folder in reversed(self._folders()):
            if (
                not live_folders or folder.last < live_folders[-1].first
            ) and self._counts(folder):
                live_folders.append(folder)
        return live_folders

    def _folders(self) -> list[_BatchFolder]:
        matches = map(
            _FOLDER_NAME_RE.fullmatch, storage.list_names(self.spark, self.path)
        )
        return [
            _BatchFolder(
                int(match["first"]),
                int(match["last"]),
                storage.join_path(self.path, match[0]),
            )
            for match in matches
            if match
        ]

    def _counts(self, folder: _BatchFolder) -> bool:
        return storage.exists(
            self.spark, storage.join_path(folder.path, _COMMIT_MARKER)
        )
