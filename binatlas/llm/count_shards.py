"""Count tables keyed by one or more 64-bit columns, stored as one sorted block per shard."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from binatlas import storage
from binatlas.llm import blocks
from binatlas.llm.blocks import BLOCK_SCHEMA, RecordCodec
from binatlas.sources.folder import Folder


class ShardedCountTable(RecordCodec):
    """A table `name` in a model's folder, with `num_key_columns` key columns followed by a count."""

    def __init__(self, name: str, num_key_columns: int):
        super().__init__(*["i8"] * (num_key_columns + 1))
        self.name = name

    def store(
        self, partial_counts: DataFrame, path: str, shard_count: int
    ) -> DataFrame:
        """Write one block per shard, using two-stage aggregation to avoid skew from hot keys.

        A block's `spectrum` counts how many of its keys occur 1, 2, 3, 4 and 5 or more times.
        """
        spark = partial_counts.sparkSession
        schema = f"{BLOCK_SCHEMA}, spectrum array<long>"

        def aggregate_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, runs in groupby(
                blocks.iter_shard_runs(batches), key=lambda run: run[0]
            ):
                totals = self.gather([])
                for _, run in runs:
                    totals = sum_counts_by_key(
                        *map(np.concatenate, zip(totals, self.gather(run)))
                    )
                count_of_counts = np.bincount(np.minimum(totals[-1], 5), minlength=6)[
                    1:
                ].tolist()
                row = {
                    "shard": np.int32(shard),
                    "block": self.pack(*totals),
                    "spectrum": count_of_counts,
                }
                yield pa.RecordBatch.from_pylist([row])

        empty_block = self.pack(*self.gather([]))
        path = storage.join_path(path, self.name)
        empty_shards = spark.range(shard_count).select(
            col("id").cast("int"), lit(empty_block)
        )
        pre_aggregated = (
            blocks.rebalance_by_shard(partial_counts)
            .mapInArrow(aggregate_counts, schema)
            .drop("spectrum")
        )
        totals = blocks.repartition_by_shard(
            pre_aggregated.union(empty_shards)
        ).mapInArrow(aggregate_counts, schema)
        totals.write.partitionBy("shard").parquet(path)
        return spark.read.schema(schema).parquet(storage.escape_glob(path))

    def read(self, folder: Folder, *shards: int) -> list[np.ndarray]:
        stored_blocks = []
        for shard in shards:
            file_system, path = folder.locate(f"{self.name}/shard={shard}")
            table = pq.read_table(
                path, columns=["block"], filesystem=file_system, use_threads=False
            )
            stored_blocks += table["block"].to_pylist()
        return self.gather(stored_blocks)


def compute_count_of_counts(counts_df: DataFrame) -> list[int]:
    """Count how many keys across all shards occur 1, 2, 3, 4 and 5 or more times."""
    return list(
        counts_df.select(*(F.sum(col("spectrum")[k]) for k in range(5))).first()
    )


def sum_counts_by_key(*columns: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys in unsigned order and the per-key sums of the last column."""
    *keys, counts = columns
    # NumPy radix-sorts 16-bit digits in linear time, and the high digits are usually all zero.
    digits = [digit for key in keys[::-1] for digit in key.view("<u2").reshape(-1, 4).T]
    order = np.lexsort([digit.copy() for digit in digits if digit.any()] or digits)
    starts = find_key_run_starts([key[order] for key in keys])
    return [
        *(key[order[starts]] for key in keys),
        np.add.reduceat(counts[order], starts),
    ]


def find_key_run_starts(keys: list[np.ndarray]) -> np.ndarray:
    """Return the start index of each run of rows with equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


class KeyValueLookup:
    """Vectorized lookup by 64-bit key that returns `default` for missing keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        self._keys = pd.Index(keys)
        if not self._keys.is_unique:
            # On a hash collision, use the first value for all colliding keys.
            is_first = ~self._keys.duplicated()
            self._keys = self._keys[is_first]
            values = values[is_first]
        self._values = np.append(values, default)

    def __getitem__(self, query_keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(query_keys)]
