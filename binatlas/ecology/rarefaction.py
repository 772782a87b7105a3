"""Subsampling every sample to the same depth, so that richness can be compared."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from binatlas.functions.numbers import to_bigint
from binatlas.primitives.arrays import make_seeded_rng
from binatlas.primitives.ordering import scan_in_order


def rarefy(bin_reads: DataFrame, depth: int = 10_000, seed: int = 0) -> DataFrame:
    """Draw `depth` binned reads without replacement from each sample with at least that many.

    Each bin covers a contiguous range of its sample's read offsets, and `depth` offsets are drawn
    from an RNG seeded per sample. Any task can reproduce that draw and count the offsets within
    its own bins, so no task needs a whole sample and partitioning does not change the result.
    """
    read_count = to_bigint(col("reads_in_bin")).alias("bin_reads")
    bins = bin_reads.select("sample_id", "mag_id", read_count).filter("bin_reads >= 1")
    return (
        scan_in_order(bins, ["sample_id"], ["mag_id"], {"reads": col("bin_reads")})
        .filter(col("reads_total") >= depth)
        .mapInArrow(
            partial(_subsample_reads, depth, seed),
            "sample_id string, mag_id string, bin_reads bigint, drawn_reads bigint",
        )
    )


def _subsample_reads(
    depth: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bin_starts = batch["reads_before"].to_numpy()
        bin_ends = bin_starts + batch["bin_reads"].to_numpy()
        drawn_reads = np.zeros(len(batch), np.int64)
        runs = pc.run_end_encode(batch["sample_id"])
        run_ends = runs.run_ends.to_pylist()
        for sample_id, start, end in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            total_reads = batch["reads_total"][start].as_py()
            rng = make_seeded_rng(seed, sample_id)
            offsets = rng.choice(total_reads, depth, replace=False, shuffle=False)
            offsets.sort()
            rows = slice(start, end)
            drawn_reads[rows] = offsets.searchsorted(
                bin_ends[rows]
            ) - offsets.searchsorted(bin_starts[rows])
        output_batch = batch.select(["sample_id", "mag_id", "bin_reads"])
        yield output_batch.append_column("drawn_reads", pa.array(drawn_reads))
