"""File stores for a delivery, backed by either a file system or a table.

Spark's built-in file sources take a driver-side list of paths, skip names that start with `_`,
and fail on a missing file. Here the paths stay in a DataFrame. Tasks only read record-aligned
blocks of text, and all parsing uses column expressions. Large files span multiple blocks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    expr,
    get,
    inline,
    is_valid_utf8,
    lit,
    min_by,
    octet_length,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from binatlas.functions import tsv
from binatlas.primitives.joins import join_lookup
from binatlas.scratch import materialize, materialize_with_metrics
from binatlas.session import get_parallelism
from binatlas.sources.folder import Folder
from binatlas.sources.records import ends_in_quotes, without_byte_order_mark

BLOCK_BYTES = 8 << 20
TASK_BYTES = 128 << 20

_TEXT_SCHEMA = pa.schema(
    {"size": pa.int64(), "text": pa.string(), "error": pa.string()}
)
# A block's quote state transitions for both initial states: outside and inside a quoted field.
_QUOTE_STATE_SCHEMA = pa.schema(
    {"opens": pa.bool_(), "stays_open": pa.bool_(), "closes_at": pa.int64()}
)


class FileStore(Protocol):
    def read(self, paths: DataFrame) -> DataFrame:
        """Read the TSV file at the `file_path` of each distinct input row as blocks.

        Each row yields a block with `start` 0, plus more blocks if the file is large. Each block
        has its `records` and file-level metadata: `size` and `error` (both null for a missing
        file), `open_quote`, `record_count`, `widest` (maximum field count), `first_record` (its
        fields) and `first_block` (start offset of the block containing the first record).
        """


@dataclass(frozen=True)
class PackedFiles:
    """File store backed by `(file_path, file_text)` rows. Each file is a single block."""

    table: DataFrame

    def read(self, paths: DataFrame) -> DataFrame:
        return join_lookup(paths, self.read_all(), ["file_path"], "left").fillna(
            {"start": 0}
        )

    def read_all(self) -> DataFrame:
        return _split(
            self.table.select(
                "file_path",
                lit(0).cast("bigint").alias("start"),
                octet_length("file_text").cast("bigint").alias("size"),
                tsv.strip_byte_order_mark(col("file_text")).alias("text"),
                when(~is_valid_utf8("file_text"), "the text is not UTF-8").alias(
                    "error"
                ),
            )
        )


@dataclass(frozen=True)
class FolderFiles:
    """File store backed by folders. Executors read files once and materialize the records."""

    folder: Folder
    block_bytes: int = BLOCK_BYTES

    def read(self, paths: DataFrame) -> DataFrame:
        # Most files fit in one block. For the rest, reading the first block gives the file size.
        is_large = coalesce("size", lit(0)) > self.block_bytes
        first_blocks, metrics = materialize_with_metrics(
            self._blocks(paths, lit([0, self.block_bytes]), 0),
            large_bytes=F.sum(when(is_large, col("size"))),
        )
        if not metrics["large_bytes"]:
            return first_blocks
        large_file_blocks = self._read_on(
            first_blocks.where(is_large), paths.columns, metrics["large_bytes"]
        )
        return first_blocks.where(~is_large).unionByName(large_file_blocks)

    def _read_on(
        self, first_blocks: DataFrame, keys: list[str], total_bytes: int
    ) -> DataFrame:
        """Split large files at line ends, re-splitting if a boundary may be in a quoted field."""
        files = first_blocks.select(*keys, self._even_cuts().alias("cuts"))
        remaining_blocks = materialize(
            self._blocks(files, expr("slice(cuts, 2, size(cuts))"), total_bytes)
        )
        blocks = first_blocks.unionByName(remaining_blocks)

        open_quote_files = blocks.where("open_quote").select(*keys, "size").distinct()
        realigned_files = materialize(
            self._cuts_between_records(open_quote_files, keys, total_bytes)
        )
        blocks = join_lookup(
            blocks, realigned_files.drop("cuts"), keys, "left_anti"
        ).unionByName(
            materialize(self._blocks(realigned_files, col("cuts"), total_bytes))
        )
        file_stats = blocks.groupBy(*keys).agg(
            *[
                F.max(name).alias(name)
                for name in ("size", "error", "open_quote", "widest")
            ],
            F.sum("record_count").alias("record_count"),
            min_by("first_record", "first_block").alias("first_record"),
            F.min("first_block").alias("first_block"),
        )
        return join_lookup(
            blocks.select(*keys, "start", "records"), materialize(file_stats), keys
        )

    def _cuts_between_records(
        self, files: DataFrame, keys: list[str], total_bytes: int
    ) -> DataFrame:
        """Compute block boundaries outside quoted fields, for files with no unclosed quote.

        Each block is scanned independently for both initial states (outside and inside quotes).
        Folding the results in offset order then determines each block's actual initial state.
        """
        byte_ranges = _split_into_byte_ranges(files, self._even_cuts(), total_bytes)
        boundaries_sql = """aggregate(
            array_sort(collect_list((start, opens, stays_open, closes_at))),
            (false AS inside, CAST(array() AS array<bigint>) AS cuts),
            (so_far, block) -> (
                if(so_far.inside, block.stays_open, block.opens) AS inside,
                so_far.cuts || array(if(so_far.inside, block.closes_at, block.start)) AS cuts))"""
        return (
            self._for_each_span(byte_ranges, _scan_quote_state, _QUOTE_STATE_SCHEMA)
            .groupBy(*keys, "size")
            .agg(expr(boundaries_sql).alias("file"))
            .where("NOT file.inside")
            .select(
                *keys,
                expr("array_union(array_compact(file.cuts), array(size)) AS cuts"),
            )
        )

    def _even_cuts(self) -> Column:
        return expr(f"sequence(0L, size - 1, {self.block_bytes}L) || array(size)")

    def _blocks(
        self, files: DataFrame, boundaries: Column, total_bytes: int
    ) -> DataFrame:
        return _split(
            self._for_each_span(
                _split_into_byte_ranges(files, boundaries, total_bytes),
                _read_text_range,
                _TEXT_SCHEMA,
            )
        )

    def _for_each_span(
        self, byte_ranges: DataFrame, describe: Callable, added: pa.Schema
    ) -> DataFrame:
        schema = StructType([*byte_ranges.schema, *from_arrow_schema(added)])
        map_batches = partial(
            _map_byte_ranges, partial(describe, self.folder), added, self.block_bytes
        )
        return byte_ranges.mapInArrow(map_batches, schema).drop("stop")


def _split_into_byte_ranges(
    files: DataFrame, boundaries: Column, total_bytes: int
) -> DataFrame:
    ranges_sql = (
        "transform(slice(cuts, 2, size(cuts)), (stop, i) -> (cuts[i] AS start, stop))"
    )
    return (
        files.withColumn("cuts", boundaries.cast("array<bigint>"))
        .select("*", inline(expr(ranges_sql)).alias("start", "stop"))
        .drop("cuts")
        .repartition(
            max(
                get_parallelism(files.sparkSession), math.ceil(total_bytes / TASK_BYTES)
            )
        )
    )


def _split(blocks: DataFrame) -> DataFrame:
    records: Column = col("records")
    block_stats = {
        "open_quote": tsv.has_unclosed_quote(col("text")),
        "record_count": array_size(records).cast("bigint"),
        "widest": array_max(transform(records, tsv.field_count)),
        "first_record": tsv.fields(get(records, 0)),
        "first_block": when(array_size(records) > 0, col("start")),
    }
    parsed_blocks = blocks.withColumn("records", tsv.records(col("text")))
    return parsed_blocks.withColumns(block_stats).drop("text")


def _map_byte_ranges(
    describe: Callable,
    added: pa.Schema,
    batch_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append `describe`'s output to each byte range, in batches of about `batch_bytes` of text."""
    for batch in batches:
        results, buffered_bytes = [], 0
        for num_processed, byte_range in enumerate(
            batch.select(["file_path", "start", "stop"]).to_pylist(), 1
        ):
            results.append(describe(**byte_range))
            buffered_bytes += len(results[-1].get("text", ""))
            if buffered_bytes >= batch_bytes or num_processed == len(batch):
                byte_ranges = batch.slice(num_processed - len(results), len(results))
                columns = (
                    byte_ranges.columns
                    + pa.RecordBatch.from_pylist(results, added).columns
                )
                yield pa.record_batch(columns, byte_ranges.schema.names + added.names)
                results, buffered_bytes = [], 0


def _read_text_range(
    folder: Folder, file_path: str | None, start: int, stop: int
) -> dict:
    """Read a byte range as UTF-8 text.

    Missing files and encoding errors are reported in the result. Any other error fails the task.
    """
    if file_path is None:
        return {}
    try:
        size, _, data = _read_lines(folder, file_path, start, stop)
    except FileNotFoundError:
        if start:
            raise
        return {}
    try:
        return {"size": size, "text": data.decode()}
    except UnicodeDecodeError as error:
        return {"size": size, "error": str(error)}


def _scan_quote_state(folder: Folder, file_path: str, start: int, stop: int) -> dict:
    size, offset, data = _read_lines(folder, file_path, start, stop)
    opens, stays_open, closes_at = False, True, None
    for line in data.split(b"\n"):
        opens = ends_in_quotes(line, opens)
        stays_open = ends_in_quotes(line, stays_open)
        offset += len(line) + 1
        if closes_at is None and not stays_open:
            closes_at = min(offset, size)
    # If the record runs to the end of this block, the next block supplies the boundary.
    if closes_at is not None and closes_at >= stop:
        closes_at = None
    return {"opens": opens, "stays_open": stays_open, "closes_at": closes_at}


def _read_lines(
    folder: Folder, file_path: str, start: int, stop: int
) -> tuple[int, int, bytes]:
    """Return the file size, and the offset and bytes of the lines starting in `[start, stop)`."""
    with folder.open(file_path) as stream:
        size = stream.raw.size()
        start = _find_next_line_start(stream, start) if start else 0
        stop = _find_next_line_start(stream, stop) if stop < size else size
        stream.seek(start)
        data = stream.read(stop - start)
    data = data if start else without_byte_order_mark(data)
    return size, stop - len(data), data


def _find_next_line_start(stream: BinaryIO, offset: int) -> int:
    return stream.seek(offset - 1) + len(stream.readline())
