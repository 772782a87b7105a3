"""Store pages in WARC archives, with payload deduplication and lookup by URL.

warc/*.warc.gz   standard WARC files
index/           the capture index (see `capture_index`)
manifest.json    the WARC files and index partitions that belong to the archive
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    expr,
    from_csv,
    octet_length,
    sha2,
    struct,
    unhex,
)

from binatlas.llm import files
from binatlas.llm.batches import (
    MAX_BATCH_BYTES,
    slice_by_size,
    iter_key_runs,
    map_in_bounded_batches,
)
from binatlas.llm.capture_index import CaptureIndex, encode_target_uri, to_surt_key
from binatlas.llm.tables import deduplicate_by_id, select_pages
from binatlas.llm.warc_records import (
    Record,
    build_capture_record,
    build_warcinfo_record,
)
from binatlas.primitives.joins import join_lookup
from binatlas.scratch import Scope, materialize, materialize_with_count
from binatlas.session import get_parallelism
from binatlas.sources.folder import Folder

# Each index line locates both a capture's record and the record that contains its payload.
_CAPTURE_FIELDS = {
    "page_id": "long",
    "payload_bytes": "long",
    "file": "string",
    "offset": "long",
    "length": "long",
    "payload_file": "string",
    "payload_offset": "long",
    "payload_length": "long",
}
_WRITE_RESULT_SCHEMA = """key string, page_id long, refers_to long, payload_bytes long,
    file string, offset long, length long"""
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
_CAPTURES_PER_PARTITION = 2_000_000
# Records that start in the same byte range of this size in a file are read by the same task.
_READ_RANGE_BYTES = 1 << 20


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    block_lines: int = 1000,
) -> "Archive":
    """Write one record per page, with its UTF-8 HTML as the payload, and index the records by URL.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest `page_id`
    becomes a response record and the others become revisit records that refer to it. Null `html`
    becomes an empty payload, and a null or empty `url` becomes `about:blank`. Empty input produces
    an empty archive. Rows with a null `page_id` are dropped, duplicate ids keep the maximum `html`
    value, and other columns are ignored. A completed archive is never overwritten.
    """
    spark = pages.sparkSession
    folder = files.create_store_folder(spark, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with Scope(spark):
        pages = deduplicate_by_id(select_pages(pages), "page_id", by=["html", "url"])
        pages_with_refs = pages.join(
            _find_revisits(pages, min_revisit_bytes), "page_id", "left"
        )
        captures, capture_count = materialize_with_count(
            map_in_bounded_batches(
                pages_with_refs,
                partial(_write_file, folder=folder, date=date),
                _WRITE_RESULT_SCHEMA,
                "html",
            )
        )
        responses = captures.filter("refers_to IS NULL").selectExpr(
            "page_id AS holder",
            *(f"`{name}` AS payload_{name}" for name in ("file", "offset", "length")),
        )
        entries = join_lookup(
            captures.withColumn("holder", coalesce("refers_to", "page_id")),
            responses,
            ["holder"],
        ).select("key", concat_ws(" ", *_CAPTURE_FIELDS).alias("fields"))

        part_count = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(capture_count / _CAPTURES_PER_PARTITION),
        )
        index = CaptureIndex.write(entries, folder, part_count, block_lines)
        warc_files = sorted(
            row.file for row in captures.select("file").distinct().collect()
        )
    files.write_manifest(folder, {"warc_files": warc_files, "index_parts": index.parts})
    return Archive.open(spark, path)


@dataclass(frozen=True)
class Archive:
    """Reader for a completed WARC archive."""

    folder: Folder
    warc_files: list[str]
    index: CaptureIndex

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Archive":
        folder = Folder.at(spark, path)
        manifest = files.read_manifest(folder)
        return cls(
            folder,
            manifest["warc_files"],
            CaptureIndex(folder, manifest["index_parts"]),
        )

    def find(self, urls: DataFrame, whole_domain: bool = False) -> DataFrame:
        """Look up the capture locations for the given `url` values, reading only the index.

        Matching ignores the scheme, case, a leading `www.`, the fragment and query parameter order.
        With `whole_domain`, all pages on the URL's host and its subdomains match.
        """
        schema = ", ".join(
            f"`{name}` {data_type}" for name, data_type in _CAPTURE_FIELDS.items()
        )
        index_lines = self.index.find(urls, whole_domain)
        return index_lines.select(
            from_csv("fields", schema, {"sep": " "}).alias("c")
        ).select("c.*")

    def read(self, captures: DataFrame) -> DataFrame:
        """Fetch the captures returned by `find` using range reads, and verify each payload digest.

        Returns `page_id`, `url`, `record_type`, `refers_to` and `payload`. For a revisit record,
        the payload comes from the response it refers to.
        """
        folder = self.folder
        partition_count = max(
            get_parallelism(captures.sparkSession), len(self.warc_files)
        )
        return (
            captures.repartition(
                partition_count, "file", expr(f"`offset` DIV {_READ_RANGE_BYTES}")
            )
            .sortWithinPartitions("file", "offset")
            .mapInArrow(lambda batches: _read_records(batches, folder), _RECORD_SCHEMA)
        )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map duplicate pages to the original's id and URL, shuffling digests instead of payloads."""
    digests = materialize(
        pages.filter(octet_length("html") >= min_bytes).select(
            "page_id", "url", unhex(sha2("html", 256)).alias("digest")
        )
    )
    first_page = F.min(struct("page_id", "url")).alias("original")
    originals = digests.groupBy("digest").agg(first_page, count("*").alias("copies"))
    return materialize(
        join_lookup(digests, originals.filter("copies > 1"), ["digest"])
        .filter("page_id != original.page_id")
        .selectExpr(
            "page_id", "original.page_id AS refers_to", "original.url AS original_url"
        )
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: Folder, date: str
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = files.make_attempt_file_name("warc/part", ".warc.gz")
    with folder.create(file_name) as file:
        offset = file.write(
            build_warcinfo_record(file_name.removeprefix("warc/"), date).to_member()
        )
        for batch in chain([first_batch], batches):
            entries = []
            for page in batch.to_pylist():
                payload, uri, original = (
                    page["html"].encode(),
                    encode_target_uri(page["url"]),
                    None,
                )
                if page["refers_to"] is not None:
                    original = page["refers_to"], encode_target_uri(
                        page["original_url"]
                    )
                digest = hashlib.sha256(payload).hexdigest()
                record = build_capture_record(
                    page["page_id"], uri, payload, digest, date, original
                )
                length = file.write(record.to_member())
                entries.append((to_surt_key(uri), len(payload), offset, length))
                offset += length
            keys, payload_sizes, offsets, lengths = zip(*entries)
            yield pa.record_batch(
                {
                    "key": keys,
                    "page_id": batch["page_id"],
                    "refers_to": batch["refers_to"],
                    "payload_bytes": payload_sizes,
                    "file": [file_name] * len(batch),
                    "offset": offsets,
                    "length": lengths,
                }
            )


def _read_records(
    batches: Iterator[pa.RecordBatch], folder: Folder
) -> Iterator[pa.RecordBatch]:
    for file_name, batch in iter_key_runs(batches, "file"):
        for row_slice in slice_by_size(
            batch["payload_bytes"].to_numpy(), MAX_BATCH_BYTES
        ):
            captures = batch[row_slice].to_pydict()
            with folder.open(file_name) as file:
                members = files.read_ranges(
                    file, captures["offset"], captures["length"]
                )
                records = [Record.from_member(member) for member in members]
            record_cache = {
                (file_name, offset): record
                for offset, record in zip(captures["offset"], records)
            }
            payload_locations = zip(
                *(captures[f"payload_{name}"] for name in ("file", "offset", "length"))
            )
            rows = []
            for record, (payload_file, offset, length) in zip(
                records, payload_locations
            ):
                if (payload_file, offset) not in record_cache:
                    with folder.open(payload_file) as file:
                        (member,) = files.read_ranges(file, [offset], [length])
                    record_cache[payload_file, offset] = Record.from_member(member)
                rows.append(
                    _record_to_row(record, record_cache[payload_file, offset].payload)
                )
            yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)


def _record_to_row(record: Record, payload: bytes) -> dict:
    headers = record.headers
    if (
        headers["WARC-Payload-Digest"]
        != f"sha256:{hashlib.sha256(payload).hexdigest()}"
    ):
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    original_page_id = headers.get("Refers-To-Page-ID")
    return {
        "page_id": int(headers["Page-ID"]),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": original_page_id and int(original_page_id),
        "payload": payload,
    }
