"""A two-level index of web captures: sorted CDX lines in compressed blocks, and a sparse index.

Each line starts with a SURT key (a URL with its host reversed), so a site's pages sort together.
The lines are range-partitioned into part files, each with a sidecar index of every block's first
key, offset and length. A lookup binary-searches it and reads only blocks that may contain the key.
"""

import gzip
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from binatlas.llm import files
from binatlas.llm.batches import iter_key_runs
from binatlas.sources.folder import Folder

PLACEHOLDER_URL = "about:blank"

_URL_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*)://)?(?:[^/?#@]*@)?(?P<authority>[^/?#]*)"
    r"(?P<path>[^?#]*)(?:\?(?P<query>[^#]*))?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def encode_target_uri(url: str | None) -> str:
    """Percent-encode `url` as printable ASCII so that it cannot break a header or an index line."""
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URL


def to_surt_key(url: str | None) -> str:
    """Build a SURT key: `https://www.Example.org/a?y=1&x=2#top` becomes `org,example)/a?x=2&y=1`."""
    parts = _URL_PATTERN.match(encode_target_uri(url).lower())
    host, colon, port = parts["authority"].rpartition(":")
    if not (colon and port.isdigit()):
        host, port = parts["authority"], None
    labels = host.removeprefix("www.").rstrip(".").split(".")
    port = "" if port in (None, _DEFAULT_PORTS.get(parts["scheme"])) else f":{port}"
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{','.join(reversed(labels))}{port}){parts['path'] or '/'}{query}"


@dataclass(frozen=True)
class CaptureIndex:
    """A stored capture index. `parts` lists each part's first key and file name, in key order."""

    folder: Folder
    parts: list[tuple[str, str]]

    @classmethod
    def write(
        cls, entries: DataFrame, folder: Folder, part_count: int, lines_per_block: int
    ) -> "CaptureIndex":
        """Index rows of `key` and `fields`. The lines of a hot key may span blocks and parts."""

        def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
            if not (block := list(islice(lines, lines_per_block))):
                return
            file_name = files.make_attempt_file_name("index/part", ".cdx.gz")
            sparse_index = []
            with folder.create(file_name) as file:
                while block:
                    compressed = gzip.compress(
                        "\n".join([*block, ""]).encode(), 6, mtime=0
                    )
                    sparse_index.append(
                        (_parse_line_key(block[0]), file.tell(), len(compressed))
                    )
                    file.write(compressed)
                    block = list(islice(lines, lines_per_block))
            with folder.create(f"{file_name}.idx") as file:
                file.write(
                    "".join(
                        f"{key} {offset} {size}\n" for key, offset, size in sparse_index
                    ).encode()
                )
            yield pa.record_batch(
                {"first_key": [sparse_index[0][0]], "file": [file_name]}
            )

        written_parts = (
            entries.select(concat_ws(" ", "key", "fields").alias("line"))
            .repartitionByRange(part_count, "line")
            .sortWithinPartitions("line")
            .mapInArrow(write_part, "first_key string, file string")
        )
        return cls(folder, sorted(map(tuple, written_parts.collect())))

    def find(self, urls: DataFrame, whole_domain: bool = False) -> DataFrame:
        """Return the `fields` of lines matching any `url` by key, or by domain if `whole_domain`."""
        folder, parts = self.folder, self.parts

        def route_to_parts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_keys = [key for key, _ in parts]
            schema = pa.schema(
                {"part": pa.int32(), "low": pa.string(), "high": pa.string()}
            )
            for batch in batches:
                lookups = [
                    {"part": part, "low": low, "high": high}
                    for url in batch["url"].to_pylist()
                    for low, high in _get_key_ranges(to_surt_key(url), whole_domain)
                    for part in _find_overlapping_sections(first_keys, low, high)
                ]
                yield pa.RecordBatch.from_pylist(lookups, schema)

        def search_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, batch in iter_key_runs(batches, "part"):
                key_ranges = list(
                    zip(batch["low"].to_pylist(), batch["high"].to_pylist())
                )
                for matches in _search_index_part(folder, parts[part][1], key_ranges):
                    yield pa.record_batch({"fields": pa.array(matches, pa.string())})

        matches = (
            urls.select("url")
            .distinct()
            .mapInArrow(route_to_parts, "part int, low string, high string")
            .hint("rebalance", "part")
            .sortWithinPartitions("part", "low")
            .mapInArrow(search_parts, "fields string")
        )
        # Deduplicate, since different URLs may have the same key or overlapping domains.
        return matches.distinct()


def _get_key_ranges(key: str, whole_domain: bool) -> list[tuple[str, str]]:
    """Return half-open key ranges to scan. A host is followed by `)`, a subdomain or a port."""
    if not whole_domain:
        return [(key, f"{key}\0")]
    host = re.split("[:)]", key)[0]
    return [(host + delimiter, host + chr(ord(delimiter) + 1)) for delimiter in "),:"]


def _find_overlapping_sections(first_keys: list[str], low: str, high: str) -> range:
    """Return the indices of parts or blocks that may overlap `[low, high)`, given their first keys."""
    return range(
        max(bisect_left(first_keys, low) - 1, 0), bisect_left(first_keys, high)
    )


def _search_index_part(
    folder: Folder, file_name: str, key_ranges: list[tuple[str, str]]
) -> Iterator[list[str]]:
    with folder.open(f"{file_name}.idx") as file:
        first_keys, offsets, lengths = zip(
            *map(str.split, file.read().decode().splitlines())
        )
    ranges_by_block: dict[int, list[tuple[str, str]]] = {}
    for low, high in key_ranges:
        for block in _find_overlapping_sections(first_keys, low, high):
            ranges_by_block.setdefault(block, []).append((low, high))

    with folder.open(file_name) as file:
        byte_ranges = (
            [int(column[block]) for block in ranges_by_block]
            for column in (offsets, lengths)
        )
        for compressed, block_key_ranges in zip(
            files.read_ranges(file, *byte_ranges), ranges_by_block.values()
        ):
            lines = gzip.decompress(compressed).decode().splitlines()
            keys, _, fields = zip(*(line.partition(" ") for line in lines))
            matches = (
                fields[bisect_left(keys, lo) : bisect_left(keys, hi)]
                for lo, hi in block_key_ranges
            )
            yield list(chain.from_iterable(matches))


def _parse_line_key(line: str) -> str:
    return line.partition(" ")[0]
