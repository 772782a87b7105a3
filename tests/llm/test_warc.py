"""Test WARC format compliance, lossless round trips and selective index lookups."""

import gzip
import re
from datetime import UTC, datetime
from unittest.mock import patch

import pytest

from binatlas.llm import capture_index
from binatlas.llm.capture_index import to_surt_key
from binatlas.llm.warc import Archive, write_archive
from tests.helpers import assert_rows, table
from tests.llm.corpus import with_conflicting_columns

# 100 bytes, the minimum payload size for deduplication.
DUPLICATE_CONTENT = "é" * 50
PAGES = [
    (9, "http://a.example.org/", DUPLICATE_CONTENT),
    (-4, "https://www.Example.org/a?y=1&x=2#top", DUPLICATE_CONTENT),
    (1, None, None),
    (2, "", ""),
    (3, "http://example.org:8080/é b\r\nWARC-Type: x", "x" * 99),
    (4, "http://example.org.evil.test/", "x" * 99),
    (5, "http://example-shop.org/", "\r\n\r\nWARC/1.1\r\n" * 50_000),
    *[
        (
            page_id,
            "http://hot.test/",
            DUPLICATE_CONTENT if page_id % 2 else f"page {page_id}",
        )
        for page_id in range(100, 160)
    ],
]


@pytest.fixture(scope="module")
def path(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archives") / "an archive [1]"
    rows = [
        *PAGES,
        PAGES[0],
        (5, "http://lesser.test/", ""),
        (None, "http://no-id.test/", "x"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id long, url string, html string")
    )
    write_archive(
        pages_df.repartition(3), path, datetime(2026, 1, 2, tzinfo=UTC), block_lines=4
    )
    return path


def find(spark, path, *urls, **options):
    return Archive.open(spark, path).find(
        table(spark, zip(urls), "url string"), **options
    )


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://www.Example.org/a?y=1&x=2#top", "org,example)/a?x=2&y=1"),
        ("http://user@b.example.org.:80", "org,example,b)/"),
        ("example.org:8080/é", "org,example:8080)/%c3%a9"),
        (None, "about:blank)/"),
    ],
)
def test_converts_url_to_surt_key(url, key):
    assert to_surt_key(url) == key


def test_round_trip_preserves_every_payload(spark, path):
    records_df = Archive.open(spark, path).read(
        find(spark, path, *[page[1] for page in PAGES])
    )
    expected = []
    for page_id, _, html in PAGES:
        type_and_original_id = (
            ("revisit", -4)
            if html == DUPLICATE_CONTENT and page_id != -4
            else ("response", None)
        )
        expected.append((page_id, *type_and_original_id, (html or "").encode()))
    assert_rows(records_df.drop("url"), expected)


def test_lookups_by_url_and_by_domain(spark, path):
    equivalent_urls = (
        "http://example.org/a?x=2&y=1",
        "HTTPS://example.org:443/A?y=1&x=2",
    )
    assert_rows(
        find(spark, path, *equivalent_urls, "http://absent.test").select("page_id"),
        [(-4,)],
    )
    domain_matches_df = find(
        spark, path, "example.org", "a.example.org", whole_domain=True
    )
    assert_rows(domain_matches_df.select("page_id"), [(9,), (-4,), (3,)])


def test_index_search_decompresses_only_candidate_blocks(spark, path):
    index = Archive.open(spark, path).index
    key = to_surt_key("http://a.example.org/")
    with patch.object(
        capture_index.gzip, "decompress", wraps=gzip.decompress
    ) as decompress_spy:
        hits = [
            *capture_index._search_index_part(
                index.folder, index.parts[0][1], [(key, key + "\0")]
            )
        ]
    assert sum(map(len, hits)) == 1 and decompress_spy.call_count <= 2
    assert len((path / f"{index.parts[0][1]}.idx").read_text().splitlines()) > 2


def test_files_are_valid_warc_and_revisits_reference_a_response(spark, path):
    headers = []
    for name in Archive.open(spark, path).warc_files:
        remaining = gzip.decompress((path / name).read_bytes())
        while remaining:
            raw_header, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header.decode()))
            )
            length = int(headers[-1]["Content-Length"])
            assert (
                raw_header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
    records_by_id = {record["WARC-Record-ID"]: record for record in headers}
    originals = [
        records_by_id[r["WARC-Refers-To"]]
        for r in headers
        if r["WARC-Type"] == "revisit"
    ]
    assert len(records_by_id) == len(headers)
    assert {record["WARC-Date"] for record in headers} == {"2026-01-02T00:00:00Z"}
    assert [(r["WARC-Type"], r["Page-ID"]) for r in originals] == [
        ("response", "-4")
    ] * 31
