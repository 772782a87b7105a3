"""Test the built-in corpus queries on the sample tables, and the pipeline end to end."""

import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from binatlas.llm import queries, queries_sql
from binatlas.llm.segments import get_tokenizer_path
from binatlas.scratch import materialize
from tests.helpers import assert_matches_sql, assert_rows, rows_of, table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_edge_case_ids,
)

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def read(data_dir, table_name, *columns):
    return rows_of(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(sorted(read(sample_dir, "documents", "doc_id", "text")))


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL_FILE_NAME)
    )


@pytest.fixture(scope="module")
def no_rows_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-rows")
    for table_name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def test_license_scan(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        words = [
            *map(
                bytes.decode, re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
            )
        ]
        matches = [
            (pos, label)
            for phrase, label in LICENSE_PHRASES.items()
            for pos, word in enumerate(words)
            if phrase.startswith(word)
            and words[pos : pos + len(phrase.split())] == phrase.split()
        ]
        starts = sorted(pos for pos, _ in matches) or [None]
        labels = {label for _, label in matches}
        serialized_labels = ",".join(sorted(labels))
        expected.append(
            (doc_id, len(words), len(matches), starts[0], starts[-1], serialized_labels)
        )
    rows = rows_of(queries.license_scan(spark, sample_dir))
    assert_rows([row[:6] for row in rows], expected)
    assert all(
        ("mit" in row[6].split(",")) == ("the MIT License" in texts[row[0]])
        for row in rows
    )


def test_near_duplicate_groups(spark, sample_dir):
    groups_df = queries.near_duplicate_groups(spark, sample_dir)
    assert (
        assert_matches_sql(groups_df, queries_sql.NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
        > 0
    )


def test_token_store_round_trip(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows(queries.token_store_round_trip(spark, sample_dir), expected)


def test_nearest_neighbours(spark, sample_dir):
    vectors = dict(read(sample_dir, "embeddings", "vec_id", "embedding"))
    expected = brute_force.nearest(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert_rows(queries.nearest_neighbours(spark, sample_dir), expected, error=1e-14)


def test_pii_spans(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = brute_force.find_pii_spans(text)
        counts = map(
            [span[0] for span in spans].count, ("email", "ip", "card", "phone")
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, sha256(serialized_spans)))
    rows = rows_of(queries.pii_spans(spark, sample_dir))
    assert_rows([row[:-1] for row in rows], expected)
    # These texts have no obfuscated PII, so any extra span must match as an identifier in isolation.
    for doc_id, *_, serialized_spans in rows:
        spans = {
            (kind, int(a), int(b))
            for kind, a, b in re.findall(r"(\w+):(\d+):(\d+)", serialized_spans)
        }
        assert spans >= set(brute_force.find_pii_spans(texts[doc_id]))
        for kind, start, end in spans:
            assert (kind, 0, end - start) in brute_force.find_pii_spans(
                texts[doc_id][start:end]
            )


def test_quality_verdicts_match_holdout_labels(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    pq.write_table(labels[: len(labels) // 2], tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    keep_by_id = dict(
        rows_of(queries.quality_verdicts(spark, str(tmp_path)).select("doc_id", "keep"))
    )
    holdout = labels[len(labels) // 2 :].to_pandas()
    keep_rate = holdout.doc_id.map(keep_by_id).groupby(holdout.quality).mean()
    assert keep_rate[1] >= 0.98 and keep_rate[0] <= 0.05


def test_sentencepiece_round_trip(spark, sample_dir, texts, pieces):
    encoded = {
        doc_id: pieces.encode(text, add_eos=True) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(pieces.decode(ids)))
        for doc_id, ids in encoded.items()
    ]
    assert_rows(queries.sentencepiece_round_trip(spark, sample_dir), expected)


def test_warc_round_trip(spark, sample_dir):
    records_df = queries.warc_round_trip(spark, sample_dir)
    assert (
        assert_matches_sql(records_df, queries_sql.ARCHIVED_PAYLOADS_SQL, sample_dir)
        > 0
    )


def test_benchmark_contamination(spark, sample_dir, texts):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize_text(text) for (text,) in read(sample_dir, "benchmark", "text")]
    halves = [
        half
        for item in items
        for half in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    result_df = queries.benchmark_contamination(spark, sample_dir)
    flags = dict(rows_of(result_df.select("doc_id", "contaminated")))
    assert flags.keys() == texts.keys() and any(flags.values())
    for doc_id, text in zip(texts, map(normalize_text, texts.values())):
        assert (
            any(item in text for item in items)
            <= flags[doc_id]
            <= any(h in text for h in halves)
        )


def test_html_extraction(spark, sample_dir):
    expected = []
    for page_id, url, page in read(sample_dir, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.html_extraction(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.license_scan,
        queries.near_duplicate_groups,
        queries.token_store_round_trip,
        queries.nearest_neighbours,
        queries.pii_spans,
        queries.quality_verdicts,
        queries.sentencepiece_round_trip,
        queries.warc_round_trip,
        queries.benchmark_contamination,
        queries.html_extraction,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path, pieces):
    # The email address and junk text are synthetic test data.
    texts = {doc_id: " ".join(generate_prose(doc_id, 120)) for doc_id in range(200)}
    benchmark_text = " ".join(generate_prose(999, 30))
    texts |= {
        200: texts[1].replace(" ", "### "),
        201: texts[2],
        202: f"{texts[3]} the end",
    }
    texts |= {4: f"{texts[4]} {benchmark_text}", 5: f"{texts[5]} kim [at] example.org"}
    tables = {
        "documents": {
            "doc_id": [*texts],
            "text": [*texts.values()],
            "lang": ["a"] * len(texts),
        },
        "labels": {"doc_id": range(50, 200), "quality": [1] * 150, "toxic": [0] * 150},
        "benchmark": {"item_id": [0], "text": [benchmark_text]},
    }
    for table_name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{table_name}.parquet")

    texts[5] = texts[5].replace("kim [at] example.org", "[EMAIL]")
    encoded = {
        doc_id: pieces.encode(texts[doc_id], add_eos=True)
        for doc_id in range(200)
        if doc_id != 4
    }
    expected = [(doc_id, ids, len(ids)) for doc_id, ids in encoded.items()]
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.filter_quality, [1, 2, 3, 4, 5]),
        (corpus_pipeline.deduplicate, range(-2, 6)),
        (corpus_pipeline.decontaminate, range(-2, 6)),
        (corpus_pipeline.mask_personal_data, [*range(-2, 6), 5, 5, None]),
    ],
)
def test_stages_preserve_all_columns_of_edge_case_rows(spark, no_rows_dir, stage, kept):
    languages_df = table(
        spark,
        [(doc_id, str(doc_id)) for doc_id in range(5)],
        "doc_id long, lang string",
    )
    docs_df = materialize(
        documents(spark, with_edge_case_ids(EDGE_CASE_TEXTS)).join(
            languages_df, "doc_id", "left"
        )
    )
    result_df = stage(spark, docs_df, no_rows_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert_rows(
        result_df.select("doc_id", "keep"), [(doc_id, "extra") for doc_id in kept]
    )
