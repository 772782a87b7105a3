"""Test the word hashing and block packing primitives used by the operators."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from binatlas.llm import tables
from binatlas.llm.batches import MAX_BATCH_BYTES, split_batches_by_bytes
from binatlas.llm.blocks import (
    RecordCodec,
    shard_id_expr,
    compute_shard_ids,
    iter_shard_sums,
)
from binatlas.llm.words import ALPHANUMERIC_TABLE, WHITESPACE_TABLE, Words
from tests.helpers import assert_rows, get_executed_plan, rows_of, table
from tests.helpers import settings as spark_settings
from tests.llm.corpus import documents

INTEGERS = st.integers(-(2**63), 2**63 - 1)


@pytest.mark.parametrize(
    "rule, pattern",
    [
        (WHITESPACE_TABLE, rb"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC_TABLE, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["spaced", "alphanumeric"],
)
@settings(deadline=None, database=None)
@given(st.lists(st.text("aAb9é\x00\x0b .", max_size=40), min_size=1, max_size=6))
def test_hashes_are_equal_iff_words_are_equal(rule, pattern, texts):
    words = Words.of(pa.array(["skipped", *texts])[1:], rule)
    expected = [re.findall(pattern, text.encode().lower()) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    all_words = [word for row_words in expected for word in row_words]
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 3), INTEGERS, st.integers(0, 1000))))
def test_scatter_routes_every_record_to_its_shard(rows):
    codec, (shards, keys, values) = (
        RecordCodec("i8", "i8"),
        np.array(rows, "i8").reshape(-1, 3).T,
    )
    totals = dict(iter_shard_sums([codec.scatter(shards, keys, values)], codec))
    assert set(totals) == set(shards)
    for shard, (shard_keys, sums) in totals.items():
        assert shard_keys.tolist() == sorted(set(keys[shards == shard]))
        assert sums.tolist() == [
            values[(shards == shard) & (keys == key)].sum() for key in shard_keys
        ]


def test_spark_and_numpy_shard_ids_match_and_avoid_skew_on_strided_ids(spark):
    ids = np.array([-(2**63), -1, 2**63 - 1, *range(0, 50_000, 50)])
    shards_df = table(spark, zip(ids.tolist()), "id long").select(
        "id", shard_id_expr("id", 10)
    )
    assert dict(rows_of(shards_df)) == dict(zip(ids, compute_shard_ids(ids, 10)))
    assert np.bincount(compute_shard_ids(ids, 10)).max() < 130


def test_splits_batches_by_size_without_splitting_texts():
    half_limit_text = "x" * (MAX_BATCH_BYTES // 2)
    oversized_text = "y" * 2 * MAX_BATCH_BYTES
    batch = pa.record_batch({"text": [half_limit_text] * 4 + [oversized_text, None]})
    assert [len(part) for part in split_batches_by_bytes([batch, batch[:0]])] == [
        2,
        2,
        1,
        1,
    ]


@pytest.mark.parametrize(
    "limit, join", [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_ids_are_broadcast_only_within_size_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(tables, "BROADCAST_IDS", limit)
    docs_df = documents(spark, [(1, "a"), (2, "b"), (3, "c")])
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        remaining_df = tables.IdSet.of(spark.range(1, 3).toDF("doc_id")).remove_from(
            docs_df
        )
        assert join in get_executed_plan(remaining_df)
    assert_rows(remaining_df.select("doc_id", "text"), [(3, "c")])


def test_deduplicate_by_id_keeps_one_full_row_even_with_null_texts(spark):
    rows = [(1, None), (1, None), (2, None), (2, "a"), (2, "b"), (3, "c"), (None, "d")]
    deduplicated_df = tables.deduplicate_by_id(documents(spark, rows)).select(
        "doc_id", "text", "r"
    )
    assert_rows(
        deduplicated_df, [(1, None, "extra"), (2, "b", "extra"), (3, "c", "extra")]
    )
