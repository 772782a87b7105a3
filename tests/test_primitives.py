"""Check the skew-safe primitives against naive implementations on every code path."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead

from binatlas.primitives.columns import strip_header_hash, union_by_name
from binatlas.primitives.components import find_connected_components
from binatlas.primitives.gram import SparseMatrix
from binatlas.primitives.ordering import RANGE_BUCKET_COLUMN, scan_in_order
from binatlas.primitives.pagerank import pagerank
from binatlas.primitives.tiles import find_matching_pairs
from tests.brute_force import exact_pagerank
from tests.helpers import assert_rows, rows_of, settings, table


def test_strip_header_hash_keeps_first_duplicate_column(spark):
    result = strip_header_hash(
        table(spark, [(1, 2, 3)], "`##a.b` int, `c#` int, `a.b` int")
    )
    assert (result.columns, rows_of(result)) == (["a.b", "c#"], [(1, 2)])


def test_union_by_name_fills_missing_columns_and_keeps_duplicates(spark):
    tables = [
        table(spark, [(1, 2)] * 2, "a int, b int"),
        table(spark, [(3, 4)], "c int, a int"),
    ]
    assert_rows(union_by_name(tables), [(1, 2, None), (1, 2, None), (4, None, 3)])


def test_scan_in_order_splits_skewed_key_and_matches_window_functions(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, -1, id % 97) AS key",
        "id",
        "id % 5 AS n",
        "nullif(id % 3, 0) AS value",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = scan_in_order(
            df, ["key"], ["id"], {"n": col("n")}, *[col("value")] * 2
        )
    assert result.filter("key = -1").select(RANGE_BUCKET_COLUMN).distinct().count() > 1

    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("id")
    expected = df.select(
        "id",
        F.sum("n").over(ordered_window) - col("n"),
        F.sum("n").over(key_window),
        lag("value").over(ordered_window),
        lead("value").over(ordered_window),
    )
    actual = result.select("id", "n_before", "n_total", "previous", "following")
    assert_rows(actual, rows_of(expected))


def test_find_matching_pairs_emits_each_pair_exactly_once(spark):
    groups = {"large": range(23), "two": range(2), "alone": range(1)}
    df = table(
        spark,
        [(key, m) for key in groups for m in groups[key]],
        "key string, member int",
    )
    expected = [(key, *pair) for key in groups for pair in combinations(groups[key], 2)]
    assert_rows(find_matching_pairs(df, "key", "member", block_size=4), expected)


@pytest.mark.parametrize("slice_rows, slice_columns", [(4096, 1024), (7, 3)])
def test_gram_matrix(spark, slice_rows, slice_columns):
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(30, 10)) * (rng.random((30, 10)) < 0.3)
    entries = [(f"r{i}", f"c{j}", dense[i, j]) for i, j in zip(*dense.nonzero())]
    entries_df = table(spark, entries, "i string, j string, x double")
    gram = SparseMatrix.of(entries_df, "i", "j", col("x")).gram(
        slice_rows, slice_columns
    )
    upper = np.triu(dense.T @ dense)
    assert_rows(
        gram, [(f"c{i}", f"c{j}", upper[i, j]) for i, j in zip(*upper.nonzero())], 1e-12
    )


@pytest.mark.parametrize("merge_partitions", ["true", "false"])
def test_find_connected_components_handles_long_chains_and_hubs(
    spark, merge_partitions
):
    chain = random.Random(0).sample([f"chain{i:03}" for i in range(150)], 150)
    spokes = [f"spoke{i:02}" for i in range(60)]
    chain_edges = [(member, pair[0]) for pair in pairwise(chain) for member in pair]
    other_edges = [
        ("a", "x"),
        ("b", "x"),
        ("b", "x"),
        ("b", "y"),
        ("x", None),
        ("y", None),
        ("a", None),
    ]
    df = table(
        spark,
        chain_edges + [(s, "hub") for s in spokes] + other_edges,
        "member string, held string",
    )
    expected = [(member, "chain000", 150, 149) for member in chain]
    expected += [(member, "spoke00", 60, 1) for member in spokes]
    expected += [("a", "a", 2, 2), ("b", "a", 2, 2), ("x", "x", 1, 0), ("y", "y", 1, 0)]
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merge_partitions}
    ):
        assert_rows(find_connected_components(df, "member", "held"), expected)


def test_pagerank_matches_exact_solution(spark):
    rng = random.Random(0)
    pairs = [*rng.sample(list(combinations("abcdefghijkl", 2)), 50), ("y", "z")]
    edges = [(a, b, rng.uniform(0.5, 1)) for a, b in pairs]
    edges_df = table(spark, edges, "a string, b string, weight double")
    assert_rows(pagerank(edges_df, tolerance=1e-12), exact_pagerank(edges), error=1e-12)
