"""Test sharded HNSW search against brute-force nearest-neighbour search."""

import math

import numpy as np

from binatlas.llm.hnsw import EMPTY_SLOT, Graph, squared_distances
from binatlas.llm.neighbours import build_index, measure_recall, search_index
from binatlas.scratch import materialize
from tests.helpers import assert_rows, table
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns


def test_graph_finds_neighbours_within_and_between_dense_clusters():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(4, 16))
    clustered = centres.repeat(250, axis=0) + rng.normal(0, 0.01, (1000, 16))
    points = rng.permutation(np.vstack([clustered, rng.normal(size=(1100, 16))]))
    queries = points[:100]
    graph = Graph.build(points[100:], degree=8, beam=32)

    assert [layer.shape for layer in graph.layers] == [
        (2000, 16),
        (250, 8),
        (31, 8),
        (3, 8),
    ]
    for layer in graph.layers:
        for node, slots in enumerate(layer):
            neighbours = slots[slots != EMPTY_SLOT].tolist()
            assert (
                neighbours
                and len({node, *neighbours}) == len(neighbours) + 1
                and max(neighbours) < len(layer)
            )
    expected = np.argsort(squared_distances(queries[:, None], graph.vectors))[:, :10]
    actual = graph.search(queries, beam=64)[:, :10]
    assert np.mean([len({*a} & {*b}) for a, b in zip(expected, actual)]) >= 9.5


def test_shard_results_merge_exactly_with_ties_duplicates_and_invalid_vectors(spark):
    points = (
        np.random.default_rng(1).integers(1, 6, size=(200, 3)).astype(float).tolist()
    )
    vectors = dict(enumerate([[2.0, 2.0, 2.0]] * 100 + points))
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan] * 3,
        [1.0, -math.inf, 1.0],
    ]
    vectors |= dict(
        enumerate([*invalid_vectors, [1.0], [1.0, 2.0], [1e30, 0.0], [3.0, 4.0]], 300)
    )
    rows = [
        *vectors.items(),
        (7, vectors[7]),
        (8, [1.0, 1.0, 1.0]),
        (None, [2.0, 2.0, 2.0]),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<double>")
    )
    queries_df = embeddings_df.filter("vec_id % 25 = 0 OR vec_id >= 300")

    index_df = materialize(build_index(embeddings_df, shard_rows=80, degree=4))
    neighbours_df = materialize(search_index(index_df, queries_df))
    assert index_df.filter("dimensions = 3").count() == 4
    assert_rows(
        neighbours_df,
        brute_force.nearest(vectors, [*range(0, 300, 25), *range(300, 310)]),
    )
    assert (
        measure_recall(
            index_df,
            queries_df.filter("vec_id < 300"),
            neighbours_df.filter("rank > 1"),
        )
        == 0.9
    )
