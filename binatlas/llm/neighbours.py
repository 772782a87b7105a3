"""Approximate nearest neighbour search by Euclidean distance, with one HNSW graph per shard.

The index is a table with one row per shard: its distinct vectors, its graph as a flat array of
neighbour slots, and the ids that map to each vector. It can be written to Parquet and searched
later. Each block of queries runs against every shard, and the per-shard results are merged.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from binatlas.llm.batches import build_list_array, lengths_to_offsets, concat_ranges
from binatlas.llm.hnsw import EMPTY_SLOT, Graph, squared_distances
from binatlas.llm.tables import deduplicate_by_id
from binatlas.primitives.arrays import make_seeded_rng
from binatlas.primitives.columns import select_columns
from binatlas.primitives.joins import join_lookup
from binatlas.scratch import materialize
from binatlas.session import get_parallelism

_INDEX_SCHEMA = """dimensions int, shard long, vectors array<double>, layer_sizes array<long>,
    neighbours array<int>, id_offsets array<long>, ids array<long>"""
_QUERY_BLOCK_ROWS = 4096


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 8192,
    degree: int = 16,
    beam_width: int = 64,
) -> DataFrame:
    """Build a sharded HNSW index over the valid rows of `(vec_id, embedding)`.

    Rows are hash-partitioned by id, so a frequent vector is spread evenly, and its duplicates
    within a shard share one node. Rows are dropped if the id is null, or if the vector is null, all
    zero, or has a null or non-finite component. Duplicate ids keep the vector that sorts last, and
    other columns are ignored. Vectors of different dimensions go to different shards.
    """
    if degree < 2:
        raise ValueError("A node needs two neighbours at least")

    def build_shard(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        vectors, nodes = np.unique(
            _to_matrix(table["embedding"]), axis=0, return_inverse=True
        )
        permutation = make_seeded_rng("levels", len(vectors)).permutation(len(vectors))
        nodes = np.argsort(permutation)[nodes]
        graph = Graph.build(vectors[permutation], degree, beam_width)
        arrays = {
            "vectors": graph.vectors.ravel(),
            "layer_sizes": np.array([len(layer) for layer in graph.layers]),
            "neighbours": graph.flat(),
            "id_offsets": lengths_to_offsets(np.bincount(nodes)),
            "ids": ids[np.lexsort((ids, nodes))],
        }
        list_columns = {
            name: build_list_array(np.array([0, len(a)]), a)
            for name, a in arrays.items()
        }
        return pa.table(
            {
                "dimensions": table["dimensions"][:1],
                "shard": table["shard"][:1],
                **list_columns,
            }
        )

    sharded, _ = _assign_groups(
        _filter_valid_embeddings(embeddings), "shard", shard_rows
    )
    keys = ["dimensions", "shard"]
    partition_count = get_parallelism(embeddings.sparkSession)
    return (
        sharded.repartition(partition_count, *keys)
        .groupBy(*keys)
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, beam_width: int = 160
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query, excluding its own id.

    `index` should be persisted, since it is read twice. Returns `query_id`, `rank` (one-based),
    `vec_id` and `score`, the exact distance in double precision. Ties go to the smaller id. If
    fewer than `k` candidates have the query's dimension, all are returned. Invalid queries (see
    `build_index`) and empty inputs return no rows.
    """
    return _search_shards(
        index,
        queries,
        k,
        lambda graph, query_vectors: graph.search(
            query_vectors, max(beam_width, k + 1)
        ),
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, results: DataFrame, k: int = 10
) -> float:
    """Return the recall@k of `results`, using a brute-force search as ground truth."""

    def get_all_nodes(graph: Graph, query_vectors: np.ndarray) -> list[np.ndarray]:
        return [np.arange(len(graph.vectors))] * len(query_vectors)

    ground_truth = _search_shards(index, queries, k, get_all_nodes).select(
        "query_id", "vec_id"
    )
    joined = ground_truth.join(results, ["query_id", "vec_id"], "left")
    return joined.select(expr("coalesce(avg(int(score IS NOT NULL)), 1)")).first()[0]


def _search_shards(
    index: DataFrame, queries: DataFrame, k: int, find_candidates: Callable
) -> DataFrame:
    """Return each query's top `k` rows across all shards, among nodes from `find_candidates`."""

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard) and len(query_block):
            vectors, layer_sizes, slots, id_offsets, ids = (
                shard[name][0].values.to_numpy()
                for name in (
                    "vectors",
                    "layer_sizes",
                    "neighbours",
                    "id_offsets",
                    "ids",
                )
            )
            graph = Graph.from_flat(
                vectors.reshape(layer_sizes[0], -1), layer_sizes.tolist(), slots
            )
            query_vectors = _to_matrix(query_block["embedding"])
            capped_id_counts = np.minimum(np.diff(id_offsets), k + 1)
            query_ids = query_block["vec_id"].to_pylist()
            for query_id, query_vector, nodes in zip(
                query_ids, query_vectors, find_candidates(graph, query_vectors)
            ):
                nodes = nodes[nodes != EMPTY_SLOT]
                candidate_ids = ids[
                    concat_ranges(id_offsets[nodes], capped_id_counts[nodes])
                ]
                distances = np.sqrt(
                    squared_distances(query_vector, graph.vectors[nodes])
                )
                distances = np.repeat(distances, capped_id_counts[nodes])
                order = np.lexsort((candidate_ids, distances))
                order = order[candidate_ids[order] != query_id][:k]
                results.append(
                    (
                        np.full(len(order), query_id),
                        candidate_ids[order],
                        distances[order],
                    )
                )
        return pa.table(
            [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
        )

    query_blocks, block_counts = _assign_groups(
        _filter_valid_embeddings(queries), "block", _QUERY_BLOCK_ROWS
    )
    shard_counts = materialize(
        index.groupBy("dimensions").agg(expr("max(shard) + 1 AS groups"))
    )
    replicated_queries = _replicate_per_group(query_blocks, "shard", shard_counts)
    keys = ["dimensions", "shard", "block"]
    partition_count = get_parallelism(index.sparkSession)
    shard_results = (
        _replicate_per_group(index, "block", block_counts)
        .repartition(partition_count, *keys)
        .groupBy(*keys)
        .cogroup(replicated_queries.repartition(partition_count, *keys).groupBy(*keys))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(f"rank <= {k}")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = select_columns(embeddings, "embeddings", ["vec_id", "embedding"]).selectExpr(
        "CAST(vec_id AS long)", "CAST(embedding AS array<double>)"
    )
    # Spark sorts NaN above infinity, so one comparison rules out both.
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    df = deduplicate_by_id(df.filter(is_valid), "vec_id", by=["embedding"])
    return df.withColumn("dimensions", size("embedding"))


def _assign_groups(
    df: DataFrame, group_column: str, group_size: int
) -> tuple[DataFrame, DataFrame]:
    """Hash rows into groups of about `group_size`, and also return group counts by dimension."""
    group_count = ceil(count("*") / group_size).alias("groups")
    group_counts = materialize(df.groupBy("dimensions").agg(group_count))
    group_id = pmod(xxhash64("vec_id"), "groups")
    return (
        join_lookup(df, group_counts, ["dimensions"])
        .withColumn(group_column, group_id)
        .drop("groups"),
        group_counts,
    )


def _replicate_per_group(
    df: DataFrame, group_column: str, group_counts: DataFrame
) -> DataFrame:
    group_ids = explode(sequence(lit(0), col("groups") - 1))
    return (
        join_lookup(df, group_counts, ["dimensions"])
        .withColumn(group_column, group_ids)
        .drop("groups")
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
