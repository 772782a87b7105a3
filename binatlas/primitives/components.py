"""Connected components by iterative, per-partition edge contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, struct, xxhash64

from binatlas.primitives.arrays import encode, rechunk_batches
from binatlas.primitives.joins import join_lookup, with_group_aggregates
from binatlas.scratch import Scope, materialize, materialize_with_metrics

# Number of edges a task contracts at a time, regardless of partition size.
EDGES_PER_CHUNK = 500_000


def find_connected_components(
    memberships: DataFrame, member_col: str, item_col: str
) -> DataFrame:
    """Group members that share an item, directly or transitively.

    A member whose only item is null forms a singleton group. Returns one row per member, with
    `group_id` (the group's smallest member), `group_members` and `group_items` (distinct items).
    """
    with Scope(memberships.sparkSession) as scope:
        pairs = materialize(
            memberships.select(
                col(member_col).alias("node"), col(item_col).alias("item")
            ).distinct()
        )
        non_null_pairs = pairs.filter(col("item").isNotNull())
        # A star centered on each item's smallest member gives the same connectivity as a clique.
        hubs = non_null_pairs.groupBy("item").agg(
            F.min("node").alias("hub"), count("*").alias("held")
        )
        edges = join_lookup(
            non_null_pairs, hubs.filter("held > 1"), ["item"]
        ).selectExpr("node a", "hub b")

        # Attribute each item to its hub so that it is counted only once.
        nodes = (
            pairs.selectExpr("node", "0 AS items")
            .union(hubs.selectExpr("hub", "1"))
            .groupBy("node")
            .agg(F.sum("items").alias("items"))
            .join(find_component_roots(edges), "node", "left")
        )
        labelled_nodes = scope.keep(nodes.withColumn("root", coalesce("root", "node")))
    return with_group_aggregates(
        labelled_nodes,
        ["root"],
        group_id=F.min("node"),
        group_members=count("*"),
        group_items=F.sum("items"),
    ).select(col("node").alias(member_col), "group_id", "group_members", "group_items")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for the nodes of edges `(a, b)`, ignoring self-loops.

    Connected nodes share a root, which is a node of their component. In each iteration, every task
    contracts its locally connected nodes into a hub. A node assigned to several hubs links them for
    the next iteration. Hubs are chosen by hash, so even long chains shrink geometrically
    (Boegeholz, Brand and Todor, 2020).
    """
    with Scope(edges.sparkSession) as scope:
        edges, parent_mappings = edges.filter("a != b"), []
        while True:
            contracted, metrics = materialize_with_metrics(
                _with_parents(materialize(_build_star_edges(edges))),
                links=expr("count_if(hub != parent)"),
            )
            parent_mappings.append(
                contracted.filter("hub = parent").select("node", "parent").distinct()
            )
            if not metrics["links"]:
                break
            edges = (
                contracted.filter("hub != parent")
                .selectExpr("hub a", "parent b")
                .distinct()
            )

        roots = parent_mappings.pop().withColumnRenamed("parent", "root")
        for parents in reversed(parent_mappings):
            joined = join_lookup(
                parents, roots.withColumnRenamed("node", "parent"), ["parent"], "left"
            )
            roots = joined.select("node", coalesce("root", "parent").alias("root"))
        return scope.keep(roots)


def label_local_components(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Label each zero-indexed node with the smallest node in its component, given edges `(a, b)`."""
    roots = np.arange(node_count)
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _build_star_edges(edges: DataFrame) -> DataFrame:
    """Return one `(node, hub)` row per node per edge chunk. Rebalancing splits skewed nodes."""
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.select(
            "a", "b", xxhash64("a").alias("rank_a"), xxhash64("b").alias("rank_b")
        )
        .withColumn("higher", greatest("rank_a", "rank_b"))
        .hint("rebalance", "higher")
        .mapInArrow(_contract_edges, f"node {node_type}, hub {node_type}")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rechunk_batches(batches, EDGES_PER_CHUNK):
        endpoint_indices, nodes = encode(
            pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        )
        ranks = np.empty(len(nodes), np.int64)
        ranks[endpoint_indices] = np.concatenate(
            [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
        )
        rank_order = np.argsort(ranks, kind="stable")
        hubs = label_local_components(
            *np.split(np.argsort(rank_order)[endpoint_indices], 2), len(nodes)
        )
        yield pa.record_batch(
            {"node": nodes.take(rank_order), "hub": nodes.take(rank_order[hubs])}
        )


def _with_parents(star_edges: DataFrame) -> DataFrame:
    """Add each node's lowest-ranked hub as its `parent`."""
    lowest_ranked_hub = F.min(struct(xxhash64("hub"), "hub"))["hub"]
    return with_group_aggregates(star_edges, ["node"], parent=lowest_ranked_hub)
