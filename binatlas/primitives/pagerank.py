"""Weighted PageRank on an undirected graph."""

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from binatlas.primitives.joins import join_lookup
from binatlas.scratch import (
    Scope,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Iterations to run in one query plan before materializing the ranks and checking convergence.
ITERATIONS_PER_JOB = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return `(node, neighbours, rank)` for distinct edges `(a, b, weight)` with positive weights.

    Runs one join and one aggregation per iteration until the L1 change in ranks is below
    `tolerance`. Ranks sum to 1. An undirected graph has real eigenvalues, so Chebyshev
    acceleration applies and needs under a third of the steps of standard power iteration.
    """
    with Scope(edges.sparkSession) as scope:
        directed_edges = materialize(
            edges.selectExpr("stack(2, a, b, b, a) AS (node, target)", "weight")
        )
        nodes, node_count = materialize_with_count(
            directed_edges.groupBy("node").agg(
                expr("count(*) AS neighbours"), expr("sum(weight) total")
            )
        )
        # Self-loops with a null `part` pass each node's own ranks through, avoiding a second join.
        transitions = materialize(
            join_lookup(directed_edges, nodes, ["node"])
            .selectExpr("node", "target", "weight / total AS part")
            .union(nodes.selectExpr("node", "node", "NULL"))
        )
        uniform_rank = 1 / max(node_count, 1)
        ranks = nodes.withColumns(
            {"rank": lit(uniform_rank), "before": lit(uniform_rank)}
        )
        acceleration_weights = _chebyshev_weights(damping)
        # Cap the iterations at the point where even standard power iteration would have converged.
        for _ in range(
            0, math.ceil(math.log(tolerance / 2, damping)), ITERATIONS_PER_JOB
        ):
            for acceleration in islice(acceleration_weights, ITERATIONS_PER_JOB):
                ranks = _update_ranks(
                    transitions, ranks, damping, uniform_rank, acceleration
                )
            ranks, metrics = materialize_with_metrics(
                ranks, moved=expr("sum(abs(rank - before))")
            )
            if (metrics["moved"] or 0) < tolerance:
                break
        return scope.keep(
            nodes.join(ranks, "node").select("node", "neighbours", "rank")
        )


def _update_ranks(
    transitions: DataFrame,
    ranks: DataFrame,
    damping: float,
    uniform_rank: float,
    acceleration: float,
) -> DataFrame:
    current_rank, prev_rank = (
        F.max(expr(f"if(part IS NULL, {c}, NULL)")) for c in ("rank", "before")
    )
    power_step = (1 - damping) * uniform_rank + damping * F.sum(
        col("rank") * col("part")
    )
    return (
        join_lookup(transitions, ranks.select("node", "rank", "before"), ["node"])
        .groupBy(col("target").alias("node"))
        .agg(
            (prev_rank + acceleration * (power_step - prev_rank)).alias("rank"),
            current_rank.alias("before"),
        )
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight
