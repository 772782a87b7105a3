"""Detect and resolve overlapping bins, which share contigs and so double-count the same DNA."""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, lit, struct

from binatlas.operators.binning import (
    get_contig_bin_map,
    get_first_scores,
    get_distinct_memberships,
)
from binatlas.primitives.components import (
    find_component_roots,
    find_connected_components,
)
from binatlas.primitives.joins import join_lookup, with_group_aggregates
from binatlas.primitives.ordering import scan_in_order
from binatlas.scratch import Scope, materialize, materialize_with_count
from binatlas.session import get_parallelism

# Maximum number of claims (bin-contig pairs) on shared contigs processed in one sequential scan.
CLAIMS_PER_CHUNK = 500_000
_FREE, _UNDECIDED, _TAKEN = range(3)


def find_overlap_components(assignments: DataFrame) -> DataFrame:
    """Find connected components of bins that share contigs, directly or transitively."""
    return find_connected_components(
        get_contig_bin_map(assignments), "mag_id", "contig"
    ).toDF("mag_id", "component_id", "component_bins", "component_contigs")


def select_nonredundant(
    assignments: DataFrame, summaries: DataFrame, chunk_size: int = CLAIMS_PER_CHUNK
) -> DataFrame:
    """Greedily select scored bins by descending score, keeping each that overlaps no kept bin.

    Ties are broken by name. A rejected bin is `displaced_by` the best kept bin that overlaps it.

    Only claims (bin-contig pairs) on shared contigs affect the result. The connected components
    they form are independent and are distributed across tasks. Each component is split into chunks
    by rank and all chunks are scanned in parallel; decisions that depend on an earlier chunk are
    deferred to the next iteration. Every iteration resolves the first chunk and each bin that
    outranks all bins it overlaps, so even long chains converge in few iterations.
    """
    with Scope(assignments.sparkSession) as scope:
        scores = get_first_scores(summaries).dropna()
        claims = materialize(
            join_lookup(get_distinct_memberships(assignments), scores, ["mag_id"])
        )
        pending_claims, pending_count = materialize_with_count(
            _get_shared_contig_claims(claims)
        )

        accepted_claims = pending_claims.limit(0)
        while pending_count:
            winners = _find_guaranteed_winners(pending_claims, chunk_size)
            winning_claims = materialize(
                join_lookup(pending_claims, winners, ["mag_id"], "left_semi")
            )
            accepted_claims = accepted_claims.union(winning_claims)
            resolved_bins = join_lookup(
                pending_claims, winning_claims.select("contig"), ["contig"]
            ).select("mag_id")
            pending_claims, pending_count = materialize_with_count(
                join_lookup(
                    pending_claims, resolved_bins.distinct(), ["mag_id"], "left_anti"
                )
            )

        return scope.keep(
            join_lookup(
                claims,
                accepted_claims.selectExpr("contig", "rank AS owner"),
                ["contig"],
                "left",
            )
            .groupBy("mag_id", "bin_score")
            .agg(
                expr(
                    "min(if(owner.mag_id != mag_id, owner, NULL)).mag_id AS displaced_by"
                )
            )
            .selectExpr(
                "mag_id", "bin_score", "displaced_by IS NULL AS is_kept", "displaced_by"
            )
        )


def _get_shared_contig_claims(claims: DataFrame) -> DataFrame:
    """Return claims on shared contigs, each with its bin's `rank` and its component's `root`."""
    counted_claims = with_group_aggregates(
        claims, ["contig"], claimants=count("*"), hub=F.min("mag_id")
    )
    shared_claims = materialize(counted_claims.filter("claimants > 1"))
    roots = find_component_roots(
        shared_claims.selectExpr("mag_id AS a", "hub AS b")
    ).toDF("mag_id", "root")
    rank = struct((-col("bin_score")).alias("deficit"), "mag_id")
    ranked_claims = shared_claims.select("contig", "mag_id", rank.alias("rank"))
    return join_lookup(ranked_claims, roots, ["mag_id"])


def _find_guaranteed_winners(claims: DataFrame, chunk_size: int) -> DataFrame:
    with_best_rank = with_group_aggregates(claims, ["contig"], best=F.min("rank"))
    return (
        scan_in_order(with_best_rank, ["root"], ["rank", "contig"], {"claims": lit(1)})
        .withColumn("chunk", expr(f"claims_before DIV {chunk_size}"))
        .repartition(get_parallelism(claims.sparkSession), "root", "chunk")
        .sortWithinPartitions("root", "chunk", "rank")
        .selectExpr("root", "chunk", "mag_id", "contig", "rank = best AS is_best")
        .mapInArrow(_select_bins_in_chunks, "mag_id string, wins boolean")
        .groupBy("mag_id")
        .agg(bool_and("wins").alias("wins"))
        .filter("wins")
    )


def _select_bins_in_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    results = (
        result
        for (_, chunk_index), claims in groupby(rows, itemgetter(0, 1))
        for result in _select_bins_greedily(
            (row[2:] for row in claims), may_start_midway=chunk_index > 0
        )
    )
    while output_rows := list(islice(results, 10_000)):
        yield pa.RecordBatch.from_pylist(output_rows)


def _select_bins_greedily(
    claims: Iterator[tuple], may_start_midway: bool
) -> Iterator[dict]:
    """Yield whether each bin in ranked `(mag_id, contig, is_best)` is certain to win its claims."""
    contig_states: dict[str, int] = {}
    for mag_id, bin_claims in groupby(claims, itemgetter(0)):
        # If a contig's first claim here is not its best, a competing bin is in an earlier chunk.
        claim_states = {
            contig: contig_states.setdefault(contig, _FREE if is_best else _UNDECIDED)
            for _, contig, is_best in bin_claims
        }
        worst_state = max(claim_states.values())
        if worst_state != _TAKEN:
            is_kept = worst_state == _FREE and not may_start_midway
            contig_states.update(
                dict.fromkeys(claim_states, _TAKEN if is_kept else _UNDECIDED)
            )
        may_start_midway = False
        yield {"mag_id": mag_id, "wins": worst_state == _FREE}
