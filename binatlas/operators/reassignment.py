"""Reassign reads from contigs shared by multiple bins to avoid double counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide

from binatlas.functions.numbers import total
from binatlas.operators.binning import get_distinct_memberships
from binatlas.operators.coverage import latest_coverage
from binatlas.primitives.joins import join_lookup, with_group_aggregates
from binatlas.scratch import Scope, materialize

_SAMPLE_BIN_KEYS = ["sample_id", "mag_id"]
_SAMPLE_CONTIG_KEYS = ["sample_id", "contig"]


def reassign_shared_reads(
    coverage: DataFrame, assignments: DataFrame, iterations: int = 20
) -> DataFrame:
    """Return each bin's `unique_reads` and its `assigned_reads` after expectation maximisation.

    Within a sample, a shared contig's reads are initially split equally among its bins. Each
    iteration redistributes them in proportion to the bin totals. Each read is counted exactly once.
    """
    memberships = with_group_aggregates(
        get_distinct_memberships(assignments), ["contig"], bins=count("*")
    )
    reads = latest_coverage(coverage, ["numreads"]).filter("numreads > 0")
    # Unshared contigs need no reassignment, so aggregate them per bin into a row with a null contig.
    read_counts = materialize(
        join_lookup(reads.withColumnRenamed("rname", "contig"), memberships, ["contig"])
        .groupBy(*_SAMPLE_BIN_KEYS, expr("if(bins > 1, contig, NULL)").alias("contig"))
        .agg(F.sum("numreads").alias("reads"))
    )
    unique_reads = read_counts.groupBy(*_SAMPLE_BIN_KEYS).agg(
        total(expr("if(contig IS NULL, reads, NULL)")).alias("unique_reads")
    )
    shared_reads = join_lookup(
        read_counts.filter("contig IS NOT NULL"), unique_reads, _SAMPLE_BIN_KEYS
    )
    bin_totals = _run_em_iterations(shared_reads, iterations)
    assigned_reads = unique_reads.join(bin_totals, _SAMPLE_BIN_KEYS, "left").selectExpr(
        *_SAMPLE_BIN_KEYS,
        "unique_reads",
        "coalesce(bin_total, unique_reads) AS assigned_reads",
    )
    return with_group_aggregates(
        assigned_reads, ["sample_id"], sample_reads=F.sum("assigned_reads")
    ).select(
        *assigned_reads.columns,
        try_divide("assigned_reads", "sample_reads").alias("relative_abundance"),
    )


def _run_em_iterations(shared_reads: DataFrame, iterations: int) -> DataFrame:
    """Return `(sample_id, mag_id, bin_total)` for the bins that contain shared contigs.

    Iterations use only aggregations and joins, so no sample, bin or contig has to fit in one task.
    """
    with Scope(shared_reads.sparkSession) as scope:
        shared_reads = materialize(shared_reads)
        # Initialise with uniform weights so the first step splits the reads equally.
        bin_totals = _update_bin_totals(shared_reads.withColumn("bin_total", lit(1.0)))
        for _ in range(iterations):
            bin_totals = _update_bin_totals(
                join_lookup(shared_reads, materialize(bin_totals), _SAMPLE_BIN_KEYS)
            )
        return scope.keep(bin_totals)


def _update_bin_totals(weighted_reads: DataFrame) -> DataFrame:
    allocated_reads = total(col("reads") * try_divide("bin_total", "all_claimants"))
    return (
        with_group_aggregates(
            weighted_reads, _SAMPLE_CONTIG_KEYS, all_claimants=F.sum("bin_total")
        )
        .groupBy(*_SAMPLE_BIN_KEYS)
        .agg((F.max("unique_reads") + allocated_reads).alias("bin_total"))
    )
