"""Approximate statistics from fixed-size, mergeable sketches built in a single pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from binatlas.operators.binning import get_distinct_memberships
from binatlas.operators.coverage import select_contig_measure
from binatlas.operators.studies import with_study
from binatlas.primitives.columns import parse_numbers
from binatlas.primitives.joins import join_lookup, with_group_aggregates

# 2**14 HyperLogLog registers give a standard error of 0.8% and use at most 8 KB.
LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def study_sketches(
    coverage: DataFrame, assignments: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count coverage rows with reads per study and build HLL sketches of their contigs and bins."""
    nonzero_coverage = select_contig_measure(coverage, "numreads").filter(
        "numreads > 0"
    )
    contig_counts = (
        with_study(nonzero_coverage, registry).groupBy("study_id", "contig").count()
    )
    memberships = with_group_aggregates(
        get_distinct_memberships(assignments), ["contig"], first_bin=F.min("mag_id")
    )
    return (
        join_lookup(contig_counts, memberships, ["contig"], "left")
        .groupBy("study_id")
        .agg(
            # The join fans out contigs in multiple bins, so count only one row per contig.
            expr("sum(if(mag_id <=> first_bin, count, 0))").alias("row_count"),
            _build_sketch("contig").alias("contig_sketch"),
            _build_sketch("mag_id").alias("bin_sketch"),
        )
    )


def estimate_cardinalities(sketches: DataFrame) -> DataFrame:
    """Estimate distinct contig and bin counts per study and across all studies.

    `sketches` may be the union of any number of `study_sketches` results, such as one per day.
    """
    estimates = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("contig_sketch")).alias("contigs"),
        hll_sketch_estimate(hll_union_agg("bin_sketch")).alias("bins"),
    ]
    per_study = (
        sketches.groupBy("study_id").agg(*estimates).selectExpr("'study' AS scope", "*")
    )
    return per_study.union(sketches.agg(*estimates).selectExpr("'all'", "''", "*"))


def estimate_depth_quantiles(coverage: DataFrame) -> DataFrame:
    """Summarise non-zero depths per sample: exact count, min and max, approximate p10/p50/p90."""
    depths = parse_numbers(coverage.select("sample_id", "meandepth"), ["meandepth"])
    quantiles = percentile_approx("meandepth", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        depths.filter("sample_id IS NOT NULL AND meandepth > 0")
        .groupBy("sample_id")
        .agg(
            count("*").alias("value_count"),
            F.min("meandepth").alias("min_depth"),
            F.max("meandepth").alias("max_depth"),
            *[quantiles[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))],
        )
    )


def _build_sketch(column: str) -> Column:
    """Build an HLL sketch of `column`, hashing first because the sketch ignores empty strings."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), LOG_REGISTERS
    )
