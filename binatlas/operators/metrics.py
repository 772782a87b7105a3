"""Genome size and abundance metrics for bins.

Contig and bin names are matched exactly and across samples, so they should be globally unique.
Only contigs with both a coverage row and a bin are included. Every pair of a coverage row and an
assignment is counted, so a duplicate assignment doubles a contig's reads, but not its length.

Assignments are aggregated before the join, so duplicates cause no fan-out. Coverage is pruned to
three columns and shuffled once. It is pre-aggregated only when it has no `sample_id` column, as
that is the only case where doing so reduces its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from binatlas.functions.numbers import to_bigint, total
from binatlas.operators.binning import count_assignments, get_contig_bin_map
from binatlas.operators.coverage import select_contig_measure
from binatlas.primitives.columns import strip_header_hash
from binatlas.primitives.joins import join_lookup, with_group_aggregates


def join_coverage_to_bins(coverage: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join coverage to assignments on contig, returning one row per match with its `mag_id`."""
    bins = get_contig_bin_map(assignments).withColumnRenamed("contig", "rname")
    return strip_header_hash(coverage).join(bins, "rname")


def get_contig_lengths(coverage: DataFrame) -> DataFrame:
    """Return `(contig, length)`, where `length` is the contig's maximum `endpos`."""
    return (
        select_contig_measure(coverage, "endpos")
        .groupBy("contig")
        .agg(F.max("endpos").alias("length"))
    )


def get_contig_reads(coverage: DataFrame) -> DataFrame:
    """Return `([sample_id,] contig, reads)`, dropping null sample IDs. Keys may be duplicated."""
    df = select_contig_measure(coverage, "numreads").withColumnRenamed(
        "numreads", "reads"
    )
    if _get_sample_keys(df):
        return df.filter("sample_id IS NOT NULL")
    return df.groupBy("contig").agg(F.sum("reads").alias("reads"))


def sum_lengths(contig_lengths: DataFrame, assignment_counts: DataFrame) -> DataFrame:
    """Compute `(mag_id, contigs, genome_size)` from `get_contig_lengths` and `count_assignments`."""
    return (
        assignment_counts.join(contig_lengths, "contig")
        .groupBy("mag_id")
        .agg(
            count("*").alias("contigs"), to_bigint(total("length")).alias("genome_size")
        )
    )


def sum_reads(contig_reads: DataFrame, assignment_counts: DataFrame) -> DataFrame:
    """Compute `([sample_id,] mag_id, reads_in_bin)` from `get_contig_reads` and `count_assignments`."""
    return (
        join_lookup(contig_reads, assignment_counts, ["contig"])
        .groupBy(*_get_sample_keys(contig_reads), "mag_id")
        .agg(total(col("reads") * col("copies")).alias("reads_in_bin"))
    )


def add_bin_reads(parts: DataFrame) -> DataFrame:
    """Aggregate a union of partial `sum_reads` results, such as those from successive batches."""
    group_keys = [*_get_sample_keys(parts), "mag_id"]
    return parts.groupBy(*group_keys).agg(total("reads_in_bin").alias("reads_in_bin"))


def compute_genome_sizes(coverage: DataFrame, assignments: DataFrame) -> DataFrame:
    """Count each bin's distinct covered `contigs` and sum their lengths."""
    return sum_lengths(get_contig_lengths(coverage), count_assignments(assignments))


def count_reads_per_bin(coverage: DataFrame, assignments: DataFrame) -> DataFrame:
    """Count reads per bin, also grouping by `sample_id` if coverage has that column."""
    return sum_reads(get_contig_reads(coverage), count_assignments(assignments))


def reads_total(bin_reads: DataFrame) -> DataFrame:
    """Sum `count_reads_per_bin` output per sample, or overall if it has no `sample_id` column."""
    group_keys = _get_sample_keys(bin_reads)
    return bin_reads.groupBy(*group_keys).agg(
        total("reads_in_bin").alias("reads_total")
    )


def with_sample_totals(bin_reads: DataFrame) -> DataFrame:
    """Add each sample's `reads_total` to per-sample `count_reads_per_bin` output."""
    return join_lookup(bin_reads, reads_total(bin_reads), ["sample_id"])


def compute_sample_abundance(bin_reads: DataFrame) -> DataFrame:
    """Compute each bin's share of its sample's binned reads; null if the sample has none."""
    share = try_divide("reads_in_bin", "reads_total")
    return with_sample_totals(bin_reads).withColumn("relative_abundance", share)


def compute_summed_abundance(bin_reads: DataFrame) -> DataFrame:
    """Sum each bin's abundance across samples. The sum may exceed 1; empty samples add 0."""
    return (
        compute_sample_abundance(bin_reads)
        .groupBy("mag_id")
        .agg(total("relative_abundance").alias("relative_abundance"))
    )


def compute_pooled_abundance(bin_reads: DataFrame) -> DataFrame:
    """Add each bin's share of all binned reads; null if there are none."""
    share = try_divide("reads_in_bin", reads_total(bin_reads).scalar())
    return bin_reads.withColumn("relative_abundance", share)


def relative_abundance(bin_reads: DataFrame) -> DataFrame:
    """Return `(mag_id, relative_abundance)`: summed if reads are per sample, otherwise pooled."""
    abundance = (
        compute_summed_abundance(bin_reads)
        if _get_sample_keys(bin_reads)
        else compute_pooled_abundance(bin_reads)
    )
    return abundance.select("mag_id", "relative_abundance")


def normalize_by_length(bin_reads: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute per-sample reads per kilobase, RPKM and TPM for bins with positive reads and size."""
    reads_per_kb = join_lookup(
        bin_reads.filter("reads_in_bin > 0"),
        sizes.filter("genome_size > 0"),
        ["mag_id"],
    ).selectExpr(
        "sample_id",
        "mag_id",
        "reads_in_bin",
        "1000 * reads_in_bin / genome_size AS reads_per_kb",
    )
    return with_group_aggregates(
        reads_per_kb,
        ["sample_id"],
        all_reads=F.sum("reads_in_bin"),
        all_per_kb=F.sum("reads_per_kb"),
    ).selectExpr(
        "sample_id",
        "mag_id",
        "reads_per_kb",
        "1e6 * reads_per_kb / all_reads AS rpkm",
        "try_divide(1e6 * reads_per_kb, all_per_kb) AS tpm",
    )


def _get_sample_keys(df: DataFrame) -> list[str]:
    return ["sample_id"] if "sample_id" in df.columns else []
