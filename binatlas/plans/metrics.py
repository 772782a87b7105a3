"""Queries for bin size and abundance metrics, including intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from binatlas import storage
from binatlas.jobs.bin_metrics import IncrementalBinMetrics
from binatlas.jobs.upserts import split_into_backfill_batches
from binatlas.operators import binning, metrics
from binatlas.primitives.joins import join_lookup
from binatlas.scratch import new_scratch_path
from binatlas.sources.tables import Tables


def contig_bin_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assignments whose contig and bin are both non-null."""
    return binning.get_contig_bin_map(Tables(spark, data_dir).assignments)


def coverage_bin_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each coverage row to every bin that its contig is assigned to."""
    tables = Tables(spark, data_dir)
    coverage = tables.coverage.select(
        "rname", "line_id", "sample_id", "endpos", "numreads"
    )
    return metrics.join_coverage_to_bins(coverage, tables.assignments)


def contig_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each covered contig in each bin."""
    tables = Tables(spark, data_dir)
    memberships = binning.get_distinct_memberships(tables.assignments)
    return join_lookup(
        memberships, metrics.get_contig_lengths(tables.coverage), ["contig"]
    )


def genome_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bin's genome size, including bins excluded from the genome table."""
    tables = Tables(spark, data_dir)
    return metrics.compute_genome_sizes(tables.coverage, tables.assignments)


def reads_per_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reads per sample and bin."""
    tables = Tables(spark, data_dir)
    return metrics.count_reads_per_bin(tables.coverage, tables.assignments)


def reads_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the binned reads for each sample."""
    return metrics.reads_total(reads_per_bin(spark, data_dir))


def sample_totals_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-bin read counts with their sample totals."""
    return metrics.with_sample_totals(reads_per_bin(spark, data_dir))


def abundance_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bin's read count and fraction of binned reads per sample."""
    return metrics.compute_sample_abundance(reads_per_bin(spark, data_dir))


def abundance_summed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each bin's relative abundance across all samples."""
    return metrics.relative_abundance(reads_per_bin(spark, data_dir))


def abundance_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bin's relative abundance from binned reads pooled across all samples."""
    tables = Tables(spark, data_dir)
    pooled_reads = metrics.count_reads_per_bin(
        tables.coverage.drop("sample_id"), tables.assignments
    )
    return metrics.relative_abundance(pooled_reads)


def length_normalized_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize abundance by genome size to avoid a bias toward large genomes."""
    tables = Tables(spark, data_dir)
    return metrics.normalize_by_length(
        metrics.count_reads_per_bin(tables.coverage, tables.assignments),
        metrics.compute_genome_sizes(tables.coverage, tables.assignments),
    )


def incremental_bin_metrics(
    spark: SparkSession, data_dir: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Backfill genome sizes and pooled abundances in batches. Reruns skip completed batches."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "upserts")
    target = IncrementalBinMetrics(spark, storage.join_path(output, "bin_metrics"))
    table_batches = [
        split_into_backfill_batches(df, batches)
        for df in (tables.coverage, tables.assignments)
    ]
    for batch_id, (coverage, assignments) in enumerate(zip(*table_batches)):
        target.update(batch_id, coverage, assignments)
    return target.read()
