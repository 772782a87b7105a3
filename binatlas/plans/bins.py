"""Queries on the quality, depth and overlap of bins."""

from pyspark.sql import DataFrame, SparkSession

from binatlas.operators import assembly, binning, overlaps
from binatlas.operators.reassignment import reassign_shared_reads
from binatlas.operators.recruitment import recruit_contigs
from binatlas.primitives.columns import parse_numbers
from binatlas.sources.tables import Tables


def summary_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bin summary metrics as numbers; unparsable values become null."""
    metric_columns = ["bin_score", "scg_completeness", "scg_redundancy"]
    summaries = Tables(spark, data_dir).summaries.select(
        "line_id", "bin", *metric_columns
    )
    return parse_numbers(summaries, metric_columns)


def scored_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of assignments and bin summaries within each sample."""
    tables = Tables(spark, data_dir)
    return binning.join_summaries(
        tables.assignments.select("sample_id", "contig", "bin"),
        tables.summaries.select("sample_id", "bin", "bin_set", "bin_score"),
        within="sample_id",
    )


def first_bin_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bin's first loaded score, with a distinct score count to detect conflicts."""
    return binning.check_score_agreement(Tables(spark, data_dir).summaries)


def mag_quality_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each study's bins by quality tier (high, medium, low or unrated)."""
    tables = Tables(spark, data_dir)
    return binning.count_quality_tiers(tables.summaries, tables.registry)


def contig_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contig names that are assigned more than once."""
    return binning.find_name_collisions(Tables(spark, data_dir).assignments)


def bin_assembly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute assembly contiguity statistics, such as N50 and L50, for each genome."""
    tables = Tables(spark, data_dir)
    return assembly.compute_assembly_stats(tables.coverage, tables.assignments)


def bin_depth_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute depth and breadth per genome and sample, to tell presence from spurious mappings."""
    tables = Tables(spark, data_dir)
    return assembly.BinDepths(tables.coverage, tables.assignments).summary()


def contig_depth_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contigs whose depth deviates from their bin's median in most samples."""
    tables = Tables(spark, data_dir)
    return assembly.BinDepths(tables.coverage, tables.assignments).outliers()


def unassigned_contig_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate bins for unassigned contigs."""
    tables = Tables(spark, data_dir)
    return recruit_contigs(tables.coverage, tables.assignments)


def bin_overlap_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of bins linked by shared contigs."""
    return overlaps.find_overlap_components(Tables(spark, data_dir).assignments)


def nonredundant_bin_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select bins by descending score so that no two share a contig."""
    tables = Tables(spark, data_dir)
    return overlaps.select_nonredundant(tables.assignments, tables.summaries)


def shared_read_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abundance with the reads of shared contigs distributed among their bins."""
    tables = Tables(spark, data_dir)
    return reassign_shared_reads(tables.coverage, tables.assignments)
