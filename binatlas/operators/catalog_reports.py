"""Summary reports on the MAG table and reconciliation checks against its inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    lit,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from binatlas.functions.lineage import RANKS
from binatlas.functions.numbers import total
from binatlas.operators.binning import get_contig_bin_map
from binatlas.operators.catalog import GENOME_COLUMNS
from binatlas.operators.read_sets import infer_run_layouts
from binatlas.operators.studies import study_or_unknown
from binatlas.operators.taxonomy import ANNOTATION_COLUMNS
from binatlas.primitives.columns import parse_numbers, union_by_name
from binatlas.primitives.joins import join_lookup


def select_species_representatives(mag_table: DataFrame) -> DataFrame:
    """Select one genome per named species by highest score, then largest size, then `mag_id`."""
    genomes = (
        mag_table.filter("Species != ''").select("Species", *GENOME_COLUMNS).distinct()
    )
    best_genome = min_by(
        struct("mag_id", "bin_score", "genome_size"),
        struct(-col("bin_score"), bitwise_not("genome_size"), "mag_id"),
    )
    return (
        genomes.groupBy("Species")
        .agg(
            best_genome.alias("best"),
            count("*").alias("genomes"),
            F.sum("relative_abundance").alias("species_abundance"),
        )
        .select("Species", "best.*", "genomes", "species_abundance")
    )


def compute_taxon_totals(mag_table: DataFrame) -> DataFrame:
    """Roll up genome counts, means and abundance to every taxonomy node; depth 0 is the root."""
    paths = [concat_ws(";", *RANKS[:depth]) for depth in range(len(RANKS) + 1)]
    nodes = posexplode(array(*paths)).alias("rank_depth", "lineage")
    return (
        mag_table.select(nodes, *GENOME_COLUMNS)
        .distinct()
        .groupBy("rank_depth", "lineage")
        .agg(
            count("*").alias("genomes"),
            avg("genome_size").alias("mean_genome_size"),
            avg("bin_score").alias("mean_bin_score"),
            F.sum("relative_abundance").alias("total_abundance"),
        )
    )


def compare_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label each genome as `added`, `removed`, `changed` or `same`, and flag what changed.

    Abundance shifts whenever a sample is added, so it is reported but does not count as a change.
    """
    measures = struct("genome_size", "bin_score", "relative_abundance")
    combined = union_by_name(
        table.select("mag_id", *ANNOTATION_COLUMNS, measures.alias(version))
        for version, table in (("old", old), ("new", new))
    )
    version_aggs = [F.max(version).alias(version) for version in ("old", "new")]
    genomes = (
        combined.groupBy("mag_id", *ANNOTATION_COLUMNS)
        .agg(*version_aggs)
        .groupBy("mag_id")
        .agg(expr("bool_or(old IS NULL OR new IS NULL) AS one_sided"), *version_aggs)
    )
    change_flags = {
        "size_changed": expr("old.genome_size != new.genome_size"),
        "score_changed": expr("old.bin_score != new.bin_score"),
        "annotation_changed": expr("if(old IS NULL OR new IS NULL, NULL, one_sided)"),
    }
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(greatest(*change_flags), "changed")
        .otherwise("same")
    )
    return genomes.withColumns(change_flags).select(
        "mag_id",
        change_kind.alias("change_kind"),
        *change_flags,
        col("old.relative_abundance").alias("old_abundance"),
        col("new.relative_abundance").alias("new_abundance"),
    )


def compute_explained_reads(
    coverage: DataFrame, assignments: DataFrame, mag_table: DataFrame
) -> DataFrame:
    """Count each sample's mapped reads, and how many map to any bin or to a MAG table genome.

    Each coverage row is counted once, even if its contig belongs to multiple bins.
    """
    binned_contigs = (
        _with_finished_flag(get_contig_bin_map(assignments), mag_table)
        .groupBy(col("contig").alias("rname"))
        .agg(bool_or("finished").alias("finished"))
    )
    reads = parse_numbers(
        coverage.filter("sample_id IS NOT NULL").select(
            "sample_id", "rname", "numreads"
        ),
        ["numreads"],
    )
    numreads = col("numreads")
    finished = col("finished")
    return (
        join_lookup(reads, binned_contigs, ["rname"], "left")
        .groupBy("sample_id")
        .agg(
            total(numreads).alias("mapped_reads"),
            total(when(finished.isNotNull(), numreads)).alias("binned_reads"),
            total(when(finished, numreads)).alias("catalog_reads"),
        )
        .withColumn("binned_fraction", try_divide("binned_reads", "mapped_reads"))
        .withColumn("catalog_fraction", try_divide("catalog_reads", "mapped_reads"))
    )


def find_source_gaps(
    coverage: DataFrame,
    assignments: DataFrame,
    summaries: DataFrame,
    taxonomy: DataFrame,
) -> DataFrame:
    """Find bins from any source that lack contigs, coverage, a summary or a classification."""
    covered_contigs = (
        coverage.selectExpr("rname AS contig", "true AS covered").dropna().distinct()
    )
    memberships = assignments.selectExpr("bin AS mag_id", "contig").distinct()
    source_flags = [
        join_lookup(memberships, covered_contigs, ["contig"], "left").selectExpr(
            "mag_id",
            "contig IS NOT NULL AS contigs",
            "contig IS NOT NULL AND covered IS NULL AS uncovered_contigs",
        ),
        summaries.selectExpr(
            "bin AS mag_id", "line_id", "true AS summary_lines"
        ).distinct(),
        taxonomy.selectExpr(
            "user_genome mag_id", "line_id", "true AS taxonomy_lines"
        ).distinct(),
    ]
    count_columns = ("contigs", "uncovered_contigs", "summary_lines", "taxonomy_lines")
    return (
        union_by_name(source_flags)
        .filter("mag_id IS NOT NULL")
        .groupBy("mag_id")
        .agg(*[count_if(name).alias(name) for name in count_columns])
        .filter(
            "least(contigs, summary_lines, taxonomy_lines) = 0 OR uncovered_contigs > 0"
        )
    )


def summarize_study_progress(
    registry: DataFrame,
    read_files: DataFrame,
    coverage: DataFrame,
    assignments: DataFrame,
    mag_table: DataFrame,
) -> DataFrame:
    """Count each study's registered samples with reads, coverage, bins and a MAG table genome."""
    runs = infer_run_layouts(read_files).selectExpr(
        "accession AS run_accession", "layout != 'none' AS with_reads"
    )
    covered_samples = coverage.selectExpr(
        "sample_id", "true AS with_coverage"
    ).distinct()
    bins = assignments.dropna(subset=["contig", "bin"]).selectExpr(
        "sample_id", "bin AS mag_id"
    )
    binned_samples = (
        _with_finished_flag(bins.distinct(), mag_table)
        .groupBy("sample_id")
        .agg(lit(True).alias("with_bins"), bool_or("finished").alias("with_mags"))
    )
    steps = ("with_reads", "with_coverage", "with_bins", "with_mags")
    return (
        join_lookup(registry, runs, ["run_accession"], "left")
        .join(covered_samples, "sample_id", "left")
        .join(binned_samples, "sample_id", "left")
        .groupBy(study_or_unknown().alias("study_id"))
        .agg(
            count("*").alias("samples"), *[count_if(step).alias(step) for step in steps]
        )
    )


def _with_finished_flag(df: DataFrame, mag_table: DataFrame) -> DataFrame:
    """Add a `finished` flag indicating whether the row's `mag_id` is in the MAG table."""
    finished_mags = mag_table.selectExpr("mag_id", "true AS finished").distinct()
    return join_lookup(df, finished_mags, ["mag_id"], "left").fillna(
        {"finished": False}
    )
