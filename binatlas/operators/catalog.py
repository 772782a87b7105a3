"""Build the MAG table: size, score, abundance, lineage and closest reference genome per bin."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, row_number

from binatlas.functions.lineage import RANKS
from binatlas.functions.text import concat_matching_labels
from binatlas.operators import metrics
from binatlas.operators.binning import count_assignments, get_first_scores
from binatlas.operators.taxonomy import ANNOTATION_COLUMNS, parse_annotations
from binatlas.primitives.joins import join_lookup
from binatlas.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)

GENOME_COLUMNS = ("mag_id", "genome_size", "bin_score", "relative_abundance")
MAG_COLUMNS = (*GENOME_COLUMNS, *ANNOTATION_COLUMNS)
# Maps each cause in the rejection report to the columns it checks for nulls.
REJECTION_CAUSES = {
    "removed": MAG_COLUMNS,
    "no_score": ("bin_score",),
    "no_abundance": ("relative_abundance",),
    "no_rank": RANKS,
    "no_reference": ("closest_reference_genome_id",),
    "no_ani": ("closest_reference_genome_ani",),
}


@dataclass(frozen=True)
class Catalog:
    """A computed MAG table, along with the rows rejected as incomplete."""

    table: DataFrame
    rejected: DataFrame
    counts: dict[str, int]


def build_mag_table(
    coverage: DataFrame,
    binning: DataFrame,
    taxonomy: DataFrame,
    scores: DataFrame | None = None,
    score_order: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the 13-column MAG table and log how many incomplete rows were dropped.

    `coverage` requires `rname`, `endpos` and `numreads`. If it has a `sample_id` column, abundance
    is the sum of a bin's per-sample read shares; otherwise it is its share of all binned reads.
    `binning` requires `contig` and `bin`. It also supplies `bin_score` unless `scores` is given.
    Each bin's score comes from its first row by `score_order` (default: load order).
    `taxonomy` requires `user_genome`, `classification`, `closest_genome_reference` and
    `closest_genome_ani`. A genome classified twice produces two rows.

    Measures may be strings or numbers. Raises ValueError if a required column is missing.
    """
    return compute_catalog(
        build_mag_candidates(coverage, binning, taxonomy, scores, score_order)
    ).table


def compute_catalog(candidates: DataFrame) -> Catalog:
    """Materialize `build_mag_candidates` output once, counting incomplete rows in the same pass."""
    materialized, counts = materialize_with_metrics(
        candidates.select(*MAG_COLUMNS), **_rejection_count_exprs()
    )
    logger.info(
        "Dropped %d of %d genome rows as incomplete", counts["removed"], counts["total"]
    )
    return Catalog(
        filter_complete_mags(materialized), rejected_mags(materialized), counts
    )


def build_mag_candidates(
    coverage: DataFrame,
    binning: DataFrame,
    taxonomy: DataFrame,
    scores: DataFrame | None = None,
    score_order: Sequence[str] | None = None,
) -> DataFrame:
    """Build the lazy plan for `build_mag_table`, before incomplete rows are dropped."""
    assignment_counts = count_assignments(binning)
    genomes = compute_genome_metrics(
        metrics.sum_lengths(metrics.get_contig_lengths(coverage), assignment_counts),
        metrics.sum_reads(metrics.get_contig_reads(coverage), assignment_counts),
        get_first_scores(binning if scores is None else scores, score_order),
    )
    return annotate_genomes(genomes, parse_annotations(taxonomy))


def compute_genome_metrics(
    sizes: DataFrame, bin_reads: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return one row per bin in `sizes`, with its score and abundance where available."""
    return (
        sizes.join(metrics.relative_abundance(bin_reads), "mag_id", "left")
        .join(scores, "mag_id", "left")
        .select(*GENOME_COLUMNS)
    )


def annotate_genomes(genomes: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return one row per genome and classification, with null annotations if unclassified.

    This is logically a left join, but Spark cannot split skewed partitions on the right side of
    one. It is written as an inner join in which unclassified genomes match a single all-null row,
    so a genome with many classifications can be spread across tasks.
    """
    keyed_annotations = annotations.filter("mag_id IS NOT NULL").withColumnRenamed(
        "mag_id", "classified"
    )
    classified_ids = keyed_annotations.select("classified").distinct()
    keyed_genomes = genomes.join(classified_ids, expr("mag_id = classified"), "left")
    null_row = genomes.sparkSession.range(0, 1, 1, 1).drop("id")
    padded_annotations = keyed_annotations.unionByName(
        null_row, allowMissingColumns=True
    )
    return join_lookup(keyed_genomes, padded_annotations, ["classified"]).drop(
        "classified"
    )


def filter_complete_mags(candidates: DataFrame) -> DataFrame:
    """Keep rows with all 13 columns non-null. Empty strings, e.g. unnamed species, are allowed."""
    return candidates.filter(~_any_null(MAG_COLUMNS)).select(*MAG_COLUMNS)


def rejected_mags(candidates: DataFrame) -> DataFrame:
    """Return the rows `filter_complete_mags` drops, listing null columns in `missing_columns`."""
    missing_columns = concat_matching_labels(
        {name: col(name).isNull() for name in MAG_COLUMNS}
    )
    rejected = candidates.filter(_any_null(MAG_COLUMNS))
    return rejected.select(*MAG_COLUMNS, missing_columns.alias("missing_columns"))


def build_rejection_report(candidates: DataFrame) -> DataFrame:
    """Return a single row of candidate counts: total, dropped, and per rejection cause."""
    return candidates.agg(
        *[count.alias(name) for name, count in _rejection_count_exprs().items()]
    )


def sort_for_output(table: DataFrame) -> DataFrame:
    """Sort lexicographically by `mag_id`, so that `bin.10` precedes `bin.2`.

    The annotation columns break ties, which makes the order deterministic and lets a genome with
    many classifications span several partitions.
    """
    return table.orderBy("mag_id", *ANNOTATION_COLUMNS)


def preview_catalog(candidates: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` complete rows by `mag_id` and load order, numbered in `row_no`."""
    order_by = [
        "mag_id",
        *(["line_id"] if "line_id" in candidates.columns else ANNOTATION_COLUMNS),
    ]
    head = candidates.filter(~_any_null(MAG_COLUMNS)).orderBy(*order_by).limit(num_rows)
    return head.select(
        row_number().over(Window.orderBy(*order_by)).alias("row_no"), *MAG_COLUMNS
    )


def _rejection_count_exprs() -> dict[str, Column]:
    cause_counts = {
        cause: count_if(_any_null(columns))
        for cause, columns in REJECTION_CAUSES.items()
    }
    return {"total": F.count("*"), **cause_counts}


def _any_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))
