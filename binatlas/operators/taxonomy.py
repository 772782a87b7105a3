"""Genome classifications: ranks, history, conflicts, novelty and related reference genomes."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    min_by,
    row_number,
    size,
    split,
    struct,
    transform,
    when,
)

from binatlas.functions.lineage import RANKS, split_lineage
from binatlas.functions.numbers import to_number
from binatlas.functions.text import is_null_or_empty, null_to_empty, trim_whitespace
from binatlas.primitives.columns import parse_numeric_column, select_columns
from binatlas.primitives.components import find_connected_components
from binatlas.primitives.joins import with_group_aggregates
from binatlas.primitives.ordering import scan_in_order
from binatlas.primitives.picking import WRITE_ORDER, latest_row

TAXONOMY_COLUMNS = (
    "user_genome",
    "classification",
    "closest_genome_reference",
    "closest_genome_ani",
)
ANNOTATION_COLUMNS = (
    *RANKS,
    "closest_reference_genome_id",
    "closest_reference_genome_ani",
)
# Minimum average nucleotide identity (ANI), in percent, for two genomes to count as one species.
SPECIES_ANI = 95.0


def parse_annotations(taxonomy: DataFrame) -> DataFrame:
    """Parse each classification into `mag_id`, seven ranks, the closest reference and its ANI.

    `line_id` and `written_at` are preserved if present.
    """
    rows = select_columns(taxonomy, "taxonomy", TAXONOMY_COLUMNS, optional=WRITE_ORDER)
    order_columns = [name for name in WRITE_ORDER if name in rows.columns]
    return rows.withColumn("ranks", split_lineage("classification")).select(
        *order_columns,
        col("user_genome").alias("mag_id"),
        "ranks.*",
        col("closest_genome_reference").alias("closest_reference_genome_id"),
        parse_numeric_column(rows, "closest_genome_ani").alias(
            "closest_reference_genome_ani"
        ),
    )


def get_latest_classifications(taxonomy: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from each genome's latest row, even if an older row is more complete."""
    rows = taxonomy.filter("user_genome IS NOT NULL").select(
        "user_genome", *WRITE_ORDER, *columns
    )
    return latest_row(rows, ["user_genome"])


def get_latest_annotations(taxonomy: DataFrame) -> DataFrame:
    """Apply `parse_annotations` to each genome's latest classification."""
    return parse_annotations(
        get_latest_classifications(taxonomy, *TAXONOMY_COLUMNS[1:])
    )


def build_lineage_history(taxonomy: DataFrame) -> DataFrame:
    """Build a slowly changing dimension (SCD Type 2) table of each genome's lineage.

    Reverting to an earlier lineage creates a new version. `calls` counts the distinct source rows
    in a version, and `valid_to` is null for the current version.
    """
    classifications = (
        taxonomy.filter("user_genome IS NOT NULL")
        .select(col("user_genome").alias("mag_id"), *WRITE_ORDER, "classification")
        .distinct()
    )
    numbered = scan_in_order(
        classifications,
        ["mag_id"],
        WRITE_ORDER,
        {"calls": lit(1)},
        previous=col("classification"),
    )
    version_starts = numbered.filter(
        "calls_before = 0 OR previous IS DISTINCT FROM classification"
    )
    versions = scan_in_order(
        version_starts,
        ["mag_id"],
        WRITE_ORDER,
        {"versions": lit(1)},
        following=struct("written_at", "calls_before"),
    )
    return versions.selectExpr(
        "mag_id",
        "int(versions_before + 1) AS version_no",
        "classification",
        "written_at AS valid_from",
        "following.written_at AS valid_to",
        "coalesce(following.calls_before, calls_total) - calls_before AS calls",
    )


def find_lineage_conflicts(latest_annotations: DataFrame) -> DataFrame:
    """Find taxa with multiple parents in `get_latest_annotations` output, one row per parent."""
    parent_edges = [
        struct(
            lit(rank).alias("taxon_rank"),
            col(rank).alias("taxon"),
            col(parent).alias("parent_taxon"),
        )
        for parent, rank in pairwise(RANKS)
    ]
    edge_counts = (
        latest_annotations.select(inline(array(*parent_edges)))
        .filter("taxon != '' AND parent_taxon != ''")
        .groupBy("taxon_rank", "taxon", "parent_taxon")
        .agg(count("*").alias("genomes"))
    )
    return (
        with_group_aggregates(
            edge_counts,
            ["taxon_rank", "taxon"],
            parents=count("*"),
            majority=min_by("parent_taxon", struct(-col("genomes"), "parent_taxon")),
        )
        .filter("parents > 1")
        .selectExpr(*edge_counts.columns, "parent_taxon = majority AS is_majority")
    )


def summarize_novelty(latest_annotations: DataFrame) -> DataFrame:
    """Aggregate `get_latest_annotations` output by phylum and first unnamed rank (or `none`)."""
    first_unnamed_rank = coalesce(
        *[when(is_null_or_empty(col(rank)), rank) for rank in RANKS], lit("none")
    )
    ani = col("closest_reference_genome_ani")
    summary = latest_annotations.groupBy(
        null_to_empty("Phylum").alias("phylum"), first_unnamed_rank.alias("novel_rank")
    ).agg(
        count("*").alias("genomes"),
        count_if(ani < SPECIES_ANI).alias("below_species_ani"),
        avg(ani).alias("mean_ani"),
    )
    phylum_share = col("genomes") / F.sum("genomes").over(Window.partitionBy("phylum"))
    return summary.withColumn("phylum_share", phylum_share).select(
        "phylum",
        "novel_rank",
        "genomes",
        "phylum_share",
        "below_species_ani",
        "mean_ani",
    )


def rank_reference_hits(taxonomy: DataFrame) -> DataFrame:
    """Rank the reference hits in each genome's latest classification by descending best ANI.

    A genome's hits come from a single row, so that row's size bounds the window partition.
    """
    hits = (
        _extract_reference_candidates(taxonomy)
        .filter("reference_id != ''")
        .repartition("mag_id")
        .groupBy("mag_id", "reference_id")
        .agg(F.max("ani").alias("ani"))
        .filter("ani IS NOT NULL")
    )
    rank_window = Window.partitionBy("mag_id").orderBy(desc("ani"), "reference_id")
    return hits.withColumn("hit_rank", row_number().over(rank_window))


def cluster_species(taxonomy: DataFrame, min_ani: float = SPECIES_ANI) -> DataFrame:
    """Cluster genomes that share reference hits with ANI >= `min_ani`, ignoring taxon names."""
    is_match = (col("ani") >= min_ani) & (col("reference_id") != "")
    matches = _extract_reference_candidates(taxonomy).select(
        "mag_id", when(is_match, col("reference_id")).alias("reference_id")
    )
    return find_connected_components(matches, "mag_id", "reference_id").toDF(
        "mag_id", "cluster_id", "cluster_genomes", "cluster_references"
    )


def _extract_reference_candidates(taxonomy: DataFrame) -> DataFrame:
    """Return unvalidated `(mag_id, reference_id, ani)` rows for the closest and related references.

    Related entries are `;`-delimited, with the format `id, species, radius, ANI, aligned fraction`.
    Entries without exactly five fields are dropped.
    """

    def build_candidate(reference_id: Column, ani: Column) -> Column:
        return struct(
            reference_id.alias("reference_id"), ani.cast("string").alias("ani")
        )

    latest = get_latest_classifications(
        taxonomy,
        "closest_genome_reference",
        "closest_genome_ani",
        "other_related_references",
    )
    entries = transform(
        split(null_to_empty("other_related_references"), ";"),
        lambda entry: split(entry, ","),
    )
    related = transform(
        F.filter(entries, lambda entry: size(entry) == 5),
        lambda entry: build_candidate(entry[0], entry[3]),
    )
    closest = build_candidate(
        col("closest_genome_reference"), col("closest_genome_ani")
    )
    return latest.select("user_genome", inline(array_append(related, closest))).select(
        col("user_genome").alias("mag_id"),
        trim_whitespace(col("reference_id")).alias("reference_id"),
        to_number(col("ani")).alias("ani"),
    )
