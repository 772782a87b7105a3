"""Sample composition profiles by genome and by taxon.

`bin_reads` is the per-sample result of `count_reads_per_bin` and can be heavily skewed by a pooled
sample. A taxon profile has at most one row per sample and taxon, so its group sizes are bounded by
the taxonomy. The other modules rely on that bound.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
)

from binatlas.functions.lineage import RANKS, extract_rank_name
from binatlas.functions.text import null_to_empty
from binatlas.operators.metrics import reads_total
from binatlas.operators.taxonomy import get_latest_classifications
from binatlas.primitives.joins import join_lookup, with_group_aggregates


def build_taxon_profile(bin_reads: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Build profiles for all seven ranks, identified by `taxon_rank`. See `build_rank_profile`."""
    rank_structs = [
        struct(lit(rank).alias("taxon_rank"), null_to_empty(rank).alias("taxon"))
        for rank in RANKS
    ]
    detected_bins = _join_taxonomy_ranks(
        bin_reads.filter("reads_in_bin > 0"), taxonomy, RANKS
    )
    return _aggregate_by_taxon(
        detected_bins.select("*", inline(array(*rank_structs))),
        ["sample_id", "taxon_rank"],
    )


def build_rank_profile(
    bin_reads: DataFrame, taxonomy: DataFrame, rank: str
) -> DataFrame:
    """Aggregate bins with reads into `(sample_id, taxon, genomes, taxon_reads, share)` at `rank`.

    Uses each bin's latest classification. Bins without a name at that rank are grouped under the
    empty string, so each sample's relative abundances (`share`) sum to 1.
    """
    detected_bins = _join_taxonomy_ranks(
        bin_reads.filter("reads_in_bin > 0"), taxonomy, [rank]
    )
    return _aggregate_by_taxon(
        detected_bins.withColumn("taxon", null_to_empty(rank)), ["sample_id"]
    )


def filter_named_taxa(profile: DataFrame) -> DataFrame:
    return profile.filter("taxon != ''")


def get_top_genomes(
    bin_reads: DataFrame, taxonomy: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each sample's `top_n` most abundant genomes with their genus and species.

    Ties are broken by `mag_id`. Spark applies the window limit to each input partition before
    the shuffle.
    """
    abundance_window = Window.partitionBy("sample_id").orderBy(
        desc("reads_in_bin"), "mag_id"
    )
    top_genomes = (
        bin_reads.filter("reads_in_bin > 0")
        .withColumn("place", row_number().over(abundance_window))
        .filter(col("place") <= top_n)
        .join(reads_total(bin_reads), "sample_id")
        .withColumn("relative_abundance", try_divide("reads_in_bin", "reads_total"))
    )
    return _join_taxonomy_ranks(top_genomes, taxonomy, ["Genus", "Species"]).select(
        "sample_id",
        "place",
        "mag_id",
        "reads_in_bin",
        "relative_abundance",
        "Genus",
        "Species",
    )


def compute_alpha_diversity(bin_reads: DataFrame) -> DataFrame:
    """Compute per-sample richness, Shannon, Gini-Simpson, Pielou evenness and dominance."""
    detected_bins = bin_reads.filter("reads_in_bin > 0")
    return (
        with_group_aggregates(detected_bins, ["sample_id"], reads=F.sum("reads_in_bin"))
        .selectExpr("sample_id", "reads_in_bin / reads AS p")
        .groupBy("sample_id")
        .agg(
            expr("count(*) AS richness"),
            expr("abs(sum(p * ln(p))) AS shannon"),
            expr("1 - sum(p * p) AS simpson"),
            expr("try_divide(abs(sum(p * ln(p))), ln(count(*))) AS evenness"),
            expr("max(p) AS dominance"),
        )
    )


def _join_taxonomy_ranks(
    df: DataFrame, taxonomy: DataFrame, ranks: Sequence[str]
) -> DataFrame:
    taxon_lookup = get_latest_classifications(taxonomy, "classification").select(
        col("user_genome").alias("mag_id"),
        *[extract_rank_name(col("classification"), rank).alias(rank) for rank in ranks],
    )
    return join_lookup(df, taxon_lookup, ["mag_id"], "left")


def _aggregate_by_taxon(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    relative_abundance = col("taxon_reads") / F.sum("taxon_reads").over(
        Window.partitionBy(*group_keys)
    )
    return (
        df.groupBy(*group_keys, "taxon")
        .agg(count("*").alias("genomes"), F.sum("reads_in_bin").alias("taxon_reads"))
        .withColumn("share", relative_abundance)
    )
