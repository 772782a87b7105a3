"""Queries on the composition and diversity of sample communities."""

from pyspark.sql import DataFrame, SparkSession

from binatlas.ecology import biomes, cooccurrence, distances, profiles, timeline
from binatlas.ecology.rarefaction import rarefy
from binatlas.ecology.similarity import find_similar_samples
from binatlas.jobs.abundance_matrix import export_abundance_matrix
from binatlas.plans.metrics import reads_per_bin
from binatlas.scratch import new_scratch_path
from binatlas.sources.tables import Tables


def rank_profile(spark: SparkSession, data_dir: str, rank: str = "Genus") -> DataFrame:
    """Compute each sample's taxonomic composition at the given rank."""
    taxonomy = Tables(spark, data_dir).taxonomy
    return profiles.build_rank_profile(reads_per_bin(spark, data_dir), taxonomy, rank)


def taxon_abundance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's taxonomic composition at all seven ranks."""
    return profiles.build_taxon_profile(
        reads_per_bin(spark, data_dir), Tables(spark, data_dir).taxonomy
    )


def phylum_abundance_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sample-by-phylum abundance matrix and return its cells."""
    output = output or new_scratch_path(spark, "phylum-matrix")
    return export_abundance_matrix(
        rank_profile(spark, data_dir, "Phylum"), "Phylum", output
    )


def top_mags_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most abundant genomes in each sample."""
    return profiles.get_top_genomes(
        reads_per_bin(spark, data_dir), Tables(spark, data_dir).taxonomy
    )


def alpha_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute community richness and evenness for each sample."""
    return profiles.compute_alpha_diversity(reads_per_bin(spark, data_dir))


def rarefied_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subsample each sample to 10,000 reads."""
    return rarefy(reads_per_bin(spark, data_dir))


def bray_curtis_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genus-level Bray-Curtis dissimilarity for each pair of samples within a study."""
    return distances.compute_bray_curtis_distances(
        rank_profile(spark, data_dir), Tables(spark, data_dir).registry
    )


def treatment_permanova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PERMANOVA to compare the treated and control communities in each study."""
    return distances.run_permanova(
        rank_profile(spark, data_dir), Tables(spark, data_dir).registry
    )


def core_genera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genus prevalence per biome and identify the core genera."""
    return biomes.compute_genus_prevalence(
        rank_profile(spark, data_dir), Tables(spark, data_dir).registry
    )


def differential_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare genus abundance between the treated and control samples of each biome."""
    registry = Tables(spark, data_dir).registry
    return biomes.compute_differential_abundance(
        rank_profile(spark, data_dir), registry
    )


def genus_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of genera that occur in the same samples."""
    return cooccurrence.compute_genus_cooccurrence(rank_profile(spark, data_dir))


def genus_network_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each genus in the co-occurrence network."""
    return cooccurrence.compute_genus_centrality(genus_cooccurrence(spark, data_dir))


def community_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute species gains and losses between each subject's consecutive samples."""
    species_profile = rank_profile(spark, data_dir, "Species")
    return timeline.compute_community_turnover(
        species_profile, Tables(spark, data_dir).registry
    )


def species_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly observed species per biome and sampling month."""
    species_profile = rank_profile(spark, data_dir, "Species")
    return timeline.compute_species_accumulation(
        species_profile, Tables(spark, data_dir).registry
    )


def similar_sample_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sample pairs with nearly identical species sets across the whole dataset."""
    return find_similar_samples(rank_profile(spark, data_dir, "Species"))
