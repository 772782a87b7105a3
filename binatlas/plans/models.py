"""Queries that fit a model on the loaded tables and apply it."""

from pyspark.sql import DataFrame, SparkSession

from binatlas.learning import community_types as clustering
from binatlas.learning.association_network import build_association_network
from binatlas.learning.biome_classifier import classify_biomes
from binatlas.learning.coabundance import compare_with_existing_bins, propose_bins
from binatlas.learning.ordination import compute_pca_ordination
from binatlas.learning.score_imputation import impute_bin_scores
from binatlas.plans.community import rank_profile
from binatlas.sources.tables import Tables


def biome_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's registered biome and the biome predicted from its genus profile."""
    registry = Tables(spark, data_dir).registry
    return classify_biomes(rank_profile(spark, data_dir), registry).predictions


def community_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the samples into five community types."""
    return clustering.cluster_community_types(rank_profile(spark, data_dir))


def sample_ordination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each sample's family profile onto the first two principal components."""
    return compute_pca_ordination(rank_profile(spark, data_dir, "Family"))


def bin_score_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bin's reported score and the score predicted from its marker genes."""
    return impute_bin_scores(Tables(spark, data_dir).summaries).predictions


def coabundance_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a bin for each contig from depth alone and compare with the existing bins."""
    tables = Tables(spark, data_dir)
    return compare_with_existing_bins(propose_bins(tables.coverage), tables.assignments)


def genus_association_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate direct associations between genera, controlling for biome and study."""
    return build_association_network(
        rank_profile(spark, data_dir), Tables(spark, data_dir).registry
    )
