"""Genus prevalence and differential abundance within each biome."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, rank

from binatlas.ecology.profiles import filter_named_taxa
from binatlas.functions.statistics import two_sided_normal_p
from binatlas.operators.studies import trial_samples
from binatlas.primitives.joins import join_lookup
from binatlas.primitives.ordering import scan_in_order
from binatlas.scratch import materialize


def compute_genus_prevalence(
    genus_profile: DataFrame, registry: DataFrame, core_prevalence: float = 0.5
) -> DataFrame:
    """Compute the per-biome prevalence of each named genus in a `build_rank_profile` result."""
    biome_profile = genus_profile.join(
        registry.filter("biome IS NOT NULL"), "sample_id"
    )
    sample_counts = biome_profile.groupBy("biome").agg(
        count_distinct("sample_id").alias("samples")
    )
    genus_stats = (
        filter_named_taxa(biome_profile)
        .groupBy("biome", col("taxon").alias("genus"))
        .agg(
            count("*").alias("samples_present"),
            count_distinct("study_id").alias("studies"),
            F.sum("share").alias("shares"),
        )
    )
    return (
        genus_stats.join(sample_counts, "biome")
        .withColumn("prevalence", expr("samples_present / samples"))
        .withColumn("mean_share", expr("shares / samples"))
        .withColumn("is_core", col("prevalence") >= core_prevalence)
        .drop("shares", "samples")
    )


def compute_differential_abundance(
    genus_profile: DataFrame, registry: DataFrame
) -> DataFrame:
    """Run a Mann-Whitney U test of treated vs. control samples per biome and named genus.

    `p_value` is two-sided and uses the normal approximation with tie correction. `q_value` is its
    Benjamini-Hochberg adjustment within the biome. A biome needs at least two samples in each arm.

    Avoids generating sample pairs or zero rows for absent genera: U is derived from cumulative
    counts over the distinct abundances, and the zeros form one tie group of known size.
    """
    samples = trial_samples(registry).filter("biome IS NOT NULL")
    trial_profile = materialize(
        genus_profile.join(samples, "sample_id").select(
            "biome", "sample_id", "treated", "taxon", "share"
        )
    )
    arm_count_exprs = [
        expr("count_if(treated) AS t"),
        expr("count_if(NOT treated) AS c"),
    ]
    arm_sizes = (
        trial_profile.select("biome", "sample_id", "treated")
        .distinct()
        .groupBy("biome")
        .agg(*arm_count_exprs)
        .filter("t >= 2 AND c >= 2")
        .toDF("biome", "n_treated", "n_control")
    )
    tie_groups = (
        filter_named_taxa(trial_profile)
        .groupBy("biome", "taxon", "share")
        .agg(*arm_count_exprs)
    )
    nonzero_stats = (
        scan_in_order(tie_groups, ["biome", "taxon"], ["share"], {"c": col("c")})
        .groupBy("biome", col("taxon").alias("genus"))
        .agg(
            expr("sum(t) AS t"),
            expr("sum(c) AS c"),
            expr("sum(t * (c_before + c / 2)) AS u"),
            expr("sum(pow(t + c, 3) - (t + c)) AS ties"),
        )
    )
    test_results = (
        join_lookup(nonzero_stats, arm_sizes, ["biome"])
        .selectExpr(
            "*",
            "double(n_treated + n_control) AS n",
            "double(n_treated) * n_control AS pairs",
            "n_treated + n_control - t - c AS zeros",
            "u + (n_control - c) * (t + (n_treated - t) / 2) AS u_stat",
        )
        .withColumn("ties", expr("ties + pow(zeros, 3) - zeros"))
        .withColumn("variance", expr("pairs / 12 * (n + 1 - ties / (n * (n - 1)))"))
        .withColumn(
            "z", expr("if(variance > 0, (u_stat - pairs / 2) / sqrt(variance), 0)")
        )
        .withColumn("p_value", two_sided_normal_p(col("z")))
        .select("biome", "genus", "n_treated", "n_control", "u_stat", "p_value")
    )
    return _add_q_values(test_results)


def _add_q_values(test_results: DataFrame) -> DataFrame:
    """Add Benjamini-Hochberg q-values per biome. Each window partition has one row per genus."""
    desc_window = Window.partitionBy("biome").orderBy(desc("p_value"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_tests = count("*").over(full_window)
    scaled_p_value = (
        col("p_value") * num_tests / (num_tests + 1 - rank().over(desc_window))
    )
    adjusted = test_results.withColumn("q_value", scaled_p_value)
    return adjusted.withColumn("q_value", F.min("q_value").over(desc_window))
