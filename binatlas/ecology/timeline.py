"""Longitudinal analysis: species turnover per subject and accumulation per biome."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
)

from binatlas.ecology.profiles import filter_named_taxa
from binatlas.functions.text import empty_to_null
from binatlas.primitives.ordering import scan_in_order


def compute_community_turnover(
    species_profile: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count the named species gained, lost and retained since a subject's previous sample.

    `species_profile` is a `build_rank_profile` result. Same-day samples are ordered by `sample_id`.
    """
    visits = (
        species_profile.groupBy("sample_id")
        .agg(collect_list(empty_to_null(col("taxon"))).alias("taxa"))
        .join(
            registry.select("sample_id", "subject_id", "collected_on").dropna(),
            "sample_id",
        )
    )
    visit_struct = struct("sample_id", "collected_on", "taxa")
    return (
        scan_in_order(
            visits, ["subject_id"], ["collected_on", "sample_id"], previous=visit_struct
        )
        .filter("previous IS NOT NULL")
        .withColumn(
            "retained", expr("bigint(size(array_intersect(taxa, previous.taxa)))")
        )
        .selectExpr(
            "sample_id",
            "subject_id",
            "previous.sample_id AS previous_sample",
            "datediff(collected_on, previous.collected_on) AS days_between",
            "size(taxa) - retained AS gained",
            "size(previous.taxa) - retained AS lost",
            "retained",
        )
    )


def compute_species_accumulation(
    species_profile: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count observed and new named species per biome and month, with running totals.

    A plateau indicates that further sampling of the biome will find few new species.
    """
    group_keys = ["biome", "month_start"]
    sample_months = registry.selectExpr(
        "sample_id", "biome", "trunc(collected_on, 'month') AS month_start"
    )
    observations = species_profile.join(sample_months.dropna(), "sample_id")
    first_month = F.min("month_start").over(Window.partitionBy("biome", "taxon"))
    species_counts = (
        filter_named_taxa(observations)
        .select(*group_keys, "taxon")
        .distinct()
        .withColumn("is_new", col("month_start") == first_month)
        .groupBy(*group_keys)
        .agg(count("*").alias("species_seen"), count_if("is_new").alias("new_species"))
    )
    cumulative_window = Window.partitionBy("biome").orderBy("month_start")
    return (
        observations.groupBy(*group_keys)
        .agg(count_distinct("sample_id").alias("samples"))
        .join(species_counts, group_keys, "left")
        .fillna(0, ["species_seen", "new_species"])
        .withColumn("total_samples", F.sum("samples").over(cumulative_window))
        .withColumn("total_species", F.sum("new_species").over(cumulative_window))
    )
