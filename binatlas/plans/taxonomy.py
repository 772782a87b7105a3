"""Queries on the taxonomic classifications of genomes."""

from pyspark.sql import DataFrame, SparkSession

from binatlas import storage
from binatlas.functions.lineage import split_lineage
from binatlas.jobs.upserts import LatestTaxonomyTable, split_into_backfill_batches
from binatlas.operators import taxonomy
from binatlas.scratch import new_scratch_path
from binatlas.sources.sinks import write_parquet
from binatlas.sources.tables import Tables


def lineage_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each lineage into seven rank columns, keeping the original string."""
    lineages = Tables(spark, data_dir).taxonomy.select("line_id", "classification")
    return lineages.withColumn("ranks", split_lineage("classification")).select(
        *lineages.columns, "ranks.*"
    )


def gtdb_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each classification into seven ranks, the closest reference genome and its ANI."""
    return taxonomy.parse_annotations(Tables(spark, data_dir).taxonomy).drop(
        "written_at"
    )


def current_taxonomy(
    spark: SparkSession, data_dir: str, batches: int = 2, output: str | None = None
) -> DataFrame:
    """Upsert all classifications in batches, keeping the latest record per genome."""
    path = storage.join_path(
        output or new_scratch_path(spark, "upserts"), "current_taxonomy"
    )
    target = LatestTaxonomyTable(spark, path)
    for batch in split_into_backfill_batches(Tables(spark, data_dir).taxonomy, batches):
        target.upsert(target.table.next_batch_id(), batch)
    return target.read().drop("written_at")


def taxonomy_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each genome's lineage history with validity intervals (SCD Type 2)."""
    history = taxonomy.build_lineage_history(Tables(spark, data_dir).taxonomy)
    output = output or new_scratch_path(spark, "history")
    return write_parquet(history, storage.join_path(output, "taxonomy_history.parquet"))


def lineage_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxa with multiple parents, a sign of mixed taxonomy versions."""
    latest_annotations = taxonomy.get_latest_annotations(
        Tables(spark, data_dir).taxonomy
    )
    return taxonomy.find_lineage_conflicts(latest_annotations)


def taxonomic_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize genomes with an unnamed species, genus or higher rank, grouped by phylum."""
    return taxonomy.summarize_novelty(
        taxonomy.get_latest_annotations(Tables(spark, data_dir).taxonomy)
    )


def related_reference_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each genome's reference hits by descending ANI."""
    return taxonomy.rank_reference_hits(Tables(spark, data_dir).taxonomy)


def ani_species_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster genomes at the species level by their shared reference hits."""
    return taxonomy.cluster_species(Tables(spark, data_dir).taxonomy)
