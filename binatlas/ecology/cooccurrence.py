"""Genus co-occurrence network analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from binatlas.primitives.gram import SparseMatrix
from binatlas.primitives.pagerank import pagerank


def compute_genus_cooccurrence(
    genus_profile: DataFrame, min_samples: int = 5
) -> DataFrame:
    """Find pairs of named genera that co-occur in at least `min_samples` samples.

    `genus_profile` is a `build_rank_profile` result. `jaccard` is the Jaccard index of the two
    sample sets. `lift` is the ratio of observed co-occurrence to that expected under independence.
    Counts come from the Gram matrix of the presence/absence matrix.
    """
    presence = SparseMatrix.of(genus_profile, "sample_id", "taxon", lit(1.0))
    prevalence = presence.cells.groupBy("column").count()
    return (
        presence.gram()
        .selectExpr("column_a AS genus_a", "column_b AS genus_b", "product AS together")
        .filter("genus_a != '' AND genus_a < genus_b")
        .filter(col("together") >= min_samples)
        .join(prevalence.toDF("genus_a", "samples_a"), "genus_a")
        .join(prevalence.toDF("genus_b", "samples_b"), "genus_b")
        .withColumn("samples", presence.row_count().scalar())
        .selectExpr(
            "genus_a",
            "genus_b",
            "samples_a",
            "samples_b",
            "bigint(together) AS samples_both",
            "together / (samples_a + samples_b - together) AS jaccard",
            "together * samples / (double(samples_a) * samples_b) AS lift",
        )
    )


def compute_genus_centrality(cooccurrence: DataFrame) -> DataFrame:
    """Compute genus PageRank over co-occurrence edges with lift > 1, weighted by Jaccard index.

    Central genera are candidates for keystone taxa.
    """
    edges = cooccurrence.filter("lift > 1").select("genus_a", "genus_b", "jaccard")
    return pagerank(edges.toDF("a", "b", "weight")).toDF(
        "genus", "neighbours", "centrality"
    )
