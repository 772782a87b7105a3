"""Cluster samples into community types by genus composition."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    from_json,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from binatlas.learning.centroids import compute_centroids, compute_hellinger_features
from binatlas.primitives.joins import join_lookup
from binatlas.primitives.ordering import index_distinct_values
from binatlas.scratch import materialize
from binatlas.session import run_in_parallel

logger = logging.getLogger(__name__)

# Iteration limit for k-means. A warning is logged if the best model reaches it.
MAX_ITERATIONS = 300


def cluster_community_types(
    genera: DataFrame, num_clusters: int = 5, num_restarts: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster samples with k-means on Hellinger features, using the best of several restarts.

    Returns each sample's cluster, the cluster size and the squared distance to the centroid.
    """
    features = materialize(compute_hellinger_features(genera))
    labels = materialize(
        _run_kmeans(features, num_clusters, range(seed, seed + num_restarts))
    )
    squared_distance = expr(
        "greatest(sum(value * (value - 2 * mean)) + max(squared_norm), 0)"
    )
    return (
        join_lookup(
            features.join(labels, "sample_id"),
            compute_centroids(features, labels),
            ["label", "taxon"],
        )
        .groupBy("sample_id", "label", "members")
        .agg(squared_distance)
        .toDF("sample_id", "community_type", "type_samples", "squared_distance")
    )


def _run_kmeans(features: DataFrame, num_clusters: int, seeds: range) -> DataFrame:
    taxon_index, dimensions = index_distinct_values(features, "taxon")
    if not dimensions:
        return features.selectExpr("sample_id", "0 AS label")
    vectors = materialize(
        _build_sparse_vectors(join_lookup(features, taxon_index, ["taxon"]), dimensions)
    )

    def fit_model(seed: int) -> KMeansModel:
        # Each initialization step finds a new distinct vector, if any, even with many duplicates.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            maxIter=MAX_ITERATIONS,
            tol=1e-3,
        )
        return kmeans.fit(vectors)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    models = run_in_parallel(
        features.sparkSession, *[partial(fit_model, seed) for seed in seeds]
    )
    best_model = max(models, key=score_model)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        logger.warning(
            "The community types had not settled after %d iterations", MAX_ITERATIONS
        )
    return best_model.transform(vectors).selectExpr("sample_id", "prediction AS label")


def _build_sparse_vectors(indexed_features: DataFrame, dimensions: int) -> DataFrame:
    """Build one sparse feature vector per sample.

    MLlib has no expression for creating a sparse vector, but can parse one from JSON in the JVM.
    """
    vector_struct = expr(
        f"(0 AS type, {dimensions} AS size, cells.slot AS indices, cells.value AS values)"
    )
    parsed = from_json(
        to_json(struct(vector_struct.alias("features"))),
        StructType().add("features", VectorUDT()),
    )
    return (
        indexed_features.groupBy("sample_id")
        .agg(sort_array(collect_list(struct("slot", "value"))).alias("cells"))
        .select("sample_id", parsed["features"].alias("features"))
    )
