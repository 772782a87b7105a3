"""Predict sample biomes from genus composition to impute missing labels and detect wrong ones."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, expr, least, lit, right, when

from binatlas.learning.centroids import compute_centroids, compute_hellinger_features
from binatlas.learning.evaluation import EvaluationResult, data_split
from binatlas.primitives.joins import join_lookup
from binatlas.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)


def classify_biomes(genera: DataFrame, registry: DataFrame) -> EvaluationResult:
    """Predict each sample's biome with a nearest-centroid classifier using Hellinger distance.

    Labelled samples whose ID ends in 0 or 5 form the test set, and the score is the test accuracy.
    Centroids need only one pass over the samples and are robust to a few incorrect labels.
    """
    features = materialize(compute_hellinger_features(genera))
    is_held_out = right("sample_id", lit(1)).isin("0", "5")
    samples = (
        features.select("sample_id")
        .distinct()
        .join(registry.select("sample_id", "biome"), "sample_id", "left")
        .withColumn("data_split", data_split(col("biome"), is_held_out))
    )
    train_labels = samples.filter("data_split = 'train'").selectExpr(
        "sample_id", "biome AS label"
    )
    model = materialize(compute_centroids(features, train_labels))

    is_test = col("data_split") == "test"
    predictions, metrics = materialize_with_metrics(
        predict_biomes(samples, features, model),
        test_rows=count_if(is_test),
        score=avg(when(is_test, expr("double(biome = predicted_biome)"))),
    )
    logger.info("Biome accuracy on %(test_rows)d held-out samples: %(score)s", metrics)
    return EvaluationResult(predictions, **metrics)


def predict_biomes(
    samples: DataFrame, features: DataFrame, model: DataFrame
) -> DataFrame:
    """Add `predicted_biome`, the label of the nearest centroid in `model` (see `compute_centroids`).

    Squared distances omit the sample's squared norm, which is constant across centroids. For a
    centroid with no genus in common with the sample, only the centroid's squared norm remains, so
    among those centroids only the one with the smallest norm can be nearest.
    """
    min_norm_centroid = model.agg(expr("min((squared_norm AS excess, label))")).scalar()
    nearest_centroids = (
        join_lookup(features, model, ["taxon"])
        .groupBy("sample_id", "label")
        .agg(expr("max(squared_norm) - 2 * sum(value * mean) AS excess"))
        .groupBy("sample_id")
        .agg(expr("min((excess, label)) AS nearest"))
    )
    prediction = least(col("nearest"), min_norm_centroid)["label"].alias(
        "predicted_biome"
    )
    return samples.join(nearest_centroids, "sample_id", "left").select(
        *samples.columns, prediction
    )
