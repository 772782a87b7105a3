"""Sparse sample feature vectors and their centroids, as long-format DataFrames."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, sqrt

from binatlas.ecology.profiles import filter_named_taxa


def compute_hellinger_features(profile: DataFrame) -> DataFrame:
    """Return `(sample_id, taxon, value)` with the square root of each named taxon's `share`.

    Euclidean distance on these values is the Hellinger distance, which suits compositional data
    because it keeps a few abundant taxa from dominating.
    """
    return filter_named_taxa(profile).select(
        "sample_id", "taxon", sqrt("share").alias("value")
    )


def compute_centroids(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the mean feature vector per label in `(sample_id, label)`, treating absent taxa as 0.

    Returns one row per label and taxon with `mean` and the label's `members` and `squared_norm`.
    """
    label_counts = labels.groupBy("label").agg(count("*").alias("members"))
    return (
        features.join(labels, "sample_id")
        .groupBy("label", "taxon")
        .agg(F.sum("value").alias("total"))
        .join(label_counts, "label")
        .selectExpr("label", "taxon", "members", "total / members AS mean")
        .withColumn(
            "squared_norm", expr("sum(mean * mean)").over(Window.partitionBy("label"))
        )
    )
