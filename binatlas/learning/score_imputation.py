"""Bin score imputation from marker-gene counts, for genomes dropped due to a missing score."""

import logging
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    greatest,
    least,
    lit,
)

from binatlas.learning.evaluation import EvaluationResult, data_split
from binatlas.operators.binning import get_first_summaries
from binatlas.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)

MARKER_FEATURES = (
    "unique_scgs",
    "redundant_scgs",
    "scg_completeness",
    "scg_redundancy",
)
# Clipping bound far above any valid value. It only stops corrupt values overflowing when squared.
MAX_ABS_VALUE = 1e100


def impute_bin_scores(summaries: DataFrame) -> EvaluationResult:
    """Predict the score of every bin whose first summary has all four marker features.

    The model is a least-squares fit on the features and on the fraction of detected markers that
    are duplicated, which is how scores penalise contamination. Scored bins whose `line_id` is
    divisible by 5 form the test set, and the evaluation metric is the RMSE on that set.
    """
    max_magnitude = greatest(*map(F.abs, ["bin_score", *MARKER_FEATURES]))
    bins, metrics = materialize_with_metrics(
        get_first_summaries(summaries, ["bin_score", *MARKER_FEATURES])
        .dropna(subset=list(MARKER_FEATURES))
        .withColumn(
            "data_split", data_split(col("bin_score"), col("line_id") % 5 == 0)
        ),
        corrupt=count_if(max_magnitude > MAX_ABS_VALUE),
    )
    if metrics["corrupt"]:
        logger.warning(
            "%d bins have measures that count as %g", metrics["corrupt"], MAX_ABS_VALUE
        )
    duplication_ratio = expr(
        "least(greatest(redundant_scgs / greatest(unique_scgs, 1), 0), 1)"
    )
    features = [*map(_clip_column, MARKER_FEATURES), duplication_ratio]
    model = _fit_least_squares(
        bins.filter("data_split = 'train'"), features, _clip_column("bin_score")
    )
    predictions = bins.select(
        "mag_id", "bin_score", "data_split", model.alias("predicted_score")
    )

    test_count, rmse = (
        predictions.filter("data_split = 'test'")
        .agg(count("*"), expr("sqrt(avg(pow(predicted_score - bin_score, 2)))"))
        .first()
    )
    logger.info("Root mean squared error on %d held-out bins: %s", test_count, rmse)
    return EvaluationResult(predictions, test_count, rmse)


def _fit_least_squares(
    train_df: DataFrame, features: list[Column], target: Column
) -> Column:
    """Fit a linear model with intercept in one aggregation and return its prediction expression.

    The prediction is null if there are no training rows. Counts and percentages of the same markers
    are nearly collinear, so the fit uses the pseudo-inverse of the correlation matrix.
    """
    variables = [*features, target]
    row_count, means, covariances = train_df.agg(
        count("*"),
        array(*map(avg, variables)),
        array(*[covar_pop(a, b) for a, b in product(features, variables)]),
    ).first()
    if not row_count:
        return lit(None).cast("double")
    covariance = np.reshape(covariances, (len(features), len(variables)))
    stddevs = np.sqrt(np.diag(covariance))
    stddevs[stddevs == 0] = 1
    correlation = covariance[:, :-1] / np.outer(stddevs, stddevs)
    slopes = (
        np.linalg.pinv(correlation, 1e-10) @ (covariance[:, -1] / stddevs) / stddevs
    )
    terms = [
        (feature - mean) * slope
        for feature, mean, slope in zip(features, means, slopes.tolist())
    ]
    return sum(terms, lit(means[-1]))


def _clip_column(name: str) -> Column:
    return least(greatest(name, lit(-MAX_ABS_VALUE)), lit(MAX_ABS_VALUE))
