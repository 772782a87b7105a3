"""Infer a sparse network of direct associations between genera.

Three sources of spurious correlation are handled in turn. Relative abundances sum to 1, so they
are transformed to centred log ratios (CLR). Genera co-occur within a biome or study, so values are
centred within each (biome, study) group. Two genera may be correlated only through a third, so
each is regressed on all others with a lasso (Meinshausen and Buehlmann, 2006; Kurtz et al., 2015).

The correlation matrix is distributed, with one row per genus. Each regression receives only the
rows of its few candidate predictors, so the full matrix never has to fit on one machine.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    least,
    log1p,
    struct,
)

from binatlas.ecology.profiles import filter_named_taxa
from binatlas.primitives.gram import SparseMatrix
from binatlas.primitives.joins import join_lookup
from binatlas.primitives.ordering import index_distinct_values
from binatlas.scratch import Scope, materialize, materialize_with_metrics
from binatlas.session import run_in_parallel, get_parallelism

# Pseudocount added to relative abundances before the log transform; roughly the detection limit.
PSEUDO_SHARE = 1e-4
# Probability of any false edge under the default penalty, assuming normally distributed noise.
FALSE_EDGE_ALPHA = 0.05
# Maximum candidates added to a regression per iteration, until no other genus improves the fit.
NEW_CANDIDATES_PER_ROUND = 32

_FIT_SCHEMA = "target long, slot long, slope double, correlation double, is_new boolean"


def build_association_network(
    genera: DataFrame,
    registry: DataFrame,
    prior_samples: float = 10,
    penalty: float | None = None,
) -> DataFrame:
    """Return pairs of genera that predict each other, conditional on all other genera.

    `partial_correlation` measures the direct association, and `correlation` the association before
    controlling for other genera. All genera are included. Rare genera can correlate by chance, so
    correlations are shrunk as if each genus had varied independently in `prior_samples` additional
    samples. A larger `penalty` gives fewer edges. Every regression runs to convergence.
    """
    if prior_samples <= 0:
        raise ValueError("prior_samples must be positive")
    with Scope(genera.sparkSession) as scope:
        abundances = materialize(
            filter_named_taxa(genera)
            .join(registry, "sample_id", "left")
            .selectExpr(
                "sample_id", "taxon", "share", "to_json((biome, study_id)) AS setting"
            )
        )
        taxon_index, num_taxa = index_distinct_values(abundances, "taxon")
        scatter, dof = _compute_within_group_scatter(abundances, taxon_index)
        corr_matrix, metrics = materialize_with_metrics(
            _compute_correlations(scatter, prior_samples),
            squares=expr(
                "sum(aggregate(correlations, 0D, (total, x) -> total + x * x) - 1)"
            ),
        )
        if penalty is None:
            penalty = _estimate_default_penalty(
                metrics["squares"] or 0, max(num_taxa, 2), dof
            )

        coefs = _select_neighbourhoods(corr_matrix, penalty).filter("slope != 0")
        edges = join_lookup(
            join_lookup(coefs, taxon_index, ["slot"]),
            taxon_index.toDF("other", "target"),
            ["target"],
        )
        return scope.keep(
            edges.groupBy(
                least("taxon", "other").alias("genus_a"),
                greatest("taxon", "other").alias("genus_b"),
            )
            .agg(
                expr("count(*) = 2 AND min(slope) * max(slope) > 0 AS is_mutual"),
                expr(
                    "sign(max(slope)) * least(sqrt(min(slope) * max(slope)), 1)"
                ).alias("partial_correlation"),
                F.max("correlation").alias("correlation"),
            )
            .filter("is_mutual")
            .drop("is_mutual")
        )


def _compute_within_group_scatter(
    abundances: DataFrame, taxon_index: DataFrame
) -> tuple[DataFrame, int]:
    """Return the within-group scatter matrix of log abundances and its degrees of freedom.

    Each row holds one genus' non-zero entries in `cells`. Log ratios and residuals are dense, but
    both are linear in the log abundances, which are 0 for absent genera. The Gram matrix is
    therefore computed on the sparse values, and both corrections are applied afterwards.
    """
    log_values = abundances.withColumn("value", log1p(col("share") / PSEUDO_SHARE))
    group_sizes = log_values.groupBy("setting").agg(
        count_distinct("sample_id").alias("samples")
    )
    group_totals = log_values.groupBy("setting", "taxon").agg(
        F.sum("value").alias("total")
    )
    group_stats = group_totals.join(group_sizes, "setting")
    total_gram, between_gram, (dof,) = run_in_parallel(
        abundances.sparkSession,
        lambda: SparseMatrix.of(log_values, "sample_id", "taxon", col("value")).gram(),
        lambda: SparseMatrix.of(
            group_stats, "setting", "taxon", expr("total / sqrt(samples)")
        ).gram(),
        group_sizes.agg(expr("coalesce(sum(samples - 1), 0)")).first,
    )
    symmetric_entries = total_gram.union(
        between_gram.withColumn("product", -col("product"))
    ).selectExpr(
        "stack(2, column_a, column_b, column_b, column_a) AS (owner, taxon)",
        "if(column_a = column_b, product / 2, product) AS product",
    )
    matrix_rows = (
        join_lookup(symmetric_entries, taxon_index, ["taxon"])
        .groupBy("owner")
        .agg(
            collect_list(struct("slot", "product")).alias("cells"),
            F.sum("product").alias("row_sum"),
            expr("sum(if(owner = taxon, product, 0)) AS own"),
        )
    )
    taxon_stats = log_values.groupBy("taxon").agg(
        count("*").alias("seen"), expr("sum(value * value) AS squares")
    )
    matrix_rows = matrix_rows.withColumnRenamed("owner", "taxon")
    scatter = taxon_index.join(taxon_stats, "taxon").join(matrix_rows, "taxon", "left")
    return materialize(scatter.fillna(0)), dof


def _compute_correlations(scatter: DataFrame, prior_samples: float) -> DataFrame:
    """Double-centre, scale and shrink the scatter matrix, returning `(slot, correlations)`."""
    row_stats = (
        scatter.select("slot", "row_sum", "own", "seen", "squares")
        .toArrow()
        .sort_by("slot")
    )
    _, row_sums, diagonal, sample_counts, sum_squares = (
        column.to_numpy() for column in row_stats.columns
    )
    num_taxa = max(len(diagonal), 1)
    offsets = row_sums / num_taxa - row_sums.sum() / num_taxa**2 / 2
    variances = diagonal - 2 * offsets
    variances = np.where(variances > 1e-9 * sum_squares, variances, np.inf)
    scales = np.sqrt(variances * (1 + prior_samples / sample_counts))

    def build_correlation_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, taxon_idx in enumerate(batch["slot"].to_pylist()):
                col_indices, products = batch["cells"][i : i + 1].flatten().flatten()
                row = np.bincount(col_indices.to_numpy(), products.to_numpy(), num_taxa)
                row = (row - offsets - offsets[taxon_idx]) / (
                    scales * scales[taxon_idx]
                )
                row[taxon_idx] = 1
                yield pa.record_batch({"slot": [taxon_idx], "correlations": [row]})

    schema = "slot long, correlations array<double>"
    return scatter.select("slot", "cells").mapInArrow(build_correlation_rows, schema)


def _estimate_default_penalty(
    sum_squared_corr: float, num_taxa: int, dof: int
) -> float:
    """Estimate the lasso penalty as the largest correlation likely to occur by chance.

    Samples from the same subject or assembly are not independent, so chance correlations are larger
    than the sample count suggests. Nearly all genus pairs are unrelated, so their correlations
    provide an empirical null for estimating this inflation (Efron, 2007).
    """
    null_std = math.sqrt(
        max(sum_squared_corr / (num_taxa * (num_taxa - 1)), 1 / max(dof, 1))
    )
    return -NormalDist().inv_cdf(FALSE_EDGE_ALPHA / (2 * num_taxa**2)) * null_std


def _select_neighbourhoods(corr_matrix: DataFrame, penalty: float) -> DataFrame:
    """Fit a lasso per genus, growing each candidate set until the fit is optimal over all genera."""
    fits = corr_matrix.selectExpr("slot AS target", "slot")
    while True:
        fits, metrics = materialize_with_metrics(
            join_lookup(fits.select("target", "slot"), corr_matrix, ["slot"])
            .repartition(get_parallelism(corr_matrix.sparkSession), "target")
            .groupBy("target")
            .applyInArrow(
                lambda rows: _fit_lasso(rows.sort_by("slot"), penalty), _FIT_SCHEMA
            ),
            new=count_if("is_new"),
        )
        if not metrics["new"]:
            return fits


def _fit_lasso(rows: pa.Table, penalty: float) -> pa.Table:
    """Regress one target on its candidates by coordinate descent and select new candidates.

    `rows` holds the correlations of the candidates and of the target itself. Shrinkage makes their
    matrix positive definite, which guarantees convergence.
    """
    target = rows["target"][0].as_py()
    indices = rows["slot"].to_numpy()
    corr_matrix = (
        rows["correlations"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(rows), -1)
    )
    target_corr = corr_matrix[indices == target][0]
    candidate_corr = corr_matrix[:, indices]
    coefs, prev_coefs = np.zeros(len(indices)), np.inf
    while np.abs(coefs - prev_coefs).max() > 1e-7:
        prev_coefs = coefs.copy()
        for i in np.flatnonzero(indices != target):
            raw_coef = target_corr[indices[i]] - candidate_corr[i] @ coefs + coefs[i]
            coefs[i] = raw_coef - min(max(raw_coef, -penalty), penalty)

    kkt_violations = np.abs(target_corr - coefs @ corr_matrix) - penalty
    kkt_violations[indices] = 0
    new_indices = np.argsort(-kkt_violations)[
        : min(NEW_CANDIDATES_PER_ROUND, (kkt_violations > 1e-7).sum())
    ]
    indices = np.concatenate([indices, new_indices])
    return pa.table(
        {
            "target": np.full(len(indices), target),
            "slot": indices,
            "slope": np.pad(coefs, (0, len(new_indices))),
            "correlation": target_corr[indices],
            "is_new": np.arange(len(indices)) >= len(rows),
        }
    )
