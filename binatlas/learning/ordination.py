"""PCA ordination of samples on the top two components of community variation."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, expr, inline, lit, struct

from binatlas.learning.centroids import compute_hellinger_features
from binatlas.primitives.arrays import make_seeded_rng
from binatlas.primitives.joins import join_lookup
from binatlas.primitives.ordering import index_distinct_values
from binatlas.scratch import Scope, materialize, materialize_with_metrics
from binatlas.session import get_parallelism

NUM_COMPONENTS = 2
# Variance at or below this threshold is treated as rounding error.
VARIANCE_EPSILON = 1e-13
# Number of vectors multiplied per pass, and maximum number of vectors in the Krylov basis.
BLOCK_WIDTH, BASIS_WIDTH = 16, 96


def compute_pca_ordination(profile: DataFrame) -> DataFrame:
    """Run PCA on the Hellinger features of a profile from `build_rank_profile`.

    Returns `pc1` and `pc2` per sample, and each component's explained variance ratio. Components
    are oriented so that their largest loading is positive. A component with no variance is 0.

    The covariance matrix is never materialized. Components are computed from distributed products
    over the samples, so the driver holds only the model, a fixed number of loadings per taxon.
    """
    spark = profile.sparkSession
    with Scope(spark) as scope:
        features = materialize(compute_hellinger_features(profile))
        taxa, num_taxa = index_distinct_values(features, "taxon")
        samples, metrics = materialize_with_metrics(
            join_lookup(features, taxa, ["taxon"])
            .repartition(get_parallelism(spark), "sample_id")
            .groupBy("sample_id")
            .agg(collect_list(struct("slot", "value")).alias("cells")),
            count=count("*"),
            squares=expr(
                "sum(aggregate(cells.value, 0D, (total, x) -> total + x * x))"
            ),
        )
        means, components, explained_ratios = (
            np.zeros(num_taxa),
            np.zeros((num_taxa, NUM_COMPONENTS)),
            [0.0] * NUM_COMPONENTS,
        )
        if num_samples := metrics["count"]:
            means = _sum_by_slot(samples.select(inline("cells")))[:, 0] / num_samples
            variances, eigenvectors = _compute_leading_eigenpairs(
                lambda basis: _multiply_gram_matrix(samples, basis) / num_samples
                - np.outer(means, means @ basis),
                num_taxa,
            )
            total_variance = metrics["squares"] / num_samples - means @ means
            for axis, eigen_index in enumerate(np.argsort(-variances)[:NUM_COMPONENTS]):
                if variances[eigen_index] > VARIANCE_EPSILON:
                    components[:, axis] = _orient_by_largest_loading(
                        eigenvectors[:, eigen_index]
                    )
                    explained_ratios[axis] = variances[eigen_index] / total_variance

        def project_samples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pc1, pc2 = (
                    _sparse_dense_matmul(*_to_coo_arrays(batch), components, len(batch))
                    - means @ components
                ).T
                yield pa.record_batch(
                    {"sample_id": batch["sample_id"], "pc1": pc1, "pc2": pc2}
                )

        ratio_columns = {
            f"explained_{axis + 1}": lit(float(explained_ratios[axis]))
            for axis in range(NUM_COMPONENTS)
        }
        projected = samples.mapInArrow(
            project_samples, "sample_id string, pc1 double, pc2 double"
        )
        return scope.keep(projected.withColumns(ratio_columns))


def _orient_by_largest_loading(component: np.ndarray) -> np.ndarray:
    is_largest = np.abs(component) >= np.abs(component).max() - 1e-9
    return component * np.sign(component[is_largest][0])


def _multiply_gram_matrix(samples: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Multiply X'X by `basis` in a single pass that shuffles only partial sums."""
    names = [f"axis_{axis}" for axis in range(basis.shape[1])]
    schema = ", ".join(["slot long", *(f"{name} double" for name in names)])
    return _sum_by_slot(
        samples.mapInArrow(partial(_compute_partial_products, basis, names), schema)
    )


def _compute_partial_products(
    basis: np.ndarray, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, slots, values = _to_coo_arrays(batch)
        unique_slots, column_indices = np.unique(slots, return_inverse=True)
        scores = _sparse_dense_matmul(row_indices, slots, values, basis, len(batch))
        products = _sparse_dense_matmul(
            column_indices, row_indices, values, scores, len(unique_slots)
        )
        yield pa.record_batch([unique_slots, *products.T], ["slot", *names])


def _to_coo_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    cells = batch["cells"]
    columns = cells.value_parent_indices(), *cells.flatten().flatten()
    return [column.to_numpy() for column in columns]


def _sparse_dense_matmul(
    row_indices: np.ndarray,
    column_indices: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(row_indices, values * vector[column_indices], num_rows)
            for vector in dense.T
        ]
    )


def _sum_by_slot(partial_sums: DataFrame) -> np.ndarray:
    totals = (
        partial_sums.groupBy("slot")
        .sum(*partial_sums.columns[1:])
        .toArrow()
        .sort_by("slot")
    )
    return np.column_stack(totals.columns[1:])


def _compute_leading_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray], dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run block Krylov iteration, adding residuals to the basis until the leading eigenpairs converge.

    A full basis is first truncated to its leading Ritz vectors (thick restart).
    """
    basis = products = np.zeros((dimension, 0))
    directions = make_seeded_rng("ordination").standard_normal((dimension, BLOCK_WIDTH))
    while True:
        new_vectors = np.linalg.qr(np.hstack([basis, directions]))[0][
            :, basis.shape[1] :
        ]
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, multiply(new_vectors)])
        eigenvalues, coefficients = np.linalg.eigh(basis.T @ products)
        spans_full_space = basis.shape[1] == dimension
        leading = slice(BLOCK_WIDTH - BASIS_WIDTH, None)
        eigenvalues = eigenvalues[leading]
        basis = basis @ coefficients[:, leading]
        products = products @ coefficients[:, leading]
        directions = (products - basis * eigenvalues)[:, -BLOCK_WIDTH:]
        if spans_full_space or np.linalg.norm(
            directions[:, -NUM_COMPONENTS:]
        ) < 1e-11 * max(eigenvalues[-1], 1):
            return eigenvalues, basis
