"""The Gram matrix X'X of a tall sparse matrix in (row, column, value) coordinate format."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_distinct,
    lit,
    pmod,
    xxhash64,
)

from binatlas.primitives.arrays import encode
from binatlas.primitives.tiles import (
    BLOCK_COLUMN,
    TILE_COLUMNS,
    hash_to_block,
    replicate_to_tiles,
)
from binatlas.scratch import materialize_with_metrics

# Approximate dimensions of the dense slices that a task multiplies (about 30 MB each).
SLICE_ROWS = 4096
SLICE_COLUMNS = 1024


@dataclass(frozen=True)
class SparseMatrix:
    """Materialized `(row, column, value)` cells, unique by position, and the estimated shape."""

    cells: DataFrame
    approximate_rows: int
    approximate_columns: int

    @classmethod
    def of(
        cls, df: DataFrame, row_key: str, column_key: str, value: Column
    ) -> "SparseMatrix":
        cells, shape = materialize_with_metrics(
            df.select(
                col(row_key).alias("row"),
                col(column_key).alias("column"),
                value.alias("value"),
            ),
            approximate_rows=approx_count_distinct("row"),
            approximate_columns=approx_count_distinct("column"),
        )
        return cls(cells, **shape)

    def row_count(self) -> DataFrame:
        """Return the exact number of matrix rows as a single-value DataFrame."""
        return self.cells.agg(count_distinct("row"))

    def gram(
        self, slice_rows: int = SLICE_ROWS, slice_columns: int = SLICE_COLUMNS
    ) -> DataFrame:
        """Return the non-zero `(column_a, column_b, product)` of X'X with `column_a <= column_b`.

        Each task multiplies a slice of rows at once, so per-row column pairs are never
        materialized and only partial sums are shuffled.
        """
        num_slices = max(1, math.ceil(self.approximate_rows / slice_rows))
        num_blocks = lit(max(1, math.ceil(self.approximate_columns / slice_columns)))
        sliced = self.cells.withColumn("_slice", pmod(xxhash64("row"), lit(num_slices)))
        return (
            replicate_to_tiles(
                sliced, ["_slice"], hash_to_block("column", num_blocks), num_blocks
            )
            .groupBy("_slice", *TILE_COLUMNS)
            .applyInArrow(
                _multiply_tile, "column_a string, column_b string, product double"
            )
            .groupBy("column_a", "column_b")
            .agg(F.sum("product").alias("product"))
        )


def _multiply_tile(tile: pa.Table) -> pa.Table:
    low_block, high_block = (tile[name][0].as_py() for name in TILE_COLUMNS)
    row_indices, row_names = encode(tile["row"])
    col_indices, col_names = encode(tile["column"])
    dense = np.zeros((len(col_names), len(row_names)))
    dense[col_indices, row_indices] = tile["value"].to_numpy()

    block_ids = tile[BLOCK_COLUMN].to_numpy()
    left = np.unique(col_indices[block_ids == low_block])
    right = np.unique(col_indices[block_ids == high_block])
    products = (
        np.triu(dense @ dense.T)
        if low_block == high_block
        else dense[left] @ dense[right].T
    )
    i, j = np.nonzero(products)
    return pa.table(
        {
            "column_a": col_names.take(np.minimum(left[i], right[j])),
            "column_b": col_names.take(np.maximum(left[i], right[j])),
            "product": products[i, j],
        }
    )
