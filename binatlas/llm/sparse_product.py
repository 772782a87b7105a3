"""Multiply two blocks of a sparse binary matrix within a single task."""

from typing import NamedTuple

import numpy as np

from binatlas.llm.batches import slice_by_size, lengths_to_offsets, concat_ranges

# A dense product handles about this many cells in the time it takes to accumulate one sparse pair.
_DENSE_SPEEDUP = 256
# Limit working memory by capping the columns multiplied and the pairs accumulated per chunk.
_SLAB_COLUMNS, _SLICE_PAIRS = 2048, 1_000_000


class SparseBlock(NamedTuple):
    """A binary matrix block with `height` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    height: int


def count_overlaps(left: SparseBlock, right: SparseBlock, width: int) -> np.ndarray:
    """Compute `left @ right.T`: how many of the `width` columns each pair of rows shares.

    Sparse columns increment the count of each row pair they occur in. Dense columns, as in a group
    of near-duplicates, use chunked dense matrix multiplication instead.
    """
    left_counts = np.bincount(left.columns, minlength=width)
    right_counts = np.bincount(right.columns, minlength=width)
    pair_counts = left_counts * right_counts
    is_dense = (pair_counts > 0) & (
        pair_counts * _DENSE_SPEEDUP >= left.height * right.height
    )
    overlaps = np.zeros((left.height, right.height), np.int64)

    column_map = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    n_dense = is_dense.sum()
    for start in range(0, n_dense, _SLAB_COLUMNS):
        slab = column_map - start, min(_SLAB_COLUMNS, n_dense - start)
        overlaps += (_to_dense(left, *slab) @ _to_dense(right, *slab).T).astype(
            np.int64
        )

    sparse_cells = np.flatnonzero(((pair_counts > 0) & ~is_dense)[left.columns])
    if len(sparse_cells):
        right_rows = right.rows[np.argsort(right.columns)]
        column_offsets = lengths_to_offsets(right_counts)
        for chunk in slice_by_size(
            right_counts[left.columns[sparse_cells]], _SLICE_PAIRS
        ):
            rows = left.rows[sparse_cells[chunk]]
            columns = left.columns[sparse_cells[chunk]]
            matching_rows = right_rows[
                concat_ranges(column_offsets[columns], right_counts[columns])
            ]
            flat_indices = (
                np.repeat(rows, right_counts[columns]) * right.height + matching_rows
            )
            overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
                overlaps.shape
            )
    return overlaps


def _to_dense(block: SparseBlock, column_map: np.ndarray, width: int) -> np.ndarray:
    columns = column_map[block.columns]
    in_bounds = (columns >= 0) & (columns < width)
    matrix = np.zeros((block.height, width), np.float32)
    matrix[block.rows[in_bounds], columns[in_bounds]] = 1
    return matrix
