"""Block multiplication for a sparse matrix whose rows hold ``(column, weight)`` entries."""

from dataclasses import dataclass

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets, concat_ranges, iter_row_slices

# Approximate cost of one scatter-add relative to one multiplication in a dense matrix product.
_DENSE_SPEEDUP_FACTOR = 200
_DENSE_COLUMNS_PER_BATCH = 1024
_SPARSE_PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SparseBlock:
    """A block of ``height`` rows in coordinate (COO) format. Columns are unique within each row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray


def compute_weighted_overlaps(
    left: SparseBlock, right: SparseBlock, weights: np.ndarray
) -> np.ndarray:
    """Sum the left entries' ``weights`` over the shared columns of each pair of left and right rows.

    Rare columns scatter-add their weights to the matching row pairs. Frequent columns use a dense matrix product.
    """
    unique_columns, column_indices = np.unique(
        np.concatenate([left.columns, right.columns]), return_inverse=True
    )
    left_columns, right_columns = np.split(column_indices, [len(left.columns)])
    left_counts, right_counts = (
        np.bincount(columns, minlength=len(unique_columns))
        for columns in (left_columns, right_columns)
    )
    is_dense = (
        left_counts * right_counts * _DENSE_SPEEDUP_FACTOR > left.height * right.height
    )
    overlaps = np.zeros((left.height, right.height))

    batch_ids, batch_positions = np.divmod(
        np.where(is_dense, np.cumsum(is_dense) - 1, -1), _DENSE_COLUMNS_PER_BATCH
    )
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        width = np.count_nonzero(batch_ids == batch_id)
        left_dense = np.zeros((left.height, width))
        right_dense = np.zeros((right.height, width))
        left_mask = batch_ids[left_columns] == batch_id
        right_mask = batch_ids[right_columns] == batch_id
        left_dense[left.rows[left_mask], batch_positions[left_columns[left_mask]]] = (
            weights[left_mask]
        )
        right_dense[
            right.rows[right_mask], batch_positions[right_columns[right_mask]]
        ] = 1
        overlaps += left_dense @ right_dense.T

    rows_by_column = right.rows[np.argsort(right_columns)]
    column_starts = lengths_to_offsets(right_counts)
    sparse_entries = np.flatnonzero(~is_dense[left_columns])
    for batch_slice in iter_row_slices(
        lengths_to_offsets(right_counts[left_columns[sparse_entries]]),
        _SPARSE_PAIRS_PER_BATCH,
    ):
        columns = left_columns[sparse_entries[batch_slice]]
        left_entries = np.repeat(sparse_entries[batch_slice], right_counts[columns])
        right_rows = rows_by_column[
            concat_ranges(column_starts[columns], right_counts[columns])
        ]
        np.add.at(
            overlaps.ravel(),
            left.rows[left_entries] * right.height + right_rows,
            weights[left_entries].astype(np.float64),
        )
    return overlaps.astype(np.int64)
