"""Matrix helpers for spending profiles. These operate on Arrow batches rather than SQL expressions.

A profile is a sparse vector stored as a list of ``(codigo, weight)``; missing codes have zero weight.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def get_distinct_codes(profiles: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the distinct codes across all profiles."""
    return pc.unique(pc.struct_field(pc.list_flatten(profiles), "codigo"))


def to_weight_matrix(
    profiles: pa.Array | pa.ChunkedArray, codes: pa.Array
) -> np.ndarray:
    """Build a dense weight matrix with one row per profile and one column per code."""
    entries = pc.list_flatten(profiles)
    rows = np.repeat(
        np.arange(len(profiles)), np.asarray(pc.list_value_length(profiles))
    )
    columns = np.asarray(
        pc.index_in(pc.struct_field(entries, "codigo"), codes).fill_null(-1)
    )
    weights = np.asarray(pc.struct_field(entries, "weight"), dtype=float)
    matrix = np.zeros((len(profiles), len(codes)))
    is_known = columns >= 0
    matrix[rows[is_known], columns[is_known]] = weights[is_known]
    return matrix


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top ``k`` finite scores in each row.

    Ties go to the lowest column index. Modifies ``scores`` in place.
    """
    row_indices = np.arange(len(scores))
    rows = [row_indices[:0]]
    columns = [row_indices[:0]]
    for _ in range(min(k, scores.shape[1])):
        best_columns = scores.argmax(axis=1)
        is_finite = np.isfinite(scores[row_indices, best_columns])
        rows.append(row_indices[is_finite])
        columns.append(best_columns[is_finite])
        scores[row_indices, best_columns] = -np.inf
    return np.concatenate(rows), np.concatenate(columns)
