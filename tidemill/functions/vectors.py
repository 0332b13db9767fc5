"""Vector column expressions and NumPy routines for processing a batch of vectors within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, array_size, lit, when

# Maximum number of elements a task holds in one intermediate matrix.
MAX_BATCH_ELEMENTS = 1 << 20


def get_vector_status(vector: Column, dimensions: int) -> Column:
    """Return 'ok' for a searchable vector; otherwise 'missing', 'wrong_size' or 'not_finite'."""
    # NaN sorts above infinity, and array_contains returns null for an absent value only if an element is null.
    is_finite = (array_max(vector) < float("inf")) & ~array_contains(
        vector, lit(float("-inf")).cast("float")
    )
    return (
        when(vector.isNull(), "missing")
        .when(array_size(vector) != dimensions, "wrong_size")
        .when(is_finite, "ok")
        .otherwise("not_finite")
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1 if len(vectors) else 0
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, np.ravel(matrix)
    )


def iter_row_slices(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Iterate over row slices sized to fit ``MAX_BATCH_ELEMENTS``, given ``num_cols`` elements per row."""
    batch_size = max(1, MAX_BATCH_ELEMENTS // max(1, num_cols))
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix).sum(axis=1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.sqrt(squared_norms(matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def sum_by_row(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return a matrix whose row ``i`` is the sum of the ``values`` with row index ``i``."""
    return np.stack(
        [np.bincount(row_indices, column, num_rows) for column in values.T], axis=1
    )


def find_nearest_neighbours(
    queries: np.ndarray, items: np.ndarray, k: int, decimals: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query row, item row and squared distance for each query's ``k`` nearest items.

    A matrix product selects all possible candidates, with a tolerance for rounding error. Candidate
    distances are then computed directly, so identical vectors get identical distances in every task.
    Ties are broken by the lowest item row index.
    """
    if not len(queries) or not len(items):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    norms = squared_norms(items)
    retained_rows = _limit_duplicate_vectors(items, norms, k)
    items, norms = items[retained_rows], norms[retained_rows]
    k = min(k, len(items))
    tolerance = 4 * (items.shape[1] + 2) * np.finfo(np.float64).eps
    results = []
    for batch in iter_row_slices(len(queries), len(items)):
        scores = (-2 * queries[batch]) @ items.T
        scores += norms
        kth_score = (
            scores.min(axis=1)
            if k == 1
            else np.partition(scores, k - 1, axis=1)[:, k - 1]
        )
        # Approximate upper bound on the squared norm of any item within the query's k-th nearest distance.
        scale = 5 * squared_norms(queries[batch]) + 2 * np.abs(kth_score)
        threshold = (
            kth_score + tolerance * scale + (0 if decimals is None else 10.0**-decimals)
        )
        query_rows, item_rows = np.divmod(
            np.flatnonzero(scores <= threshold[:, None]), len(items)
        )
        query_rows += batch.start
        pair_slices = iter_row_slices(len(query_rows), items.shape[1])
        distances = np.concatenate(
            [
                squared_norms(queries[query_rows[s]] - items[item_rows[s]])
                for s in pair_slices
            ]
        )
        if decimals is not None:
            distances = distances.round(decimals)
        top_k = np.lexsort((distances, query_rows))[
            _get_run_positions(np.diff(query_rows) == 0) < k
        ]
        results.append(
            (query_rows[top_k], retained_rows[item_rows[top_k]], distances[top_k])
        )
    return tuple(np.concatenate(column) for column in zip(*results))


def _limit_duplicate_vectors(
    items: np.ndarray, norms: np.ndarray, k: int
) -> np.ndarray:
    """Return the row indices left after dropping a vector's copies beyond the first ``k``, which cannot be in the top k."""
    order = np.argsort(norms, kind="stable")
    is_duplicate = np.diff(norms[order]) == 0
    candidates = np.flatnonzero(is_duplicate)
    is_duplicate[candidates] = (
        items[order[candidates]] == items[order[candidates + 1]]
    ).all(axis=1)
    return np.sort(order[_get_run_positions(is_duplicate) < k])


def _get_run_positions(continues_run: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its run, given continuation flags for all but the first element."""
    indices = np.arange(len(continues_run) + 1)
    return indices - np.maximum.accumulate(
        np.where(np.append(False, continues_run), 0, indices)
    )
