"""Exact weighted Jaccard similarity between the texts in a block of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tidemill.llm import arrays, darts

# Approximate limit on the number of elements in a temporary array.
_MAX_BATCH_ELEMENTS = 1 << 20
# Shingles found in more than 1/N of the texts are cheaper to process with dense matrix multiplication.
_DENSE_CUTOFF_DIVISOR = 32


def find_component_roots(
    shingle_sets: darts.ShingleSets, member_count: int, threshold: float
) -> np.ndarray:
    """Return the lowest text index in each text's connected component.

    The last ``member_count`` texts are block members. A text is linked to a member if their similarity meets ``threshold``.
    """
    total_weights = shingle_sets.text_weights
    probe_count = shingle_sets.text_count - member_count
    roots = np.arange(shingle_sets.text_count)
    for text_index, intersection in enumerate(
        _compute_intersection_weights(shingle_sets, probe_count)
    ):
        neighbors = probe_count + np.flatnonzero(
            intersection
            >= threshold
            * (total_weights[text_index] + total_weights[probe_count:] - intersection)
            - 1e-9
        )
        if (roots[neighbors] != roots[text_index]).any():
            roots_to_merge = np.append(roots[neighbors], roots[text_index])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots


def _compute_intersection_weights(
    shingle_sets: darts.ShingleSets, probe_count: int
) -> np.ndarray:
    """Sum the minimum shingle weights between each text and every other text from index ``probe_count`` onward."""
    intersections = np.zeros(
        (shingle_sets.text_count, shingle_sets.text_count - probe_count)
    )
    postings, weights, doc_freqs = _build_postings(shingle_sets)
    is_dense = doc_freqs * _DENSE_CUTOFF_DIVISOR > shingle_sets.text_count
    starts = np.cumsum(doc_freqs) - doc_freqs

    dense_columns = np.flatnonzero((doc_freqs > 1) & is_dense)
    for columns in _batch_by_cost(
        dense_columns, np.full(len(dense_columns), shingle_sets.text_count)
    ):
        column, position = arrays.expand_counts(doc_freqs[columns])
        matrix = np.zeros((shingle_sets.text_count, len(columns)))
        matrix[postings[starts[columns][column] + position], column] = 1
        intersections += matrix @ (matrix[probe_count:] * weights[columns]).T

    sparse_columns = np.flatnonzero((doc_freqs > 1) & ~is_dense)
    for columns in _batch_by_cost(sparse_columns, doc_freqs[sparse_columns] ** 2):
        column, position = arrays.expand_counts(doc_freqs[columns] ** 2)
        left, right = (
            postings[starts[columns][column] + offset]
            for offset in np.divmod(position, doc_freqs[columns][column])
        )
        is_member = right >= probe_count
        np.add.at(
            intersections,
            (left[is_member], right[is_member] - probe_count),
            weights[columns][column[is_member]],
        )
    return intersections


def _build_postings(
    shingle_sets: darts.ShingleSets,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index: concatenated posting lists, plus each element's weight and document frequency.

    The n-th occurrence of a shingle is a separate element, weighted by what it adds to the shingle's weight.
    The minimum of two weights is then the sum over the elements present in both texts.
    """
    shingle_indices, occurrence_indices = arrays.expand_counts(shingle_sets.counts)
    elements = arrays.derive_hashes(
        shingle_sets.hashes[shingle_indices], occurrence_indices
    )
    order = np.argsort(elements)
    elements = elements[order]
    starts = np.flatnonzero(np.r_[True, elements[1:] != elements[:-1]])
    marginal_weights = np.diff(
        darts.compute_tf_weights(np.arange(1, shingle_sets.counts.max() + 1)), prepend=0
    )
    return (
        shingle_sets.owners[shingle_indices[order]],
        marginal_weights[occurrence_indices[order[starts]]],
        np.diff(starts, append=len(order)),
    )


def _batch_by_cost(columns: np.ndarray, costs: np.ndarray) -> Iterator[np.ndarray]:
    batches = np.split(
        columns, np.flatnonzero(np.diff(np.cumsum(costs) // _MAX_BATCH_ELEMENTS)) + 1
    )
    return (batch for batch in batches if len(batch))
