"""NumPy k-means clustering and Voronoi cell lookup for a single block of vectors."""

from __future__ import annotations

import numpy as np

from tidemill.functions.vectors import (
    find_nearest_neighbours,
    iter_row_slices,
    squared_norms,
    sum_by_row,
)

KMEANS_ITERATIONS = 5


def fit_centroids(points: np.ndarray, k: int, min_size: int = 1) -> np.ndarray:
    """Fit up to ``k`` k-means centroids with at least ``min_size`` points each, falling back to a single centroid."""
    centroids = _init_kmeans_plus_plus(points, k)
    for _ in range(KMEANS_ITERATIONS):
        cell_ids, labels, sizes = np.unique(
            find_nearest_centroid(points, centroids),
            return_inverse=True,
            return_counts=True,
        )
        centroids = sum_by_row(labels, points, len(cell_ids)) / sizes[:, None]
    sizes = np.bincount(
        find_nearest_centroid(points, centroids), minlength=len(centroids)
    )
    return centroids[sizes >= min_size] if sizes.max() >= min_size else centroids[:1]


def find_nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return find_nearest_neighbours(points, centroids, 1)[1]


def find_cells_within_radius(
    points: np.ndarray, radii: np.ndarray, centroids: np.ndarray, max_cells: int | None
) -> np.ndarray:
    """Return a point-by-centroid mask of the Voronoi cells that may intersect each point's search radius.

    A cell lies beyond the hyperplane halfway between its centroid and the point's nearest centroid.
    If ``max_cells`` is set, only that many cells are considered, ranked by distance to their centroids.
    """
    norms = squared_norms(centroids)
    labels = find_nearest_centroid(points, centroids)
    centroid_distances = np.sqrt(
        np.maximum(norms + norms[:, None] - 2 * centroids @ centroids.T, 1e-300)
    )
    mask = np.empty((len(points), len(centroids)), bool)
    for batch in iter_row_slices(len(points), len(centroids)):
        scores = norms - 2 * points[batch] @ centroids.T
        margins = scores - np.take_along_axis(scores, labels[batch, None], axis=1)
        mask[batch] = margins <= 2 * radii[batch, None] * centroid_distances[
            labels[batch]
        ] + 1e-9 * np.abs(scores)
        if max_cells is not None and max_cells < len(centroids):
            mask[batch] &= (
                scores
                <= np.partition(scores, max_cells - 1, axis=1)[:, max_cells - 1, None]
            )
    return mask


def _init_kmeans_plus_plus(points: np.ndarray, k: int) -> np.ndarray:
    """Sample initial centroids, weighted by squared distance to earlier ones (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(0)
    centred = points - np.median(points, axis=0)
    norms = squared_norms(centred)
    distances = squared_norms(centred - centred[0])
    centroid_rows = [0]
    while len(centroid_rows) < k and distances.any():
        sampled_row = rng.choice(len(points), p=distances / distances.sum())
        # Underestimate slightly so rounding error cannot give an outlier a large distance to itself.
        estimates = (1 - 1e-12) * (norms + norms[sampled_row]) - centred @ (
            2 * centred[sampled_row]
        )
        distances = np.clip(estimates, 0, distances)
        centroid_rows.append(sampled_row)
    return points[centroid_rows]
