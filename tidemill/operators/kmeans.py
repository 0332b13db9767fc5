"""K-means clustering of a full table of vectors into a fixed number of cells."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, arrow_udf, greatest

from tidemill.functions.clusters import fit_centroids
from tidemill.functions.vectors import (
    from_matrix,
    find_nearest_neighbours,
    squared_norms,
    sum_by_row,
    to_matrix,
)
from tidemill.operators.landmarks import hash_fraction
from tidemill.operators.matrices import sum_over_batches

# Centroids are broadcast to every task. For more cells than this, see `CellTree`.
MAX_CENTRES = 1024
SEEDING_ROWS_PER_CENTRE = 64
OUTLIER_ROWS = 8


class Centres:
    """A set of k-means centroids. A vector's cell is the index of its nearest centroid."""

    def __init__(self, spark: SparkSession, matrix: np.ndarray):
        self.matrix = matrix
        self._spark = spark
        self._shared = spark.sparkContext.broadcast(matrix)

    @classmethod
    def train(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        k: int,
        tolerance: float = 0.005,
        max_iterations: int = 100,
    ) -> Centres:
        """Fit up to ``k`` centroids, initializing from a small sample and then iterating over all of ``df``.

        Training converges when moving the centroids to their cell means would reduce the error by at most
        ``tolerance`` times the dataset's total variance. This usually takes one or two iterations.
        """
        if k > MAX_CENTRES:
            raise ValueError(f"There can be {MAX_CENTRES} centres at most")
        spark = df.sparkSession
        sample_size = SEEDING_ROWS_PER_CENTRE * k
        sample_df = (
            df.filter(hash_fraction(*keys) * df.count() < 2 * sample_size)
            .orderBy(hash_fraction(*keys))
            .limit(sample_size)
        )
        # Include outliers explicitly: a few can dominate the variance, and a sample would miss them.
        max_abs_value = greatest(array_max("embedding"), -array_min("embedding"))
        outliers_df = df.orderBy(max_abs_value.desc(), *keys).limit(OUTLIER_ROWS)
        seed_vectors = to_matrix(
            sample_df.union(outliers_df).select("embedding").toArrow()["embedding"]
        )
        if not len(seed_vectors):
            return cls(spark, seed_vectors)
        means = fit_centroids(seed_vectors, k)
        for _ in range(max_iterations):
            centroids = cls(spark, means)
            sizes, squared_errors, residual_sums = centroids._residuals(df)
            means = means + residual_sums / np.maximum(sizes, 1)[:, None]
            error_reduction = sizes @ squared_norms(means - centroids.matrix)
            between_cell_variance = sizes @ squared_norms(
                means - sizes @ means / sizes.sum()
            )
            if error_reduction <= tolerance * (
                squared_errors.sum() - error_reduction + between_cell_variance
            ):
                return cls(spark, centroids.matrix[sizes > 0])
        raise RuntimeError(
            f"The centres have not settled after {max_iterations} passes"
        )

    def to_table(self) -> DataFrame:
        columns = {
            "cell_no": np.arange(len(self.matrix), dtype=np.int32),
            "centre": from_matrix(self.matrix),
        }
        return self._spark.createDataFrame(pa.table(columns)).coalesce(1)

    def locate(self, vector: Column | str) -> Column:
        """Return a struct of the vector's ``cell_no`` and its squared ``distance`` to that cell's centroid."""
        broadcast_centroids = self._shared

        def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
            _, cell_no, distance = find_nearest_neighbours(
                to_matrix(vectors), broadcast_centroids.value, 1
            )
            return pa.StructArray.from_arrays(
                [cell_no.astype(np.int32), distance], ["cell_no", "distance"]
            )

        # Mark the UDF nondeterministic so the optimizer does not duplicate the call in filters on its result.
        return arrow_udf(
            find_nearest_centroid, "cell_no int, distance double"
        ).asNondeterministic()(vector)

    def _residuals(self, df: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each cell's size, sum of squared distances to its centroid, and sum of residual vectors."""
        broadcast_centroids = self._shared

        def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
            points = to_matrix(batch["embedding"])
            centroids = broadcast_centroids.value
            _, cell_no, distance = find_nearest_neighbours(points, centroids, 1)
            point_stats = np.column_stack(
                [np.ones(len(points)), distance, points - centroids[cell_no]]
            )
            return sum_by_row(cell_no, point_stats, len(centroids))

        k, dimensions = self.matrix.shape
        sums = sum_over_batches(
            df.select("embedding"), compute_partial_sums, (k, dimensions + 2)
        )
        return sums[:, 0], sums[:, 1], sums[:, 2:]
