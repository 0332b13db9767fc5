"""Small uniform samples that estimate a table's distribution. Used only to balance partitions, never to filter results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, shiftrightunsigned, xxhash64

from tidemill.workspace import get_task_count

LANDMARKS_PER_TASK = 8
MAX_LANDMARKS = 1 << 17


def landmark_limit(spark: SparkSession) -> int:
    """Return the maximum number of landmarks (range boundaries): several per task, but few enough to broadcast."""
    return min(LANDMARKS_PER_TASK * get_task_count(spark), MAX_LANDMARKS) - 1


def sample_landmarks(df: DataFrame) -> DataFrame:
    """Sample at most :func:`landmark_limit` rows by hash, so that retries select the same rows.

    Rows are downsampled before sorting. The sorting task therefore receives only a fraction of a
    typical partition, and no upfront row count is needed.
    """
    spark = df.sparkSession
    row_hash = xxhash64(*df.columns)
    sampled = df.filter(pmod(row_hash, LANDMARKS_PER_TASK * get_task_count(spark)) == 0)
    return sampled.orderBy(row_hash, *df.columns).limit(landmark_limit(spark))


def hash_fraction(*cols: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)
