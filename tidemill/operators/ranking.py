"""Top-k row selection, globally or per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    row_number,
    struct,
    when,
    xxhash64,
)

from tidemill.operators.joins import is_small
from tidemill.workspace import spooled


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so even a hot key shuffles at most
    ``k`` rows per task.
    """
    return df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ).filter(col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as determined by ``order_by``."""
    return top_per_key(df, keys, [desc(name) for name in order_by], 1, "_recency").drop(
        "_recency"
    )


def latest_matching(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], condition: Column
) -> DataFrame:
    """Return the rows of :func:`latest_per_key` that satisfy a condition, minimising shuffled data.

    Filtering before deduplication would return superseded rows. However, only keys with at least one
    matching row can qualify, so if that set is small, a broadcast semi join drops other keys before the shuffle.
    """
    key_hash = xxhash64(*keys).alias("_key")
    candidate_keys = spooled(df.filter(condition).select(key_hash))
    if is_small(candidate_keys):
        df = (
            df.select(key_hash, "*")
            .join(broadcast(candidate_keys), "_key", "left_semi")
            .drop("_key")
        )
    # Non-matching rows are only needed to supersede older ones, so drop their payload before the shuffle.
    pruned = df.select(
        *keys, *order_by, when(condition, struct(*df.columns)).alias("_match")
    )
    return (
        latest_per_key(pruned, keys, order_by)
        .filter("_match IS NOT NULL")
        .select("_match.*")
    )


def first_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, rank_col: str = "row_no"
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, numbered from 1, without a global sort."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )
