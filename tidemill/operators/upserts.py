"""Upserts and lookups for tables with a primary key, using last-write-wins semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from tidemill.operators.joins import salted_lookup_join, split_by_bloom_filter
from tidemill.operators.mutations import any_null
from tidemill.operators.ranking import latest_per_key


def accepted_writes(writes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return writes.filter(~any_null(keys))


def rejected_writes(writes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct writes that have null key columns, with a ``reason`` listing those columns."""
    null_key_names = concat_ws(", ", *[when(isnull(key), key) for key in keys])
    return (
        writes.filter(any_null(keys))
        .distinct()
        .withColumn("reason", concat(lit("null key: "), null_key_names))
    )


def compare_batches(
    writes: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    batch: Column,
) -> DataFrame:
    """Compare the latest write per key in each ``batch`` with the ``existing`` rows and all earlier batches.

    ``is_new`` flags keys not seen before, and ``wins`` flags writes that are the latest so far for their key.
    Any number of batches is processed in a single pass.
    """
    version = struct(*order_by)
    latest = latest_per_key(
        writes.withColumn("batch", batch), [*keys, "batch"], order_by
    )
    # After deduplication, even a hot key has at most one row per batch.
    joined = latest.join(
        existing.select(*keys, version.alias("_stored")), list(keys), "left"
    )
    prior_batches = (
        Window.partitionBy(*keys)
        .orderBy("batch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prior_version = joined.withColumn(
        "_held", greatest("_stored", F.max(version).over(prior_batches))
    )
    is_latest = isnull("_held") | (version > col("_held"))
    return with_prior_version.select(
        *latest.columns, isnull("_held").alias("is_new"), is_latest.alias("wins")
    )


def batch_report(
    writes: DataFrame,
    compared: DataFrame,
    keys: Sequence[str],
    write_id_col: str,
    batch: Column,
    initial_row_count: int,
) -> DataFrame:
    """Report ``writes``, ``rejected``, ``new_keys``, ``overwritten_keys`` and ``table_rows`` counts per ``batch``."""
    received = writes.select(
        write_id_col, any_null(keys).alias("_keyless"), batch.alias("batch")
    ).distinct()
    received = received.groupBy("batch").agg(
        count("*").alias("writes"), count_if("_keyless").alias("rejected")
    )
    key_counts = count_if("is_new").alias("new_keys"), count_if(~col("is_new")).alias(
        "overwritten_keys"
    )
    report = received.join(
        compared.groupBy("batch").agg(*key_counts), "batch", "left"
    ).fillna(0)
    return report.withColumn(
        "table_rows",
        initial_row_count + F.sum("new_keys").over(Window.orderBy("batch")),
    )


def resolve_lookups(
    lookups: DataFrame, existing: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join each lookup to aggregates of the existing rows that match on ``keys``. Unmatched lookups get nulls.

    A range filter on the first key is pushed down, so a narrow lookup skips most of a table sorted by that key.
    """
    min_key, max_key = lookups.agg(F.min(keys[0]), F.max(keys[0])).first()
    candidates, _ = split_by_bloom_filter(
        existing.filter(col(keys[0]).between(min_key, max_key)),
        struct(*keys),
        lookups,
        struct(*keys),
    )
    return salted_lookup_join(
        lookups, candidates.groupBy(*keys).agg(*aggregates), keys, small=False
    )
