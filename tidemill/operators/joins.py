"""Skew-resistant joins and repartitioning for tables with hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    to_json,
    xxhash64,
)

from tidemill.operators.landmarks import sample_landmarks
from tidemill.workspace import get_task_count

# Tables within both of these limits are broadcast.
MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 64 << 20
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20

SHARD = "_shard"
SHARDS_PER_TASK = 4
# Sampled key counts at or below this threshold may be sampling noise.
MIN_SAMPLED_PER_SHARD = 4


def is_small(df: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether ``df`` is within the broadcast row and byte limits. The scan stops at the row limit."""
    max_rows = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    row_bytes = sum(
        (_estimate_bytes(df[name], dtype) for name, dtype in df.dtypes), lit(0)
    )
    sizes_df = df.select(row_bytes.alias("size")).limit(max_rows + 1)
    row_count, total_bytes = sizes_df.agg(F.count("*"), F.sum("size")).first()
    return row_count <= max_rows and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def split_by_bloom_filter(
    df: DataFrame, key: Column, build_df: DataFrame, build_key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``build_df`` and rows whose key is not.

    Uses a blocked Bloom filter to prune wide rows before a shuffle join. The false positive rate is
    under 3% for up to eight million keys and rises gradually beyond that. Both key columns must
    have the same type.
    """
    word_index, mask = _bloom_filter_position(build_key)
    bloom_df = broadcast(
        build_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    word_index, mask = _bloom_filter_position(key)
    might_contain = (word_index == bloom_df["_word"]) & (
        bloom_df["_bits"].bitwiseAND(mask) == mask
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], row_id: Column | str, **totals: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but with every group distributed across all tasks.

    Rows are sharded by ``row_id``. Each group's totals are partially aggregated before the shuffle and
    replicated only to the shards that contain its rows. The keys must not be null.
    """
    sharded_df = _with_shard(df, row_id)
    aggregates = [total.alias(name) for name, total in totals.items()]
    totals_df = sharded_df.groupBy(*keys).agg(
        *aggregates, collect_set(SHARD).alias(SHARD)
    )
    return sharded_df.join(
        totals_df.withColumn(SHARD, explode(SHARD)), [*keys, SHARD]
    ).select(*df.columns, *totals)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup table with few rows per key.

    Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits the skewed partitions of
    ``df`` across tasks. AQE skew join optimization only applies when both sides come directly from a
    shuffle, which is not the case for a table just grouped by ``keys``. Adding a hash of the keys as an
    extra join key forces a new shuffle on both sides.

    Spark measures skew in compressed bytes, so it underestimates skew caused by many identical rows.
    For such data, use :func:`distinct_semi_join` or :func:`salted_lookup_join`.
    """
    key_hash = _key_hash(keys)
    return (
        df.select("*", key_hash)
        .join(lookup_df.select("*", key_hash), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def sharded_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: Column | str,
    how: str = "left",
) -> DataFrame:
    """Like :func:`lookup_join`, but shard every key across all tasks by ``row_id`` without relying on skew detection.

    Lookup rows are replicated only to the shards that contain their key. ``df`` is read twice.
    """
    sharded_df = _with_shard(df, row_id)
    replicated_df = (
        sharded_df.select(*keys, SHARD).distinct().join(lookup_df, list(keys))
    )
    return sharded_df.join(replicated_df, [*keys, SHARD], how).drop(SHARD)


def distinct_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], small: bool
) -> DataFrame:
    """Return distinct rows whose key is in ``keys_df``. Filter first if it :func:`is_small`, else deduplicate first."""
    keys_df = keys_df.select(*keys)
    if small:
        return df.join(broadcast(keys_df), list(keys), "left_semi").distinct()
    return lookup_join(df.distinct(), keys_df.distinct(), keys, "inner")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], small: bool
) -> DataFrame:
    """Left join a materialized ``df``, which may have many duplicate rows, to a lookup table with few rows per key.

    The lookup table is broadcast if it :func:`is_small`. Otherwise, hot keys are salted across several shards.
    """
    if small:
        return df.join(broadcast(lookup_df), list(keys), "left")
    hot_keys = _find_hot_keys(df, keys)
    salted_df = _salt_hot_keys(df, keys, hot_keys, _salt(df))
    return salted_df.join(
        _replicate_to_shards(lookup_df, keys, hot_keys), [*keys, SHARD], "left"
    ).drop(SHARD)


def repartition_skewed(
    df: DataFrame, keys: Sequence[str], spread_like: DataFrame
) -> DataFrame:
    """Repartition by ``keys``, salting those that are hot in ``spread_like`` across several partitions."""
    salted_df = _salt_hot_keys(df, keys, _find_hot_keys(spread_like, keys), _salt(df))
    return salted_df.hint("rebalance", *keys, SHARD).drop(SHARD)


def fan_out_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Inner join on ``keys``, for joins whose output is much larger than their input.

    Spark detects skew from input bytes and would miss it here, so hot keys are salted: each key's left
    rows are split by ``row_id`` into a number of shards proportional to its share of a bounded sample.
    Right rows are replicated only for those keys.
    """
    hot_keys = (
        sample_landmarks(left_df.select(*keys, row_id))
        .groupBy(_key_hash(keys))
        .agg(F.count("*").alias("_shards"))
    )
    num_tasks = get_task_count(left_df.sparkSession)
    join_keys = [*keys, SHARD]
    salted_df = _salt_hot_keys(left_df, keys, hot_keys, F.hash(row_id))
    replicated_df = _replicate_to_shards(right_df, keys, hot_keys)
    return (
        salted_df.repartition(num_tasks, *join_keys)
        .join(replicated_df.repartition(num_tasks, *join_keys), join_keys)
        .drop(SHARD)
    )


def _with_shard(df: DataFrame, row_id: Column | str) -> DataFrame:
    return df.withColumn(SHARD, pmod(xxhash64(row_id), get_task_count(df.sparkSession)))


def _estimate_bytes(value: Column, kind: str) -> Column:
    if kind not in ("string", "binary") and "<" not in kind:
        return lit(8)
    return (
        coalesce(octet_length(to_json(value) if "<" in kind else value), lit(0)).cast(
            "long"
        )
        + 8
    )


def _bloom_filter_position(key: Column) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and the mask of its four bits in that word."""
    key_hash = xxhash64(key)
    positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
    return pmod(key_hash, BLOOM_FILTER_WORDS), reduce(
        lambda left, right: left.bitwiseOR(right), masks
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample ``df`` to find keys frequent enough to need multiple ``_shards``. Returns at most a few keys per task."""
    num_shards = SHARDS_PER_TASK * get_task_count(df.sparkSession)
    sample_df = df.select(_key_hash(keys)).sample(fraction=1 / num_shards, seed=0)
    # The rollup adds the total sample size under a null key.
    counts = dict(
        sample_df.rollup("_key_hash")
        .count()
        .orderBy(desc("count"))
        .limit(num_shards + 1)
        .collect()
    )
    rows_per_shard = max(counts.pop(None, 0) / num_shards, MIN_SAMPLED_PER_SHARD)
    shard_counts = {
        key: math.ceil(count / rows_per_shard)
        for key, count in counts.items()
        if count > rows_per_shard
    }
    schema = pa.schema({"_key_hash": pa.int64(), "_shards": pa.int64()})
    return df.sparkSession.createDataFrame(
        pa.table([list(shard_counts), list(shard_counts.values())], schema=schema)
    )


def _salt_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, salt: Column
) -> DataFrame:
    """Assign each row to one of its key's shards using ``salt``."""
    return _with_shard_count(df, keys, hot_keys).select(
        *df.columns, pmod(salt, col("_shards")).alias(SHARD)
    )


def _replicate_to_shards(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Replicate each row to all of its key's shards."""
    shard_ids = explode(sequence(lit(0), col("_shards") - 1))
    return _with_shard_count(df, keys, hot_keys).select(
        *df.columns, shard_ids.alias(SHARD)
    )


def _with_shard_count(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add each key's shard count (default 1). ``hot_keys`` is broadcast because the task count bounds its size."""
    return (
        df.select("*", _key_hash(keys))
        .join(broadcast(hot_keys), "_key_hash", "left")
        .fillna(1, ["_shards"])
    )


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. The hash is never null, so null keys can also be detected as hot."""
    return xxhash64(*keys).alias("_key_hash")


def _salt(df: DataFrame) -> Column:
    """Return a salt that is stable across task retries. It includes the partition ID to distribute identical rows."""
    return xxhash64(
        spark_partition_id(),
        *[name for name, dtype in df.dtypes if "map<" not in dtype],
    )
