"""Merge-on-read tables with one row per key. Upserts append rows instead of rewriting the whole table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, struct
from pyspark.sql.types import StructType

from tidemill.operators.joins import split_by_bloom_filter
from tidemill.sources.commit_log import Step, Version
from tidemill.sources.table import Table, get_latest_rows
from tidemill.workspace import spooled

AggregateFn = Callable[[DataFrame], DataFrame]

MAX_BATCHES = 64


class _MergeOnReadTable(Table):
    def append(self, df: DataFrame, step: Step | None = None) -> int:
        """Append a batch with one row per key. Above ``MAX_BATCHES`` batches, compact all but the initial load."""
        version_no = super().append(df, step)
        return (
            version_no
            if len(self.head().batches) <= MAX_BATCHES
            else self.compact(untouched=1)
        )

    def compact(self, untouched: int = 0) -> int:
        """Compact all but the oldest ``untouched`` batches into one. A single batch is read without a shuffle."""
        base = self._existing_head()
        to_compact = self._scan(replace(base, batches=base.batches[untouched:]))
        compacted_batch = self._write(to_compact, base, spread_like=to_compact)
        return self._log.commit(
            base, "compact", batches=(*base.batches[:untouched], compacted_batch)
        )


class KeyedTable(_MergeOnReadTable):
    """A table that keeps the latest row per ``key`` according to ``order``, regardless of arrival order.

    Both are stored in the table metadata, so a plain :class:`Table` on the same path also reads one row per key.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], order: Sequence[str]
    ):
        super().__init__(spark, path)
        self.key, self.order = list(key), list(order)

    def upsert(self, df: DataFrame, step: Step | None = None) -> int:
        """Write rows that have a new key or are newer than the stored row. Skip the write if there are none."""
        latest = get_latest_rows(df, self.key, self.order)
        if self.is_empty() or self.has_applied(step):
            return self.append(latest, step)
        sort_key = struct(*map(expr, self.order))
        joined = latest.join(
            self.rows_for(df).select(*self.key, sort_key.alias("_stored")),
            self.key,
            "left",
        )
        changes = spooled(
            joined.filter(isnull("_stored") | (sort_key > col("_stored"))).drop(
                "_stored"
            )
        )
        return self.head().number if changes.isEmpty() else self.append(changes, step)

    def rows_for(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows for ``lookup_keys``, Bloom-filtered before any shuffle. May include false positives."""
        stored = self._list_and_scan(self._existing_head())
        key = struct(*self.key)
        stored, _ = split_by_bloom_filter(
            stored, key, lookup_keys, key.cast(stored.select(*self.key).schema)
        )
        return get_latest_rows(stored, self.key, self.order)

    def _layout(self, schema: StructType | str, partition_by: str | None) -> Version:
        return replace(
            super()._layout(schema, partition_by),
            key=tuple(self.key),
            order=tuple(self.order),
        )


class AggregateTable(_MergeOnReadTable):
    """A running aggregate stored as batches of partial aggregates, which ``fold`` combines on read.

    ``fold`` aggregates to one row per key and preserves the columns. It must be associative and
    commutative, like sum or max, so that late-arriving rows need no special handling.
    """

    def __init__(self, spark: SparkSession, path: str, fold: AggregateFn):
        super().__init__(spark, path)
        self._fold = fold

    def upsert(self, df: DataFrame, step: Step | None = None) -> int:
        """Aggregate ``df`` and append the partial result without reading existing data."""
        return self.append(self._fold(df), step)

    def _scan(self, version: Version) -> DataFrame:
        df = super()._scan(version)
        return self._fold(df).select(*df.columns) if len(version.batches) > 1 else df
