"""A large table optimised for frequent merges, whose cost scales with batch size rather than table size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators import mutations
from tidemill.operators.joins import is_small
from tidemill.operators.mutations import MergeRules
from tidemill.sources.commit_log import Step
from tidemill.sources.keyed_table import AggregateTable
from tidemill.sources.statements import merge_scope
from tidemill.sources.table import Table

# Partitions are rewritten once pending deltas exceed this fraction of the base table's size in bytes.
MAX_DELTA_RATIO = 0.25


class MergeTarget:
    """A partitioned merge-on-read table that commits each batch of updates as a delta.

    Even a small batch touches most partitions, so copy-on-write would rewrite nearly the whole
    table each time. Readers see a delta as soon as it is committed. Deltas are compacted into the
    base table when they exceed the size threshold, or when :meth:`settle` is called.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: MergeRules,
        max_delta_share: float = MAX_DELTA_RATIO,
    ):
        self.rows = Table(spark, f"{path}/rows")
        self.deltas = AggregateTable(
            spark,
            f"{path}/deltas",
            lambda updates: mutations.get_latest_updates(updates, rules),
        )
        self._rules = rules
        self._max_delta_share = max_delta_share

    def load_once(self, df: DataFrame, partition_by: str) -> None:
        """Run the initial load, unless the base table already exists."""
        if not self.rows.exists():
            self.rows.save(mutations.with_merge_metadata(df), partition_by)

    def merge(self, updates: DataFrame, step: Step | None = None) -> None:
        """Commit a batch of updates, which may include late or duplicate records."""
        self.deltas.upsert(updates, step)
        if self.deltas.size() > self._max_delta_share * self.rows.size():
            self.settle()

    def settle(self) -> None:
        """Compact the deltas into the base table. Safe to interrupt, because applying deltas is idempotent."""
        if not self.deltas.is_empty():
            self.rows.rewrite(
                "merge",
                self._merged,
                touching=merge_scope(self.rows, self.deltas.read(), self._rules),
            )
            self.deltas.truncate()

    def read(self) -> DataFrame:
        """Read the table with all committed updates applied."""
        # Pin the delta version first, so that concurrently compacted deltas are applied twice rather than missed.
        delta_version = self.deltas.head()
        df = self.rows.read()
        if delta_version.batches:
            df = self._merged(df, delta_version.number)
        return df.drop(mutations.APPLIED, mutations.ADDED)

    def _merged(self, df: DataFrame, version: int | None = None) -> DataFrame:
        latest_updates = self.deltas.read(version)
        return mutations.merge_in_any_order(
            df, latest_updates, self._rules, is_small(latest_updates)
        )
