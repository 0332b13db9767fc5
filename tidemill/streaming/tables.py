"""Streaming merges and upserts into stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemill.operators import upserts
from tidemill.sources.commit_log import Step
from tidemill.sources.keyed_table import KeyedTable
from tidemill.sources.merge_target import MergeTarget
from tidemill.sources.table import Table
from tidemill.streaming.batches import StreamConfig, for_each_batch


def merge_stream(
    updates: DataFrame, table: MergeTarget, schedule: StreamConfig
) -> StreamingQuery:
    """Merge each micro-batch into the table, keeping the latest update per key regardless of arrival order."""
    return for_each_batch(updates, schedule, table.merge)


def upsert_stream(
    writes: DataFrame,
    table: KeyedTable,
    rejected: Table,
    keys: Sequence[str],
    schedule: StreamConfig,
) -> StreamingQuery:
    """Upsert each micro-batch into a keyed table, and quarantine writes with a missing key in ``rejected``."""

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        rejected.append(upserts.rejected_writes(batch_df, keys), step)
        table.upsert(upserts.accepted_writes(batch_df, keys), step)

    return for_each_batch(writes, schedule, process_batch)
