"""Stateful streaming aggregations kept in Spark's state store and mirrored to a keyed table.

The state has one row per todo or client, not per event. There is no watermark, so late events
are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemill.operators import sessions, todos
from tidemill.sources.keyed_table import AggregateTable, KeyedTable
from tidemill.streaming.batches import StreamConfig, for_each_batch


def todo_stream(
    requests: DataFrame, table: AggregateTable, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert the state of each updated todo. Tombstones are kept so a late create cannot restore a deleted todo."""
    return _upsert_aggregate_stream(
        todos.marks(requests.filter("todo_id IS NOT NULL")), table, schedule
    )


def registry_stream(
    events: DataFrame, table: KeyedTable, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert the socket event that determines the connection status of each client in a micro-batch."""
    return _upsert_aggregate_stream(
        sessions.get_connection_status(events), table, schedule
    )


def _upsert_aggregate_stream(
    agg_df: DataFrame, table: AggregateTable | KeyedTable, schedule: StreamConfig
) -> StreamingQuery:
    table.create_if_missing(agg_df.schema)
    # Replayed batches must not be skipped, because Spark only commits state when the batch is computed.
    # Writing the same maxima again is idempotent.
    return for_each_batch(
        agg_df,
        schedule,
        lambda batch_df, _: table.append(batch_df),
        output_mode="update",
    )
