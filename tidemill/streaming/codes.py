"""Streaming generation of one-time codes for the time windows in which vaults are viewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemill.operators import codes
from tidemill.sources.commit_log import Step
from tidemill.sources.keyed_table import AggregateTable
from tidemill.sources.statements import filter_new_rows
from tidemill.sources.table import Table
from tidemill.streaming.batches import StreamConfig, for_each_batch
from tidemill.workspace import spooled

WINDOW_SCHEMA = "vault_id bigint, account_no int, window_start timestamp, view_count bigint, code string"


def code_window_stream(
    events: DataFrame,
    files: DataFrame,
    windows: AggregateTable,
    processed_ids: Table,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Append each micro-batch's view counts to ``windows``, which aggregates with ``codes.add_up_periods``.

    Events are deduplicated against the ``processed_ids`` table rather than streaming state. No
    watermark is needed, so each view is counted exactly once, however late or often it arrives.
    """
    windows.create_if_missing(WINDOW_SCHEMA)

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        new_views = spooled(filter_new_rows(batch_df, processed_ids, "event_id"))
        windows.append(codes.codes_per_period(new_views, files), step)
        processed_ids.append(new_views.select("event_id"), step)

    return for_each_batch(codes.get_view_events(events), schedule, process_batch)
