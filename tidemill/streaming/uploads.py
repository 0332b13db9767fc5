"""Streaming ingestion of uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemill.operators import uploads
from tidemill.sources.commit_log import Step
from tidemill.sources.statements import filter_new_rows
from tidemill.sources.table import Table
from tidemill.sources.upload_store import UploadStore
from tidemill.streaming.batches import StreamConfig, for_each_batch
from tidemill.workspace import spooled

STATUS_SCHEMA = "event_id bigint, file_no int, client_id string, file_name string, status string, object_key string"


def file_status_stream(
    events: DataFrame, store: UploadStore, statuses: Table, schedule: StreamConfig
) -> StreamingQuery:
    """Store uploaded files and append one status row per file. Duplicate requests are skipped."""
    statuses.create_if_missing(STATUS_SCHEMA)

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        metadata_df = batch_df.select(
            "event_id", "logged_at", "client_id", uploads.file_list()
        )
        requests = spooled(
            uploads.with_statuses(filter_new_rows(metadata_df, statuses, "event_id"))
        )
        failed_df = store.put(
            uploads.get_upload_attempts(requests), uploads.get_file_contents(batch_df)
        )
        statuses.append(
            uploads.build_status_messages(uploads.with_failures(requests, failed_df)),
            step,
        )

    return for_each_batch(events.filter("kind = 'upload'"), schedule, process_batch)
