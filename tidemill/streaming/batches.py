"""Micro-batch processing shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemill.sources.commit_log import Step


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without ``interval`` (such as ``"1 minute"``), the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None


def for_each_batch(
    stream: DataFrame,
    schedule: StreamConfig,
    handler: Callable[[DataFrame, Step], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``handler(batch_df, step)`` for each micro-batch.

    After an interruption, Spark replays the last batch with the same step. Tables apply each step only
    once, so passing it to every write gives exactly-once semantics.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it is stable across restarts and unique per stream.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, Step(f"stream {query_id}", batch_id))

    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", schedule.checkpoint).start()
