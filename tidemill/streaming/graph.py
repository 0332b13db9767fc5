"""Streaming updates to the graph store from extraction replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemill.sources.graph_store import GraphStore
from tidemill.streaming.batches import StreamConfig, for_each_batch


def reply_stream(
    replies: DataFrame, store: GraphStore, schedule: StreamConfig
) -> StreamingQuery:
    """Merge each micro-batch into the store. The merge is a union, so late and duplicate replies need no state."""
    return for_each_batch(replies, schedule, store.load_replies)
