"""Sessionisation and connection status for clients of the upload server.

A client is connected if and only if its latest socket event is a connect. Connections are not
reference-counted: a single disconnect closes all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, struct, when

from tidemill.operators.sequences import with_running_columns

ORDER = ["logged_at", "event_id"]
SOCKET_KINDS = ("connect", "disconnect")


def with_admission_status(log: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return deduplicated uploads with ``admitted``, the ``socket_event_id`` that determined it, and ``extra_cols``."""
    uploads = _with_previous_socket_event(log, *extra_cols).filter("kind = 'upload'")
    status_cols = {
        "admitted": expr("_socket.kind <=> 'connect'"),
        "socket_event_id": col("_socket.event_id"),
    }
    return uploads.withColumns(status_cols).drop("kind", "_socket")


def build_sessions(log: DataFrame) -> DataFrame:
    """Build one session per connect event, with its start and end times, end reason and upload totals."""
    upload_bytes = expr(
        "aggregate(files, 0L, (total, file) -> total + coalesce(length(file.content), 0)) AS _bytes"
    )
    # Assign each event to the active session. A connect event also starts a new session.
    session_events = _with_previous_socket_event(log, upload_bytes).selectExpr(
        "*",
        "explode(array(if(_socket.kind = 'connect', _socket.event_id, NULL), if(kind = 'connect', event_id, NULL)))"
        " AS _session",
    )
    is_start = col("event_id") == col("_session")
    is_upload = col("kind") == "upload"
    is_end = ~is_start & ~is_upload
    sessions = (
        session_events.filter("_session IS NOT NULL")
        .groupBy("_session", "client_id")
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max(when(is_end, col("logged_at"))).alias("ended_at"),
            F.max(when(is_end, col("kind") == "connect")).alias("_replaced"),
            count_if(is_upload).alias("uploads"),
            coalesce(F.sum(when(is_upload, col("_bytes"))), lit(0)).alias("sent_bytes"),
        )
    )
    ended_by = "CASE _replaced WHEN true THEN 'connect' WHEN false THEN 'disconnect' END AS ended_by"
    return sessions.selectExpr(
        "_session AS event_id",
        "client_id",
        "started_at",
        "ended_at",
        ended_by,
        "uploads",
        "sent_bytes",
    )


def get_connection_status(log: DataFrame) -> DataFrame:
    """Return each client's connection status and latest socket event. Also supports streaming DataFrames."""
    latest_event = F.max(struct(*ORDER, "kind")).alias("_event")
    latest = (
        log.filter(col("kind").isin(*SOCKET_KINDS))
        .groupBy("client_id")
        .agg(latest_event)
    )
    return latest.selectExpr(
        "client_id",
        "_event.kind = 'connect' AS connected",
        "_event.event_id",
        "_event.logged_at",
    )


def _with_previous_socket_event(log: DataFrame, *extra_cols: Column) -> DataFrame:
    filtered_log = log.filter(col("kind").isin(*SOCKET_KINDS, "upload"))
    events = filtered_log.select(*ORDER, "client_id", "kind", *extra_cols).distinct()
    socket_event = when(col("kind") != "upload", struct("event_id", "kind"))
    return with_running_columns(
        events,
        ["client_id"],
        ORDER,
        previous={"_socket": socket_event},
        spread_like=filtered_log,
    )
